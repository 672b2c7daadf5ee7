"""Graded text quality by ordinal regression on hashed words.

Ratings are ordered: abusive (0), poor (1), good (2).  A cumulative-link model
gives every text one score, the sum of the weights of its distinct features, and
places ordered thresholds between the grades: P(grade <= k) = logistic(threshold_k
- score).  All grades share the weights.  Features are hashed words and hashed
runs of symbols between words, so litter such as separators and shouting marks
counts like vocabulary does.  An L1 penalty leaves a weight only where the
ratings give reason for one, which keeps long texts comparable with short ones.

The model is fitted on a bounded sample of rated documents (``sample`` rows of
each grade, the same ones on every run); every document is scored in full.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from revlens.llm import words as W
from revlens.session import prepare

GRADES = 3
FEATURES = 1 << 20
#: Rated documents of each grade used for fitting.
SAMPLE = 2000


@dataclass
class Model:
    weights: np.ndarray
    thresholds: np.ndarray

    def at_most(self, scores: np.ndarray) -> np.ndarray:
        """P(grade <= k) for every score and every k but the last."""
        return _logistic(self.thresholds - scores[:, None])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _features(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) pairs without repeats; only features marked in ``known``, if given."""
    data, begins = W.text_bytes(column)
    docs, features = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for lo, hi in W.blocks(begins):
        part = begins[lo : hi + 1]
        for separators in (W.SYMBOLS, W.LETTERS):
            hashes, at = W.word_hashes(data[part[0] : part[-1]], part - part[0], separators)
            feature = (hashes & np.uint64(FEATURES - 1)).astype(np.int64)
            doc = np.repeat(np.arange(lo, hi), np.diff(at))
            if known is not None:
                doc, feature = doc[known[feature]], feature[known[feature]]
            pairs = np.unique(doc * FEATURES + feature)
            docs.append(pairs // FEATURES)
            features.append(pairs % FEATURES)
    return np.concatenate(docs), np.concatenate(features)


def fit(
    documents: list[np.ndarray], grades: np.ndarray, prior: np.ndarray, rounds: int = 400, rate: float = 0.05, penalty: float = 0.025
) -> Model:
    """Maximum likelihood with an L1 penalty.

    ``documents`` holds the features of each rated text and ``prior`` the share
    of each grade among all ratings, so chances stay true however many texts of
    a grade are used.  ``penalty`` is divided by the square root of the number of
    texts, like the chance differences it is to suppress.  Features of fewer than
    five texts get no weight.
    """
    model = Model(np.zeros(FEATURES, np.float32), np.linspace(-1.0, 1.0, GRADES - 1))
    if not len(grades):
        return model
    doc = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    every, feature, n = np.unique(np.concatenate(documents), return_inverse=True, return_counts=True)
    doc, feature = doc[n[feature] >= 5], feature[n[feature] >= 5]
    penalty /= np.sqrt(len(grades))
    share = (prior / np.maximum(np.bincount(grades, minlength=GRADES), 1))[grades]
    weights, low = np.zeros(len(every)), np.array(model.thresholds)
    state = [np.zeros(len(every) + len(low)) for _ in range(2)]
    for step in range(1, rounds + 1):
        score = np.bincount(doc, weights[feature], len(grades))
        below = np.column_stack((np.zeros(len(grades)), _logistic(low - score[:, None]), np.ones(len(grades))))
        rows = np.arange(len(grades))
        upper, lower = below[rows, grades + 1], below[rows, grades]
        chance = np.maximum(upper - lower, 1e-9)
        slope = np.bincount(feature, (share * (upper + lower - 1))[doc], len(every))
        slope_low = np.bincount(grades, share * upper * (1 - upper) / chance, GRADES)[: len(low)]
        slope_low -= np.bincount(grades, share * lower * (1 - lower) / chance, GRADES)[1:]
        gradient = -np.concatenate((slope, slope_low))
        state[0] = 0.9 * state[0] + 0.1 * gradient
        state[1] = 0.99 * state[1] + 0.01 * gradient**2
        size = rate / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-4)
        move = size * state[0] / (1 - 0.9**step)
        weights = weights - move[: len(every)]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - size[: len(every)] * penalty, 0)
        low = np.maximum.accumulate(low - move[len(every) :])
    model.weights[every] = weights
    model.thresholds = low
    return model


def train(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on up to ``sample`` rated documents of each grade; ``ratings`` has doc_id and grade (0 to 2)."""
    rated = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").select("doc_id", "grade").distinct()
    prior, chosen = np.zeros(GRADES), None
    for row in rated.groupBy("grade").count().collect():  # one row for each grade
        prior[row["grade"]] = row["count"]
    for grade in range(GRADES):
        some = rated.where(F.col("grade") == grade).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = some if chosen is None else chosen.unionByName(some)
    added = StructType([StructField("features", BinaryType())])

    def compute(column: pa.Array) -> list[pa.Array]:
        doc, feature = _features(column)
        order = np.argsort(doc, kind="stable")
        doc, feature = doc[order], feature[order]
        at = np.searchsorted(doc, np.arange(len(column) + 1))
        return [pa.array([f.tobytes() for f in np.split(feature.astype(np.int32), at[1:-1])], pa.binary())]

    # At most GRADES * sample rows of two numbers.
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    rows = W.add_columns(texts, ["text"], ["doc_id", "grade"], added, lambda: compute).collect()
    rows.sort(key=lambda r: (r.doc_id, r.grade, r.features))
    features, grades = [np.frombuffer(r.features, np.int32) for r in rows], np.array([r.grade for r in rows], np.int64)
    return fit(features, grades, prior / max(prior.sum(), 1))


def grade(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of each document with expected_grade (0 to 2) and p_good, the chance of the best grade.

    A null or empty text has no features and gets the score 0 like any text without known features.
    Kept columns named like a result column give way to it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = StructType([StructField("expected_grade", DoubleType()), StructField("p_good", DoubleType())])

    def start():
        model = shared.value
        known = model.weights != 0

        def compute(column: pa.Array) -> list[pa.Array]:
            doc, feature = _features(column, known)
            at_most = model.at_most(np.bincount(doc, model.weights[feature], len(column)))
            return [pa.array((1 - at_most).sum(axis=1)), pa.array(1 - at_most[:, -1])]

        return compute

    return W.add_columns(docs, ["text"], list(keep), added, start)


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Grades from yes/no labels: abusive texts rate 0, other poor ones 1, good ones 2."""
    return labels.select("doc_id", F.expr("CASE WHEN toxic = 1 THEN 0 WHEN quality = 0 THEN 1 WHEN quality = 1 THEN 2 END").alias("grade"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose chance of the best grade is ``least`` or more, with their own columns."""
    prepare(docs.sparkSession)
    model = train(docs, ratings_from_labels(labels))
    numbered = ["text" if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)]
    graded = grade(docs.toDF(*numbered), model, tuple(numbered))
    return graded.where(F.col("p_good") >= least).select(*numbered).toDF(*docs.columns)


def run_quality_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade, chance of the best grade and decision for every document."""
    prepare(spark)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = train(docs, ratings_from_labels(spark.read.parquet(f"{base_dir}/labels.parquet")))
    return grade(docs, model).withColumn("accepted", F.col("p_good") >= 0.5)
