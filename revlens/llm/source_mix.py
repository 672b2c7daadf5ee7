"""Sampling a corpus towards target shares of sources, languages and topics.

Iterative proportional fitting ("raking"): tokens are counted in cells of source,
language and topic; the cells' chances to be kept are then scaled in turn so that
the expected shares of one attribute meet its targets, again and again, until
all three hold.  Where a corpus has too little of what the targets ask for, fewer
tokens are kept, so that the shares still hold.  A document is kept with the chance
of its cell, drawn from a hash of its id, so the kept tokens follow the targets, no
document counts twice, and a rerun keeps the same documents.

Only the cells (one row for each combination in use) take part in the fitting;
the documents are read once to count tokens and once to draw.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators.tables import materialize
from revlens.session import prepare

ATTRIBUTES = ("source", "lang", "topic")
#: Topics by the first pattern that a text holds; the others are "prose".
TOPICS = {
    "legal": r"(?i)licen[sc]e|copyright|all rights reserved",
    "contact": r"[\w.+-]+@[\w-]+\.|\+?\d[\d ()-]{8,}\d",
    "listing": r" \| [^\n]* \| ",
}
#: Shares are drawn this far towards equal ones: 1 keeps the corpus as it is, 0 makes all values equal.
TEMPERATURE = 0.7
#: Share of all tokens that is kept.
KEEP_SHARE = 0.7
#: Expected shares may differ from their targets by this much.
TOLERANCE = 0.001
#: Cells up to this number are sent to every task; more of them are joined by key.
SENT_CELLS = 100_000


def topic_of(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    """The name of the first pattern found in ``text``, else "prose"; "none" for null."""
    name = F.when(text.isNull(), "none")
    for topic, pattern in topics.items():
        name = name.when(text.rlike(pattern), topic)
    return name.otherwise("prose")


def _tokens(text: Column) -> Column:
    """Tokens of a text by the usual four bytes each, at least one."""
    return F.ceil((F.coalesce(F.octet_length(text), F.lit(0)) + 1) / 4).cast("long")


def tempered_targets(cells: DataFrame, attribute: str, keep_share: float = KEEP_SHARE, temperature: float = TEMPERATURE) -> DataFrame:
    """(attribute, target): the values' token shares to the power ``temperature``, scaled to sum to 1.

    No value is asked for more than it has when ``keep_share`` of all tokens stay:
    rare values then stay whole, and the others make up for it.
    """
    sums = materialize(cells.groupBy(attribute).agg(F.sum("tokens").cast("double").alias("tokens")))
    total = sums.agg(F.sum("tokens")).first()[0] or 1.0
    share = F.col("tokens") / total
    raised, scale, whole = F.pow(share, F.lit(temperature)), 0.0, -1
    while True:
        full = raised * scale >= share
        found = sums.agg(
            F.count_if(full).alias("whole"), F.sum(F.when(full, share).otherwise(0.0)).alias("taken"), F.sum(F.when(~full, raised)).alias("rest")
        ).first()
        # The scale only rises, so values that stay whole once do so in the end.
        if found["whole"] == whole or not found["rest"]:
            break
        whole, scale = found["whole"], (keep_share - found["taken"]) / found["rest"]
    return sums.select(attribute, (F.least(raised * scale, share) / keep_share).alias("target"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], keep_share: float, tolerance: float = TOLERANCE) -> tuple[DataFrame, float]:
    """``cells`` (attributes, tokens) with the ``probability`` to keep a document of each, and the error left.

    The expected kept tokens are in the shares of ``targets``, which maps an
    attribute to a table (attribute, target), and ``keep_share`` of all tokens, or
    less where some value has too few for that.  Targets count in proportion to
    each other among the values that the cells have; a value without one is not
    kept.  The error is the largest distance of a share from its target.  It ends
    above ``tolerance`` only where the targets contradict each other, for example
    when all texts of a source are in a language that is to have a smaller share.
    """
    joined = cells.withColumn("probability", F.lit(float(keep_share)))
    for name, target in targets.items():
        there = target.select(F.col(name).alias(f"of_{name}"), F.col("target").cast("double").alias(f"target_{name}"))
        there = there.join(cells.select(name).distinct(), F.col(name).eqNullSafe(F.col(f"of_{name}")), "left_semi")
        there = there.withColumn(f"target_{name}", F.col(f"target_{name}") / there.agg(F.sum(f"target_{name}")).scalar())
        joined = joined.join(there, F.col(name).eqNullSafe(F.col(f"of_{name}")), "left").drop(f"of_{name}").fillna(0.0, [f"target_{name}"])
    joined = materialize(joined)
    budget = keep_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    error = before = float("inf")
    while budget:
        for name in targets:
            held = F.sum(F.col("probability") * F.col("tokens")).over(Window.partitionBy(name))
            scaled = F.col("probability") * F.col(f"target_{name}") * budget / held
            joined = joined.withColumn("probability", F.when(held > 0, F.least(scaled, F.lit(1.0))).otherwise(0.0))
        joined = materialize(joined)
        values = joined.select("probability", "tokens", F.explode(F.array(*(
            F.struct(F.lit(name).alias("attribute"), F.col(name).cast("string").alias("value"), F.col(f"target_{name}").alias("target")) for name in targets
        ))).alias("of"))
        ratio = F.col("held") / (F.col("of.target") * budget)
        error, reached, full = (
            values.groupBy("of").agg(F.sum(F.col("probability") * F.col("tokens")).alias("held"), F.max("probability").alias("most"))
            .agg(F.max(F.abs(F.col("held") / budget - F.col("of.target"))), F.min(F.when(F.col("of.target") > 0, ratio)), F.max("most") >= 1).first()
        )
        if error <= tolerance or not reached or (error > 0.95 * before and not full):
            break
        # Scaling alone no longer helps where cells are kept whole: ask for less of everything.
        if full and error > 0.5 * before:
            budget *= min(1.0, reached)
        before = error
    return joined.drop(*(f"target_{name}" for name in targets)), error if budget else 0.0


def _draw(seed: int) -> Column:
    """A uniform number from [0, 1) by a document's id, or by its text where it has none."""
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    return F.pmod(key, F.lit(1 << 52)) / F.lit(float(1 << 52))


def _tagged(docs: DataFrame, seed: int, *more: Column) -> DataFrame:
    """Cell, tokens and draw of each document, and ``more`` of it."""
    return docs.select(
        "doc_id", "source", "lang", topic_of(F.col("text")).alias("topic"), _tokens(F.col("text")).alias("tokens"), _draw(seed).alias("draw"), *more
    )


def _fit(tagged: DataFrame, targets: Mapping[str, DataFrame] | None, keep_share: float, tolerance: float) -> tuple[DataFrame, float]:
    """One row for each cell (columns source, lang, topic) with its probability, and the error left."""
    cells = materialize(tagged.groupBy(*ATTRIBUTES).agg(F.sum("tokens").alias("tokens")))
    chances, error = rake(cells, targets or {name: tempered_targets(cells, name, keep_share) for name in ATTRIBUTES}, keep_share, tolerance)
    chances = chances.drop("tokens")
    return F.broadcast(chances) if chances.count() <= SENT_CELLS else chances, error


def _in_cell(topic: Column) -> Column:
    """Whether document d, of ``topic``, is in cell w."""
    return F.col("d.source").eqNullSafe(F.col("w.source")) & F.col("d.lang").eqNullSafe(F.col("w.lang")) & topic.eqNullSafe(F.col("w.topic"))


def mix(
    docs: DataFrame, targets: Mapping[str, DataFrame] | None = None, keep_share: float = KEEP_SHARE, seed: int = 7, tolerance: float = TOLERANCE
) -> DataFrame:
    """Every document with its cell, tokens, weight, probability, the decision ``kept`` and the ``target_error`` of all.

    Without ``targets`` the corpus' own shares are tempered.  ``weight`` is the
    probability over ``keep_share``: above 1 for what the targets ask more of.
    ``target_error`` is the largest distance of an expected share from its target.
    Null sources and languages are values like any other, null and empty texts
    count one token, and repeated rows are drawn alike.
    """
    prepare(docs.sparkSession)
    tagged = materialize(_tagged(docs, seed))
    chances, error = _fit(tagged, targets, keep_share, tolerance)
    return tagged.alias("d").join(chances.alias("w"), _in_cell(F.col("d.topic"))).select(
        "d.doc_id", "d.source", "d.lang", "d.topic", "d.tokens", (F.col("w.probability") / keep_share).alias("weight"), "w.probability",
        (F.col("d.draw") < F.col("w.probability")).alias("kept"), F.lit(error).alias("target_error"),
    )


def sample_to_targets(
    docs: DataFrame, targets: Mapping[str, DataFrame] | None = None, keep_share: float = KEEP_SHARE, seed: int = 7, tolerance: float = TOLERANCE
) -> DataFrame:
    """The documents that ``mix`` keeps, with their own columns; those without an id are drawn by their text."""
    prepare(docs.sparkSession)
    chances, _ = _fit(_tagged(docs, seed), targets, keep_share, tolerance)
    # The document stands in a column of its own, so that its columns may have any name.
    whole = _tagged(docs, seed, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    kept = whole.alias("d").join(chances.alias("w"), _in_cell(F.col("d.topic"))).where("d.draw < w.probability")
    return kept.select("d.row.*")


def run_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling decision of every document towards tempered shares of source, language and topic."""
    return mix(spark.read.parquet(f"{base_dir}/documents.parquet"))
