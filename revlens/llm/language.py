"""Language of whole texts by a bidirectional gated recurrent network over bytes.

The network reads a text in windows of ``WINDOW`` bytes, forwards and backwards,
and gives every byte a chance for each language; a text's chances are the means
over all its bytes.  It is trained in numpy by backpropagation through time on
windows drawn from a bounded number of texts for each language, and is a few
thousand numbers, so every task holds a copy.  No text is shortened: only the
training windows are a sample.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StringType, StructField, StructType

from revlens.llm import words as W
from revlens.llm.katz import held_out
from revlens.session import prepare

WINDOW = 64
HIDDEN = 8
#: Texts of each language, and windows of each text, used for training.
TEXTS, WINDOWS = 400, 8


@dataclass
class Direction:
    """One gated recurrent layer; rows are update gate, reset gate and candidate."""

    inputs: np.ndarray  # (3 * HIDDEN, 256)
    hidden: np.ndarray  # (3 * HIDDEN, HIDDEN)


@dataclass
class Network:
    languages: list[str]
    ways: list[Direction]
    out: np.ndarray  # (languages, 2 * HIDDEN)
    bias: np.ndarray


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _run(way: Direction, steps: Sequence[np.ndarray], trace: list | None = None) -> list[np.ndarray]:
    """States after each step; ``steps`` holds the bytes of all windows at one position."""
    h = way.hidden.shape[1]
    state = np.zeros((h, len(steps[0])), np.float32)
    states = []
    for byte in steps:
        given = way.inputs[:, byte]
        gates = _logistic(given[: 2 * h] + way.hidden[: 2 * h] @ state)
        update, reset = gates[:h], gates[h:]
        new = np.tanh(given[2 * h :] + way.hidden[2 * h :] @ (reset * state))
        if trace is not None:
            trace.append((byte, state, update, reset, new))
        state = state + update * (new - state)
        states.append(state)
    return states


def _backwards(way: Direction, trace: list, slopes: Sequence[np.ndarray]) -> Direction:
    """Gradients of ``way`` from the slopes of the loss in each state."""
    h = way.hidden.shape[1]
    inputs, hidden = np.zeros_like(way.inputs), np.zeros_like(way.hidden)
    carried = np.zeros_like(slopes[0])
    for (byte, state, update, reset, new), slope in zip(reversed(trace), reversed(slopes)):
        carried = carried + slope
        d_new = carried * update * (1 - new * new)
        d_update = carried * (new - state) * update * (1 - update)
        d_inner = way.hidden[2 * h :].T @ d_new
        d_reset = d_inner * state * reset * (1 - reset)
        d_gates = np.concatenate((d_update, d_reset))
        carried = carried * (1 - update) + d_inner * reset + way.hidden[: 2 * h].T @ d_gates
        hidden[: 2 * h] += d_gates @ state.T
        hidden[2 * h :] += d_new @ (reset * state).T
        every = np.concatenate((d_gates, d_new))
        for row, d in enumerate(every):
            inputs[row] += np.bincount(byte, d, 256)
    return Direction(inputs, hidden)


def label(net: Network, windows: np.ndarray) -> np.ndarray:
    """Chances of each language at each byte: (position, language, window)."""
    steps = list(windows.T)
    there = _run(net.ways[0], steps)
    back = _run(net.ways[1], steps[::-1])[::-1]
    out = np.stack([net.out @ np.concatenate(pair) + net.bias[:, None] for pair in zip(there, back)])
    out = np.exp(out - out.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def fit(windows: np.ndarray, language: np.ndarray, languages: list[str], steps: int = 350, batch: int = 256, rate: float = 0.02) -> Network:
    """Train on windows of bytes with the index of each one's language."""
    random = np.random.default_rng(1)

    def draw(*shape: int) -> np.ndarray:
        return random.normal(0, 0.3, shape).astype(np.float32)

    ways = [Direction(draw(3 * HIDDEN, 256), draw(3 * HIDDEN, HIDDEN)) for _ in range(2)]
    net = Network(languages, ways, draw(len(languages), 2 * HIDDEN), np.zeros(len(languages), np.float32))
    if not len(windows):
        return net
    parts = [a for w in ways for a in (w.inputs, w.hidden)] + [net.out, net.bias]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        rows = random.integers(0, len(windows), batch)
        sequence = list(windows[rows].T)
        traces: list[list] = [[], []]
        there = _run(ways[0], sequence, traces[0])
        back = _run(ways[1], sequence[::-1], traces[1])[::-1]
        states = np.stack([np.concatenate(pair) for pair in zip(there, back)])
        score = net.out @ states + net.bias[:, None]
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        chance[:, language[rows], np.arange(batch)] -= 1
        slope = (chance / (batch * len(sequence))).astype(np.float32)
        into = net.out.T @ slope
        ahead = _backwards(ways[0], traces[0], list(into[:, :HIDDEN]))
        behind = _backwards(ways[1], traces[1], list(into[::-1, HIDDEN:]))
        found = [ahead.inputs, ahead.hidden, behind.inputs, behind.hidden, np.einsum("tlb,thb->lh", slope, states), slope.sum(axis=(0, 2))]
        size = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for part, gradient, m, v in zip(parts, found, first, second):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            part -= (size * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def _windows(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, first byte) of the windows that cover all texts."""
    count = -(-np.diff(begins) // WINDOW)
    text = np.repeat(np.arange(len(count)), count)
    return text, begins[text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))


def train(docs: DataFrame, texts: int = TEXTS, windows: int = WINDOWS) -> Network:
    """Fit on up to ``texts`` documents (doc_id, text, lang) of each language; rows without a language teach nothing."""
    usable = docs.where("lang IS NOT NULL AND length(text) > 0 AND doc_id IS NOT NULL").select("doc_id", "lang")
    languages = sorted(r["lang"] for r in usable.select("lang").distinct().collect())  # a row for each language
    added = StructType([StructField("windows", BinaryType())])

    def compute(column: pa.Array) -> list[pa.Array]:
        data, begins = W.text_bytes(column)
        padded = np.append(data, np.zeros(WINDOW, np.uint8))
        text, start = _windows(begins)
        out = []
        for i in range(len(column)):
            own = start[np.searchsorted(text, i) : np.searchsorted(text, i + 1)]
            own = own[np.linspace(0, len(own) - 1, min(windows, len(own))).astype(int)] if len(own) else own
            own = own[own + WINDOW <= begins[i + 1]] if len(own) > 1 else own
            out.append(b"".join(padded[s : s + WINDOW].tobytes() for s in own))
        return [pa.array(out, pa.binary())]

    chosen = None
    for language in languages:
        some = usable.where(F.col("lang") == language).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)
        chosen = some if chosen is None else chosen.unionByName(some)
    if chosen is None:
        return fit(np.zeros((0, WINDOW), np.uint8), np.zeros(0, int), ["und"])
    # At most ``texts`` ids for each language.
    picked = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen.distinct()), ["doc_id", "lang"])
    rows = sorted((r["doc_id"], r["lang"], bytes(r["windows"])) for r in W.add_columns(picked, ["text"], ["doc_id", "lang"], added, lambda: compute).collect())
    every = np.frombuffer(b"".join(w for _, _, w in rows), np.uint8).reshape(-1, WINDOW)
    place = {language: i for i, language in enumerate(languages)}
    target = np.repeat([place[lang] for _, lang, _ in rows], [len(w) // WINDOW for _, _, w in rows])
    # Languages take equal parts, whatever the number of their windows.
    order = np.concatenate([np.resize(np.flatnonzero(target == i), len(every)) for i in range(len(languages))])
    return fit(every[order], target[order], languages)


def predict(docs: DataFrame, net: Network, keep: tuple[str, ...] = ("doc_id",), block: int = 1 << 20) -> DataFrame:
    """``keep`` columns of each document with lang_pred and score, the mean chance of that language over all bytes.

    Texts that are null or hold no letter are "und" with score 0.  Kept columns
    named like a result column give way to it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)
    added = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def start():
        net = shared.value

        def compute(column: pa.Array) -> list[pa.Array]:
            data, begins = W.text_bytes(column)
            padded = np.append(data, np.zeros(WINDOW, np.uint8))
            text, first = _windows(begins)
            total = np.zeros((len(net.languages), len(column)))
            for lo in range(0, len(text), block // WINDOW):
                own, at = text[lo : lo + block // WINDOW], first[lo : lo + block // WINDOW]
                inside = at[:, None] + np.arange(WINDOW)
                valid = inside < begins[own + 1][:, None]
                chance = label(net, np.where(valid, padded[inside], 0))
                summed = np.einsum("tlw,wt->lw", chance, valid.astype(np.float32))
                for i, row in enumerate(summed):
                    total[i] += np.bincount(own, row, len(column))
            mean = total / np.maximum(np.diff(begins), 1)
            best = mean.argmax(axis=0)
            return [pa.array(np.array(net.languages, object)[best], pa.string()), pa.array(np.clip(mean[best, np.arange(len(best))], 0, 1))]

        return compute

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    keep = [c for c in keep if c.lower() not in {"lang_pred", "score"}]
    found = W.add_columns(docs.withColumn("_lettered", lettered), ["text"], [*keep, "_lettered"], added, start)
    return found.select(
        *keep, F.when(F.col("_lettered"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("_lettered"), F.col("score")).otherwise(0.0).alias("score"),
    )


def run_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    prepare(spark)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    return predict(docs, train(docs.where("NOT held_out")), keep=("doc_id", "held_out"))
