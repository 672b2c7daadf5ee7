"""Benchmark passages inside documents, by a prefix-filtered join on rare words.

A benchmark item leaks when a document contains a window of it: ten
consecutive words, or the whole item when it is shorter.  To hold a window, a
document must hold each of its words, so one word is enough to find candidates:
the window's rarest in the corpus, counted over all documents.  Only where that
word stands is the window placed (its offset gives the start, which must lie
inside the document together with the window's length) and compared word by word.

The benchmark is the bounded side: it is read in blocks of at most
``BLOCK_BYTES``, however large it is, and each block meets every document in one
pass without a shuffle of texts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from revlens.llm import words as W
from revlens.operators.tables import materialize
from revlens.session import prepare

#: Text of the benchmark held by a task at a time.
BLOCK_BYTES = 8 << 20


def _each_block(column: pa.Array):
    data, begins = W.text_bytes(column)
    for lo, hi in W.blocks(begins):
        part = begins[lo : hi + 1]
        yield W.word_hashes(data[part[0] : part[-1]], part - part[0], W.SYMBOLS)


def _corpus_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of ``vocabulary`` (sorted) stands in the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        lookup = W.Lookup(shared.value)
        total = np.zeros(len(lookup.keys), np.int64)
        for batch in batches:
            for words, _ in _each_block(batch.column(0)):
                total += np.bincount(lookup.find(words)[1], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["word", "n"])

    found = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(vocabulary), np.int64)
    for word, n in found.collect():  # at most one row for each benchmark word of the block
        counts[word] = n
    return counts


class _Windows:
    """The distinct windows of some items, and for each its length, rarest word and that word's place."""

    def __init__(self, texts: list[str], size: int):
        found = list(_each_block(pa.array(texts, pa.string())))
        self.words = np.concatenate([w for w, _ in found] or [np.zeros(0, np.uint64)])
        shift = np.cumsum([0, *(len(w) for w, _ in found)])
        begins = np.concatenate([at[:-1] + s for (_, at), s in zip(found, shift)] or [np.zeros(0, np.int64)]).astype(np.int64)
        begins = np.append(begins, len(self.words))
        hashes, at = W.shingle_hashes(self.words, begins, size)
        item = np.repeat(np.arange(len(texts)), np.diff(at))
        start = begins[item] + np.arange(len(item)) - at[item]
        _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
        self.start, self.length = start[first], np.minimum(size, np.diff(begins)[item[first]])
        order = np.argsort(same, kind="stable")
        self.items, self.items_at = item[order], np.searchsorted(same[order], np.arange(len(first) + 1))
        self.vocabulary = np.unique(self.words)

    def order_by_rarity(self, counts: np.ndarray) -> None:
        rarity = counts[np.searchsorted(self.vocabulary, self.words)]
        places = [int(np.argmin(rarity[s : s + n])) for s, n in zip(self.start, self.length)]
        self.place = np.array(places, np.int64)
        rarest = self.words[self.start + self.place]
        order = np.argsort(rarest, kind="stable")
        self.window = order
        self.keys, self.keys_at = np.unique(rarest[order], return_index=True)
        self.keys_at = np.append(self.keys_at, len(order))

    def spans(self, lookup: W.Lookup, words: np.ndarray, begins: np.ndarray):
        """(document, first word, word after the last, window) of every occurrence."""
        position, key = lookup.find(words)
        each = self.keys_at[key + 1] - self.keys_at[key]
        nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        window = self.window[np.repeat(self.keys_at[key], each) + nth]
        position = np.repeat(position, each)
        doc = np.searchsorted(begins, position, "right") - 1
        start = position - self.place[window]
        fits = (start >= begins[doc]) & (start + self.length[window] <= begins[doc + 1])
        doc, start, window = doc[fits], start[fits], window[fits]
        for k in range(int(self.length.max(initial=0))):
            inside = k < self.length[window]
            place = np.where(inside, k, 0)
            same = words[start + place] == self.words[self.start[window] + place]
            doc, start, window = doc[same], start[same], window[same]
        return doc, start, start + self.length[window], window


_FOUND = StructType(
    [
        StructField("n_words", LongType()),
        StructField("spans", ArrayType(LongType())),
        StructField("items", ArrayType(StringType())),
    ]
)


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    return pa.array([v.tolist() for v in values], pa.list_(kind))


def _scan(windows: _Windows, names: np.ndarray, spark: SparkSession):
    shared = spark.sparkContext.broadcast((windows, names))

    def start():
        windows, names = shared.value
        lookup = W.Lookup(windows.keys)
        nothing = np.zeros(0, np.int64)

        def compute(texts: pa.Array, spans: pa.Array, items: pa.Array) -> list[pa.Array]:
            length, new_spans, new_items = [], spans.to_pylist(), items.to_pylist()
            for words, begins in _each_block(texts):
                doc, first, end, window = windows.spans(lookup, words, begins)
                order = np.argsort(doc, kind="stable")
                docs, at = np.unique(doc[order], return_index=True)
                for d, own in zip(docs, np.split(order, at[1:]) if len(at) else []):
                    row = len(length) + d
                    edges = np.stack((first[own], end[own]), axis=1) - begins[d]
                    new_spans[row] = _merged(np.concatenate((np.array(new_spans[row], np.int64).reshape(-1, 2), edges)))
                    at_items = [windows.items[windows.items_at[w] : windows.items_at[w + 1]] for w in np.unique(window[own])]
                    new_items[row] = sorted({*new_items[row], *names[np.concatenate(at_items or [nothing])]})
                length += np.diff(begins).tolist()
            return [pa.array(length, pa.int64()), pa.array(new_spans, pa.list_(pa.int64())), pa.array(new_items, pa.list_(pa.string()))]

        return compute

    return start


def _merged(spans: np.ndarray) -> list[int]:
    """Begin and end of each maximal run covered by ``spans``, end to end."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > reach[:-1])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)
    return np.stack((spans[new, 0], reach[last]), axis=1).ravel().tolist()


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, size: int = 10, keep: tuple[str, ...] = ("doc_id",), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``keep`` columns of each document with n_words, n_hit, spans and items.

    Words are runs of ASCII letters and digits and of all other non-ASCII
    characters, compared without ASCII case.  ``spans`` holds begin and end of
    each run of words covered by benchmark windows, end to end; n_hit counts the
    words in them; ``items`` lists the ids of the items found, sorted as strings.
    Null and wordless documents have no words and no hits; such items, and items
    without an id, are never found.  Repeated items count once.  Kept columns
    named like a result column give way to it.
    """
    spark = docs.sparkSession
    prepare(spark)
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    items = items.where("item IS NOT NULL AND text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    n_blocks = max(1, math.ceil(total / block_bytes))
    found = docs.withColumns({"spans": F.array().cast("array<bigint>"), "items": F.array().cast("array<string>")})
    keep = [c for c in keep if c.lower() not in {"n_words", "n_hit", "spans", "items"}]
    for block in range(n_blocks):
        mine = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()  # bounded by block_bytes
        windows = _Windows([r.text for r in mine], size)
        windows.order_by_rarity(_corpus_counts(docs, windows.vocabulary))
        names = np.array([r.item for r in mine], object)
        last = block == n_blocks - 1
        carried = list(dict.fromkeys([*keep, *([] if last else ["text"])]))
        found = W.add_columns(found, ["text", "spans", "items"], carried, _FOUND, _scan(windows, names, spark))
        if not last:  # one block of the benchmark at a time in a task's memory
            found = materialize(found)
    covered = F.aggregate(
        F.sequence(F.lit(1), F.size("spans"), F.lit(2)), F.lit(0).cast("long"),
        lambda n, i: n + F.element_at("spans", i + 1) - F.element_at("spans", i),
    )
    n_hit = F.when(F.size("spans") > 0, covered).otherwise(F.lit(0).cast("long"))
    return found.select(*keep, "n_words", n_hit.alias("n_hit"), "spans", "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that hold no window of the benchmark."""
    # Numbered names keep the documents' own columns apart from the result columns.
    numbered = ["text" if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)]
    found = find_benchmark_passages(docs.toDF(*numbered), benchmark, keep=tuple(numbered), **settings)
    return found.where("n_hit = 0").select(*numbered).toDF(*docs.columns)


def run_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's benchmark hits, with a digest of the items found."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
