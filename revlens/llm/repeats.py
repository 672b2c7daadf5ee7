"""Removal of byte passages that occur more than once, by prefix-free parsing.

A byte goes when a string of ``length`` bytes that covers it also starts anywhere
else in the corpus.  Sorting every suffix of a corpus would show all such strings
side by side; for repetitive text, prefix-free parsing gets there through far
fewer ones.  A rolling hash marks triggers that depend on nearby bytes only, so
copies are cut into the same phrases wherever they stand.

1. Phrases whose trigger context stands nowhere else have no repeated string.
2. Phrases that recur with all bytes their strings reach are repeated as a whole.
   In copied text these are nearly all, and counting fingerprints settles them.
3. What is left, the borders of copies, forms the dictionary.  Its entries are
   grouped by trigger context and their suffixes are sorted; equal neighbours are
   the repeated strings.  A group too large for one task (a passage in very many
   documents) is spread over tasks by the fingerprints of its strings instead.

Global order matters here only between strings that share their first bytes, so
suffix arrays are built for each group and not joined into one.  Texts travel
twice, to fetch dictionary entries and to cut passages out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from revlens.llm import words as W
from revlens.operators.tables import apart, materialize
from revlens.session import prepare

#: Dictionary entries of a group sorted in one task; larger groups are spread over tasks.
GROUP = 4096

#: Bytes of the rolling hash that marks phrase borders.
GRAM = 16


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    have, size = values, 1
    while 2 * size <= width:
        have, size = np.minimum(have[:-size], have[size:]), 2 * size
    rest = width - size
    return np.minimum(have[: len(have) - rest], have[rest:]) if rest else have


def parse(data: np.ndarray, begins: np.ndarray, length: int):
    """Phrases of some texts: (text, trigger, first start, last start), and the prefix sums.

    Every start of a ``length``-byte string belongs to the phrase of its trigger,
    the position with the smallest rolling hash among the first ones of the string.
    """
    sums = W.prefix_sums(data, W.RAW_CODE)
    width = length - 50
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return (none, none, none, none), sums
    at = np.arange(len(data) - GRAM + 1)
    rolling = W.span_hashes(sums, at, at + GRAM)
    # Equal hashes: the rightmost position wins, in every copy of the string alike.
    ranked = (rolling & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - at.astype(np.uint64))
    trigger = (np.uint64(0xFFFFFFFF) - (sliding_minimum(ranked, width) & np.uint64(0xFFFFFFFF))).astype(np.int64)
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))[: len(data) - length + 1]
    start = np.flatnonzero(at[: len(text)] + length <= begins[text + 1])
    if not len(start):
        return (none, none, none, none), sums
    text, trigger = text[start], trigger[start]
    new = np.append(True, (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    return (text[first], trigger[first], start[first], start[last]), sums


def _keys(phrases, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each phrase, fingerprints of the trigger's context and of all bytes that its strings reach."""
    _, trigger, first, last = phrases
    context = W.span_hashes(sums, trigger, trigger + 51)
    return context, W.span_hashes(sums, first, last + length) ^ W.mix((trigger - first).astype(np.uint64))


def _phrases(texts: DataFrame, length: int) -> DataFrame:
    """(text_key, nth, context, phrase) of every phrase of ``texts`` (text_key, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            data, begins = W.text_bytes(batch.column(1))
            for lo, hi in W.blocks(begins):
                part = begins[lo : hi + 1]
                phrases, sums = parse(data[part[0] : part[-1]], part - part[0], length)
                text = phrases[0]
                nth = np.arange(len(text)) - np.searchsorted(text, text)
                context, phrase = _keys(phrases, sums, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[lo + text]), pa.array(nth.astype(np.int32)), W.signed(context), W.signed(phrase)],
                    names=["text_key", "nth", "context", "phrase"],
                )

    return texts.select("text_key", "text").mapInArrow(run, "text_key long, nth int, context long, phrase long")


def _entries(texts: DataFrame, length: int) -> DataFrame:
    """(context, phrase, wide, bytes) of the ``wanted`` phrases (nth, wide) of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
                data, begins = W.text_bytes(pa.array([text.as_py()], pa.string()))
                phrases, sums = parse(data, begins, length)
                nth = np.array([w["nth"] for w in wanted])
                context, phrase = _keys([p[nth] for p in phrases], sums, length)
                for w, c, p, first, last in zip(wanted, context.view(np.int64), phrase.view(np.int64), phrases[2][nth], phrases[3][nth]):
                    rows.append((int(c), int(p), w["wide"], data[first : last + length].tobytes()))
            columns = list(zip(*rows)) or [(), (), (), ()]
            kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["context", "phrase", "wide", "bytes"])

    return texts.select("text", "wanted").mapInArrow(run, "context long, phrase long, wide boolean, bytes binary")


def repeated_suffixes(entries: list[bytes], length: int) -> list[np.ndarray]:
    """For each entry, the starts of its ``length``-byte strings that also start elsewhere in the entries.

    Sorts the suffixes by their first ``length`` bytes and compares neighbours.
    """
    counts = [len(e) - length + 1 for e in entries]
    strings = np.concatenate([
        np.lib.stride_tricks.sliding_window_view(np.frombuffer(e, np.uint8), length) for e in entries
    ]).view(f"S{length}").ravel()
    order = np.argsort(strings, kind="stable")
    same = strings[order[1:]] == strings[order[:-1]]
    repeated = np.zeros(len(strings), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return [np.flatnonzero(r) for r in np.split(repeated, np.cumsum(counts)[:-1])]


def _sorted_groups(entries: DataFrame, length: int) -> DataFrame:
    """(phrase, starts) of repeated strings, from suffix arrays of whole groups."""

    def solve(pending: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        starts = repeated_suffixes([e for _, _, e in pending], length) if pending else []
        return pa.RecordBatch.from_arrays(
            [pa.array([p for _, p, _ in pending], pa.int64()), pa.array([s.tolist() for s in starts], pa.list_(pa.int64()))],
            names=["phrase", "starts"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[tuple[int, int, bytes]] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(pending) >= 1000 and row[0] != pending[-1][0]:
                    yield solve(pending)
                    pending = []
                pending.append(row)
        yield solve(pending)

    grouped = entries.select("context", "phrase", "bytes").repartition("context").sortWithinPartitions("context")
    return grouped.mapInArrow(run, "phrase long, starts array<long>")


def _spread_groups(entries: DataFrame, length: int) -> DataFrame:
    """The same as ``_sorted_groups`` with one row per string, counted by fingerprint across tasks."""
    added = StructType([StructField("strings", ArrayType(LongType()))])

    def compute(column: pa.Array) -> list[pa.Array]:
        out = []
        for e in column.to_pylist():
            data = np.frombuffer(e, np.uint8)
            start = np.arange(len(e) - length + 1)
            out.append(W.span_hashes(W.prefix_sums(data, W.RAW_CODE), start, start + length).view(np.int64))
        return [pa.array([o.tolist() for o in out], pa.list_(pa.int64()))]

    hashed = W.add_columns(entries, ["bytes"], ["phrase"], added, lambda: compute)
    strings = materialize(hashed.select("phrase", F.posexplode("strings").alias("start", "string")))
    repeated = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    return strings.join(apart(repeated), "string").groupBy("phrase").agg(F.collect_list(F.col("start").cast("long")).alias("starts"))


def _cut(length: int):
    def compute(texts: pa.Array, whole: pa.Array, some: pa.Array) -> list[pa.Array]:
        sizes, spans, kept = [], [], []
        for text, full, part in zip(texts, whole.to_pylist(), some.to_pylist()):
            data, begins = W.text_bytes(pa.array([text.as_py()], pa.string()))
            change = np.zeros(len(data) + 1, np.int64)
            if full or part:
                (_, _, first, last), _ = parse(data, begins, length)
                full = np.array(full or [], np.int64)
                np.add.at(change, first[full], 1)
                np.add.at(change, last[full] + length, -1)
                for p in part or []:
                    start = first[p["nth"]] + np.array(p["starts"], np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + length, -1)
            gone = np.concatenate(([False], np.cumsum(change)[:-1] > 0, [False]))
            sizes.append(len(data))
            spans.append(np.flatnonzero(gone[1:] != gone[:-1]).tolist())
            kept.append(data[~gone[1:-1]].tobytes())
        return [pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array(kept, pa.binary())]

    return lambda: compute


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text", group: int = GROUP) -> DataFrame:
    """One row per document: id, n_bytes, spans (begin and end of each removed run, end to end) and kept bytes.

    Strings never cross documents.  Null texts count as empty, and texts shorter
    than ``length`` stay whole.  Repeated rows are copies of each other, so each
    of them loses what the text has in strings of ``length`` bytes.  ``length``
    must be at least 70.  ``kept`` is binary, since a cut may split a character.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    phrases = _phrases(docs.where(F.octet_length("text") >= length), length)
    shared = phrases.groupBy("context").agg(F.count("*").alias("n")).where("n > 1").select("context")
    near = materialize(phrases.join(apart(shared), "context"))

    counted = near.groupBy("context", "phrase").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "nth")).alias("example"))
    counted = materialize(counted.withColumn("whole", F.col("n") > 1))
    groups = counted.groupBy("context").agg(F.count("*").alias("entries"), F.min("whole").alias("settled")).where("NOT settled AND entries > 1")
    wanted = (
        counted.join(groups, "context").select("example.*", (F.col("entries") > group).alias("wide"))
        .groupBy("text_key").agg(F.collect_list(F.struct("nth", "wide")).alias("wanted"))
    )
    texts = docs.groupBy("text_key").agg(F.first("text").alias("text")).join(wanted, "text_key")
    entries = materialize(_entries(texts, length))
    found = _sorted_groups(entries.where("NOT wide"), length).unionByName(_spread_groups(entries.where("wide"), length))
    settled = counted.where("whole").select("phrase", F.lit(None).cast("array<long>").alias("starts"))
    open_phrases = counted.where("NOT whole").select("phrase").join(found.where("size(starts) > 0"), "phrase")
    marks = (
        near.select("text_key", "nth", "phrase").distinct().join(settled.unionByName(open_phrases), "phrase")
        .groupBy("text_key").agg(
            F.collect_list(F.when(F.col("starts").isNull(), F.col("nth"))).alias("whole"),
            F.collect_list(F.when(F.col("starts").isNotNull(), F.struct("nth", "starts"))).alias("some"),
        )
    )
    added = StructType([StructField("n_bytes", LongType()), StructField("spans", ArrayType(LongType())), StructField("kept", BinaryType())])
    cut = W.add_columns(docs.join(apart(marks), "text_key", "left"), ["text", "whole", "some"], ["id"], added, _cut(length))
    return cut.withColumnRenamed("id", id_col)


def run_repeats_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without its repeated passages, as counts and a digest."""
    cut = remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return cut.select(
        "doc_id", "n_bytes", removed.cast("long").alias("n_removed"), (F.size("spans") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
