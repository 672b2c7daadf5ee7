"""Near-duplicate documents by one-permutation minimum hashes of their word shingles.

Each document is the set of its five-word shingles.  One pass hashes every
shingle once; the hash range is cut into bins, and the smallest hash of each bin
is the signature.  Empty bins copy a bin drawn at random for each of them
(optimal densification), so short texts have full signatures too.  Bands of
four bins are the bucket keys: documents with 85 % of their shingles in common
share one of 32 buckets except with a chance under 1e-9.

Equal sets are one node from the start, whatever their number.  Within a bucket,
candidates are a star: one member, drawn by hash, against all others, so a
bucket of n members gives n - 1 pairs and not n * n.  Most candidates share a
passage and no more; a few bits of each set prove that and drop them.  All others
are compared on the full shingle sets.  Buckets that still hold several components get a few
other centres in the next turns, which join most of a large group.

Stars can miss a link between two members that never were a centre.  So the
members of buckets that still hold several components are joined on the rarest
of their shingles: two sets that are alike enough share one of those for sure.
Every pair found so is compared too, and then no link is left to find.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from revlens.llm import words as W
from revlens.llm.links import components, free_shuffles, likely_rows
from revlens.operators.tables import apart, materialize
from revlens.session import prepare

BINS, ROWS = 128, 4
#: Turns of stars, each with other centres; what they leave unlinked is compared by rare shingles.
TURNS = 3
#: Centres of each bucket in the turns after the first, which link what differs too much from one centre.
CENTRES = 4
#: Bytes of texts handed to a task's Python code at once.
BATCH_BYTES = 4 << 20
#: Classes of shingles whose frequencies order them from rare to common.
CLASSES = 1 << 20
#: Bits of a set's parities; the more, the longer the texts that they tell apart.
PARITIES = 256

_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - 7)
_DRAWS = np.argsort(W.mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin of a sorted, non-empty set; empty bins take that of a drawn bin."""
    first = np.searchsorted(shingles, _EDGES)
    full = first < np.append(first[1:], len(shingles))
    source = np.arange(BINS)
    if not full.all():
        empty = np.flatnonzero(~full)
        draws = _DRAWS[empty]
        source[empty] = draws[np.arange(len(empty)), full[draws].argmax(axis=1)]
    return shingles[first[source]]


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each class of shingles whether the set has an odd number of them, as bits of ``PARITIES // 64`` words."""
    odd = np.bincount((shingles >> np.uint64(20) & np.uint64(PARITIES - 1)).astype(np.int64), minlength=PARITIES) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _may_be_alike(percent: int, size: str, bits: str, other_size: str, other_bits: str) -> Column:
    """False only for sets that differ in too many shingles: each differing parity takes one at least."""
    differing = sum(F.bit_count(F.col(bits)[i].bitwiseXOR(F.col(other_bits)[i])) for i in range(PARITIES // 64))
    return (100 + percent) * differing <= (100 - percent) * (F.col(size) + F.col(other_size))


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted shingle set of each text, one at a time: only a block's shingles are in memory."""
    data, begins = W.text_bytes(column)
    for lo, hi in W.blocks(begins, W.BLOCK_BYTES // 4):
        part = begins[lo : hi + 1]
        found = W.word_hashes(data[part[0] : part[-1]], part - part[0], W.SPACES)
        shingles, at = W.shingle_hashes(*found, size)
        for i, j in zip(at[:-1], at[1:]):
            yield np.unique(shingles[i:j])


def _fingerprints(size: int):
    bands = np.arange(BINS // ROWS, dtype=np.uint64)

    def compute(column: pa.Array) -> list[pa.Array]:
        lengths, keys, buckets, odd = (np.zeros(len(column), t) for t in (np.int64, np.uint64, (np.uint64, len(bands)), (np.int64, PARITIES // 64)))
        for i, shingles in enumerate(_sets(column, size)):
            lengths[i] = len(shingles)
            if len(shingles):
                keys[i] = np.bitwise_xor.reduce(W.mix(shingles)) ^ np.add.reduce(shingles)
                odd[i] = parities(shingles)
                picked = signature(shingles).reshape(len(bands), ROWS)
                buckets[i] = (picked * W.powers(W.STEP, ROWS + 1)[1:]).sum(axis=1, dtype=np.uint64) + bands
        some = lengths > 0
        at = np.concatenate(([0], np.cumsum(some * len(bands)))).astype(np.int32)
        return [
            pa.array(lengths),
            pa.array(W.mix(keys).view(np.int64), mask=~some),
            pa.ListArray.from_arrays(pa.array(at), W.signed(W.mix(buckets[some].ravel()))),
            pa.ListArray.from_arrays(pa.array(np.arange(len(odd) + 1, dtype=np.int32) * odd.shape[1]), pa.array(odd.ravel())),
        ]

    return lambda: compute


def _alike(size: int, percent: int):
    def compute(left: pa.Array, right: pa.Array) -> list[pa.Array]:
        out = []
        for a, b in zip(_sets(left, size), _sets(right, size)):
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return [pa.array(out, pa.bool_())]

    return lambda: compute


def _class_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How often shingles of each class stand in ``texts``."""

    def run(batches):
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            for shingles in _sets(batch.column(0), size):
                np.add.at(total, shingles & np.uint64(CLASSES - 1), 1)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["place", "n"])

    found = texts.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()  # at most ``CLASSES`` rows
    counts = np.zeros(CLASSES, np.int64)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarest(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set in one order for all sets, as many as leave too few for a link without them."""
    least_common = -(-percent * len(shingles) // 100)
    order = np.argsort(counts[shingles & np.uint64(CLASSES - 1)], kind="stable")  # sets are sorted, so ties have one order too
    return shingles[order[: len(shingles) - max(least_common, 1) + 1]]


def _untested(open_nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that hold every link between ``open_nodes`` (node, component, n_shingles, odd)."""
    texts = texts.join(open_nodes.select("node"), "node", "left_semi")
    shared = texts.sparkSession.sparkContext.broadcast(_class_counts(texts, size))

    def start():
        def compute(column: pa.Array) -> list[pa.Array]:
            firsts = [rarest(s, shared.value, percent) for s in _sets(column, size)]
            ends = np.cumsum([0, *map(len, firsts)]).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), W.signed(np.concatenate([np.zeros(0, np.uint64), *firsts])))]

        return compute

    added = StructType([StructField("rarest", ArrayType(LongType()))])
    rows = W.add_columns(texts, ["text"], ["node"], added, start).join(apart(open_nodes), "node")
    rows = materialize(rows.select("node", "component", "n_shingles", "odd", F.posexplode("rarest").alias("place", "shingle")))
    several = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    rows = materialize(rows.join(apart(several), "shingle"))
    others = rows.select("shingle", F.col("node").alias("b"), F.col("component").alias("c"), F.col("n_shingles").alias("s"), F.col("odd").alias("o"), F.col("place").alias("p"))
    # Two sets this alike have so many shingles in common, and all of them stand from their first common one on.
    common = F.ceil(percent * (F.col("n_shingles") + F.col("s")) / (100 + percent))
    return (
        rows.join(others, "shingle").where("node > b AND component <> c")
        .where(F.least(F.col("n_shingles") - F.col("place"), F.col("s") - F.col("p")) >= common)
        .where(_may_be_alike(percent, "n_shingles", "odd", "s", "o"))
        .select(F.col("node").alias("a"), "b").distinct()
    )


def _row_key(id_col: str, text_col: str) -> Column:
    """The same for rows with equal id and text only, ids missing or shared included."""
    return F.xxhash64(F.col(id_col), F.col(text_col).cast("string"))


def _grouped(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """One row per document: id, row_key, n_shingles, component (null without words) and its smallest id."""
    prepare(docs.sparkSession).conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), _row_key(id_col, text_col).alias("row_key"))
    added = StructType(
        [StructField("n_shingles", LongType()), StructField("node", LongType()), StructField("buckets", ArrayType(LongType())), StructField("odd", ArrayType(LongType()))]
    )
    prints = materialize(W.add_columns(docs, ["text"], ["id", "row_key"], added, _fingerprints(size)))
    nodes = prints.where("node IS NOT NULL").groupBy("node").agg(
        F.min("id").alias("lowest"), F.min("row_key").alias("row_key"), F.first("buckets").alias("buckets"), F.first("n_shingles").alias("n_shingles"), F.first("odd").alias("odd")
    )
    members = nodes.select("node", "n_shingles", F.explode(F.array_distinct("buckets")).alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = materialize(members.join(apart(crowded), "bucket").join(nodes.select("node", "odd"), "node"))

    wanted = materialize(nodes.join(members.select("node").distinct(), "node").select("node", "row_key"))
    texts = likely_rows(docs, wanted, "row_key").join(wanted, "row_key").dropDuplicates(["row_key"]).select("node", "text")
    # Bucketed by node, so that no turn below has to shuffle texts to find them.
    spark = docs.sparkSession
    table, parts = f"candidate_texts_{uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts.repartition(parts, "node").write.bucketBy(parts, "node").saveAsTable(table)
    free_shuffles(spark)
    groups = _linked(members, spark.table(table), size, percent)
    spark.sql(f"DROP TABLE {table}")

    resolved = nodes.select("node", "lowest").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = resolved.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = resolved.join(apart(names), "component").select("node", "component", "component_id")
    return prints.join(apart(named), "node", "left").select("id", "row_key", "n_shingles", "component", F.coalesce("component_id", "id").alias("component_id"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 85
) -> DataFrame:
    """One row per document: id, n_shingles, component_id (smallest id of its group) and kept.

    Two documents are linked when ``100 * common >= percent * all`` holds for
    their sets of distinct ``size``-word shingles; groups are what links reach.
    A text of fewer words is one shingle; null and wordless texts have none,
    stand alone and are kept.  Repeated rows are judged alike, so all rows of a
    kept id are kept.  Rows without an id join groups but never name them.
    """
    return (
        _grouped(docs, id_col, text_col, size, percent)
        .select(F.col("id").alias(id_col), "n_shingles", "component_id")
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False)))
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike enough."""
    alike = StructType([StructField("alike", BooleanType())])
    centres = texts.join(pairs.select(F.col("b").alias("node")).distinct(), "node")
    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a").join(
        apart(centres.select(F.col("node").alias("b"), F.col("text").alias("right"))), "b"
    )
    judged = W.add_columns(both, ["left", "right"], ["a", "b"], alike, _alike(size, percent))
    return materialize(judged.where("alike").select("a", "b"))


def _joined(groups: DataFrame, new: DataFrame) -> DataFrame:
    """``groups`` with new links; they are stars already, so a few rounds are enough."""
    return components(new.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def _linked(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, component) over all confirmed links of nodes that share a bucket."""
    tested = None
    groups = members.sparkSession.createDataFrame([], "node long, component long")
    for turn in range(TURNS):
        placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        # The first turn draws one order for all buckets, which gives the fewest distinct pairs; later ones draw several.
        spread = F.pmod("bucket", F.lit(4 if turn else 1))
        drawn = [
            F.min(F.struct(F.xxhash64("node", F.lit(turn), F.lit(k), spread).alias("o"), F.col("node").alias("n"), F.col("component").alias("c"), F.col("n_shingles").alias("s"), F.col("odd").alias("odd")))
            for k in range(CENTRES if turn else 1)
        ]
        centres = (
            placed.groupBy("bucket")
            .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.array(*drawn).alias("centres"))
            .where("low < high")
            .select("bucket", "centres")
        )
        pairs = (
            placed.join(apart(centres), "bucket")
            .select("node", "component", "n_shingles", "odd", F.explode("centres").alias("centre")).where("component <> centre.c")
            # Sets too unequal in size cannot have that much in common.
            .where(100 * F.least("n_shingles", "centre.s") >= percent * F.greatest("n_shingles", "centre.s"))
            .where(_may_be_alike(percent, "n_shingles", "odd", "centre.s", "centre.odd"))
            .select(F.greatest("node", "centre.n").alias("a"), F.least("node", "centre.n").alias("b")).distinct()
        )
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = materialize(pairs)
        new = _confirmed(pairs, texts, size, percent)
        free_shuffles(members.sparkSession)
        tested = pairs if tested is None else tested.unionByName(pairs)
        if not new.isEmpty():
            groups = _joined(groups, new)
        elif pairs.isEmpty():
            break
    placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    open_nodes = materialize(placed.join(apart(several), "bucket").select("node", "component", "n_shingles", "odd").distinct())
    if open_nodes.isEmpty():
        return groups
    pairs = materialize(_untested(open_nodes, texts, size, percent).join(tested, ["a", "b"], "left_anti"))
    free_shuffles(members.sparkSession)
    new = _confirmed(pairs, texts, size, percent)
    return groups if new.isEmpty() else _joined(groups, new)


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 85) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, that with the smallest id.

    Rows are told apart by id and text together, so a document without an id, or with
    the id of another one, stays unless its text is a near duplicate.  Of rows with
    equal id and text one stays; texts without words are no duplicates of each other.
    """
    groups = _grouped(docs, id_col, text_col, size, percent)
    first = F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "row_key"))["row_key"]
    kept = groups.groupBy(F.coalesce("component", "row_key").alias("group")).agg(first.alias("row_key")).select("row_key").distinct()
    key = f"row_key_{uuid4().hex}"
    keyed = docs.withColumn(key, _row_key(id_col, text_col))
    return keyed.join(apart(kept.withColumnRenamed("row_key", key)), key, "left_semi").dropDuplicates([key]).drop(key)


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
