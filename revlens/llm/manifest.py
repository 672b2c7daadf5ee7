"""A Merkle manifest of a table: one root that changes with any row, and a short proof for every row.

Every row is a leaf, the SHA-256 of its columns.  The leaves of each group (a
language, say) form a tree in order of their ids, and the roots of the groups form
one above them.  Trees are built in aligned blocks of 4,096 nodes, one block a
task, and the tops of the blocks are the nodes of the next step, so a tree of any
size takes a few distributed steps.

Trees are persistent: a changed leaf makes a new version of its tree that copies
only the nodes above that leaf and shares all others.  Within a block, the copies
are made beside the block's nodes; above it, each version goes on by itself from
the siblings of its block, so versions never meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from revlens.operators.ordered import with_global_order
from revlens.operators.tables import apart, materialize
from revlens.session import prepare

#: Levels of a block: it has 2**LEVELS nodes at most.
LEVELS = 12


def _parent(*children: str) -> str:
    return sha256("".join(children).encode()).hexdigest()


def build(nodes: Sequence[str], height: int) -> list[list[str]]:
    """All levels of a block, from its lowest nodes to the one ``height`` levels above them."""
    levels = [list(nodes)]
    for _ in range(height):
        below = levels[-1]
        levels.append([_parent(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def copy_path(levels: Sequence[Sequence[str]], place: int, leaf: str) -> list[str]:
    """The nodes that a version with another ``leaf`` does not share with ``levels``, from the leaf up."""
    copied = [leaf]
    for below in levels[:-1]:
        run = list(below[place & ~1 : (place & ~1) + 2])
        run[place & 1] = copied[-1]
        copied.append(_parent(*run))
        place >>= 1
    return copied


def _grow_block(levels: int) -> Callable[[pa.Table], pa.Table]:
    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        place = block["position"].to_numpy() & ((1 << levels) - 1)
        height = min(levels, (block["n"][0].as_py() - 1).bit_length())
        built = build(block["node"].to_pylist(), height)
        # The sibling at each level; a last node without one has an empty string there.
        beside = [np.array([*below, "", ""], "S64")[np.minimum((place >> k) ^ 1, len(below))] for k, below in enumerate(built[:-1])]
        siblings = np.stack(beside, axis=1).ravel() if beside else np.zeros(0, "S64")
        ends = np.arange(len(place) + 1, dtype=np.int32) * height
        changed = block["changed"].to_pylist()
        copied = [None if leaf is None else copy_path(built, i, leaf) for i, leaf in zip(place.tolist(), changed)]
        return (
            block.append_column("siblings", pa.ListArray.from_arrays(pa.array(ends), pa.array(siblings, pa.binary()).cast(pa.string())))
            .append_column("copied", pa.array(copied, pa.list_(pa.string())))
            .append_column("top", pa.array([built[-1][0]] * len(place), pa.string()))
        )

    return grow


def _copies_above(copied: Column, position: Column, siblings: Column) -> Column:
    """``copied`` with the copies of the nodes above the last one, which is at ``position`` and has these siblings on its way up."""
    steps = F.transform(siblings, lambda node, k: F.struct(node.alias("node"), (F.call_function("shiftright", position, k) % 2 == 1).alias("left")))

    def step(nodes: Column, sibling: Column) -> Column:
        own = F.element_at(nodes, -1)
        both = F.when(sibling["left"], F.concat(sibling["node"], own)).otherwise(F.concat(own, sibling["node"]))
        return F.concat(nodes, F.array(F.sha2(both, 256)))

    return F.aggregate(steps, copied, step)


def _grow(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` (tree, position from 0, n in the tree, node, changed) with siblings, copied and top of their whole trees."""
    texts = ArrayType(StringType())
    schema = StructType([*nodes.schema, StructField("block", nodes.schema["position"].dataType), StructField("siblings", texts), StructField("copied", texts), StructField("top", StringType())])
    blocks = nodes.withColumn("block", F.shiftright("position", levels)).groupBy("tree", "block")
    grown = materialize(blocks.applyInArrow(_grow_block(levels), schema))
    tops = grown.where(F.col("position") == F.shiftleft("block", levels)).select(
        "tree", F.col("block").alias("position"), F.shiftright(F.col("n") + ((1 << levels) - 1), levels).alias("n"), F.col("top").alias("node"), F.lit(None).cast("string").alias("changed")
    )
    if tops.where("position > 0").isEmpty():
        return grown.drop("block")
    above = _grow(tops, levels).select("tree", F.col("position").alias("block"), F.col("siblings").alias("above"), F.col("top").alias("highest"))
    return grown.join(above, ["tree", "block"]).select(
        *nodes.columns, F.concat("siblings", "above").alias("siblings"), _copies_above(F.col("copied"), F.col("block"), F.col("above")).alias("copied"), F.col("highest").alias("top")
    )


def _leaf(columns: Sequence[Column]) -> Column:
    """SHA-256 of the columns, each as its length in bytes, a colon and its text, or a dash if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def manifest(
    docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), id_col: str = "doc_id",
    group_col: str = "lang", changes: Mapping[str, Column] | None = None, levels: int = LEVELS,
) -> DataFrame:
    """One row per row of ``docs``: id, leaf, subroot, root, siblings and copied.

    A parent is the SHA-256 of its children's hexadecimal digests; the last node of
    a level may be an only child.  ``subroot`` is the top of the row's group and
    ``root`` that of all groups, null group first.  ``siblings`` holds the nodes beside
    the way from the leaf to the root, an empty string where there is none.

    ``changes`` gives other values for some columns.  Every row whose leaf they
    change has a version of its own: ``copied`` holds that version's new nodes, from
    the leaf to the new root, and is null for all other rows.  Rows without an id
    come first in their group; repeated rows are leaves of their own.
    """
    prepare(docs.sparkSession)
    changed = _leaf([(changes or {}).get(c, F.col(c)) for c in columns])
    # A null group has the smallest name.
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"), F.col(id_col).alias("id"),
        _leaf([F.col(c) for c in columns]).alias("node"), changed.alias("changed"),
    ).withColumn("changed", F.nullif("changed", "node"))
    ordered = materialize(with_global_order(leaves, ["tree", "id", "node"]))
    trees = materialize(ordered.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("n")))
    placed = ordered.join(apart(trees), "tree").withColumn("position", F.col("position") - F.col("first"))
    grown = materialize(_grow(placed.select("tree", "position", "n", "node", "changed", "id"), levels))

    subroots = with_global_order(grown.where("position = 0").select(F.col("tree").alias("own"), F.col("top").alias("node")), ["own"])
    n = F.lit(trees.count())
    over = _grow(subroots.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("position"), n.alias("n"), "node", F.lit(None).cast("string").alias("changed"), "own"), levels)
    over = over.select(F.col("own").alias("tree"), F.col("position").alias("place"), F.col("siblings").alias("above"), F.col("top").alias("root"))
    return grown.join(apart(over), "tree").select(
        F.col("id").alias(id_col), F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("siblings", "above").alias("siblings"),
        _copies_above(F.col("copied"), F.col("place"), F.col("above")).alias("copied"),
    )


def tamper_check(docs: DataFrame, **settings) -> DataFrame:
    """Proof digests of all documents, and whether each still leads to the root when some have one more in ``n_chars``.

    Changed are the documents whose id, as text, has a CRC-32 divisible by seven.
    """
    drawn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    rows = manifest(docs, changes={"n_chars": F.when(drawn, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}, **settings)
    folded = F.coalesce(F.element_at("copied", -1), "root")
    return rows.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"),
    )


def run_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest and tamper check of the documents table."""
    return tamper_check(spark.read.parquet(f"{base_dir}/documents.parquet"))
