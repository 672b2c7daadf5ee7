"""Global order without a single partition.

Ranks, tiles, running sums and medians over a whole table are, in SQL, windows
with no PARTITION BY; Spark runs those by moving every row into one task.  The
functions here keep the work distributed:

1. sort the rows with ``orderBy`` (a range-partitioned shuffle; each task
   sorts one key range) and tag each row with ``monotonically_increasing_id``,
   whose upper bits are the partition index and lower bits the position inside
   the partition;
2. checkpoint that result to the shared folder, so every later use sees the
   same partitioning and ids even if executors are lost;
3. count and sum each partition (one small row per partition), accumulate
   those into offsets on that small table and broadcast it back;
4. a row's global position is its partition's offset plus its position inside
   the partition; running sums add a window confined to one partition.

What is broadcast has one row per partition, never one per data row.
Identical sort keys may land in one partition; callers that expect a hot key
collapse rows to (value, weight) runs first, which the median helpers do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.scalars import attach_totals
from revlens.session import shared_dir

_LOW_BITS = (1 << 33) - 1


def _materialize_in_order(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    shared_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    return tagged.withColumn("_part", F.shiftright("_rid", 33)).withColumn(
        "_in_part", F.col("_rid").bitwiseAND(F.lit(_LOW_BITS))
    )


def with_global_order(
    df: DataFrame,
    order: Sequence[Column | str],
    position: str = "position",
    running: dict[str, Column] | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in ``order`` and optional running sums.

    ``running`` maps output names to numeric expressions; each output is the
    sum of its expression over all rows up to and including this one in the
    order (NULLs count as 0).  ``order`` should make rows unique when positions
    must be reproducible; rows equal in every key take consecutive positions.
    """
    running = running or {}
    base = df.select("*", *[expr.alias(f"_v_{name}") for name, expr in running.items()])
    tagged = _materialize_in_order(base, order)
    per_part = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{name}").alias(f"_s_{name}") for name in running]
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted table: small by construction.
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_off"),
        *[F.coalesce(F.sum(f"_s_{name}").over(before), F.lit(0)).alias(f"_s_off_{name}") for name in running],
    )
    out = tagged.join(F.broadcast(offsets), "_part")
    out = out.withColumn(position, (F.col("_n_off") + F.col("_in_part") + F.lit(1)).cast("long"))
    if running:
        upto = Window.partitionBy("_part").orderBy("_in_part").rowsBetween(Window.unboundedPreceding, 0)
        for name in running:
            out = out.withColumn(
                name, F.coalesce(F.sum(f"_v_{name}").over(upto), F.lit(0)) + F.col(f"_s_off_{name}")
            )
    drop = ["_rid", "_part", "_in_part", "_n_off"]
    drop += [f"_v_{n}" for n in running] + [f"_s_off_{n}" for n in running]
    return out.drop(*drop)


def next_known(df: DataFrame, order: Sequence[Column | str], value: str, name: str) -> DataFrame:
    """``df`` with the first non-NULL ``value`` at or after each row in ``order``, as ``name``.

    A window per partition finds values within it; what lies further on comes from
    one row per partition, its first known value.
    """
    tagged = _materialize_in_order(df, order)
    ahead = Window.partitionBy("_part").orderBy("_in_part").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    firsts = tagged.groupBy("_part").agg(F.min_by(value, F.when(F.col(value).isNotNull(), F.col("_in_part"))).alias("_first"))
    later = Window.orderBy("_part").rowsBetween(1, Window.unboundedFollowing)
    carried = firsts.select("_part", F.first("_first", ignorenulls=True).over(later).alias("_carried"))
    found = tagged.withColumn(name, F.first(value, ignorenulls=True).over(ahead)).join(F.broadcast(carried), "_part")
    return found.withColumn(name, F.coalesce(name, "_carried")).drop("_rid", "_part", "_in_part", "_carried")


def weighted_runs(df: DataFrame, value: str | Column, weight: Column | None = None) -> DataFrame:
    """Collapse a column to (value, weight) runs, one row per distinct non-NULL value.

    The aggregation is partial before the shuffle, so a value that holds a
    third of all rows costs no more than any other.
    """
    v = F.col(value) if isinstance(value, str) else value
    w = F.lit(1) if weight is None else weight
    return df.where(v.isNotNull()).groupBy(v.alias("value")).agg(F.sum(w).cast("long").alias("weight"))


def runs_with_positions(runs: DataFrame, descending: bool = False) -> DataFrame:
    """Runs (value, weight) with ``first_pos`` and ``last_pos`` in sorted order, 1-based."""
    key = F.col("value").desc() if descending else F.col("value").asc()
    ordered = with_global_order(runs, [key], position="_run", running={"last_pos": F.col("weight")})
    return ordered.withColumn("first_pos", F.col("last_pos") - F.col("weight") + F.lit(1)).drop("_run")


def weighted_median(runs: DataFrame) -> DataFrame:
    """Exact median of a (value, weight) table without expanding it.

    With N the total weight, the median is the mean of the values at sorted
    positions (N + 1) div 2 and (N + 2) div 2.  One row: n, median (NULL when
    there is nothing to rank).
    """
    pos = runs_with_positions(runs.where(F.col("weight") > 0))
    # The last position is the total weight; read from the stored order, not the runs again.
    total = pos.agg(F.coalesce(F.max("last_pos"), F.lit(0)).cast("long").alias("n"))
    targets = total.select(
        "n",
        F.floor((F.col("n") + 1) / 2).cast("long").alias("p1"),
        F.floor((F.col("n") + 2) / 2).cast("long").alias("p2"),
    )
    hits = attach_totals(pos, targets).select(
        "n",
        F.when(F.col("p1").between(F.col("first_pos"), F.col("last_pos")), F.col("value")).alias("v1"),
        F.when(F.col("p2").between(F.col("first_pos"), F.col("last_pos")), F.col("value")).alias("v2"),
    )
    picked = hits.agg(F.max("v1").alias("v1"), F.max("v2").alias("v2"))
    return attach_totals(targets, picked).select(
        F.col("n"), ((F.col("v1").cast("double") + F.col("v2").cast("double")) / F.lit(2.0)).alias("median")
    )
