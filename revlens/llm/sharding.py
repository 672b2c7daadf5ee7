"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked.  Every linked document starts in a shard
drawn by hash and moves to the one that holds most of its neighbours; as all of a
group are neighbours, they agree after one step.  Quotas then decide who stays:

1. each shard keeps whole groups, largest first, as long as they fit;
2. the others ask for the places left, taken in a line, and get them where the
   line does not cut them at the end of a shard;
3. those it does cut, fewer than there are shards, go where they fit best, and
   only what fits nowhere in one piece is split.

Groups larger than a shard are dealt in pieces of a shard's size from the start.
The unlinked documents fill what is left, so shards differ by one row at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.ordered import with_global_order
from revlens.operators.tables import apart, materialize
from revlens.session import prepare

SHARDS = 24


def _draw(*parts) -> F.Column:
    """A uniform number from [0, 1) for equal parts."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _agreed(linked: DataFrame, shards: int) -> DataFrame:
    """(group, first, n, shard): the shard that holds most of each group when its rows are spread by hash."""
    start = F.floor(_draw("row") * shards).cast("int")
    held = linked.groupBy("group", start.alias("shard")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    most = F.max_by("shard", F.struct(F.col("n"), _draw("group", "shard")))
    return held.groupBy("group").agg(F.min("first").alias("first"), F.sum("n").alias("n"), most.alias("shard"))


def _per_shard(pieces: DataFrame, value: F.Column, shards: int) -> list:
    """``value`` of the pieces in each shard; None where there are none."""
    found = {r["shard"]: r["v"] for r in pieces.groupBy("shard").agg(value.alias("v")).collect()}  # a row a shard
    return [found.get(s) for s in range(shards)]


def _pack(pieces: list[tuple[int, int, int]], used: list[int], quota: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Place the last pieces (group, first, n), largest first, where the least room is left over; split what fits nowhere."""
    placed = []
    for group, first, n in sorted(pieces, key=lambda p: (-p[2], p[0], p[1])):
        while n:
            room = [q - u for q, u in zip(quota, used)]
            fits = [s for s, r in enumerate(room) if r >= n]
            shard = min(fits, key=room.__getitem__) if fits else room.index(max(room))
            part = min(n, room[shard])
            placed.append((group, first, part, shard, used[shard]))
            used[shard] += part
            first, n = first + part, n - part
    return placed


def _settle(groups: DataFrame, quota: list[int]) -> tuple[DataFrame, list[int]]:
    """Pieces (group, first, n, shard, slot) of all ``groups`` within the quotas, and the rows that each shard then holds."""
    shards, most = len(quota), max(min(quota), 1)
    pieces = groups.select("group", "first", "n", "shard", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / most))).alias("part"))
    pieces = pieces.select(
        "group", (F.col("first") + F.col("part") * most).alias("first"), F.least(F.lit(most), F.col("n") - F.col("part") * most).alias("n"),
        ((F.col("shard") + F.col("part")) % shards).cast("int").alias("shard"),
    )
    order = [F.desc("n"), "group", "first"]
    lined = materialize(with_global_order(pieces, ["shard", *order], running={"upto": F.col("n")}))
    sums = [n or 0 for n in _per_shard(lined, F.sum("n"), shards)]
    slot = F.col("upto") - F.col("n") - F.get(_longs([sum(sums[:s]) for s in range(shards)]), F.col("shard"))
    lined = lined.withColumn("slot", slot)
    fits = F.col("slot") + F.col("n") <= F.get(_longs(quota), F.col("shard"))
    stay = lined.where(fits).select("group", "first", "n", "shard", "slot")
    used = [n or 0 for n in _per_shard(stay, F.sum("n"), shards)]

    room = [q - u for q, u in zip(quota, used)]
    begins = _longs([sum(room[:s]) for s in range(shards)])
    asking = with_global_order(lined.where(~fits).select("group", "first", "n"), order, running={"upto": F.col("n")})
    start = F.col("upto") - F.col("n")
    # The shard of a place is the last one whose places begin at or before it.
    asking = materialize(asking.withColumn("start", start).withColumn("shard", (F.size(F.filter(begins, lambda b: b <= F.col("start"))) - 1).cast("int")))
    whole = F.col("upto") <= F.get(begins, F.col("shard")) + F.get(_longs(room), F.col("shard"))
    moved = asking.where(whole)
    starts = [n or 0 for n in _per_shard(moved, F.min("start"), shards)]
    moved = moved.select("group", "first", "n", "shard", (F.col("start") - F.get(_longs(starts), F.col("shard")) + F.get(_longs(used), F.col("shard"))).alias("slot"))
    used = [u + (n or 0) for u, n in zip(used, _per_shard(moved, F.sum("n"), shards))]
    # The line cuts one piece at the end of each shard at most.
    cut = [(r["group"], r["first"], r["n"]) for r in asking.where(~whole).collect()]
    packed = groups.sparkSession.createDataFrame(_pack(cut, used, quota), "group long, first long, n long, shard int, slot long")
    return stay.unionByName(moved).unionByName(packed), used


def assign_shards(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS
) -> DataFrame:
    """One row per document: id, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 bytes plus 8 for the id.  Shards differ by one
    row at most; ``slot`` numbers the rows of a shard from 0 without gaps.  Null
    texts count as empty ones, which are equal texts like any other.  Repeated
    rows, rows without an id included, get slots of their own.
    """
    prepare(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text).alias("group"),
    )
    # Equal texts stand side by side, so a row's number is its identity from here on.
    rows = materialize(with_global_order(rows, ["group", "id"], position="row"))
    total = rows.count()
    low, more = divmod(total, shards)
    quota = [low + (s < more) for s in range(shards)]

    shared = rows.groupBy("group").agg(F.count("*").alias("copies")).where("copies > 1").select("group")
    linked = materialize(rows.select("row", "group").join(apart(shared), "group"))
    pieces, kept = _settle(materialize(_agreed(linked, shards)), quota)
    # A group has few pieces: one, or about one for each shard that it fills.
    pieces = pieces.groupBy("group").agg(F.collect_list(F.struct("first", "n", "shard", "slot")).alias("pieces"))
    own = F.filter("pieces", lambda p: (p["first"] <= F.col("row")) & (F.col("row") < p["first"] + p["n"]))
    placed = linked.join(apart(pieces), "group").withColumn("own", F.get(own, F.lit(0)))
    placed = materialize(placed.select("row", "own.shard", (F.col("own.slot") + F.col("row") - F.col("own.first")).alias("slot")))

    free_before = [sum(quota[t] - kept[t] for t in range(s)) for s in range(shards)]
    rest = with_global_order(rows.join(placed, "row", "left_anti").select("row"), ["row"])
    # The shard of a free place is the last one whose places begin at or before it.
    shard = F.size(F.filter(_longs(free_before), lambda b: b < F.col("position"))) - 1
    rest = rest.withColumn("shard", shard.cast("int")).select(
        "row", "shard", (F.col("position") - 1 - F.get(_longs(free_before), F.col("shard")) + F.get(_longs(kept), F.col("shard"))).alias("slot")
    )
    return rows.join(placed.unionByName(rest), "row").select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", F.col("slot").cast("long").alias("slot")
    )


def _longs(values: list[int]) -> F.Column:
    return F.array(*(F.lit(v).cast("long") for v in values))


def run_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document; shards are equal in rows."""
    placed = assign_shards(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})
