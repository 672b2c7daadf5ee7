"""Connected components of a table of links, in joins and grouped minima.

Alternates two steps until nothing changes: every node hands its larger
neighbours to its smallest neighbour, then every node hands its smaller
neighbours to the smallest of them.  Both keep the components and turn each into
a star around its smallest node in a logarithmic number of rounds.  The number
of links never grows, minima are combined inside each task before the shuffle,
and the joins hold a hub's links as plain rows, which Spark splits when skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.tables import materialize

#: Bits of the sketch in ``likely_rows``: 8 MB at most, whatever the number of keys.
SKETCH_BITS = 1 << 26
#: Links for each task of a round: rounds are many, and tasks without work leave files and records too.
TASK_LINKS = 50_000


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are stored.

    Spark deletes them once the driver's garbage collector has dropped the plan.
    A driver with little to do seldom collects, so the files of all turns of a
    loop would pile up on the executors' disks.
    """
    spark.sparkContext._jvm.System.gc()


def likely_rows(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``df`` without most of the rows whose hashed ``key`` (long) is not in ``keys``; no row in it is lost.

    Put before a join with ``keys``, it saves shuffling wide rows that the join
    drops.  The broadcast sketch has a fixed size, so the more keys there are,
    the more other rows pass, and the join turns those away.
    """
    place = F.pmod(F.col(key), F.lit(SKETCH_BITS)) + 1
    marks = keys.groupBy(F.bitmap_bucket_number(place).alias("_page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = df.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("_page"))
    return found.where(F.call_function("getbit", byte, (bit % 8).cast("int")) == 1).select(df.columns)


def _towards_minimum(links: DataFrame, tasks: int) -> DataFrame:
    """Links (a, b), a > b, after both steps, in at most ``tasks`` partitions.

    Merged partitions have no known order of keys, so the joins shuffle both sides and can split hot keys.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low")).coalesce(tasks)
    handed = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).coalesce(tasks).distinct().coalesce(tasks)
    lowest = handed.groupBy("a").agg(F.min("b").alias("low")).coalesce(tasks)
    return (
        handed.join(lowest, "a")
        .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        .coalesce(tasks).distinct().coalesce(tasks)
    )


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long) but the smallest of each component.

    ``component`` is the smallest node that can be reached.  Repeated links,
    links to oneself and links with a null end change nothing.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links)
    tasks = links.count() // TASK_LINKS + 1
    links = links.coalesce(tasks)
    while True:
        links = materialize(_towards_minimum(links, tasks))
        free_shuffles(links.sparkSession)
        # Done when every node but the smallest ones has one link, and to a smallest one.
        ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(None).cast("int").alias("up")))).alias("e"))
        uses = ends.groupBy("e.node").agg(F.count("e.up").alias("up"), F.count("*").alias("n")).coalesce(tasks)
        if uses.where("up > 1 OR (up = 1 AND n > 1)").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
