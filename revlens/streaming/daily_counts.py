"""Daily clickstream counts kept current from the events read as a stream.

One row per UTC day of ``event_timestamp``: events, distinct users, funnel
event counts and purchase revenue.  Rows may arrive any number of days late
and files in any order; no row is dropped and a day's row is revised whenever
rows for it arrive.

Why not a streaming aggregation: distinct users are not additive, Spark's
streaming aggregation cannot count distinct values, and a watermark would drop
rows that arrive later than it allows.  Instead each micro-batch
(``foreachBatch``) keeps three Parquet tables below the job's folder:

``partials/batch=B``
    the batch's additive counts, one row per day it holds (small at any
    scale: one row per batch and day);
``users/day=D/batch=B``
    the batch's distinct users of day D;
``daily/day=D``
    the published row of day D.

A batch writes its partials and users with dynamic partition overwrite, then
recomputes only the days it touched from those tables (partition pruning
limits the users read to those days) and overwrites their ``daily``
partitions.  If Spark replays a batch after a failure, it rewrites the same
``batch=B`` partitions with the same rows, so a restart from the saved
progress gives the same table as an uninterrupted run.  No single task or state entry ever holds
a whole day's user set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions import utc_date_from_micros
from revlens.session import shared_dir, state_path
from revlens.sources.schemas import WEB_EVENTS
from revlens.sources.tables import table_path

# Event names counted per day, each as its own column.
FUNNEL_EVENTS = (
    ("session_starts", "session_start"),
    ("view_items", "view_item"),
    ("add_to_carts", "add_to_cart"),
    ("purchases", "purchase"),
)
COUNT_COLUMNS = ["events", *[name for name, _ in FUNNEL_EVENTS]]
DAILY_COLUMNS = ["day", "events", "users", *[name for name, _ in FUNNEL_EVENTS], "revenue"]

PARTIALS_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
    + [
        T.StructField("revenue", T.DoubleType()),
        T.StructField("day", T.DateType()),
        T.StructField("batch", T.LongType()),
    ]
)
USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("batch", T.LongType()),
    ]
)
DAILY_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ["events", "users", *[n for n, _ in FUNNEL_EVENTS]]]
    + [T.StructField("revenue", T.DoubleType()), T.StructField("day", T.DateType())]
)


def _with_day(events: DataFrame) -> DataFrame:
    return events.withColumn("day", utc_date_from_micros("event_timestamp"))


def _count_exprs() -> list:
    return [F.count(F.lit(1)).alias("events")] + [
        F.count_if(F.col("event_name") == F.lit(event)).alias(name) for name, event in FUNNEL_EVENTS
    ]


def _revenue_expr():
    purchase_value = F.when(F.col("event_name") == F.lit("purchase"), F.col("event_value_in_usd"))
    return F.coalesce(F.sum(purchase_value), F.lit(0.0)).cast("double").alias("revenue")


def daily_counts(events: DataFrame) -> DataFrame:
    """The daily table computed from all events at once (the batch form of the stream)."""
    return _with_day(events).groupBy("day").agg(
        *_count_exprs()[:1],
        F.count_distinct("user_pseudo_id").alias("users"),
        *_count_exprs()[1:],
        _revenue_expr(),
    ).select(*DAILY_COLUMNS)


def _overwrite(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.repartition(*partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def apply_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Fold one micro-batch into the tables below ``folder`` (safe to repeat for the same batch)."""
    spark = batch.sparkSession
    shared_dir(spark)
    # One pass over the batch: counts per (day, user).  Summed per day they are the partials; their
    # non-NULL users are the batch's distinct (day, user) pairs.
    per_user = (
        _with_day(batch).groupBy("day", "user_pseudo_id").agg(*_count_exprs(), _revenue_expr()).checkpoint(eager=True)
    )
    partials = per_user.groupBy("day").agg(
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS], F.sum("revenue").alias("revenue")
    ).withColumn("batch", F.lit(batch_id).cast("long"))
    # One row per day of the batch: the days to revise.
    days = [r["day"] for r in partials.select("day").collect()]
    if not days:
        return
    _overwrite(partials, f"{folder}/partials", ["batch"])
    users = per_user.where(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id", "day")
    _overwrite(users.withColumn("batch", F.lit(batch_id).cast("long")), f"{folder}/users", ["day", "batch"])

    touched = F.col("day").isin(days)
    stored = spark.read.schema(PARTIALS_SCHEMA).parquet(f"{folder}/partials").where(touched)
    sums = stored.groupBy("day").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS], F.sum("revenue").alias("revenue"))
    seen = spark.read.schema(USERS_SCHEMA).parquet(f"{folder}/users").where(touched)
    distinct_users = seen.groupBy("day").agg(F.count_distinct("user_pseudo_id").alias("users"))
    revised = sums.join(distinct_users, "day", "left").select(
        "day", "events", F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
        *[name for name, _ in FUNNEL_EVENTS], "revenue",
    )
    _overwrite(revised, f"{folder}/daily", ["day"])


def read_daily(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{folder}/daily").select(*DAILY_COLUMNS)


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The clickstream at ``path`` (a folder of files, or one file) read as a stream with its declared schema."""
    reader = spark.readStream.schema(WEB_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(WEB_EVENTS).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1]):
        # A single-file table: watch its folder for that file name only.
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run_daily_stream(
    spark: SparkSession,
    source: str,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process all files now available at ``source`` into the daily table at ``folder``, then stop.

    Progress is saved in ``folder/checkpoint``; calling again picks up only
    files that arrived since, revising the days they touch.
    """
    shared_dir(spark)
    query = (
        event_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: apply_batch(batch, batch_id, folder))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_daily(spark, folder)


def run_web_events_daily_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    source = table_path(base_dir, "web_events")
    return run_daily_stream(spark, source, state_path(spark, "web_events_daily", source))
