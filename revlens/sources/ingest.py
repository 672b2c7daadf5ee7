"""Resumable, validated load of the daily clickstream shards.

The clickstream arrives as daily shards named by ``event_date`` (``yyyyMMdd``
text).  The ingest job reads them with the declared nested schema (never an
inferred one), checks every row, and writes:

``events/event_day=D``
    valid rows, unchanged, plus ``event_day`` (the parsed shard date);
``quarantine/shard=S``
    invalid rows, unchanged, plus ``reason``;
``finished``
    one row per completed shard: ``event_date``, ``written``, ``quarantined``.

A row is valid when ``event_date`` is a calendar date in ``yyyyMMdd`` form and
``event_timestamp`` and a non-empty ``event_name`` are present.

Restart and rerun safety: each run handles only the shards missing from
``finished``.  Both data writes replace exactly the partitions of the shards
being handled (dynamic partition overwrite), so a run stopped at any point and
started again rewrites those partitions instead of adding to them.  The
``finished`` rows of a run are appended only after both writes have
committed, which makes that append the commit point of the run.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.session import shared_dir, state_path
from revlens.sources.schemas import WEB_EVENTS
from revlens.sources.tables import read_table, table_path


OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
#: Days that a task writes side by side; Spark sorts the rows of any further ones.
OPEN_FILES = 400


def shard_day() -> Column:
    """The shard's calendar date, NULL unless ``event_date`` is a valid ``yyyyMMdd`` date."""
    return F.try_to_date(F.col("event_date"), "yyyyMMdd")


def _rules() -> list[tuple[str, Column]]:
    """(reason, broken) pairs in the order they are checked."""
    return [
        ("event_date is not a yyyyMMdd calendar date", shard_day().isNull()),
        ("event_timestamp is missing", F.col("event_timestamp").isNull()),
        ("event_name is missing or empty", F.coalesce(F.length("event_name"), F.lit(0)) == 0),
    ]

FINISHED_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("written", T.LongType()),
        T.StructField("quarantined", T.LongType()),
    ]
)


def rejection_reason() -> Column:
    """The first rule a row breaks, or NULL for a valid row."""
    reason = F.lit(None).cast("string")
    for text, broken in reversed(_rules()):
        reason = F.when(broken, F.lit(text)).otherwise(reason)
    return reason


def in_range(df: DataFrame, first: str | None, last: str | None) -> DataFrame:
    """Rows of shards ``first`` to ``last`` inclusive (``yyyyMMdd`` text), all when unset."""
    if first is not None:
        df = df.where(F.col("event_date") >= F.lit(first))
    if last is not None:
        df = df.where(F.col("event_date") <= F.lit(last))
    return df


def finished_shards(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder}/finished"
    try:
        return spark.read.schema(FINISHED_SCHEMA).parquet(path)
    except AnalysisException:
        # No run has finished yet: nothing is recorded.
        return spark.createDataFrame([], FINISHED_SCHEMA)


def _overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace the partitions present in ``df``.

    Raw events are neither shuffled nor sorted: each task keeps a file open for
    every day it meets and writes rows as they come, so its memory follows the
    files' buffers and not the size of its input.
    """
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES_KEY, None)
    conf.set(OPEN_FILES_KEY, str(OPEN_FILES))
    try:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    finally:
        conf.unset(OPEN_FILES_KEY) if before is None else conf.set(OPEN_FILES_KEY, before)


def ingest_events(
    spark: SparkSession,
    events: DataFrame,
    folder: str,
    first: str | None = None,
    last: str | None = None,
) -> DataFrame:
    """Load the shards of ``events`` in range into ``folder``; one row per shard with its counts.

    ``events`` must be read with the declared clickstream schema.
    """
    shared_dir(spark)
    done = finished_shards(spark, folder).select("event_date")
    # One row per finished day: small, and broadcast so the scan is not shuffled.
    selected = in_range(events, first, last)
    pending = selected.join(F.broadcast(done), selected["event_date"].eqNullSafe(done["event_date"]), "left_anti")
    checked = pending.withColumn("_reason", rejection_reason())
    counts = checked.groupBy("event_date").agg(
        F.count_if(F.col("_reason").isNull()).cast("long").alias("written"),
        F.count_if(F.col("_reason").isNotNull()).cast("long").alias("quarantined"),
    )
    counts = counts.checkpoint(eager=True)
    if counts.take(1):
        valid = checked.where(F.col("_reason").isNull()).drop("_reason")
        _overwrite_partitions(
            valid.withColumn("event_day", shard_day()), f"{folder}/events", "event_day"
        )
        # Invalid rows are rare: only shards the counts show with rejects are read again, and the
        # shard filter reaches the scan.  One row per shard reaches the driver.
        bad = [r["event_date"] for r in counts.where(F.col("quarantined") > 0).select("event_date").collect()]
        if bad:
            in_bad = F.col("event_date").isin([d for d in bad if d is not None])
            if None in bad:  # rows without a shard date form a shard of their own
                in_bad = in_bad | F.col("event_date").isNull()
            rejected = checked.where(in_bad & F.col("_reason").isNotNull())
            _overwrite_partitions(
                rejected.withColumnRenamed("_reason", "reason").withColumn("shard", F.col("event_date")),
                f"{folder}/quarantine",
                "shard",
            )
        counts.coalesce(1).write.mode("append").parquet(f"{folder}/finished")
    recorded = finished_shards(spark, folder)
    return in_range(recorded, first, last).select("event_date", "written", "quarantined")


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded events with their declared schema plus ``event_day``."""
    full = T.StructType(WEB_EVENTS.fields + [T.StructField("event_day", T.DateType())])
    return spark.read.schema(full).parquet(f"{folder}/events")


def run_ingest_web_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every shard of the clickstream table; a rerun resumes from the recorded shards."""
    folder = state_path(spark, "web_events_ingest", table_path(base_dir, "web_events"))
    return ingest_events(spark, read_table(spark, base_dir, "web_events"), folder)
