"""Keep a stored recurring-revenue ledger current as payments arrive.

Every ledger entry depends only on the monthly revenue history of its own
(user, game) pair, so a new batch of payments, including late postings for
old months, can only change the entries of the pairs it pays for.  The store
keeps two Parquet tables below one folder:

``monthly/bucket=B/batch=ID``
    the batch's revenue per (user, game, month), B = hash bucket of the pair.
``ledger/bucket=B``
    the ledger entries of all pairs hashed to B.

Merging a batch (1) writes its monthly sums into its own ``batch=ID``
partitions, (2) recomputes the ledger of every bucket the batch touches from
all monthly partitions of those buckets, and (3) overwrites exactly those
ledger buckets.  Both writes use dynamic partition overwrite, so repeating a
merge, or resuming it after a stop at any point, rewrites the same partitions
with the same rows: the store converges to the ledger of all payments.
Buckets the batch does not touch are not rewritten, and entries that no longer
hold (a churn row whose missing month is now paid) disappear with the rewrite
of their bucket.  The first load is simply the first merge.

The number of buckets sets the rewrite granularity: a batch touching few
pairs rewrites few buckets, while a batch touching every bucket costs one
recomputation from the monthly sums, which are far smaller than the payments.
It is fixed when the store is created and recorded in ``layout``; every later
merge reads it from there, since hashing pairs into a different number of
buckets would place one pair's entries in two buckets.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions import month_start
from revlens.plans.revenue import AMOUNT, USER_ATTRIBUTES, monthly_revenue_context, movements

KEYS = ("user_id", "game_name")
# Partition values are read with declared types, never inferred from folder names.
MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("revenue_amount", T.DecimalType(28, 2)),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("batch", T.StringType()),
    ]
)
LEDGER_COLUMNS = ["current_month", "user_id", "game_name", "revenue_amount", "revenue_type", *USER_ATTRIBUTES]


DEFAULT_BUCKETS = 16


def store_buckets(spark: SparkSession, folder: str, requested: int | None = None) -> int:
    """The store's bucket count: recorded on its first merge, read back on every later one."""
    try:
        recorded = spark.read.schema("buckets int").parquet(f"{folder}/layout").first()
    except AnalysisException:
        recorded = None
    if recorded is not None:
        if requested is not None and requested != recorded["buckets"]:
            raise ValueError(f"the store at {folder} uses {recorded['buckets']} buckets, not {requested}")
        return recorded["buckets"]
    buckets = requested or DEFAULT_BUCKETS
    # One row, written once when the store is created.
    spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.mode("overwrite").parquet(f"{folder}/layout")
    return buckets


def pair_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(*KEYS), F.lit(buckets)).cast("int")


def _monthly_sums(payments: DataFrame, buckets: int, batch_id: str) -> DataFrame:
    monthly = (
        payments.where(F.col("revenue_amount_usd").isNotNull())
        .groupBy(*KEYS, month_start("payment_date").alias("month"))
        .agg(F.sum("revenue_amount_usd").cast(AMOUNT).alias("revenue_amount"))
    )
    return monthly.select(
        *KEYS, "month", "revenue_amount", pair_bucket(buckets).alias("bucket"), F.lit(batch_id).alias("batch")
    )


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], order: list[str]) -> None:
    """Replace only the partitions present in ``df``; one task per bucket writes its folder."""
    (
        df.repartition("bucket")
        .sortWithinPartitions(*partition_by, *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _markers(spark: SparkSession, buckets: list[int]) -> DataFrame:
    """One row without values for each bucket, so that a bucket left empty is still overwritten."""
    return spark.createDataFrame([(b,) for b in buckets], "bucket int")


def merge_payments(
    spark: SparkSession,
    folder: str,
    payments: DataFrame,
    users: DataFrame,
    batch_id: str,
    buckets: int | None = None,
) -> DataFrame:
    """Merge one batch of payments into the ledger store at ``folder``; returns the stored ledger.

    ``batch_id`` names the batch (for example its file name); merging the same
    id again replaces, never adds to, what that batch contributed.  ``buckets``
    is only used when the store is created; later merges use the recorded one.
    """
    monthly_path, ledger_path = f"{folder}/monthly", f"{folder}/ledger"
    buckets = store_buckets(spark, folder, buckets)
    sums = _monthly_sums(payments, buckets, batch_id)
    try:
        held = spark.read.schema(MONTHLY_SCHEMA).parquet(monthly_path).where(F.col("batch") == F.lit(batch_id))
        before = [r[0] for r in held.select("bucket").distinct().collect()]  # at most ``buckets`` small integers
    except AnalysisException:
        before = []
    # An empty row in each bucket that held the batch replaces what the batch no longer has there.
    sums = sums.unionByName(_markers(spark, before).withColumn("batch", F.lit(batch_id)), allowMissingColumns=True)
    _overwrite_partitions(sums, monthly_path, ["bucket", "batch"], list(KEYS))
    stored = spark.read.schema(MONTHLY_SCHEMA).parquet(monthly_path)
    # At most ``buckets`` small integers reach the driver.
    touched = [r[0] for r in stored.where(F.col("batch") == F.lit(batch_id)).select("bucket").distinct().collect()]
    if touched:
        history = (
            stored.where(F.col("bucket").isin(touched) & F.col("revenue_amount").isNotNull())
            .groupBy(*KEYS, F.col("month").alias("payment_date"))
            .agg(F.sum("revenue_amount").alias("revenue_amount_usd"))
        )
        entries = movements(monthly_revenue_context(history, KEYS), KEYS)
        profile = users.select("user_id", *USER_ATTRIBUTES)
        ledger = entries.join(profile, "user_id", "left").select(*LEDGER_COLUMNS, pair_bucket(buckets).alias("bucket"))
        ledger = ledger.unionByName(_markers(spark, touched), allowMissingColumns=True)
        _overwrite_partitions(ledger, ledger_path, ["bucket"], ["user_id", "game_name", "current_month"])
    return read_ledger(spark, folder)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ledger with the ledger's columns (the bucket folders are dropped)."""
    return spark.read.parquet(f"{folder}/ledger").where("revenue_type IS NOT NULL").select(*LEDGER_COLUMNS)
