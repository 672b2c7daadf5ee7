"""Recurring revenue from subscription payments.

The monthly movement ledger classifies every (user, game, month) of paid
revenue into the standard MRR movements: new, expansion, contraction, churn
and reactivation ("back from churn").  All movements come from one pass: the
payments are summed per (user, game, month), a window per (user, game) adds
the neighbouring paid months, and a generator emits the one to three ledger
rows each month implies.  Windows are partitioned by (user, game), so each
window partition holds at most one row per month of history, however skewed
the payments are.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import age_days, month_start
from revlens.operators.ordered import weighted_median, weighted_runs
from revlens.operators.tables import materialize, publish
from revlens.session import new_output_path
from revlens.sources import read_table

AMOUNT = "decimal(28,2)"

# Ledger movement labels, as the revenue reports name them.
MRR = "MRR"
NEW = "New MRR"
CHURNED = "Churned revenue"
REACTIVATED = "back_from_churn_revenue"
CONTRACTION = "Contraction MRR"
EXPANSION = "Expansion MRR"
MOVEMENT_TYPES = [MRR, NEW, CHURNED, REACTIVATED, CONTRACTION, EXPANSION]

USER_ATTRIBUTES = ["language", "has_older_device_model", "age"]


def monthly_revenue_context(payments: DataFrame, keys: tuple[str, ...] = ("user_id", "game_name")) -> DataFrame:
    """Monthly revenue per key with calendar neighbours and the adjacent paid months.

    Payments with a NULL amount are dropped; repeated rows count.  Windows are
    per (user, game), so a user who plays two games gets two histories.
    """
    monthly = (
        payments.where(F.col("revenue_amount_usd").isNotNull())
        .groupBy(*keys, month_start("payment_date").alias("current_month"))
        .agg(F.sum("revenue_amount_usd").cast(AMOUNT).alias("revenue_amount"))
    )
    history = Window.partitionBy(*keys).orderBy("current_month")
    return monthly.select(
        *keys,
        "current_month",
        "revenue_amount",
        F.add_months("current_month", -1).alias("previous_calendar_month"),
        F.add_months("current_month", 1).alias("next_calendar_month"),
        F.lag("current_month").over(history).alias("previous_month"),
        F.lead("current_month").over(history).alias("next_month"),
        F.lag("revenue_amount").over(history).alias("previous_revenue_amount"),
    )


def _entry(month: Column, kind: str, amount: Column) -> Column:
    return F.struct(
        month.alias("current_month"), F.lit(kind).alias("revenue_type"), amount.cast(AMOUNT).alias("revenue_amount")
    )


def movements(context: DataFrame, keys: tuple[str, ...] = ("user_id", "game_name")) -> DataFrame:
    """Turn the monthly context into ledger rows (one generator, no unions).

    Churn is dated in the month after the last paid month, including the month
    after the latest data, as the ledger has always reported it.
    """
    month, amount = F.col("current_month"), F.col("revenue_amount")
    prev, nxt, prev_amount = F.col("previous_month"), F.col("next_month"), F.col("previous_revenue_amount")
    consecutive = prev.isNotNull() & (prev == F.col("previous_calendar_month"))
    entries = F.array_compact(
        F.array(
            _entry(month, MRR, amount),
            F.when(prev.isNull(), _entry(month, NEW, amount)),
            F.when(
                nxt.isNull() | (nxt != F.col("next_calendar_month")),
                _entry(F.col("next_calendar_month"), CHURNED, -amount),
            ),
            F.when(prev.isNotNull() & ~consecutive, _entry(month, REACTIVATED, amount)),
            F.when(consecutive & (amount < prev_amount), _entry(month, CONTRACTION, amount - prev_amount)),
            F.when(consecutive & (amount > prev_amount), _entry(month, EXPANSION, amount - prev_amount)),
        )
    )
    return context.select(*keys, F.inline(entries)).select(
        "current_month", *keys, "revenue_amount", "revenue_type"
    )


def mrr_ledger(payments: DataFrame, users: DataFrame) -> DataFrame:
    """The movement ledger with each user's language, device flag and age (NULL when unknown)."""
    ledger = movements(monthly_revenue_context(payments))
    profile = users.select("user_id", *USER_ATTRIBUTES)
    return ledger.join(profile, "user_id", "left").select(
        "current_month", "user_id", "game_name", "revenue_amount", "revenue_type", *USER_ATTRIBUTES
    )


def mrr_movement_summary(ledger: DataFrame) -> DataFrame:
    """Per month and movement type: total amount, distinct users and distinct (user, game) pairs."""
    return ledger.groupBy("current_month", "revenue_type").agg(
        F.sum("revenue_amount").cast(AMOUNT).alias("revenue_amount"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("user_id", "game_name").alias("pairs"),
    )


def date_spans(payments: DataFrame) -> DataFrame:
    """Per (user, game): first and last payment, total days and days left after whole months."""
    spans = payments.groupBy("user_id", "game_name").agg(
        F.min("payment_date").alias("first_payment"), F.max("payment_date").alias("last_payment")
    )
    return spans.select(
        "user_id",
        "game_name",
        "first_payment",
        "last_payment",
        F.datediff("last_payment", "first_payment").cast("int").alias("total_days"),
        age_days("last_payment", "first_payment").alias("days_after_months"),
    )


def payer_cohort_value(payments: DataFrame) -> DataFrame:
    """Per game, first-payment month and month since: payers kept, revenue and revenue per payer so far.

    Every cohort has a row for each month up to the last paid month of the whole
    table, also where nobody paid.  Payments without an amount or a date are left out.
    """
    monthly = (
        payments.where("revenue_amount_usd IS NOT NULL AND payment_date IS NOT NULL")
        .groupBy("user_id", "game_name", month_start("payment_date").alias("month"))
        .agg(F.sum("revenue_amount_usd").cast(AMOUNT).alias("revenue"))
    )
    by_payer = Window.partitionBy("user_id", "game_name")
    # One row per game, cohort and paid month, stored once: the calendar below reads it too.
    paid = materialize(
        monthly.withColumn("cohort_month", F.min("month").over(by_payer))
        .groupBy("game_name", "cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active_payers"), F.sum("revenue").cast(AMOUNT).alias("revenue"))
    )
    last = paid.agg(F.max("month")).scalar()
    calendar = paid.select("game_name", "cohort_month").distinct().select(
        "game_name", "cohort_month",
        F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))).alias("month"),
        F.lit(0).cast("long").alias("active_payers"), F.lit(0).cast(AMOUNT).alias("revenue"),
    )
    months = paid.unionByName(calendar).groupBy("game_name", "cohort_month", "month").agg(
        F.sum("active_payers").alias("active_payers"), F.sum("revenue").cast(AMOUNT).alias("revenue")
    )
    so_far = Window.partitionBy("game_name", "cohort_month").orderBy("month")
    first = months.select(
        "*",
        F.first("active_payers").over(so_far).alias("cohort_payers"),
        F.first("revenue").over(so_far).cast("double").alias("first_revenue"),
        F.sum("revenue").over(so_far).cast(AMOUNT).alias("cumulative_revenue"),
    )
    return first.select(
        "game_name",
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_number"),
        "cohort_payers",
        "active_payers",
        "revenue",
        "cumulative_revenue",
        (F.col("cumulative_revenue").cast("double") / F.col("cohort_payers")).alias("value_per_payer"),
        (F.col("active_payers") / F.col("cohort_payers")).alias("payer_retention"),
        F.try_divide(F.col("revenue").cast("double"), F.col("first_revenue")).alias("revenue_retention"),
    )


def top_earners(payments: DataFrame, group: str = "game_name", value: str = "revenue_amount_usd",
                n: int = 3, min_count: int = 4) -> DataFrame:
    """Top ``n`` values per group, among groups with at least ``min_count`` values at or above the group mean.

    The group means come from a partial aggregation and are joined back; the
    per-group top ``n`` is a ``row_number`` filter, which Spark plans as a
    group limit applied before the shuffle as well as after it, so a group
    holding a third of all payments never sends more than ``n`` rows per task.
    """
    paid = payments.where(F.col(value).isNotNull()).select(group, value)
    # One row per group, stored once.
    means = materialize(paid.groupBy(group).agg(F.sum(value).alias("_sum"), F.count(value).alias("_n")))
    # value >= sum / n without the rounding of a division.
    qualifying = paid.join(means, group).where(F.col(value) * F.col("_n") >= F.col("_sum")).select(group, value)
    counts = qualifying.groupBy(group).agg(F.count(F.lit(1)).alias("_qualifying"))
    rank = Window.partitionBy(group).orderBy(F.col(value).desc())
    top = qualifying.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= n)
    return (
        top.join(counts.where(F.col("_qualifying") >= min_count), group, "left_semi")
        .select(group, value)
    )


def rolling_average(payments: DataFrame, n: int = 3, unit: str = "rows") -> DataFrame:
    """Per user, the mean of daily payment counts over the current and ``n - 1`` previous payment days.

    With ``unit="days"`` the frame covers ``n`` calendar days, of which only those with payments count.
    """
    daily = payments.groupBy("user_id", "payment_date").agg(F.count(F.lit(1)).alias("payments"))
    by_user = Window.partitionBy("user_id")
    if unit == "days":
        frame = by_user.orderBy(F.unix_date("payment_date")).rangeBetween(-(n - 1), 0)
    else:
        frame = by_user.orderBy("payment_date").rowsBetween(-(n - 1), 0)
    return daily.select(
        "user_id", "payment_date", "payments", F.round(F.avg("payments").over(frame), 2).alias("rolling_avg")
    )


def literal_pattern(text: str) -> str:
    """A regular expression that matches ``text`` itself."""
    return re.sub(r"([^A-Za-z0-9_\s])", r"\\\1", text)


def delimited_numbers(df: DataFrame, column: str, sep: str = ",") -> DataFrame:
    """Every whole number written in a delimited text column, one row each (trimmed, blanks dropped)."""
    pieces = df.where(F.col(column).isNotNull()).select(
        F.explode(F.split(F.col(column), F.lit(literal_pattern(sep)), -1)).alias("_piece")
    )
    trimmed = pieces.select(F.trim(F.col("_piece")).alias("_piece"))
    return trimmed.where(F.col("_piece").rlike(r"^[0-9]+$")).select(
        F.col("_piece").cast("decimal(38,0)").alias("value")
    )


def delimited_median(df: DataFrame, column: str = "weekly_play_hours", sep: str = ",") -> DataFrame:
    """Numeric median of all numbers held in comma-separated text, without expanding repeats."""
    runs = weighted_runs(delimited_numbers(df, column, sep), "value")
    return weighted_median(runs).select(F.col("n").alias("numbers"), F.col("median").cast("double"))


# Jobs over the stored tables.


def run_monthly_revenue_context(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_revenue_context(read_table(spark, base_dir, "game_payments"))


def run_mrr_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the ledger and write it partitioned by month; returns the stored table."""
    ledger = mrr_ledger(read_table(spark, base_dir, "game_payments"), read_table(spark, base_dir, "game_users"))
    return publish(ledger, new_output_path(spark, "mrr_ledger"), partition_by=["current_month"], cluster_by=["user_id"])


def run_mrr_movement_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    ledger = mrr_ledger(read_table(spark, base_dir, "game_payments"), read_table(spark, base_dir, "game_users"))
    return mrr_movement_summary(ledger)


def run_date_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    return date_spans(read_table(spark, base_dir, "game_payments"))


def run_payer_cohort_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """When acquisition pays back: revenue per payer by months since the first payment."""
    return payer_cohort_value(read_table(spark, base_dir, "game_payments"))


def run_top_earners(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_earners(read_table(spark, base_dir, "game_payments"))


def run_rolling_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_average(read_table(spark, base_dir, "game_payments"))


def run_delimited_median(spark: SparkSession, base_dir: str) -> DataFrame:
    return delimited_median(read_table(spark, base_dir, "game_users"))
