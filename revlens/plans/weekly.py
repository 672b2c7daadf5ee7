"""Weekly clickstream measures and the weekly dashboard table.

Weeks start on Sunday and come from the UTC date of ``event_timestamp``.  All
weekly measures are conditional aggregates of one grouped pass, so the
dashboard reads the events once; the overall order value is a one-row total of
that weekly table attached to every week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import ratio, session_id
from revlens.operators.scalars import attach_totals
from revlens.operators.tables import materialize, publish
from revlens.plans.clickstream import PURCHASE, event_week, is_event, item_quantity
from revlens.session import new_output_path
from revlens.sources import read_table


def _session_pair() -> list[Column]:
    return [F.col("user_pseudo_id"), session_id()]


def weekly_revenue(ev: DataFrame) -> DataFrame:
    return ev.groupBy(event_week().alias("week")).agg(
        F.coalesce(F.sum("ecommerce.purchase_revenue"), F.lit(0.0)).alias("total_revenue")
    )


def weekly_conversion(ev: DataFrame) -> DataFrame:
    """Per week: distinct (user, session) pairs, purchase events and purchases per 100 sessions."""
    per_week = ev.groupBy(event_week().alias("week")).agg(
        F.count_distinct(*_session_pair()).alias("sessions"), F.count_if(is_event(PURCHASE)).alias("purchases")
    )
    return per_week.withColumn("cvr", F.round(ratio(F.col("purchases"), F.col("sessions"), 100.0), 1))


def _weekly_order_values(ev: DataFrame) -> DataFrame:
    purchase = is_event(PURCHASE)
    revenue = F.col("ecommerce.purchase_revenue")
    return ev.groupBy(event_week().alias("week")).agg(
        F.sum(revenue).alias("_week_revenue"),
        F.count_if(purchase).alias("_week_purchases"),
        F.sum(F.when(purchase, revenue)).alias("_purchase_revenue"),
    )


def _with_order_values(weekly: DataFrame) -> DataFrame:
    """Add week_aov and the overall aov (purchase revenue over all purchase events) to a weekly table.

    The weekly table (one row per week) is stored once, so the overall value
    is computed from it rather than from a second scan of the events.
    """
    weekly = materialize(weekly)
    overall = weekly.agg(
        F.round(ratio(F.sum("_purchase_revenue"), F.sum("_week_purchases")), 2).alias("aov")
    )
    return attach_totals(weekly, overall).withColumn(
        "week_aov", F.round(ratio(F.col("_week_revenue"), F.col("_week_purchases")), 2)
    )


def weekly_aov_vs_total(ev: DataFrame) -> DataFrame:
    """Each week's order value beside the overall order value."""
    return _with_order_values(_weekly_order_values(ev)).select("week", "week_aov", "aov")


def weekly_item_summary(ev: DataFrame) -> DataFrame:
    """Per week over events carrying items: users, purchase events, revenue and item quantity."""
    rows = ev.where(F.size("items") > 0)
    return rows.groupBy(event_week().alias("week")).agg(
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_if(is_event(PURCHASE)).alias("purchases"),
        F.coalesce(F.sum("ecommerce.purchase_revenue"), F.lit(0.0)).alias("revenue"),
        F.sum(item_quantity()).alias("item_quantity"),
    )


def weekly_dashboard(ev: DataFrame) -> DataFrame:
    """Revenue, sessions, conversion, order value and item activity per week, from one grouped pass."""
    purchase = is_event(PURCHASE)
    revenue = F.col("ecommerce.purchase_revenue")
    has_items = F.size("items") > 0
    weekly = ev.groupBy(event_week().alias("week")).agg(
        F.sum(revenue).alias("_week_revenue"),
        F.count_if(purchase).alias("_week_purchases"),
        F.sum(F.when(purchase, revenue)).alias("_purchase_revenue"),
        F.count_distinct(*_session_pair()).alias("sessions"),
        F.count_distinct(F.when(has_items, F.col("user_pseudo_id"))).alias("item_users"),
        F.sum(F.when(has_items, item_quantity())).alias("item_quantity"),
    )
    out = _with_order_values(weekly)
    return out.select(
        "week",
        F.coalesce(F.col("_week_revenue"), F.lit(0.0)).alias("total_revenue"),
        "sessions",
        F.col("_week_purchases").alias("purchases"),
        F.round(ratio(F.col("_week_purchases"), F.col("sessions"), 100.0), 1).alias("cvr"),
        "week_aov",
        "aov",
        "item_users",
        "item_quantity",
    )


def run_weekly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_revenue(read_table(spark, base_dir, "web_events"))


def run_weekly_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_conversion(read_table(spark, base_dir, "web_events"))


def run_weekly_aov_vs_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_aov_vs_total(read_table(spark, base_dir, "web_events"))


def run_weekly_item_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_item_summary(read_table(spark, base_dir, "web_events"))


def run_weekly_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the weekly dashboard table; returns the stored rows."""
    table = weekly_dashboard(read_table(spark, base_dir, "web_events"))
    return publish(table, new_output_path(spark, "weekly_dashboard"))
