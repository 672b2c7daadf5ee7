"""Funnels, acquisition channels, landing pages and engagement.

A session is a (user_pseudo_id, ga_session_id) pair with both known; session
ids repeat across users, so the pair, never the id alone, identifies it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import first_match, first_param, param_value, ratio, session_id
from revlens.operators.scalars import attach_totals
from revlens.operators.tables import apart, materialize
from revlens.plans.clickstream import PURCHASE, event_day, in_shards, is_event
from revlens.sources import read_table

# Default funnel steps, in order.
FUNNEL_STEPS = ("select_item", "view_item", "add_to_cart", "purchase")

# Last path segment of a landing page URL; a query string or a file ending gives no match.
PAGE_SEGMENT = r"/([a-zA-Z0-9_-]+)/?$"


def _sessions(ev: DataFrame) -> DataFrame:
    """Rows that belong to a session, with its id as a column."""
    return ev.withColumn("session_id", session_id()).where(
        F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull()
    )


def funnel_flags(ev: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS, start: str | None = None,
                 end: str | None = None) -> DataFrame:
    """One row per item of each funnel event, with 0/1 step flags, for a dashboard funnel."""
    rows = in_shards(ev, start, end).where(F.col("event_name").isin(*steps))
    items = rows.select("user_pseudo_id", "event_name", F.explode("items").alias("_item"))
    return items.select(
        "user_pseudo_id",
        F.col("_item.item_name").alias("item_name"),
        "event_name",
        *[is_event(s).cast("int").alias(s) for s in steps],
    )


def closed_funnel(ev: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS, item: str | None = None,
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """Users reaching each step only after every earlier step, in time order.

    Step 1 is each user's earliest step-1 event; step j is the earliest step-j
    event at or after the user's step j-1.  Each step is a join of that step's
    events with one row per user still in the funnel, followed by a grouped
    minimum; the per-user table is checkpointed so later steps do not recompute
    earlier ones, and all step counts are read from those tables in one job.
    """
    rows = in_shards(ev, start, end).where(F.col("user_pseudo_id").isNotNull())
    if item is not None:
        rows = rows.where(F.exists("items", lambda i: i["item_name"] == F.lit(item)))
    # The steps' events in three columns, with repeats merged: read once from the clickstream, then from here.
    rows = materialize(rows.where(F.col("event_name").isin(*steps)).select("user_pseudo_id", "event_name", "event_timestamp").distinct())
    reached = (
        rows.where(is_event(steps[0])).groupBy("user_pseudo_id").agg(F.min("event_timestamp").alias("t"))
    ).checkpoint()
    levels = [reached]
    for step in steps[1:]:
        nxt = rows.where(is_event(step)).join(apart(reached), "user_pseudo_id")
        reached = (
            nxt.where(F.col("event_timestamp") >= F.col("t"))
            .groupBy("user_pseudo_id")
            .agg(F.min("event_timestamp").alias("t"))
        ).checkpoint()
        levels.append(reached)
    # Every step's count comes from its stored table, all in one job.
    counts = reduce(
        DataFrame.unionByName,
        [
            level.agg(F.count(F.lit(1)).alias("users")).select(
                F.lit(i + 1).cast("int").alias("step_number"), F.lit(step).alias("step"), "users"
            )
            for i, (level, step) in enumerate(zip(levels, steps))
        ],
    )
    first = levels[0].agg(F.count(F.lit(1)).alias("_first"))
    return attach_totals(counts, first).select(
        "step_number", "step", "users", F.round(ratio(F.col("users"), F.col("_first"), 100.0), 2).alias("rate")
    )


def channel_buyers(ev: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Distinct buyers per acquisition medium, campaign name and source (no attribution model)."""
    rows = in_shards(ev, start, end).where(is_event(PURCHASE))
    return rows.groupBy(
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.name").alias("name"),
        F.col("traffic_source.source").alias("source"),
    ).agg(F.count_distinct("user_pseudo_id").alias("buyers"))


def channel_conversion(ev: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per day and channel: sessions, users, cart/checkout/purchase events and each per 100 users."""
    rows = in_shards(ev, start, end)
    per = rows.groupBy(
        event_day().alias("event_day"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.name").alias("campaign_name"),
    ).agg(
        F.count_distinct(F.col("user_pseudo_id"), session_id()).alias("user_sessions_count"),
        F.count_distinct("user_pseudo_id").alias("users_count"),
        F.count_if(is_event("add_to_cart")).alias("visit_to_cart"),
        F.count_if(is_event("add_payment_info")).alias("visit_to_checkout"),
        F.count_if(is_event(PURCHASE)).alias("visit_to_purchase"),
    )
    users = F.col("users_count")
    return per.select(
        "*",
        F.round(ratio(F.col("visit_to_cart"), users, 100.0), 2).alias("conv_cart"),
        F.round(ratio(F.col("visit_to_checkout"), users, 100.0), 2).alias("conv_checkout"),
        F.round(ratio(F.col("visit_to_purchase"), users, 100.0), 2).alias("conv_purchase"),
    )


def landing_page_conversion(ev: DataFrame, start: str | None = None, end: str | None = None,
                            page: str = "segment") -> DataFrame:
    """Per landing page of session starts: sessions, purchases in them and purchases per 100 sessions.

    ``page='segment'`` takes the last path segment of ``page_location``;
    ``page='path'`` takes the whole URL path.  A session started on two pages
    counts for both; its purchases are counted once per (page, session).
    """
    sessions = _sessions(in_shards(ev, start, end))
    location = param_value("page_location", "string_value")
    landing = first_match(location, PAGE_SEGMENT) if page == "segment" else F.try_parse_url(location, F.lit("PATH"))
    # One grouped pass per session: its distinct landing pages (wrapped so a NULL page is kept) and its
    # purchase rows.  The page set is bounded by the distinct pages, and deduplicated in each task first.
    per_session = sessions.where(F.col("event_name").isin("session_start", PURCHASE)).groupBy(
        "user_pseudo_id", "session_id"
    ).agg(
        F.collect_set(F.when(is_event("session_start"), F.struct(landing.alias("page")))).alias("_pages"),
        F.count_if(is_event(PURCHASE)).alias("_purchases"),
    )
    started = per_session.select(F.explode("_pages").alias("_p"), "_purchases")
    per_page = started.groupBy(F.col("_p.page").alias("page")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("_purchases").cast("long").alias("purchases")
    )
    return per_page.withColumn("conversion", F.round(ratio(F.col("purchases"), F.col("sessions"), 100.0), 2))


def _pearson(x: str, y: str):
    """Pearson correlation as a NULL-safe aggregate: NULL for fewer than two pairs or a constant input."""
    denom = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when(denom != 0, F.covar_samp(x, y) / denom)


def engagement_correlation(ev: DataFrame) -> DataFrame:
    """Per session: engaged events, engagement time and purchases, with their correlations."""
    engaged = first_param("session_engaged")["value"]
    is_one = (engaged["string_value"] == F.lit("1")) | (engaged["int_value"] == F.lit(1)) | (
        engaged["float_value"] == F.lit(1.0)
    )
    # One row per session, stored once: the correlations read it instead of rescanning the events.
    per_session = materialize(
        _sessions(ev).groupBy("user_pseudo_id", "session_id").agg(
            F.count_if(is_one).alias("engaged"),
            F.sum(param_value("engagement_time_msec", "int_value")).alias("engagement_time"),
            F.count_if(is_event(PURCHASE)).alias("purchases"),
        )
    )
    with_time = F.when(F.col("engagement_time").isNotNull(), F.col("purchases"))
    corr = per_session.withColumn("_p_timed", with_time).agg(
        F.round(_pearson("engaged", "purchases"), 3).alias("corr_engaged"),
        F.round(_pearson("engagement_time", "_p_timed"), 4).alias("corr_time"),
    )
    return attach_totals(per_session, corr)


def run_funnel_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnel_flags(read_table(spark, base_dir, "web_events"))


def run_closed_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return closed_funnel(read_table(spark, base_dir, "web_events"))


def run_channel_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    return channel_buyers(read_table(spark, base_dir, "web_events"))


def run_channel_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return channel_conversion(read_table(spark, base_dir, "web_events"))


def run_landing_page_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing_page_conversion(read_table(spark, base_dir, "web_events"))


def run_engagement_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement_correlation(read_table(spark, base_dir, "web_events"))
