"""Web sessions kept current shard by shard, and what rests on them.

A session is a (user, session id) pair, both known.  Clickstream shards arrive a
day at a time, in any order, and a session's rows may lie in several of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import param_value, session_id
from revlens.operators.shard_table import ShardTable
from revlens.plans.clickstream import PURCHASE, is_event
from revlens.session import state_path
from revlens.sources import read_table
from revlens.sources.tables import table_path

SESSION = ("user_pseudo_id", "session_id")
#: Seconds of session ids in one folder of the session table, and the most folders it can have.
PART_SECONDS, PARTS = 7 * 86400, 1024


def with_session(ev: DataFrame) -> DataFrame:
    """The rows that belong to a session, with its id as a column."""
    return ev.withColumn("session_id", session_id()).where("user_pseudo_id IS NOT NULL AND session_id IS NOT NULL")


def _summaries(ev: DataFrame) -> DataFrame:
    """Per shard and session: what can be added up, and the first and last page with their times."""
    page = param_value("page_location", "string_value")
    time = F.col("event_timestamp")
    # Session ids are start times in seconds, so a shard touches only the folders around its own day.
    part = F.pmod(F.floor(F.col("session_id") / PART_SECONDS), F.lit(PARTS)).cast("long")
    return (
        with_session(ev)
        .groupBy(F.col("event_date").alias("shard"), *SESSION)
        .agg(
            F.min(time).alias("first"),
            F.max(time).alias("last"),
            F.count("*").alias("events"),
            F.count_if(is_event("page_view")).alias("page_views"),
            F.count_if(is_event(PURCHASE)).alias("purchases"),
            F.sum(param_value("engagement_time_msec", "int_value")).alias("engagement_msec"),
            F.sum(F.when(is_event(PURCHASE), F.col("ecommerce.purchase_revenue"))).alias("revenue"),
            F.min(F.when(page.isNotNull(), F.struct(time.alias("time"), page.alias("page")))).alias("landing"),
            # The latest time first, so that the smallest text wins among pages of one time here too.
            F.min(F.when(page.isNotNull(), F.struct((-time).alias("time"), page.alias("page")))).alias("exit"),
        )
        .withColumn("part", part)
    )


def _sessions(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("part", *SESSION).agg(
        F.timestamp_micros(F.min("first")).alias("started_at"),
        F.timestamp_micros(F.max("last")).alias("ended_at"),
        F.sum("events").alias("events"),
        F.sum("page_views").alias("page_views"),
        F.sum("purchases").alias("purchases"),
        F.coalesce(F.sum("engagement_msec"), F.lit(0)).alias("engagement_msec"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.min("landing")["page"].alias("landing_page"),
        F.min("exit")["page"].alias("exit_page"),
    )


def session_table(folder: str) -> ShardTable:
    """One row per session: times, activity, engagement, purchases, revenue, landing and exit page."""
    return ShardTable(folder, _summaries, _sessions)


def update_session_facts(ev: DataFrame, folder: str, resent: bool = False) -> DataFrame:
    """Take new shards into the session table in ``folder`` and return all its sessions."""
    return session_table(folder).update(ev, resent).drop("part")


def run_session_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of the clickstream table; a rerun takes in only new shards."""
    source = table_path(base_dir, "web_events")
    return update_session_facts(read_table(spark, base_dir, "web_events"), state_path(spark, "sessions", source))
