"""What led to a purchase: session sources before it, and carts that never became one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import first_match, param_value
from revlens.operators.scalars import attach_totals
from revlens.operators.tables import apart, materialize, publish
from revlens.plans.clickstream import PURCHASE, is_event
from revlens.plans.sessions import SESSION, with_session
from revlens.session import new_output_path
from revlens.sources import read_table

DIRECT = "(direct)"
UTM_SOURCE = r"[?&]utm_source=([^&#]+)"
#: Purchases credit sessions that began up to this many hours before them.
CREDIT_HOURS = 720


def _sessions(ev: DataFrame) -> DataFrame:
    """Per session its start (epoch microseconds) and ``tagged``, the time and text of its first ``utm_source`` (or null)."""
    rows = with_session(ev).select(*SESSION, F.col("event_timestamp").alias("time"), first_match(param_value("page_location", "string_value"), UTM_SOURCE).alias("tag"))
    return rows.groupBy(*SESSION).agg(F.min("time").alias("start"), F.min(F.when(F.col("tag").isNotNull(), F.struct("time", "tag"))).alias("tagged"))


def session_sources(ev: DataFrame) -> DataFrame:
    """Per session its start (epoch microseconds) and source: the first ``utm_source`` of its pages, or '(direct)'."""
    return _sessions(ev).select(*SESSION, "start", F.coalesce("tagged.tag", F.lit(DIRECT)).alias("source"))


def purchase_paths(ev: DataFrame) -> DataFrame:
    """Sequences of session sources up to each buyer's first purchase, with the buyers who took each.

    Only rows up to the time of the first purchase count.  A session's start and
    its first source are its earliest rows, so they can be compared with that time
    after the session is summed up: events are reduced to sessions in each task,
    and no user's events meet in one task.
    """
    purchases = ev.where(is_event(PURCHASE) & F.col("user_pseudo_id").isNotNull())
    buyers = materialize(purchases.groupBy("user_pseudo_id").agg(F.min("event_timestamp").alias("bought")))
    before = _sessions(ev.where("event_timestamp IS NOT NULL")).join(apart(buyers), "user_pseudo_id").where("start <= bought")
    source = F.coalesce(F.when(F.col("tagged.time") <= F.col("bought"), F.col("tagged.tag")), F.lit(DIRECT)).alias("source")
    steps = before.groupBy("user_pseudo_id").agg(F.sort_array(F.collect_list(F.struct("start", "session_id", source))).alias("steps"))
    paths = buyers.join(steps, "user_pseudo_id", "left").select(F.coalesce(F.array_join(F.col("steps.source"), " > "), F.lit("")).alias("path"))
    counts = paths.groupBy("path").agg(F.count("*").alias("buyers"))
    return attach_totals(counts, buyers.agg(F.count("*").alias("_all"))).select("path", "buyers", (100 * F.col("buyers") / F.col("_all")).alias("share"))


def channel_credit(ev: DataFrame, hours: int = CREDIT_HOURS) -> DataFrame:
    """Purchases and their revenue shared equally among the sources of the buyer's sessions in the ``hours`` before.

    ``last_touch_revenue`` gives all of it to the latest session.  A purchase
    without such a session is credited to '(direct)'.  Sessions and purchases meet
    within spans of ``hours``, so a user's long history is never paired as a whole.
    """
    span = hours * 3_600_000_000
    bought = ev.where(is_event(PURCHASE) & F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id", F.col("event_timestamp").alias("bought")).agg(
        F.count("*").alias("n"), F.coalesce(F.sum("ecommerce.purchase_revenue"), F.lit(0.0)).alias("revenue")
    ).withColumn("span", F.floor(F.col("bought") / span))
    own = F.floor(F.col("start") / span)
    touches = session_sources(ev).withColumn("span", F.explode(F.array(own, own + 1)))
    met = bought.select("user_pseudo_id", "span", "bought").join(touches, ["user_pseudo_id", "span"]).where(F.col("start").between(F.col("bought") - span, F.col("bought")))
    # A purchase has one row for each source, however many sessions came from it.
    per_source = met.groupBy("user_pseudo_id", "bought", "source").agg(F.count("*").alias("touches"), F.max(F.struct("start", "session_id")).alias("last"))
    per_purchase = per_source.groupBy("user_pseudo_id", "bought").agg(
        F.sum("touches").alias("all"), F.max(F.struct("last", "source"))["source"].alias("latest"), F.collect_list(F.struct("source", "touches")).alias("sources")
    )
    direct = F.array(F.struct(F.lit(DIRECT).alias("source"), F.lit(1).cast("long").alias("touches")))
    credit = bought.join(per_purchase, ["user_pseudo_id", "bought"], "left").select(
        "n", "revenue", F.coalesce("all", F.lit(1)).alias("all"), F.coalesce("latest", F.lit(DIRECT)).alias("latest"), F.explode(F.coalesce("sources", direct)).alias("s")
    )
    share = F.col("s.touches") / F.col("all")
    return credit.groupBy(F.col("s.source").alias("source")).agg(
        F.sum(F.col("n") * share).alias("purchases"),
        F.sum(F.col("revenue") * share).alias("revenue"),
        F.sum(F.when(F.col("latest") == F.col("s.source"), F.col("revenue")).otherwise(0.0)).alias("last_touch_revenue"),
    )


def abandoned_carts(ev: DataFrame) -> DataFrame:
    """Items each visitor added to the cart and has not bought since, with quantity and value."""
    rows = ev.where(F.col("event_name").isin("add_to_cart", PURCHASE) & F.col("user_pseudo_id").isNotNull())
    items = rows.select("user_pseudo_id", "event_name", "event_timestamp", F.explode("items").alias("item")).where("item.item_name IS NOT NULL")
    quantity, price = F.col("item.quantity"), F.col("item.price")
    key = ["user_pseudo_id", "item_name"]
    # One row per user, item and time; the items of one time are all open or all closed.
    moments = items.groupBy("user_pseudo_id", F.col("item.item_name").alias("item_name"), "event_timestamp").agg(
        F.max(is_event(PURCHASE)).alias("bought"),
        F.max(is_event("add_to_cart")).alias("added"),
        F.sum(F.when(is_event("add_to_cart"), quantity)).alias("quantity"),
        F.sum(F.when(is_event("add_to_cart"), quantity * price)).alias("cart_value"),
    )
    moments = materialize(moments)
    last = moments.where("bought").groupBy(*key).agg(F.max("event_timestamp").alias("closed"))
    left = moments.where("added").join(apart(last), key, "left").where("closed IS NULL OR event_timestamp > closed")
    return left.groupBy(*key).agg(
        F.timestamp_micros(F.max("event_timestamp")).alias("last_added_at"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"),
        F.coalesce(F.sum("cart_value"), F.lit(0.0)).alias("cart_value"),
    )


def run_purchase_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the paths to first purchases for the channel report."""
    return publish(purchase_paths(read_table(spark, base_dir, "web_events")), new_output_path(spark, "purchase_paths"))


def run_channel_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    return channel_credit(read_table(spark, base_dir, "web_events"))


def run_abandoned_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    return abandoned_carts(read_table(spark, base_dir, "web_events"))
