"""Clickstream KPIs, counts and data-quality audits over the nested event export.

Input is the ``web_events`` table: one nested row per event with typed
key/value parameters and an array of items.  Dates are UTC dates of
``event_timestamp``; weeks start on Sunday.  Every function reads only the
columns it uses, so the Parquet scan prunes the rest (nested fields included),
and date-range parameters filter ``event_date``, the shard column, so a table
partitioned by it is pruned at planning time.

Aggregations are written so that Spark combines partial results before each
shuffle: a user holding a tenth of all rows costs one partial row per task.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime
from operator import ge, le

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import (
    first_param,
    month_start,
    ratio,
    session_id,
    utc_date_from_micros,
    week_start,
)
from revlens.operators.ordered import with_global_order
from revlens.operators.tables import apart, materialize, publish
from revlens.session import new_output_path
from revlens.sources import read_table

PURCHASE = "purchase"


def is_event(name: str) -> Column:
    return F.col("event_name") == F.lit(name)


def event_day() -> Column:
    return utc_date_from_micros("event_timestamp")


def event_week() -> Column:
    return week_start(event_day())


def in_shards(ev: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows whose shard (``event_date``, yyyyMMdd) lies in the inclusive range.

    Ingested events lie in folders by ``event_day``, the shard's date; the same range
    on it leaves the other folders unread.
    """
    for bound, inside in ((start, ge), (end, le)):
        if bound is None:
            continue
        ev = ev.where(inside(F.col("event_date"), F.lit(bound)))
        if "event_day" in ev.columns:
            with suppress(ValueError):  # a bound need not be a date
                ev = ev.where(inside(F.col("event_day"), F.lit(datetime.strptime(bound, "%Y%m%d").date())))
    return ev


def item_quantity(items: str | Column = "items") -> Column:
    """Sum of the non-NULL item quantities of one event; NULL when there are none."""
    items = F.col(items) if isinstance(items, str) else items
    known = F.filter(items, lambda i: i["quantity"].isNotNull())
    return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0).cast("long"), lambda acc, i: acc + i["quantity"]))


def item_revenue(items: str | Column = "items") -> Column:
    """Sum of quantity times price over the items where both are known; NULL when none."""
    items = F.col(items) if isinstance(items, str) else items
    known = F.filter(items, lambda i: i["quantity"].isNotNull() & i["price"].isNotNull())
    return F.when(
        F.size(known) > 0,
        F.aggregate(known, F.lit(0.0), lambda acc, i: acc + i["quantity"].cast("double") * i["price"]),
    )


# Monthly KPI table.


def period_kpis(ev: DataFrame) -> DataFrame:
    """Monthly e-commerce KPIs with a total row.

    One scan: rows are first reduced to (month, user), which also yields each
    buyer's count of valued purchases for the repeat rate, then to months.
    Only months with a purchase row are reported.  The total row sums the
    amounts and counts and averages the monthly ratios (a plain mean of the
    rounded monthly values, as the monthly report has always shown it).
    """
    purchase = is_event(PURCHASE)
    value = F.col("event_value_in_usd")
    per_user = ev.groupBy(month_start(event_day()).alias("month"), "user_pseudo_id").agg(
        F.sum(F.when(purchase, value)).alias("revenue"),
        F.count(F.when(purchase, value)).alias("valued"),
        F.count_if(is_event("session_start")).alias("session_start"),
        F.count_if(is_event("view_item")).alias("view_item"),
        F.count_if(is_event("add_to_cart")).alias("add_to_cart"),
        F.count_if(purchase).alias("purchase"),
        F.sum(F.when(purchase, F.col("user_ltv.revenue"))).alias("ltv_sum"),
        F.count(F.when(purchase, F.col("user_ltv.revenue"))).alias("ltv_n"),
    )
    buyer = F.col("user_pseudo_id").isNotNull() & (F.col("purchase") > 0)
    monthly = per_user.groupBy("month").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("valued").alias("valued"),
        F.sum("session_start").alias("session_start"),
        F.sum("view_item").alias("view_item"),
        F.sum("add_to_cart").alias("add_to_cart"),
        F.sum("purchase").alias("purchase"),
        F.count_if(buyer).alias("buyers"),
        F.count_if(buyer & (F.col("valued") > 1)).alias("repeaters"),
        F.sum("ltv_sum").alias("ltv_sum"),
        F.sum("ltv_n").alias("ltv_n"),
    ).where(F.col("purchase") > 0)
    # One row per month, stored once: the total row reads it instead of the events.
    months = materialize(monthly).select(
        F.date_format("month", "yyyy-MM-dd").alias("period"),
        F.col("revenue").cast("double").alias("revenue"),
        *[F.col(c).cast("long").alias(c) for c in ("session_start", "view_item", "add_to_cart", "purchase")],
        F.round(ratio(F.col("purchase"), F.col("session_start"), 100.0), 2).alias("conv_rate"),
        F.round(ratio(F.col("revenue"), F.col("valued")), 0).alias("aov"),
        F.round(ratio(F.col("repeaters"), F.col("buyers"), 100.0), 2).alias("repeat_rate"),
        F.round(ratio(F.col("add_to_cart") - F.col("purchase"), F.col("add_to_cart"), 100.0), 2).alias(
            "cart_abandonment"
        ),
        F.round(ratio(F.col("ltv_sum"), F.col("ltv_n")), 2).alias("ltv"),
    )
    total = months.agg(
        F.lit("total").alias("period"),
        F.sum("revenue").alias("revenue"),
        *[F.sum(c).cast("long").alias(c) for c in ("session_start", "view_item", "add_to_cart", "purchase")],
        F.round(F.avg("conv_rate"), 2).alias("conv_rate"),
        F.avg("aov").alias("aov"),
        F.round(F.avg("repeat_rate"), 2).alias("repeat_rate"),
        F.round(F.avg("cart_abandonment"), 2).alias("cart_abandonment"),
        F.round(F.avg("ltv"), 2).alias("ltv"),
    )
    return months.unionByName(total)


# Audits.


def purchase_count_audit(ev: DataFrame) -> DataFrame:
    """Purchases counted four ways, to see which revenue fields are filled."""
    ltv = F.col("user_ltv.revenue")
    counts = ev.agg(
        F.count("event_value_in_usd").alias("event_value_in_usd"),
        F.count("ecommerce.purchase_revenue").alias("ecommerce.purchase_revenue"),
        F.count(F.when(is_event(PURCHASE), F.col("ecommerce.purchase_revenue"))).alias(
            "ecommerce.purchase_revenue_event_purchase"
        ),
        F.count_distinct(F.when(ltv.isNotNull() & (ltv != 0), ltv), session_id()).alias("user_ltv.revenue"),
    )
    return counts.unpivot([], [F.col(f"`{c}`") for c in counts.columns], "type", "count").select(
        "type", F.col("count").cast("long")
    )


def customer_activity_split(ev: DataFrame) -> DataFrame:
    """Users seen on events with non-zero lifetime value against users seen on zero-value events.

    The segment is decided per event, so one user can be in both; a NULL
    lifetime value is in neither.
    """
    ltv = F.col("user_ltv.revenue")
    user = F.col("user_pseudo_id")
    c = ev.agg(
        F.count_if(ltv != 0).alias("rows_c"),
        F.count_if(ltv == 0).alias("rows_n"),
        F.count_distinct(F.when(ltv != 0, user)).alias("users_c"),
        F.count_distinct(F.when(ltv == 0, user)).alias("users_n"),
    )
    small = F.least("users_c", "users_n")
    large = F.greatest("users_c", "users_n")
    min_max = F.round(ratio(small, large, 100.0), 2)

    def segment(name: str, rows: str, users: str, share: Column) -> Column:
        return F.when(
            F.col(rows) > 0,
            F.struct(
                F.lit(name).alias("user_type"),
                F.round(ratio(F.col(rows), F.col(users)), 0).alias("avg_events_per_user"),
                F.col(users).cast("long").alias("users_count"),
                share.alias("share_of_next"),
                min_max.alias("min_max_ratio"),
            ),
        )

    both = F.array_compact(
        F.array(
            segment("customers", "rows_c", "users_c", F.round(ratio(F.col("users_c"), F.col("users_n"), 100.0), 2)),
            segment("non customers", "rows_n", "users_n", F.lit(None).cast("double")),
        )
    )
    return c.select(F.inline(both))


def purchase_extremes(ev: DataFrame, threshold: float = 100.0) -> DataFrame:
    """User and value at the highest lifetime value and at the highest purchase revenue.

    Ties go to the smallest user id, a known id before a NULL one.
    """
    user = F.col("user_pseudo_id")

    def best(value: Column) -> Column:
        key = F.struct((-value).alias("v"), user.isNull().alias("u_null"), user.alias("u"))
        return F.min(F.when(value.isNotNull(), key))

    ltv, revenue = F.col("user_ltv.revenue"), F.col("ecommerce.purchase_revenue")
    agg = ev.where(is_event(PURCHASE)).agg(
        best(ltv).alias("_ltv"),
        best(revenue).alias("_rev"),
        F.count_if(ltv > threshold).alias("ltv_above_100"),
        F.count_if(ltv < threshold).alias("ltv_below_100"),
    )
    return agg.select(
        F.col("_ltv.u").alias("user_max_ltv"),
        (-F.col("_ltv.v")).alias("max_ltv"),
        F.col("_rev.u").alias("user_max_revenue"),
        (-F.col("_rev.v")).alias("max_revenue"),
        F.col("ltv_above_100").cast("long"),
        F.col("ltv_below_100").cast("long"),
    )


def distinct_users(ev: DataFrame) -> DataFrame:
    return ev.agg(F.count_distinct("user_pseudo_id").alias("users"))


def distinct_users_approx(ev: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per UTC day and for the whole table (day NULL).

    HyperLogLog++ sketches are merged per day and rolled up in the same
    aggregation, so memory per group is fixed whatever the number of users.
    """
    days = ev.select(event_day().alias("day"), "user_pseudo_id")
    return days.rollup("day").agg(
        F.approx_count_distinct("user_pseudo_id", rsd).cast("double").alias("users")
    )


def event_counts(ev: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    return in_shards(ev, start, end).groupBy("event_name").agg(F.count(F.lit(1)).alias("events"))


def missing_session_audit(ev: DataFrame) -> DataFrame:
    """Events without a session id, with the keys needed to trace them."""
    sid = session_id()
    return ev.where(sid.isNull()).select(
        "event_date", "event_timestamp", "event_name", "user_pseudo_id", F.lit(None).cast("long").alias("session_id")
    )


def param_slot_audit(ev: DataFrame, key: str = "session_engaged") -> DataFrame:
    """Per session, how often a parameter equals 1 in its string, integer and float slots."""
    sid = session_id()
    entry = first_param(key)["value"]
    sessions = ev.where(F.col("user_pseudo_id").isNotNull() & sid.isNotNull())
    return sessions.groupBy("user_pseudo_id", sid.alias("session_id")).agg(
        F.count_if(entry["string_value"] == F.lit("1")).alias("string_ones"),
        F.count_if(entry["int_value"] == F.lit(1)).alias("int_ones"),
        F.count_if(entry["float_value"] == F.lit(1.0)).alias("float_ones"),
    )


def country_summary(ev: DataFrame, dim: str = "geo.country", name: str = "country") -> DataFrame:
    """Per country: purchase revenue, distinct (user, session) pairs and purchase events."""
    return ev.groupBy(F.col(dim).alias(name)).agg(
        F.coalesce(F.sum("ecommerce.purchase_revenue"), F.lit(0.0)).alias("total_revenue"),
        F.count_distinct(F.col("user_pseudo_id"), session_id()).alias("sessions"),
        F.count_if(is_event(PURCHASE)).alias("purchases"),
    )


def user_purchases(ev: DataFrame, user: str | DataFrame, k: int = 20) -> DataFrame:
    """One user's latest ``k`` purchase events, all columns.

    ``user`` is an id, or a one-row DataFrame holding it in ``user_pseudo_id``
    (such as a top-1 report), which is semi-joined instead of collected.
    """
    rows = ev.where(is_event(PURCHASE))
    if isinstance(user, DataFrame):
        rows = rows.join(user.select("user_pseudo_id"), "user_pseudo_id", "left_semi")
    else:
        rows = rows.where(F.col("user_pseudo_id") == F.lit(user))
    return rows.orderBy(F.col("event_timestamp").desc()).limit(k).select(*ev.columns)


def user_event_counts(ev: DataFrame, names: tuple[str, str] = ("page_view", "session_start"),
                      k: int | None = None) -> DataFrame:
    """Per user, page views and session starts; optionally the top ``k`` by the latter."""
    counts = ev.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(
        *[F.count_if(is_event(n)).alias(n) for n in names]
    )
    if k is None:
        return counts
    return counts.orderBy(F.col(names[-1]).desc(), F.col("user_pseudo_id").asc()).limit(k)


def user_item_revenue(ev: DataFrame, k: int | None = None) -> DataFrame:
    """Per buyer: items bought, event revenue (each event once) and quantity times price."""
    rows = ev.where(is_event(PURCHASE) & F.col("user_pseudo_id").isNotNull() & (F.size("items") > 0))
    per_user = rows.groupBy("user_pseudo_id").agg(
        F.sum(item_quantity()).alias("quantity"),
        F.sum("ecommerce.purchase_revenue").alias("purchase_revenue"),
        F.sum(item_revenue()).alias("item_revenue"),
    )
    ranked = per_user.orderBy(F.col("item_revenue").desc_nulls_last(), F.col("user_pseudo_id").asc())
    return ranked if k is None else ranked.limit(k)


def average_order_value(ev: DataFrame) -> DataFrame:
    """Purchase revenue over all purchase events, those without revenue included."""
    p = ev.where(is_event(PURCHASE))
    return p.agg(F.round(ratio(F.sum("ecommerce.purchase_revenue"), F.count(F.lit(1))), 2).alias("aov"))


def top_users_by_purchases(ev: DataFrame, k: int = 20, include_zero: bool = False) -> DataFrame:
    """The ``k`` users with the most purchase events, ties by id."""
    rows = ev.where(F.col("user_pseudo_id").isNotNull())
    if not include_zero:
        rows = rows.where(is_event(PURCHASE))
    counts = rows.groupBy("user_pseudo_id").agg(F.count_if(is_event(PURCHASE)).alias("purchases"))
    return counts.orderBy(F.col("purchases").desc(), F.col("user_pseudo_id").asc()).limit(k)


def top_users_by_revenue(ev: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` buyers with the highest purchase revenue and their purchase counts."""
    rows = ev.where(is_event(PURCHASE) & F.col("user_pseudo_id").isNotNull())
    per_user = rows.groupBy("user_pseudo_id").agg(
        F.sum(F.col("ecommerce.purchase_revenue").cast("decimal(28,6)")).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("purchases"),
    )
    return per_user.orderBy(F.col("revenue").desc_nulls_last(), F.col("user_pseudo_id").asc()).limit(k)


def event_extract(ev: DataFrame, names: tuple[str, ...] | None = None, start: str | None = None,
                  end: str | None = None) -> DataFrame:
    """Flat reporting extract of selected events for a BI tool."""
    names = names or (
        "session_start", "view_item", "add_to_cart", "add_payment_info", "add_shipping_info", "purchase"
    )
    rows = in_shards(ev, start, end).where(F.col("event_name").isin(*names))
    return rows.select(
        F.timestamp_micros("event_timestamp").alias("event_ts"),
        "user_pseudo_id",
        F.try_to_date("event_date", "yyyyMMdd").alias("event_day"),
        session_id().alias("session_id"),
        "event_name",
        F.col("geo.country").alias("country"),
        F.col("device.category").alias("device_category"),
        F.col("traffic_source.source").alias("source"),
        F.col("traffic_source.medium").alias("medium"),
        F.col("traffic_source.name").alias("campaign_name"),
    )


CLIENT_CARD_ORDER = [
    "user_pseudo_id", "event_timestamp", "event_name", "session_id", "ltv", "revenue", "campaign", "source",
    "device_category", "country", "first_touch_timestamp",
]


def client_card(ev: DataFrame) -> DataFrame:
    """Each user's purchases with a non-zero lifetime value, numbered in time order.

    One row per purchase: ``purchase_no`` (1 for the user's first), date and
    time, event, session, first-touch date, device, country, lifetime value,
    revenue, campaign and source.  Numbers come from the distributed global
    order of all such purchases (user, then time, then the other columns as
    tie-breakers) minus each user's first position, a grouped minimum; no
    window or array ever holds one user's purchases in a single task.
    """
    ltv = F.col("user_ltv.revenue")
    rows = ev.where(is_event(PURCHASE) & ltv.isNotNull() & (ltv != 0) & F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        session_id().alias("session_id"),
        ltv.alias("ltv"),
        F.col("ecommerce.purchase_revenue").alias("revenue"),
        F.col("traffic_source.name").alias("campaign"),
        F.col("traffic_source.source").alias("source"),
        F.col("device.category").alias("device_category"),
        F.col("geo.country").alias("country"),
        F.col("user_first_touch_timestamp").alias("first_touch_timestamp"),
    )
    placed = with_global_order(rows, [F.col(c).asc_nulls_first() for c in CLIENT_CARD_ORDER], position="_pos")
    firsts = placed.groupBy("user_pseudo_id").agg(F.min("_pos").alias("_first"))
    numbered = placed.join(apart(firsts), "user_pseudo_id")
    return numbered.select(
        "user_pseudo_id",
        (F.col("_pos") - F.col("_first") + F.lit(1)).alias("purchase_no"),
        utc_date_from_micros("event_timestamp").alias("purchase_date"),
        F.date_format(F.timestamp_micros("event_timestamp"), "HH:mm:ss").alias("purchase_time"),
        "event_name",
        "session_id",
        utc_date_from_micros("first_touch_timestamp").alias("first_touch_date"),
        "device_category",
        "country",
        "ltv",
        "revenue",
        "campaign",
        "source",
    )


# Jobs.


def _ev(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "web_events")


def run_period_kpis(spark, base_dir):
    return period_kpis(_ev(spark, base_dir))


def run_purchase_count_audit(spark, base_dir):
    return purchase_count_audit(_ev(spark, base_dir))


def run_customer_activity_split(spark, base_dir):
    return customer_activity_split(_ev(spark, base_dir))


def run_purchase_extremes(spark, base_dir):
    return purchase_extremes(_ev(spark, base_dir))


def run_distinct_users(spark, base_dir):
    return distinct_users(_ev(spark, base_dir))


def run_distinct_users_approx(spark, base_dir):
    return distinct_users_approx(_ev(spark, base_dir))


def run_event_counts(spark, base_dir):
    return event_counts(_ev(spark, base_dir))


def run_missing_session_audit(spark, base_dir):
    return missing_session_audit(_ev(spark, base_dir))


def run_param_slot_audit(spark, base_dir):
    return param_slot_audit(_ev(spark, base_dir))


def run_country_summary(spark, base_dir):
    return country_summary(_ev(spark, base_dir))


def run_user_purchases(spark, base_dir):
    """The latest purchases of the top buyer by revenue."""
    ev = _ev(spark, base_dir)
    return user_purchases(ev, top_users_by_revenue(ev, k=1))


def run_user_event_counts(spark, base_dir):
    return user_event_counts(_ev(spark, base_dir))


def run_user_item_revenue(spark, base_dir):
    return user_item_revenue(_ev(spark, base_dir))


def run_average_order_value(spark, base_dir):
    return average_order_value(_ev(spark, base_dir))


def run_top_users_by_purchases(spark, base_dir):
    return top_users_by_purchases(_ev(spark, base_dir))


def run_client_card(spark, base_dir):
    return client_card(_ev(spark, base_dir))


def run_top_users_by_revenue(spark, base_dir):
    return top_users_by_revenue(_ev(spark, base_dir))


def run_event_extract(spark, base_dir):
    """Write the extract partitioned by shard day for the reporting tool; returns the stored rows."""
    extract = event_extract(_ev(spark, base_dir))
    # The events arrive in daily shards, so each task writes one or two day folders without a shuffle.
    return publish(extract, new_output_path(spark, "event_extract"), partition_by=["event_day"])
