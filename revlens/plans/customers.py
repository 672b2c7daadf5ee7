"""Buyer-level analyses: RFM features, value concentration, buyer mix and time to purchase.

Each analysis first reduces events to one row per buyer with a partial
aggregation (so a crawler id holding a tenth of all rows is one row per task
before the shuffle), then works on that much smaller table.  Ranks and tiles
over all buyers use the distributed global order of
:mod:`revlens.operators.ordered` instead of a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import ratio, whole_days_between_micros
from revlens.operators.ordered import runs_with_positions, weighted_runs
from revlens.operators.scalars import attach_totals
from revlens.operators.tables import materialize
from revlens.plans.clickstream import PURCHASE, event_day, is_event
from revlens.sources import read_table


def _buyer_rows(ev: DataFrame) -> DataFrame:
    return ev.where(is_event(PURCHASE) & F.col("user_pseudo_id").isNotNull())


def rfm_features(ev: DataFrame, min_frequency: int = 2, as_of: str | None = None) -> DataFrame:
    """Recency, frequency and monetary features per repeat buyer.

    "Today" is the latest UTC date of any event, so the features describe the
    data as of its end rather than as of the day the job runs.  With ``as_of``
    (a date as yyyy-MM-dd) it is that day, and later events are left out, which
    gives the figures as they were then.
    """
    if as_of is not None:
        ev = ev.where(event_day() <= F.lit(as_of).cast("date"))
    today = ev.agg(F.max(event_day()).alias("as_of")) if as_of is None else ev.agg(F.lit(as_of).cast("date").alias("as_of"))
    value = F.col("event_value_in_usd")
    per_user = _buyer_rows(ev).groupBy("user_pseudo_id").agg(
        F.count(value).alias("frequency"),
        F.min(event_day()).alias("_first"),
        F.max(event_day()).alias("_last"),
        F.round(F.avg(value), 1).alias("avg_value"),
        F.sum(value).alias("revenue"),
    ).where(F.col("frequency") >= min_frequency)
    return attach_totals(per_user, today).select(
        "user_pseudo_id",
        "frequency",
        F.datediff("as_of", "_last").alias("days_since_last_purchase"),
        F.datediff("as_of", "_first").alias("days_since_first_purchase"),
        "avg_value",
        "revenue",
    )


def rfm_snapshots(ev: DataFrame, dates: list[str] | None = None) -> DataFrame:
    """The features of :func:`rfm_features` as they stood on each of ``dates`` (yyyy-MM-dd).

    By default those are the last days with events of each month.  Purchases are
    first summed by buyer and day, and only these sums are repeated for later dates.
    """
    if dates is None:
        ends = ev.groupBy(F.trunc(event_day(), "month")).agg(F.max(event_day()).alias("day"))
        wanted = ends.agg(F.collect_set("day").alias("dates"))
    else:
        given = [F.lit(d).cast("date") for d in dates]
        wanted = ev.agg(F.array_distinct(F.array(*given).cast("array<date>")).alias("dates"))
    value = F.col("event_value_in_usd")
    daily = _buyer_rows(ev).groupBy("user_pseudo_id", event_day().alias("day")).agg(F.count(value).alias("n"), F.sum(value).alias("value"))
    later = attach_totals(daily, wanted).select("*", F.explode("dates").alias("as_of")).where("day <= as_of")
    return later.groupBy("as_of", "user_pseudo_id").agg(
        F.sum("n").alias("frequency"),
        F.datediff("as_of", F.max("day")).alias("days_since_last_purchase"),
        F.datediff("as_of", F.min("day")).alias("days_since_first_purchase"),
        F.round(F.sum("value") / F.sum("n"), 1).alias("avg_value"),
        F.sum("value").alias("revenue"),
    ).where("frequency >= 2")


def _overlap(a1: Column, b1: Column, a2: Column, b2: Column) -> Column:
    """Number of integer positions shared by the ranges [a1, b1] and [a2, b2]."""
    return F.greatest(F.lit(0), F.least(b1, b2) - F.greatest(a1, a2) + F.lit(1))


def ltv_concentration(ev: DataFrame, tiles: int = 100, top: int = 20, median_tile: int = 50) -> DataFrame:
    """How concentrated buyer lifetime value is.

    Buyers are ranked by their largest lifetime value, descending, and split
    into ``tiles`` tiles as equal as possible (the first ``n mod tiles`` one row
    larger).  Buyers are collapsed to (value, count) runs first, so tile sums
    are computed from run overlaps and many equal values cost one row.
    """
    buyers = _buyer_rows(ev).groupBy("user_pseudo_id").agg(F.max("user_ltv.revenue").alias("ltv"))
    buyers = materialize(buyers.where(F.col("ltv").isNotNull()))
    stats = buyers.agg(F.count(F.lit(1)).alias("n"), F.sum("ltv").alias("total"))
    runs = runs_with_positions(weighted_runs(buyers, "ltv"), descending=True)

    n = F.col("n")
    q = F.floor(n / F.lit(tiles))
    r = n - q * F.lit(tiles)

    def tile_end(t: int) -> Column:
        return F.when(F.lit(t) <= r, F.lit(t) * (q + 1)).otherwise(r * (q + 1) + (F.lit(t) - r) * q)

    top_end = tile_end(top)
    m_start, m_end = tile_end(median_tile - 1) + 1, tile_end(median_tile)
    # Ascending position round(n / 2), half away from zero, is this descending position.
    median_pos = n - F.floor((n + 1) / 2) + 1
    first, last, value = F.col("first_pos"), F.col("last_pos"), F.col("value")
    parts = attach_totals(runs, stats).agg(
        F.sum(_overlap(first, last, F.lit(1), top_end) * value).alias("top20_sum"),
        F.sum(_overlap(first, last, top_end + 1, n) * value).alias("_rest"),
        F.sum(_overlap(first, last, m_start, m_end) * value).alias("_mid_sum"),
        F.max(F.when(median_pos.between(first, last), value)).alias("lower_median"),
        F.first(top_end).alias("_top_end"),
        F.first(m_end - m_start + 1).alias("_mid_n"),
    )
    out = attach_totals(stats, parts)
    return out.select(
        F.col("top20_sum").cast("double"),
        F.when(F.col("n") > F.col("_top_end"), F.col("_rest")).cast("double").alias("rest_sum"),
        ratio(F.col("total"), F.col("n")).alias("mean_ltv"),
        F.when(F.col("_mid_n") > 0, F.col("_mid_sum") / F.col("_mid_n")).cast("double").alias("tile_50_mean"),
        F.col("lower_median").cast("double"),
    )


def pareto_share(ev: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Share of all purchase revenue earned by the top ``fraction`` of buyers.

    ``k = round(n * fraction)`` buyers are counted, plus every buyer tied with
    the ``k``-th; no row when ``k`` is 0.
    """
    buyers = materialize(
        _buyer_rows(ev).groupBy("user_pseudo_id").agg(
            # Decimal sums do not depend on the order of rows, so equal buyers tie.
            F.sum(F.col("ecommerce.purchase_revenue_in_usd").cast("decimal(28,6)")).alias("revenue")
        )
    )
    stats = buyers.agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("total")).withColumn(
        "k", F.round(F.col("n") * F.lit(fraction), 0).cast("long")
    )
    runs = runs_with_positions(weighted_runs(buyers, "revenue"), descending=True)
    cut = attach_totals(runs, stats.select("k")).where(
        F.col("k").between(F.col("first_pos"), F.col("last_pos"))
    ).agg(F.max("value").alias("r"))
    scalars = attach_totals(stats, cut)
    top = attach_totals(buyers, scalars.select("r")).agg(
        F.sum(F.when(F.col("revenue") >= F.col("r"), F.col("revenue"))).alias("top_sum")
    )
    out = attach_totals(scalars, top).where(F.col("k") >= 1)
    share = F.when(F.col("r").isNotNull(), F.round(ratio(F.coalesce(F.col("top_sum").cast("double"), F.lit(0.0)), F.col("total").cast("double"), 100.0), 2))
    return out.select(share.alias("top_share"))


def buyer_mix(ev: DataFrame, dim: str, name: str) -> DataFrame:
    """Per value of ``dim``: distinct buyers and never-buyers, shares of their totals, and their ratio.

    Rows are reduced to (user, value) pairs, which carry whether the user
    bought there; a window per user (a few rows each: one per value seen)
    marks users who never bought anywhere.
    """
    pairs = ev.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id", F.col(dim).alias(name)).agg(
        F.max(is_event(PURCHASE)).alias("bought_here")
    )
    ever = F.max("bought_here").over(Window.partitionBy("user_pseudo_id"))
    pairs = pairs.withColumn("ever_bought", ever)
    per_value = materialize(
        pairs.groupBy(name).agg(
            F.count_if("bought_here").alias("buyers"), F.count_if(~F.col("ever_bought")).alias("non_buyers")
        )
    )
    totals = per_value.agg(F.sum("buyers").alias("_tb"), F.sum("non_buyers").alias("_tn"))
    both = attach_totals(per_value, totals).where(
        F.col(name).isNotNull() & (F.col("buyers") > 0) & (F.col("non_buyers") > 0)
    )
    return both.select(
        name,
        F.col("buyers").cast("long"),
        F.col("non_buyers").cast("long"),
        F.round(ratio(F.col("buyers"), F.col("_tb"), 100.0), 2).alias("buyers_pct"),
        F.round(ratio(F.col("non_buyers"), F.col("_tn"), 100.0), 2).alias("non_buyers_pct"),
        F.round(ratio(F.col("buyers"), F.col("non_buyers"), 100.0), 2).alias("buyers_per_100_non_buyers"),
    )


def buyer_mix_by_country(ev: DataFrame) -> DataFrame:
    return buyer_mix(ev, "geo.country", "country")


def buyer_mix_by_device(ev: DataFrame) -> DataFrame:
    return buyer_mix(ev, "device.category", "category").select("category", "buyers_pct", "non_buyers_pct")


def time_to_first_purchase(ev: DataFrame) -> DataFrame:
    """Per user, the fewest whole days from first visit to a purchase, with the mean over buyers."""
    lag = whole_days_between_micros("user_first_touch_timestamp", "event_timestamp")
    per_user = materialize(
        ev.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(
            F.min(F.when(is_event(PURCHASE), lag)).alias("days")
        )
    )
    mean = per_user.agg(F.round(F.avg("days"), 0).alias("mean_days"))
    return attach_totals(per_user, mean)


def run_rfm_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm_features(read_table(spark, base_dir, "web_events"))


def run_ltv_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return ltv_concentration(read_table(spark, base_dir, "web_events"))


def run_pareto_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return pareto_share(read_table(spark, base_dir, "web_events"))


def run_buyer_mix_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return buyer_mix_by_country(read_table(spark, base_dir, "web_events"))


def run_buyer_mix_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    return buyer_mix_by_device(read_table(spark, base_dir, "web_events"))


def run_time_to_first_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_to_first_purchase(read_table(spark, base_dir, "web_events"))


def run_rfm_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm_snapshots(read_table(spark, base_dir, "web_events"))
