"""Ad reporting: campaign tags, URL parameters, daily ad performance and gap filling.

Two ad sources report daily: a social network (spend per ad set, with ad sets
and campaigns in small dimension tables) and a search network (names inline).
Campaign tags come from the ``utm_campaign`` URL parameter.  The dimension
joins are ordinary equi-joins; adaptive execution broadcasts the dimension
tables when their measured size is small and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import first_match, param_value, percent_decode, ratio
from revlens.operators.ordered import next_known
from revlens.operators.tables import publish
from revlens.session import new_output_path
from revlens.sources import read_table
from revlens.sources.schemas import AD_MEASURES

# The campaign tag: the first utm_campaign value, up to '&', '#' or '$'.
CAMPAIGN_TAG = r"utm_campaign=([^&#$]+)"


def campaign_tag(url_parameters: str = "url_parameters"):
    """Raw utm_campaign value; NULL when absent, empty, or the parameters are NULL."""
    return first_match(url_parameters, CAMPAIGN_TAG)


def _both_sources(fb: DataFrame, google: DataFrame, columns: list[str]) -> DataFrame:
    return fb.select(F.lit("facebook").alias("source"), *columns).unionByName(
        google.select(F.lit("google").alias("source"), *columns)
    )


def campaign_tags(fb: DataFrame, google: DataFrame) -> DataFrame:
    """The utm_campaign tag of every ad report row, raw, percent-decoded and lower-cased."""
    rows = _both_sources(fb, google, ["ad_date", "url_parameters"])
    raw = campaign_tag()
    return rows.select(
        "source",
        "ad_date",
        "url_parameters",
        raw.alias("raw_tag"),
        percent_decode(raw).alias("tag"),
        F.lower(percent_decode(raw)).alias("tag_lower"),
    )


def split_url_parameters(fb: DataFrame, google: DataFrame) -> DataFrame:
    """One row per '&'-separated piece of each row's URL parameters, with its key and value."""
    rows = _both_sources(fb, google, ["ad_date", "url_parameters"]).where(
        F.col("url_parameters").isNotNull() & (F.col("url_parameters") != F.lit(""))
    )
    pieces = rows.select(
        "source", "ad_date", "url_parameters", F.posexplode(F.split("url_parameters", "&", -1)).alias("_pos", "piece")
    )
    has_value = F.instr("piece", "=") > 0
    return pieces.select(
        "source",
        "ad_date",
        "url_parameters",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "piece",
        F.when(has_value, F.substring_index("piece", "=", 1)).otherwise(F.col("piece")).alias("param_key"),
        F.when(has_value, F.expr("substr(piece, instr(piece, '=') + 1)")).alias("param_value"),
    )


def decode_url_column(ev: DataFrame) -> DataFrame:
    """Each event's page URL, percent-decoded into readable UTF-8 text."""
    location = param_value("page_location", "string_value")
    return ev.select(
        "event_timestamp",
        "user_pseudo_id",
        location.alias("page_location"),
        percent_decode(location).alias("decoded"),
    )


def _ad_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "ad_date",
        F.lower(campaign_tag()).alias("tag"),
        "adset_name",
        "campaign_name",
        *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in AD_MEASURES],
    )


def ad_performance(fb: DataFrame, adsets: DataFrame, campaigns: DataFrame, google: DataFrame,
                   distinct: bool = True) -> DataFrame:
    """Daily performance per campaign and campaign tag, with CTR, CPC, CPM and ROMI.

    Rows identical in all ten fields are merged across and within sources
    (``distinct=False`` keeps them).  ``clicks_per_spend`` and
    ``impressions_per_spend`` are the inverted ratios older reports showed.
    """
    social = fb.join(adsets, "adset_id").join(campaigns, "campaign_id")
    rows = _ad_rows(social).unionByName(_ad_rows(google))
    if distinct:
        rows = rows.distinct()
    rows = rows.withColumn("tag", F.when(F.col("tag") != F.lit("nan"), F.col("tag")))
    sums = rows.groupBy("ad_date", "campaign_name", "tag").agg(*[F.sum(m).alias(m) for m in AD_MEASURES])
    spend, clicks, impressions = F.col("spend"), F.col("clicks"), F.col("impressions")
    return sums.select(
        "ad_date",
        "campaign_name",
        "tag",
        *AD_MEASURES,
        ratio(clicks, impressions, 100.0).alias("ctr"),
        ratio(spend, clicks).alias("cpc"),
        ratio(spend, impressions, 1000.0).alias("cpm"),
        ratio(F.col("value") - spend, spend).alias("romi"),
        ratio(clicks, spend).alias("clicks_per_spend"),
        ratio(impressions, spend).alias("impressions_per_spend"),
    )


def backfill(df: DataFrame, value: str = "reach", order: str = "ad_date", keys: tuple[str, ...] = ("adset_id",),
             filled: str | None = None) -> DataFrame:
    """Fill each missing value with the next known one in ``order`` within ``keys``; trailing gaps stay NULL.

    Rows are first reduced to one per (keys, order value) holding the smallest
    known value of that date, so the window per key sees one row per date; the
    filled values are joined back to every row.  Without ``keys`` the whole table is
    one series, and values are carried across its sorted partitions.
    """
    filled = filled or f"{value}_filled"
    per_date = df.groupBy(*keys, order).agg(F.min(value).alias("_known"))
    if keys:
        ahead = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
        per_date = per_date.select(*keys, order, F.first("_known", ignorenulls=True).over(ahead).alias("_next"))
    else:
        per_date = next_known(per_date, [order], "_known", "_next").drop("_known")
    joined = df.select(*keys, order, value).join(per_date, [*keys, order], "left")
    return joined.select(*keys, order, value, F.coalesce(F.col(value), F.col("_next")).alias(filled))


def run_campaign_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaign_tags(read_table(spark, base_dir, "fb_ads_daily"), read_table(spark, base_dir, "google_ads_daily"))


def run_split_url_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_url_parameters(
        read_table(spark, base_dir, "fb_ads_daily"), read_table(spark, base_dir, "google_ads_daily")
    )


def run_decode_url_column(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode_url_column(read_table(spark, base_dir, "web_events"))


def run_ad_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the daily performance table; returns the stored rows."""
    table = ad_performance(
        read_table(spark, base_dir, "fb_ads_daily"),
        read_table(spark, base_dir, "fb_adsets"),
        read_table(spark, base_dir, "fb_campaigns"),
        read_table(spark, base_dir, "google_ads_daily"),
    )
    return publish(table, new_output_path(spark, "ad_performance"), cluster_by=["ad_date", "campaign_name"])


def run_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    return backfill(read_table(spark, base_dir, "fb_ads_daily"))
