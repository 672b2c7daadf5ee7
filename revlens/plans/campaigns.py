"""Campaign results: ad spend against shop revenue by month, and trailing weeks without daily noise.

Both start from the daily ad performance, which is small next to the events;
shop purchases are reduced to one row per month and campaign before the two meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import ratio
from revlens.operators.tables import publish
from revlens.plans.clickstream import PURCHASE, event_day, is_event
from revlens.plans.marketing import ad_performance
from revlens.session import new_output_path, prepare
from revlens.sources import read_table


def campaign_return(ads: DataFrame, ev: DataFrame) -> DataFrame:
    """Ad spend and shop revenue per month and campaign, with return and cost per buyer.

    ``ads`` is the daily ad performance; its tag is matched with the lower-cased
    campaign that first brought the buyer.  Campaigns without sales and sales
    without ads stay, with 0 for what is missing.
    """
    spent = ads.where("tag IS NOT NULL").groupBy(
        F.trunc("ad_date", "month").alias("month"), F.col("tag").alias("campaign")
    ).agg(F.sum("spend").alias("spend"), F.sum("clicks").alias("clicks"))
    first_touch = F.col("traffic_source")["name"]
    sold = ev.where(is_event(PURCHASE) & first_touch.isNotNull()).groupBy(
        F.trunc(event_day(), "month").alias("month"), F.lower(first_touch).alias("campaign")
    ).agg(
        F.countDistinct("user_pseudo_id").alias("buyers"),
        F.sum(F.col("ecommerce")["purchase_revenue"]).alias("revenue"),
    )
    both = spent.join(sold, ["month", "campaign"], "full").na.fill(0, ["spend", "clicks", "buyers", "revenue"])
    return both.select(
        "month", "campaign", "spend", "clicks", "buyers", "revenue",
        ratio(F.col("revenue"), F.col("spend")).alias("roas"),
        ratio(F.col("spend"), F.col("buyers")).alias("cost_per_buyer"),
    )


def campaign_trailing_week(ads: DataFrame) -> DataFrame:
    """Spend, clicks and value of the seven days up to each day, from a campaign's first to its last report.

    Days without a report count as 0.  The average leaves out days before the
    campaign's first one.
    """
    measures = ["spend", "clicks", "value"]
    days = ads.groupBy("campaign_name").agg(F.min("ad_date").alias("first"), F.max("ad_date").alias("last"))
    calendar = days.select("campaign_name", F.explode(F.sequence("first", "last")).alias("day"), "first")
    reports = ads.select("campaign_name", F.col("ad_date").alias("day"), *measures)
    daily = reports.unionByName(calendar, allowMissingColumns=True).groupBy("campaign_name", "day").agg(
        F.max("first").alias("first"), *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures]
    )
    week = Window.partitionBy("campaign_name").orderBy("day").rowsBetween(-6, Window.currentRow)
    sums = daily.select("campaign_name", "day", "first", *[F.sum(m).over(week).alias(f"{m}_7d") for m in measures])
    spend = F.col("spend_7d")
    return sums.select(
        "campaign_name", "day", *[f"{m}_7d" for m in measures],
        ratio(spend, F.least(F.lit(7), F.datediff("day", "first") + 1)).alias("avg_daily_spend"),
        ratio(spend, F.col("clicks_7d")).alias("cpc_7d"),
        ratio(F.col("value_7d") - spend, spend).alias("romi_7d"),
    )


def _ads(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return ad_performance(*[read_table(spark, base_dir, t) for t in ("fb_ads_daily", "fb_adsets", "fb_campaigns", "google_ads_daily")])


def run_campaign_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the campaign return table; returns the stored rows."""
    table = campaign_return(_ads(spark, base_dir), read_table(spark, base_dir, "web_events"))
    return publish(table, new_output_path(spark, "campaign_return"), cluster_by=["month", "campaign"])


def run_campaign_trailing_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaign_trailing_week(_ads(spark, base_dir))
