"""Campaign results and buyer snapshots: worked cases on made-up rows, and laws on the tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from revlens.plans import campaigns, customers
from revlens.sources import read_table
from tests.conftest import DATASETS, assert_same_rows, data_dir, rows_of_spark

ADS = "ad_date date, campaign_name string, tag string, spend long, clicks long, value long"


def test_trailing_week_counts_days_without_reports(spark):
    rows = [(date(2024, 3, 1), "a", "t", 7, 2, 14), (date(2024, 3, 3), "a", None, 14, 0, 0), (date(2024, 3, 9), "a", "t", 1, 1, 1)]
    got = campaigns.campaign_trailing_week(spark.createDataFrame(rows, ADS)).orderBy("day").collect()
    assert [r.day.day for r in got] == list(range(1, 10))
    assert [r.avg_daily_spend for r in got[:3]] == [7.0, 3.5, 7.0]
    assert [r.spend_7d for r in got] == [7, 7, 21, 21, 21, 21, 21, 14, 15]
    assert (got[7].cpc_7d, got[8].cpc_7d, got[0].romi_7d) == (None, 15.0, 1.0)


def test_campaign_return_keeps_both_sides(spark):
    ads = spark.createDataFrame([(date(2024, 3, 5), "x", "spring", 10, 4, 0), (date(2024, 3, 6), "y", "spring", 10, 1, 0), (date(2024, 4, 1), "x", "idle", 5, 0, 0), (date(2024, 4, 1), "x", None, 9, 9, 9)], ADS)
    day = 1710000000000000  # 9 March 2024
    sales = [("purchase", day, "u", ("SPRING",), (30.0,)), ("purchase", day, "u", ("Spring",), (None,)), ("purchase", day, None, ("organic",), (5.0,)), ("page_view", day, "v", ("spring",), (9.0,))]
    ev = spark.createDataFrame(sales, "event_name string, event_timestamp long, user_pseudo_id string, traffic_source struct<name:string>, ecommerce struct<purchase_revenue:double>")
    got = {(r.month.month, r.campaign): tuple(r)[2:] for r in campaigns.campaign_return(ads, ev).collect()}
    assert got == {
        (3, "spring"): (20, 5, 1, 30.0, 1.5, 20.0),
        (3, "organic"): (0, 0, 0, 5.0, None, None),
        (4, "idle"): (5, 0, 0, 0.0, 0.0, None),
    }


@pytest.mark.parametrize("dataset", DATASETS)
def test_tables_give_rows_and_spend_adds_up(spark, dataset):
    out = campaigns.run_campaign_return(spark, data_dir(dataset))
    tagged = campaigns._ads(spark, data_dir(dataset)).where("tag IS NOT NULL").agg(F.sum("spend")).first()[0]
    assert out.agg(F.sum("spend")).first()[0] == tagged
    assert campaigns.run_campaign_trailing_week(spark, data_dir(dataset)).where("day IS NULL OR spend_7d IS NULL").isEmpty()


@pytest.mark.parametrize("dataset", DATASETS)
def test_each_snapshot_equals_the_features_of_its_day(spark, dataset):
    ev = read_table(spark, data_dir(dataset), "web_events")
    shots = customers.rfm_snapshots(ev).cache()
    last = shots.agg(F.max("as_of")).first()[0]
    assert_same_rows(rows_of_spark(shots.where(F.col("as_of") == last).drop("as_of")), rows_of_spark(customers.rfm_features(ev)), tol=0.1001)
    early = customers.rfm_snapshots(ev, ["2020-12-15", "2020-12-15"])
    assert_same_rows(rows_of_spark(early.drop("as_of")), rows_of_spark(customers.rfm_features(ev, as_of="2020-12-15")), tol=0.1001)
