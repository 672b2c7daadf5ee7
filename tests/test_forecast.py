"""Buyer revenue forecast: held-out accuracy against the overall-mean forecast."""

from pyspark.sql import functions as F

from revlens.plans import forecast
from revlens.sources import read_table
from tests.conftest import data_dir

DAY_MICROS = 86_400_000_000
START = 1_767_225_600 * 1_000_000  # 2026-01-01 00:00 UTC


def _events(spark):
    """Made-up purchases: loyal buyers buy every five days, lapsed buyers bought once early on."""
    rows = []
    for u in range(120):
        for day in range(0, 120, 5):
            rows.append((f"loyal{u}", "purchase", 50.0, START + day * DAY_MICROS + u))
            rows.append((f"loyal{u}", "page_view", None, START + day * DAY_MICROS + u + 1))
    for u in range(120):
        rows.append((f"lapsed{u}", "purchase", 50.0, START + (u % 20) * DAY_MICROS))
    rows.append(("someone", "page_view", None, START + 119 * DAY_MICROS))
    return spark.createDataFrame(rows, "user_pseudo_id string, event_name string, event_value_in_usd double, "
                                       "event_timestamp long")


def test_beats_mean_where_features_carry_signal(spark):
    ev = _events(spark)
    scores = forecast.holdout_scores(ev).first()
    assert scores["buyers"] > 30
    assert scores["model_rmse"] < 0.5 * scores["mean_rmse"]
    out = {r["user_pseudo_id"]: r for r in forecast.ltv_forecast(ev).collect()}
    assert len(out) == 240 and "someone" not in out
    assert min(out[f"loyal{u}"]["forecast_revenue"] for u in range(120)) > 200
    assert max(out[f"lapsed{u}"]["forecast_revenue"] for u in range(120)) < 50


def test_not_worse_than_mean_on_held_out_buyers(spark):
    ev = read_table(spark, data_dir("sf0.1"), "web_events")
    scores = forecast.holdout_scores(ev).first()
    assert scores["buyers"] > 50
    assert scores["model_rmse"] <= 1.05 * scores["mean_rmse"]


def test_every_buyer_gets_a_forecast(spark):
    ev = read_table(spark, data_dir("odd"), "web_events")
    out = forecast.ltv_forecast(ev)
    buyers = ev.where((F.col("event_name") == "purchase") & F.col("user_pseudo_id").isNotNull())
    assert out.count() == buyers.select("user_pseudo_id").distinct().count()
    assert out.where(F.col("forecast_revenue").isNull() | (F.col("forecast_revenue") < 0)).count() == 0


def test_accuracy_job_reports_held_out_errors(spark):
    row = forecast.run_ltv_forecast_accuracy(spark, data_dir("sf0.01")).first()
    assert row["buyers"] > 0 and row["model_rmse"] >= 0 and row["mean_rmse"] >= 0
    assert row["forecast_total"] >= 0 and row["actual_total"] >= 0
