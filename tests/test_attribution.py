"""Purchase paths, channel credit and abandoned carts against DuckDB, with their laws."""

import re

import pytest
from pyspark.sql import functions as F

from revlens.plans import attribution
from revlens.plans.sql import load
from revlens.sources import read_table
from tests.conftest import DATASETS, check_against_sql, data_dir

CASES = [
    ("purchase_paths", attribution.run_purchase_paths),
    ("channel_credit", attribution.run_channel_credit),
    ("abandoned_carts", attribution.run_abandoned_carts),
]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name,run", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, run, dataset):
    assert check_against_sql(spark, run, load(name), dataset, tol=1e-6).count() > 0


def test_paths_and_credit_add_up(spark):
    ev = read_table(spark, data_dir("odd"), "web_events")
    bought = ev.where("event_name = 'purchase' AND user_pseudo_id IS NOT NULL")
    n, buyers, revenue = bought.agg(F.count("*"), F.count_distinct("user_pseudo_id"), F.sum("ecommerce.purchase_revenue")).first()
    assert attribution.purchase_paths(ev).agg(F.sum("buyers")).first()[0] == buyers
    credit = attribution.channel_credit(ev).agg(F.sum("purchases"), F.sum("revenue"), F.sum("last_touch_revenue")).first()
    assert tuple(credit) == pytest.approx((n, revenue, revenue))


def _visits(spark, rows):
    """Made-up events: (user, session, time, name, page)."""
    made = spark.createDataFrame(rows, "user_pseudo_id string, session long, event_timestamp long, event_name string, page string")
    params = F.expr("""array(
        named_struct('key', 'ga_session_id', 'value', named_struct('string_value', CAST(NULL AS STRING), 'int_value', session)),
        named_struct('key', 'page_location', 'value', named_struct('string_value', page, 'int_value', CAST(NULL AS BIGINT))))""")
    return made.select("user_pseudo_id", "event_timestamp", "event_name", params.alias("event_params"))


def test_what_follows_the_first_purchase_is_not_in_its_path(spark):
    ev = _visits(spark, [
        ("a", 1, 10, "page_view", "http://x/?utm_source=mail"), ("a", 2, 20, "page_view", "http://x/"), ("a", 2, 30, "purchase", "http://x/"),
        ("a", 2, 31, "page_view", "http://x/?utm_source=late"), ("a", 3, 40, "purchase", "http://x/?utm_source=ads"), ("b", 4, 5, "page_view", "http://x/"),
    ])
    assert [tuple(r) for r in attribution.purchase_paths(ev).collect()] == [("mail > (direct)", 1, 100.0)]


def test_events_are_summed_up_before_they_are_shuffled(spark, capsys):
    ev = read_table(spark, data_dir("sf0.01"), "web_events")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        attribution.purchase_paths(ev).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = re.findall(r"\) Exchange\s*\nInput[^:]*: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not [columns for columns in shuffled if "event_params" in columns]
