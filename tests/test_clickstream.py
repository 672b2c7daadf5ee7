"""Clickstream KPIs and audits against independent DuckDB SQL."""

import pytest

from revlens.plans import clickstream
from revlens.plans.sql import load
from tests.conftest import DATASETS, check_against_sql, data_dir, duck

CASES = [
    ("period_kpis", clickstream.run_period_kpis),
    ("purchase_count_audit", clickstream.run_purchase_count_audit),
    ("customer_activity_split", clickstream.run_customer_activity_split),
    ("purchase_extremes", clickstream.run_purchase_extremes),
    ("distinct_users", clickstream.run_distinct_users),
    ("event_counts", clickstream.run_event_counts),
    ("missing_session_audit", clickstream.run_missing_session_audit),
    ("param_slot_audit", clickstream.run_param_slot_audit),
    ("country_summary", clickstream.run_country_summary),
    ("user_purchases", clickstream.run_user_purchases),
    ("user_event_counts", clickstream.run_user_event_counts),
    ("user_item_revenue", clickstream.run_user_item_revenue),
    ("average_order_value", clickstream.run_average_order_value),
    ("top_users_by_purchases", clickstream.run_top_users_by_purchases),
    ("top_users_by_revenue", clickstream.run_top_users_by_revenue),
    ("event_extract", clickstream.run_event_extract),
]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name,run", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, run, dataset):
    df = check_against_sql(spark, run, load(name), dataset)
    assert df.count() > 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_users_approx_within_bound(spark, dataset):
    base = data_dir(dataset)
    got = {r.day: r.users for r in clickstream.run_distinct_users_approx(spark, base).collect()}
    _, exact = duck(
        "SELECT DATE '1970-01-01' + CAST(floor(event_timestamp / 86400000000) AS INTEGER) AS day, "
        "count(DISTINCT user_pseudo_id) FROM web_events GROUP BY ROLLUP (1)", base)
    want = {d: n for d, n in exact}
    assert set(got) == set(want)
    for day, n in want.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("dataset", DATASETS)
def test_client_card(spark, dataset):
    df = check_against_sql(spark, clickstream.run_client_card, load("client_card"), dataset)
    assert df.count() > 0
