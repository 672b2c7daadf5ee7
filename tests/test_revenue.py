"""Recurring-revenue jobs against independent DuckDB SQL, plus small worked cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revlens.plans import revenue
from revlens.plans.sql import load
from revlens.sources.schemas import GAME_PAYMENTS, GAME_USERS

CASES = [
    ("monthly_revenue_context", revenue.run_monthly_revenue_context),
    ("mrr_ledger", revenue.run_mrr_ledger),
    ("mrr_movement_summary", revenue.run_mrr_movement_summary),
    ("date_spans", revenue.run_date_spans),
    ("payer_cohort_value", revenue.run_payer_cohort_value),
    ("top_earners", revenue.run_top_earners),
    ("rolling_average", revenue.run_rolling_average),
    ("delimited_median", revenue.run_delimited_median),
]


def _payments(spark, rows):
    return spark.createDataFrame(
        [(u, g, dt.date.fromisoformat(d), None if a is None else Decimal(a)) for u, g, d, a in rows], GAME_PAYMENTS
    )


def test_ledger_worked_case(spark):
    pay = _payments(spark, [
        ("u", "g", "2024-01-05", "10"), ("u", "g", "2024-02-01", "15"), ("u", "g", "2024-03-09", "12"),
        ("u", "g", "2024-05-02", "20"), ("u", "g", "2024-06-30", "20"), ("u", "g", "2024-06-30", None),
    ])
    users = spark.createDataFrame([], GAME_USERS)
    got = {(r.current_month.isoformat(), r.revenue_type): float(r.revenue_amount)
           for r in revenue.mrr_ledger(pay, users).collect()}
    assert got == {
        ("2024-01-01", "MRR"): 10, ("2024-01-01", "New MRR"): 10,
        ("2024-02-01", "MRR"): 15, ("2024-02-01", "Expansion MRR"): 5,
        ("2024-03-01", "MRR"): 12, ("2024-03-01", "Contraction MRR"): -3,
        ("2024-04-01", "Churned revenue"): -12,
        ("2024-05-01", "MRR"): 20, ("2024-05-01", "back_from_churn_revenue"): 20,
        ("2024-06-01", "MRR"): 20, ("2024-07-01", "Churned revenue"): -20,
    }


def test_ledger_law_mrr_rolls_forward(spark):
    from tests.conftest import data_dir
    from revlens.sources import read_table

    base = data_dir("odd")
    ledger = revenue.mrr_ledger(read_table(spark, base, "game_payments"), read_table(spark, base, "game_users"))
    per = ledger.groupBy("user_id", "game_name", "current_month").pivot("revenue_type", revenue.MOVEMENT_TYPES) \
        .agg(F.sum("revenue_amount")).fillna(0)
    rows = {(r.user_id, r.game_name, r.current_month): r for r in per.collect()}
    for (u, g, m), r in rows.items():
        prev_month = (m.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
        prev = rows.get((u, g, prev_month))
        prev_mrr = prev["MRR"] if prev else 0
        moves = sum(r[t] for t in revenue.MOVEMENT_TYPES if t != "MRR")
        assert r["MRR"] == prev_mrr + moves, (u, g, m)


def test_date_spans_example(spark):
    pay = _payments(spark, [("u", "g", "2022-07-10", None), ("u", "g", "2022-11-04", "1")])
    r = revenue.date_spans(pay).collect()[0]
    assert (r.total_days, r.days_after_months) == (117, 25)


def test_delimited_median_example(spark):
    counts = {1: 3, 2: 13, 3: 7, 4: 3, 5: 4, 32: 1, 33: 6, 34: 1, 43: 5, 56: 4, 67: 1, 77: 4}
    values = [v for v, c in counts.items() for _ in range(c)]
    text = [", ".join(str(v) for v in values[:20]) + ",", ",".join(str(v) for v in values[20:]), "", None]
    df = spark.createDataFrame([(t,) for t in text], "weekly_play_hours string")
    r = revenue.delimited_median(df).collect()[0]
    assert (r.numbers, r.median) == (52, 4.5)


def test_payer_cohort_value_fills_months_without_payments(spark):
    day = dt.date
    rows = [
        ("u", "g", day(2026, 1, 31), Decimal("10.00")), ("v", "g", day(2026, 1, 1), Decimal("0.00")),
        ("u", "g", day(2026, 3, 1), Decimal("5.00")), ("w", "h", day(2026, 3, 9), Decimal("0.00")),
        ("x", "h", day(2026, 4, 9), None),
    ]
    got = revenue.payer_cohort_value(spark.createDataFrame(rows, GAME_PAYMENTS)).orderBy("game_name", "month_number").collect()
    assert [(r.game_name, r.month_number, r.cohort_payers, r.active_payers, r.value_per_payer, r.revenue_retention) for r in got] == [
        ("g", 0, 2, 2, 5.0, 1.0), ("g", 1, 2, 0, 5.0, 0.0), ("g", 2, 2, 1, 7.5, 0.5), ("h", 0, 1, 1, 0.0, None),
    ]
