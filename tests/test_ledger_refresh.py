"""Merging payment batches into a stored ledger, on small built rows."""

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

from revlens.plans import ledger_refresh, revenue
from revlens.sources.schemas import GAME_PAYMENTS, GAME_USERS


def _payments(spark, rows):
    return spark.createDataFrame(
        [(u, g, dt.date.fromisoformat(d), None if a is None else Decimal(a)) for u, g, d, a in rows], GAME_PAYMENTS
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _files(folder, bucket):
    return sorted(glob.glob(os.path.join(folder, "ledger", f"bucket={bucket}", "*.parquet")))


def test_late_posting_replaces_churn_and_leaves_other_pairs(spark):
    users = spark.createDataFrame([("u1", "en", False, 30, None), ("u2", "de", True, 41, None)], GAME_USERS)
    loaded = _payments(spark, [
        ("u1", "g", "2025-01-05", "10.00"),
        ("u1", "g", "2025-03-05", "12.00"),
        ("u2", "g", "2025-01-09", "5.00"),
        ("u2", "g", "2025-01-20", None),
    ])
    # A payment for February arrives after March was loaded.
    late = _payments(spark, [("u1", "g", "2025-02-11", "10.00")])
    folder = tempfile.mkdtemp(prefix="ledger-store-")
    first = ledger_refresh.merge_payments(spark, folder, loaded, users, "first", buckets=16)
    assert ("2025-02-01", "Churned revenue") in {(str(r["current_month"]), r["revenue_type"]) for r in
                                                  first.where("user_id = 'u1'").collect()}
    u2_bucket = spark.createDataFrame([("u2", "g")], "user_id string, game_name string").select(
        ledger_refresh.pair_bucket(16)).first()[0]
    u1_bucket = spark.createDataFrame([("u1", "g")], "user_id string, game_name string").select(
        ledger_refresh.pair_bucket(16)).first()[0]
    before = _files(folder, u2_bucket)

    merged = ledger_refresh.merge_payments(spark, folder, late, users, "second", buckets=16)
    want = revenue.mrr_ledger(loaded.unionByName(late), users)
    assert _rows(merged) == _rows(want)
    u1 = {(str(r["current_month"]), r["revenue_type"]) for r in merged.where("user_id = 'u1'").collect()}
    assert ("2025-02-01", "Churned revenue") not in u1 and ("2025-03-01", "Expansion MRR") in u1
    if u1_bucket != u2_bucket:
        assert _files(folder, u2_bucket) == before

    again = ledger_refresh.merge_payments(spark, folder, late, users, "second", buckets=16)
    assert _rows(again) == _rows(want)


def test_bucket_count_is_fixed_by_the_store(spark):
    users = spark.createDataFrame([("u1", "en", False, 30, None)], GAME_USERS)
    pay = _payments(spark, [("u1", "g", "2025-01-05", "10.00")])
    folder = tempfile.mkdtemp(prefix="ledger-store-")
    ledger_refresh.merge_payments(spark, folder, pay, users, "first", buckets=8)
    assert ledger_refresh.store_buckets(spark, folder) == 8
    ledger_refresh.merge_payments(spark, folder, pay, users, "first")
    try:
        ledger_refresh.merge_payments(spark, folder, pay, users, "first", buckets=4)
    except ValueError:
        pass
    else:
        raise AssertionError("a different bucket count was accepted")
