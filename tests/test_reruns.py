"""Jobs that are run again: changed batches, rows without a shard date, earlier published tables."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from revlens.plans import ledger_refresh, revenue
from revlens.sources import ingest
from revlens.sources.schemas import GAME_PAYMENTS, GAME_USERS, WEB_EVENTS
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def test_changed_batch_replaces_all_it_held(spark):
    users = spark.createDataFrame([("u1", "en", False, 30, None)], GAME_USERS)
    old = spark.createDataFrame([(f"u{i}", "g", dt.date(2025, 1 + i % 3, 5), Decimal(i + 1)) for i in range(30)], GAME_PAYMENTS)
    new = spark.createDataFrame([(f"u{i}", "g", dt.date(2025, 2 + i % 3, 5), Decimal(i + 2)) for i in range(25, 32)], GAME_PAYMENTS)
    folder = tempfile.mkdtemp(prefix="ledger-store-")
    ledger_refresh.merge_payments(spark, folder, old, users, "batch")
    got = ledger_refresh.merge_payments(spark, folder, new, users, "batch")
    fresh = ledger_refresh.merge_payments(spark, tempfile.mkdtemp(prefix="ledger-store-"), new, users, "batch")
    assert _rows(got) == _rows(fresh) and got.count() > 0


def test_rows_without_a_date_reach_quarantine_once(spark):
    events = spark.createDataFrame([{"event_name": "page_view", "event_timestamp": 1_767_225_600_000_000}] * 3, WEB_EVENTS)
    folder = tempfile.mkdtemp(prefix="ingest-")
    for _ in range(2):
        ingest.ingest_events(spark, events, folder)
    assert spark.read.parquet(f"{folder}/quarantine").count() == 3
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/finished").select("written", "quarantined").collect()] == [(0, 3)]


def test_earlier_ledger_stays_readable(spark):
    first = revenue.run_mrr_ledger(spark, data_dir("odd"))
    total = first.agg(F.count("*")).first()[0]
    revenue.run_mrr_ledger(spark, data_dir("sf0.001"))
    assert first.count() == total
