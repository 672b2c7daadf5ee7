"""Physical-plan checks: work stays in the JVM, no pairwise joins, and scans are pruned."""

import datetime
import inspect

import pytest

from revlens.plans import  clickstream, revenue, weekly
from revlens.sources import ingest, read_table
from tests.conftest import data_dir
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shard_range_reaches_the_scan(spark):
    ev = read_table(spark, data_dir("sf0.01"), "web_events")
    plan = _plan(clickstream.event_counts(ev, "20260201", "20260210"))
    assert "PushedFilters: [IsNotNull(event_date), GreaterThanOrEqual(event_date,20260201)" in plan


def test_scan_reads_only_used_columns(spark):
    ev = read_table(spark, data_dir("sf0.01"), "web_events")
    plan = _plan(clickstream.distinct_users(ev))
    assert "ReadSchema: struct<user_pseudo_id:string>" in plan


def _fact_scans(df, table: str) -> int:
    return _plan(df).count(f"/{table}.parquet]")


def test_ledger_and_dashboards_scan_their_fact_table_once(spark):
    base = data_dir("sf0.01")
    ev = read_table(spark, base, "web_events")
    ledger = revenue.mrr_ledger(read_table(spark, base, "game_payments"), read_table(spark, base, "game_users"))
    assert _fact_scans(ledger, "game_payments") == 1
    assert _fact_scans(clickstream.period_kpis(ev), "web_events") <= 1
    assert _fact_scans(weekly.weekly_dashboard(ev), "web_events") <= 1


def test_shard_range_reads_only_its_folders_of_ingested_events(spark, tmp_path):
    raw = read_table(spark, data_dir("odd"), "web_events")
    ingest.ingest_events(spark, raw, str(tmp_path), last="20260210")
    stored = clickstream.in_shards(ingest.read_ingested(spark, str(tmp_path)), "20260201", "20260203")
    filters = _plan(stored).split("PartitionFilters: ")[1].split("]")[0]
    assert "event_day" in filters and ">= 2026-02-01" in filters and "<= 2026-02-03" in filters
    assert {r[0] for r in stored.select("event_day").distinct().collect()} == {datetime.date(2026, 2, d) for d in (1, 2, 3)}
    assert stored.count() == clickstream.in_shards(raw, "20260201", "20260203").count()


@pytest.fixture
def small_partitions(spark):
    """Settings under which a partition of a few hundred KB counts as skewed."""
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)
