"""Tables kept current by shard: any order of arrival, repeats, stops and corrected shards give the full table."""

import datetime

import pytest
from pyspark.sql import functions as F
from revlens.plans import  sessions
from revlens.plans.sql import load
from revlens.sources import read_table
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark


@pytest.fixture(scope="module")
def events(spark):
    return read_table(spark, data_dir("odd"), "web_events").cache()


@pytest.fixture(scope="module")
def deliveries(events):
    """The shards in three deliveries, mixed up, with a few shards in two of them."""
    turn = F.pmod(F.xxhash64("event_date"), F.lit(5))
    return [events.where(turn.isin(own)) for own in ([3, 0], [1, 3], [4, 2])]


def same(got, want, tol=1e-6):
    assert_same_rows(rows_of_spark(got), rows_of_spark(want) if hasattr(want, "collect") else want, tol)


def test_sessions_of_all_shards_at_once(spark):
    for dataset in ("sf0.01", "odd"):
        table = sessions.run_session_facts(spark, data_dir(dataset))
        columns, want = duck(load("session_facts"), data_dir(dataset))
        assert table.columns == columns
        same(table, want)
        same(sessions.run_session_facts(spark, data_dir(dataset)), want)


def test_sessions_shard_by_shard(events, deliveries, tmp_path):
    want = rows_of_spark(sessions.update_session_facts(events, f"{tmp_path}/once"))
    for part in deliveries:
        got = sessions.update_session_facts(part, f"{tmp_path}/steps")
    same(got, want)


def test_a_corrected_shard_replaces_the_old_one(events, tmp_path):
    day = events.groupBy("event_date").count().orderBy(F.desc("count")).first()[0]
    corrected = events.where((F.col("event_date") != day) | (F.col("event_name") == "purchase"))
    sessions.update_session_facts(events, f"{tmp_path}/a")
    same(sessions.update_session_facts(corrected.where(F.col("event_date") == day), f"{tmp_path}/a", resent=True), sessions.update_session_facts(corrected, f"{tmp_path}/b"))
