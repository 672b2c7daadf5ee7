"""The daily clickstream counts kept by the stream equal the counts over the whole table."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from revlens.sources import read_table
from revlens.streaming import daily_counts
from tests.conftest import DATASETS, assert_same_rows, data_dir, duck, rows_of_spark

SQL = open(os.path.join(os.path.dirname(daily_counts.__file__), "web_events_daily_stream.sql")).read()


@pytest.mark.parametrize("dataset", DATASETS)
def test_single_pass_matches_reference_sql(spark, dataset):
    base = data_dir(dataset)
    folder = tempfile.mkdtemp(prefix="daily-")
    got = daily_counts.run_daily_stream(spark, f"{base}/web_events.parquet", folder)
    cols, want = duck(SQL, base)
    assert got.columns == cols
    assert_same_rows(rows_of_spark(got), want)


def test_late_files_in_any_order_and_restart(spark):
    events = read_table(spark, data_dir("odd"), "web_events").where(
        F.col("event_date").between("20260110", "20260116")
    )
    landing = tempfile.mkdtemp(prefix="landing-")
    shards = sorted(r[0] for r in events.select("event_date").distinct().collect())
    # Files land newest first; each shard's file also holds rows stamped days earlier.
    for i, shard in enumerate(reversed(shards[1:])):
        events.where(F.col("event_date") == shard).coalesce(1).write.parquet(f"{landing}/part_{i}")
    folder = tempfile.mkdtemp(prefix="daily-")
    daily_counts.run_daily_stream(spark, f"{landing}/*", folder, max_files_per_trigger=1)
    partial = events.where(F.col("event_date") != shards[0])
    assert_same_rows(
        rows_of_spark(daily_counts.read_daily(spark, folder)), rows_of_spark(daily_counts.daily_counts(partial))
    )

    # The oldest shard arrives last; the restart revises the days it touches.
    events.where(F.col("event_date") == shards[0]).coalesce(1).write.parquet(f"{landing}/part_late")
    got = daily_counts.run_daily_stream(spark, f"{landing}/*", folder, max_files_per_trigger=1)
    want = rows_of_spark(daily_counts.daily_counts(events))
    assert_same_rows(rows_of_spark(got), want)

    # Replaying a finished batch changes nothing.
    batches = sorted(int(p.split("=")[1]) for p in os.listdir(f"{folder}/partials") if p.startswith("batch="))
    assert len(batches) == len(shards)
    daily_counts.apply_batch(events.where(F.col("event_date") == shards[0]), 10_000, folder)
    daily_counts.apply_batch(events.where(F.col("event_date") == shards[0]), 10_000, folder)
    doubled = events.unionByName(events.where(F.col("event_date") == shards[0]))
    assert_same_rows(
        rows_of_spark(daily_counts.read_daily(spark, folder)), rows_of_spark(daily_counts.daily_counts(doubled))
    )
