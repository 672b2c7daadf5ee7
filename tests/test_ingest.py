"""Validated, resumable clickstream ingest."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revlens.sources import ingest, read_table
from tests.conftest import DATASETS, assert_same_rows, data_dir, duck, rows_of_spark

SQL = open(os.path.join(os.path.dirname(ingest.__file__), "ingest_web_events.sql")).read()


@pytest.mark.parametrize("dataset", DATASETS)
def test_counts_match_reference_sql(spark, dataset):
    base = data_dir(dataset)
    folder = tempfile.mkdtemp(prefix="ingest-")
    got = ingest.ingest_events(spark, read_table(spark, base, "web_events"), folder)
    cols, want = duck(SQL, base)
    assert got.columns == cols
    assert_same_rows(rows_of_spark(got), want)
    loaded = ingest.read_ingested(spark, folder)
    assert loaded.count() == read_table(spark, base, "web_events").count()


def test_quarantine_rerun_and_resume(spark):
    source = read_table(spark, data_dir("odd"), "web_events").where(
        F.col("event_date").isin("20260110", "20260111", "20260112")
    )
    # Made-up defects for the test: an impossible date, a blank name and a missing timestamp.
    bad = source.limit(30).withColumn("_i", F.monotonically_increasing_id())
    bad = bad.select(
        F.when(F.col("_i") % 3 == 0, F.lit("20260230")).otherwise(F.col("event_date")).alias("event_date"),
        F.when(F.col("_i") % 3 == 2, F.lit(None).cast("long")).otherwise(F.col("event_timestamp")).alias(
            "event_timestamp"
        ),
        F.when(F.col("_i") % 3 == 1, F.lit("")).otherwise(F.col("event_name")).alias("event_name"),
        *[c for c in source.columns if c not in ("event_date", "event_timestamp", "event_name")],
    ).select(*source.columns)
    staged = tempfile.mkdtemp(prefix="ingest-src-")
    source.unionByName(bad).write.mode("overwrite").parquet(f"{staged}/web_events.parquet")
    events = read_table(spark, staged, "web_events")
    total = events.count()

    clean = tempfile.mkdtemp(prefix="ingest-clean-")
    once = sorted(tuple(r) for r in ingest.ingest_events(spark, events, clean).collect())
    assert sum(w + q for _, w, q in once) == total
    assert dict((d, q) for d, _, q in once)["20260230"] == 10
    reasons = {r["reason"] for r in spark.read.parquet(f"{clean}/quarantine").collect()}
    assert len(reasons) == 3
    rows = sorted(map(str, ingest.read_ingested(spark, clean).collect()))

    # A rerun changes nothing.
    assert sorted(tuple(r) for r in ingest.ingest_events(spark, events, clean).collect()) == once
    assert sorted(map(str, ingest.read_ingested(spark, clean).collect())) == rows

    # Resume in steps: one shard first, then the rest.
    stepped = tempfile.mkdtemp(prefix="ingest-steps-")
    ingest.ingest_events(spark, events, stepped, first="20260110", last="20260110")
    assert sorted(tuple(r) for r in ingest.ingest_events(spark, events, stepped).collect()) == once
    assert sorted(map(str, ingest.read_ingested(spark, stepped).collect())) == rows

    # A stop after the data was written but before the shards were recorded.
    stopped = tempfile.mkdtemp(prefix="ingest-stop-")
    shutil.copytree(f"{clean}/events", f"{stopped}/events")
    assert sorted(tuple(r) for r in ingest.ingest_events(spark, events, stopped).collect()) == once
    assert sorted(map(str, ingest.read_ingested(spark, stopped).collect())) == rows


def test_rows_are_written_as_they_arrive_and_not_sorted(spark, tmp_path):
    days = ["20260110", "20260111"]
    made = spark.range(0, 600, 1, 1).select(
        F.get(F.array(*map(F.lit, days)), (F.col("id") % 2).cast("int")).alias("event_date"), (1000 - F.col("id")).alias("event_timestamp"), F.lit("page_view").alias("event_name")
    )
    before = spark.conf.get(ingest.OPEN_FILES_KEY)
    ingest.ingest_events(spark, made, str(tmp_path))
    assert spark.conf.get(ingest.OPEN_FILES_KEY) == before
    for i, day in enumerate(("2026-01-10", "2026-01-11")):
        (file,) = (tmp_path / f"events/event_day={day}").glob("*.parquet")
        assert pq.read_table(file, columns=["event_timestamp"], partitioning=None)["event_timestamp"].to_pylist() == [1000 - n for n in range(i, 600, 2)]
