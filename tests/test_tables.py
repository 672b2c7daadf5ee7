"""Stored, concurrent and clustered table writes."""

import tempfile

import pytest
from pyspark.sql import functions as F

from revlens.operators.tables import materialize, publish, write_tables


def test_concurrent_writes_store_every_table_and_raise_failures(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    builds = [(lambda n=n: spark.range(n).withColumn("sq", F.col("id") * F.col("id")), f"{folder}/t{n}") for n in (3, 5, 7)]
    write_tables(builds)
    assert [spark.read.parquet(f"{folder}/t{n}").count() for n in (3, 5, 7)] == [3, 5, 7]

    def broken():
        raise RuntimeError("made-up failure for the test")

    with pytest.raises(RuntimeError):
        write_tables([(lambda: spark.range(2), f"{folder}/ok"), (broken, f"{folder}/bad")])


def test_materialize_and_publish_keep_rows(spark):
    df = spark.range(50).withColumn("day", F.date_add(F.lit("2026-01-01").cast("date"), (F.col("id") % 5).cast("int")))
    assert sorted(materialize(df).collect()) == sorted(df.collect())
    folder = tempfile.mkdtemp(prefix="publish-")
    stored = publish(df, f"{folder}/by_day", partition_by=["day"])
    assert stored.columns == df.columns and sorted(stored.collect()) == sorted(df.collect())
    clustered = publish(df, f"{folder}/clustered", cluster_by=["day", "id"])
    assert sorted(clustered.collect()) == sorted(df.collect())
