"""Readers for the input tables.

A table lives at ``<base_dir>/<name>.parquet``: either one file or a folder of
files, possibly partitioned (the clickstream by ``event_date``).  Reading with
the declared schema keeps Parquet column pruning and filter pushdown intact:
Catalyst pushes the projections and predicates of each analysis into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revlens.session import prepare
from revlens.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    prepare(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_delimited(spark: SparkSession, path: str, name: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Read a delimited text export of an input table with its declared schema.

    Text is kept exactly as delivered (no trimming), malformed lines fail the
    read instead of turning into NULLs, and the result has the same columns
    and types as the Parquet table of the same name.
    """
    prepare(spark)
    return (
        spark.read.schema(SCHEMAS[name])
        .option("header", header)
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
