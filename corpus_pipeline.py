"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

``run(spark, folder)`` reads ``documents.parquet`` with ``labels.parquet`` and
``benchmark.parquet`` beside it and returns the shard of every document that
stays.  Each stage takes the documents its predecessor kept and decides on them
alone; between stages they are stored in the shared folder, so a lost executor
costs the current stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from revlens.llm import decontaminate, near_dedup, quality, sharding, source_mix
from revlens.session import output_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop abusive and poor documents, by a model of the rated ones."""
    return quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with 80 % of their five-word shingles in common."""
    return near_dedup.keep_one_of_each(docs, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample towards tempered shares of source, language and topic."""
    return source_mix.sample_to_targets(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its shard and its place there."""
    return sharding.assign_shards(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the last one's rows."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = output_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
