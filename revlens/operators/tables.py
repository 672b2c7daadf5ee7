"""Writing and reading back job output tables.

Jobs that publish a table write it under the shared folder and return the
table read back from storage, so the caller's DataFrame no longer carries the
lineage of the computation and the returned rows are exactly the stored ones.
Writes overwrite the whole target, so a rerun gives the same table.

Layout: with clustering columns, rows are range-partitioned on the partition
columns followed by the clustering columns before the write.  Each task then
holds one contiguous slice of the key range, so it writes into one or two
partition folders instead of all of them (no small-file explosion), a large
partition value is still spread over several tasks, and the Parquet min/max
statistics of each file cover a narrow range that filters on the clustering
columns can skip.  That costs a shuffle, worth it for tables that come out of
a shuffle mixed across partition values (aggregates, ledgers).  Without
clustering columns, rows stay in their tasks and are only sorted by the
partition columns: for data already arriving in partition order, such as
daily clickstream shards, each task writes one or two folders with no
shuffle at all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from revlens.session import shared_dir


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as Parquet, optionally in partition folders and clustered by key ranges."""
    keys = [*partition_by, *cluster_by]
    if cluster_by:
        writer_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    elif partition_by:
        writer_df = df.sortWithinPartitions(*partition_by)
    else:
        writer_df = df
    writer = writer_df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written table with the schema and column order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def publish(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to ``path`` (overwriting) and return the stored table."""
    write_table(df, path, partition_by, cluster_by)
    return read_back(df.sparkSession, path, df)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and return the stored rows.

    Used where several consumers derive from one aggregate (a table and its
    total, two rankings of the same sums): without it, each consumer whose
    columns differ after pruning recomputes the aggregate from a new scan of
    the input.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def apart(df: DataFrame) -> DataFrame:
    """``df`` without its partitioning, so that a join on its grouping key can split hot keys.

    A table grouped by the join key is already partitioned by it; Spark then sends
    only the other side there, one task for each key, and cannot split a hot one.
    Spreading the grouped table first (it has one row per key) makes the join
    shuffle both sides itself, and adaptive execution splits what is skewed.
    """
    return df.hint("rebalance")


def write_tables(builds: Sequence[tuple[Callable[[], DataFrame], str]], parallel: int = 4) -> None:
    """Build and write several independent tables as concurrent Spark jobs.

    ``builds`` pairs a function returning the DataFrame with its target path.
    Each table is built and written in its own thread, so the scheduler runs
    the tasks of small, independent writes side by side instead of leaving
    most task slots idle while they run one after another.  Building happens
    in the thread too, since some tables run jobs while they are built.
    """
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(lambda b=build, p=path: write_table(b(), p)) for build, path in builds]
        for future in futures:
            future.result()
