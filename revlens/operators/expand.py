"""Repeat rows by a count without putting a hot row in one task.

Generating ``n`` copies of a row with ``explode(sequence(...))`` produces all
of them in the task that holds the row; a row repeated a third of the table
would make that task write a third of the output.  Here each row is first cut
into chunks of at most ``chunk`` copies (one small row per chunk), the chunk
rows are spread evenly over tasks by a round-robin shuffle, and only then is
each chunk expanded.  What is shuffled is one row per chunk, never the copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1_000_000


def expand_counts(df: DataFrame, count: str, index: str = "copy", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Each row ``count`` times (none when ``count`` < 1), with the 0-based copy number in ``index``.

    The ``count`` column is kept; the output has the input columns plus ``index``.
    """
    n = F.col(count).cast("long")
    size = F.lit(chunk).cast("long")
    chunks = df.where(n >= 1).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / size).cast("long")))
    )
    spread = chunks.repartition(chunks.sparkSession.sparkContext.defaultParallelism)
    first = F.col("_chunk") * size
    last = F.least(first + size, n) - 1
    return spread.withColumn(index, F.explode(F.sequence(first, last))).drop("_chunk")
