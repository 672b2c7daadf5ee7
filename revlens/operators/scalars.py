"""Attach whole-table aggregates to rows.

A SQL window with an empty ``OVER ()`` moves every row into one task.  The
same result comes from computing the aggregate once (a partial aggregation on
every executor, then a merge of one row per task) and handing its values to
every task as a scalar subquery: Spark runs the one-row aggregate as its own
job before the main one and places the values in each task's projection, so
the rows of ``df`` are neither joined nor shuffled.  The aggregate is packed
into one struct, so it runs once however many of its fields are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of the one-row ``totals`` (a global ``agg``) to every row of ``df``.

    Fields are NULL when ``totals`` has no row.
    """
    packed = totals.select(F.struct(*totals.columns).alias("_totals")).scalar()
    return df.select("*", *[packed[c].alias(c) for c in totals.columns])
