"""Business listings: their delimited category text as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.plans.revenue import literal_pattern
from revlens.sources import read_table


def split_column(df: DataFrame, column: str, piece: str, separator: str = ";") -> DataFrame:
    """One row per piece of a delimited text column, in its place; all other columns are kept.

    The separator is literal text.  Pieces stay as typed, empty ones included; a
    row whose text is NULL or empty gives none.
    """
    pieces = F.explode(F.split(F.col(column), F.lit(literal_pattern(separator)), -1)).alias(piece)
    return df.where(F.col(column) != "").select(*(pieces if c == column else F.col(c) for c in df.columns))


def run_split_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category of each business listing."""
    return split_column(read_table(spark, base_dir, "business_reviews"), "categories", "category")
