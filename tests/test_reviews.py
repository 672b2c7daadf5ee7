"""Category rows of business listings."""

import pytest

from revlens.plans import reviews
from revlens.plans.sql import load
from tests.conftest import DATASETS, check_against_sql


@pytest.mark.parametrize("dataset", DATASETS)
def test_matches_reference_sql(spark, dataset):
    assert check_against_sql(spark, reviews.run_split_categories, load("split_categories"), dataset).count() > 0


def test_separator_is_literal_and_other_columns_stay(spark):
    df = spark.createDataFrame([(1, "a|b||", 2.5), (2, None, 1.0), (3, "", 1.0)], "id int, names string, stars double")
    got = [tuple(r) for r in reviews.split_column(df, "names", "name", "|").collect()]
    assert got == [(1, "a", 2.5), (1, "b", 2.5), (1, "", 2.5), (1, "", 2.5)]
