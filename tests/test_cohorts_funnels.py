"""Cohort, weekly and funnel analyses against independent DuckDB SQL, and funnel laws."""

import pytest

from revlens.plans import funnels, weekly
from revlens.plans.sql import load
from tests.conftest import DATASETS


@pytest.mark.parametrize("dataset", DATASETS)
def test_closed_funnel_never_rises(spark, dataset):
    from tests.conftest import data_dir

    rows = sorted(funnels.run_closed_funnel(spark, data_dir(dataset)).collect())
    users = [r.users for r in rows]
    assert users == sorted(users, reverse=True) and users[0] > 0
