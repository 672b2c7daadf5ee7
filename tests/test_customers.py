"""Buyer-level analyses against independent DuckDB SQL."""

import pytest

from revlens.plans import customers
from revlens.plans.sql import load
from tests.conftest import DATASETS, check_against_sql

CASES = [
    ("rfm_features", customers.run_rfm_features),
    ("ltv_concentration", customers.run_ltv_concentration),
    ("pareto_share", customers.run_pareto_share),
    ("buyer_mix_by_country", customers.run_buyer_mix_by_country),
    ("buyer_mix_by_device", customers.run_buyer_mix_by_device),
    ("time_to_first_purchase", customers.run_time_to_first_purchase),
]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name,run", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, run, dataset):
    df = check_against_sql(spark, run, load(name), dataset)
    assert df.count() > 0
