"""Products bought together, control stores and drivers of sales, against DuckDB and small worked cases."""

import datetime
import math

import pytest

from revlens.plans import baskets
from revlens.plans.sql import load
from tests.conftest import DATASETS, check_against_sql

CASES = [
    ("product_affinity", baskets.run_product_affinity, 1e-9),
    ("store_control_match", baskets.run_store_control_match, 1e-4),
    ("sales_change_drivers", baskets.run_sales_change_drivers, 0.0100001),
]
TX = "store_nbr long, lylty_card_nbr long, prod_nbr long, prod_qty long, tot_sales double, sale_date date"


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name,run,tol", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, run, tol, dataset):
    assert check_against_sql(spark, run, load(name), dataset, tol).count() > 0


def test_large_baskets_are_counted_in_blocks(spark):
    """One card bought all products, and so is cut into many blocks; no pair is lost."""
    rows = [(1, 1, p, 1, 1.0, None) for p in range(40)] + [(1, 2, p, 1, 1.0, None) for p in (3, 7, 7)]
    got = {(r.prod_nbr, r.other_prod_nbr): r for r in baskets.product_affinity(spark.createDataFrame(rows, TX), block_rows=3).collect()}
    assert len(got) == 40 * 39
    assert {k for k, r in got.items() if r.cards_both == 2} == {(3, 7), (7, 3)}
    assert got[3, 7].support == 1 and got[3, 5].confidence == 0.5 and got[5, 3].lift == 1


def _day(month):
    return datetime.date(2024, month, 5)


def test_control_stores_in_blocks(spark):
    """Stores 1, 2 and 4 move alike, 3 against them; 5 never changes and has no control."""
    sales = {1: [1, 2, 3], 2: [2, 4, 6], 3: [3, 2, 1], 4: [10, 20, 30], 5: [7, 7, 7]}
    rows = [(s, 1, 1, 1, float(v), _day(m + 1)) for s, months in sales.items() for m, v in enumerate(months)]
    for block_rows in (1, 100):
        got = {r.store_nbr: r for r in baskets.store_control_match(spark.createDataFrame(rows, TX), block_rows).collect()}
        assert {s: (r.control_store_nbr, r.correlation) for s, r in got.items()} == {1: (2, 1), 2: (1, 1), 3: (1, -1), 4: (1, 1)}
        assert got[1].sales_ratio == 2


def test_effects_add_up(spark):
    rows = [(1, 1, 1, 2, 10.0, _day(1)), (1, 1, 1, 3, 18.0, _day(2)), (1, 2, 1, 3, 18.0, _day(2)), (1, 1, 1, 1, 4.0, _day(4))]
    got = {r.month.month: r for r in baskets.sales_change_drivers(spark.createDataFrame(rows, TX)).collect()}
    assert (got[2].sales, got[2].previous_sales, got[2].change) == (36, 10, 26)
    assert got[2].customers_effect == pytest.approx(26 / math.log(3.6) * math.log(2), abs=0.01)
    assert got[2].customers_effect + got[2].volume_effect + got[2].price_effect == pytest.approx(26, abs=0.02)
    assert (got[3].sales, got[3].change, got[3].price_effect) == (0, -36, None) and got[4].customers_effect is None
