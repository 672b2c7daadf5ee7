"""Retail preparation, profiling and rankings against independent DuckDB SQL and worked cases."""

import tempfile

import pytest

from revlens.plans import retail
from revlens.plans.sql import load
from revlens.sources.schemas import RETAIL_TXNS
from tests.conftest import DATASETS, assert_same_rows, data_dir, duck, rows_of_spark

CASES = [
    ("retail_prepare_transactions", retail.run_retail_prepare_transactions),
    ("duplicate_rows", retail.run_duplicate_rows),
    ("sales_by_segment", retail.run_sales_by_segment),
    ("top_products_by_frequency", retail.run_top_products_by_frequency),
    ("product_sales_rank", retail.run_product_sales_rank),
    ("top_customers", retail.run_top_customers),
    ("customer_transactions", retail.run_customer_transactions),
    ("store_sales_rank", retail.run_store_sales_rank),
    ("daily_sales", retail.run_daily_sales),
    ("monthly_seasonality", retail.run_monthly_seasonality),
    ("weighted_median", retail.run_weighted_median),
    ("above_average_rate", retail.run_above_average_rate),
    ("assign_row_ids", retail.run_assign_row_ids),
    ("table_profile", retail.run_table_profile),
    ("column_cardinality", retail.run_column_cardinality),
    ("join_key_audit", retail.run_join_key_audit),
    ("retail_sales_report", retail.run_retail_sales_report),
]


@pytest.mark.parametrize("dataset", DATASETS)
def test_largest_transactions(spark, dataset):
    base = data_dir(dataset)
    got = retail.run_largest_transactions(spark, base)
    assert got.columns == retail.TX_COLUMNS
    rows = rows_of_spark(got)
    _, tx = duck(load("retail_prepare_transactions"), base)
    want = sorted((r[8] for r in tx), reverse=True)[:15]
    assert sorted((r[8] for r in rows), reverse=True) == want
    assert set(rows) <= set(tx)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approximate_profile(spark, dataset):
    base = data_dir(dataset)
    exact = {r[0]: r for r in rows_of_spark(retail.run_table_profile(spark, base))}
    approx = retail.run_table_profile_approx(spark, base)
    assert approx.columns == retail.PROFILE_COLUMNS
    values = {
        c: sorted(v for (v,) in duck(f"SELECT CAST({c} AS DOUBLE) FROM retail_txns WHERE {c} IS NOT NULL", base)[1])
        for c in retail.NUMERIC_COLUMNS
    }
    for row in rows_of_spark(approx):
        col = row[0]
        assert_same_rows([row[:7] + row[10:]], [exact[col][:7] + exact[col][10:]])
        vals, n = values[col], len(values[col])
        for q, got in zip((0.25, 0.5, 0.75), row[7:10]):
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks, f"{col} p{q}: {got} not in column"
            assert min(abs(i - q * n) for i in range(ranks[0], ranks[-1] + 2)) <= 0.01 * n + 1


def test_duplicate_law(spark):
    base = data_dir("odd")
    joined = retail.enrich_transactions(
        spark.read.parquet(f"{base}/retail_txns.parquet"), spark.read.parquet(f"{base}/retail_customers.parquet")
    )
    dups = retail.duplicate_rows(joined).count()
    assert dups > 0
    assert dups + joined.distinct().count() == joined.count()


def test_weighted_median_worked_case(spark):
    # Value-and-frequency pairs (2,3), (4,1), (6,7), (7,4), (9,8): median 7.0 over 23 values.
    rows = [(v,) for v, w in [(2, 3), (4, 1), (6, 7), (7, 4), (9, 8)] for _ in range(w)]
    df = spark.createDataFrame(rows, "prod_qty long")
    assert [tuple(r) for r in retail.weighted_median_quantity(df).collect()] == [(23, 7.0)]


def test_above_average_worked_case(spark):
    qty = [123, 108, 144, 167, 113, 99]
    rows = [(43300, 1, 1, i + 1, 1, "x", q, 4000.0) for i, q in enumerate(qty)]
    df = spark.createDataFrame(rows, RETAIL_TXNS)
    out = {r["txn_id"]: r for r in retail.above_average_rate(df).collect()}
    assert [i for i in sorted(out) if out[i]["at_or_above_pooled"]] == [1, 2, 5, 6]
    assert [i for i in sorted(out) if out[i]["above_mean"]] == [2, 5, 6]
    assert out[3]["above_pooled_price"] is None


def test_store_ranks_break_ties_by_store(spark):
    rows = [(43300, s, 1, s, 1, "x", 1, sales) for s, sales in [(3, 5.0), (1, 5.0), (2, 9.0), (4, 1.0)]]
    tx = spark.createDataFrame(rows, RETAIL_TXNS)
    got = sorted(tuple(r) for r in retail.store_sales_rank(tx).collect())
    assert got == [(1, 5.0, 2, 2), (2, 9.0, 1, 4), (3, 5.0, 3, 3), (4, 1.0, 4, 1)]
    kept = sorted(r["store_nbr"] for r in retail.store_sales_rank(tx, k=1).collect())
    assert kept == [2, 4]


def test_report_rerun_is_stable(spark):
    base = data_dir("sf0.01")
    first = sorted(tuple(r) for r in retail.run_retail_sales_report(spark, base).collect())
    second = sorted(tuple(r) for r in retail.run_retail_sales_report(spark, base).collect())
    assert first == second and len(first) == len(retail.RANKINGS)


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "a long")
    got = retail.exact_quartiles(df, ["a"]).collect()[0]
    assert (got["p25"], got["p50"], got["p75"]) == (1.75, 2.5, 3.25)


def test_report_tables_equal_standalone_rankings(spark):
    base = data_dir("odd")
    folder = tempfile.mkdtemp(prefix="retail-report-")
    txns, customers = retail._inputs(spark, base)
    retail.sales_report(spark, txns, customers, folder)
    tx = retail.prepare_transactions(txns, customers)
    for name, build in retail.RANKINGS:
        stored = rows_of_spark(spark.read.parquet(f"{folder}/{name}"))
        alone = rows_of_spark(build(tx))
        if name == "largest_transactions":
            assert sorted(r[8] for r in stored) == sorted(r[8] for r in alone)
        else:
            assert_same_rows(stored, alone, tol=1e-6)
