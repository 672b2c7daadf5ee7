"""The distributed global order equals a plain window, for any data and any partitioning."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from revlens.operators.ordered import next_known, weighted_median, weighted_runs, with_global_order
from revlens.plans.marketing import backfill

ROWS = st.lists(
    st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(-50, 50))), min_size=0, max_size=60
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 7))
def test_positions_and_running_sums_match_a_plain_window(spark, rows, parts):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "id long, k long, v long")
    df = df.repartition(parts)
    order = [F.col("k").asc(), F.col("v").asc_nulls_first(), F.col("id").asc()]
    got = with_global_order(df, order, position="pos", running={"upto": F.col("v")})
    plain = Window.orderBy(*order)
    want = df.select(
        "id",
        F.row_number().over(plain).alias("pos"),
        F.coalesce(F.sum(F.coalesce("v", F.lit(0))).over(plain.rowsBetween(Window.unboundedPreceding, 0)),
                   F.lit(0)).alias("upto"),
    )
    assert sorted(tuple(r) for r in got.select("id", "pos", "upto").collect()) == sorted(
        tuple(r) for r in want.collect()
    )


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 9)), min_size=0, max_size=80), parts=st.integers(1, 5))
def test_weighted_median_matches_numpy(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "x long").repartition(parts)
    got = weighted_median(weighted_runs(df, "x")).collect()[0]
    present = [v for v in values if v is not None]
    assert got["n"] == len(present)
    if present:
        assert got["median"] == float(np.median(present))
    else:
        assert got["median"] is None


def test_next_known_value_across_partitions(spark):
    """Long gaps, so that some partitions hold no value at all."""
    values = [None] * 300 + [5] + [None] * 400 + [7, 8] + [None] * 100
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "t int, v int").repartition(7)
    want, seen = {}, None
    for i, v in reversed(rows):
        seen = v if v is not None else seen
        want[i] = seen
    assert {r.t: r.filled for r in next_known(df, ["t"], "v", "filled").collect()} == want
    filled = backfill(df, "v", "t", keys=())
    assert {r.t: r.v_filled for r in filled.collect()} == want
