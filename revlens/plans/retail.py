"""Retail sales lines: preparation, profiling and sales rankings.

The retail analysis joins chip sales lines to the segments of their loyalty
customers, removes exact duplicate rows and ranks products, customers and
stores by sales.  ``tx`` below is that joined, de-duplicated table.

Scale notes:

* The customer join is an equi-join on the card number.  Spark broadcasts the
  customer side only when adaptive execution measures it below
  ``spark.sql.autoBroadcastJoinThreshold``; beyond that it is a sort-merge
  join, with skewed cards split by adaptive skew-join handling.
* Duplicate handling (drop, list, count) is a group-by over all columns; the
  partial aggregation before the shuffle collapses a row repeated millions of
  times to one row per task.
* Top-k reports are ``orderBy(...).limit(k)``, which Spark runs as a per-task
  top-k followed by a merge of k rows per task.  Full rankings and exact
  quantiles use the distributed global order in ``operators.ordered``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions import serial_to_date
from revlens.operators.expand import DEFAULT_CHUNK, expand_counts
from revlens.operators.ordered import weighted_median, weighted_runs, with_global_order
from revlens.operators.scalars import attach_totals
from revlens.operators.tables import materialize, read_back, write_tables
from revlens.session import new_output_path
from revlens.sources import read_table

log = logging.getLogger(__name__)

CARD = "lylty_card_nbr"
TXN_COLUMNS = ["txn_date", "store_nbr", "lylty_card_nbr", "txn_id", "prod_nbr", "prod_name", "prod_qty", "tot_sales"]
NUMERIC_COLUMNS = ["txn_date", "store_nbr", "lylty_card_nbr", "txn_id", "prod_nbr", "prod_qty", "tot_sales"]
TX_COLUMNS = [
    "txn_date", "sale_date", "store_nbr", "lylty_card_nbr", "txn_id", "prod_nbr", "prod_name", "prod_qty",
    "tot_sales", "lifestage", "premium_customer",
]
SEGMENTS = ["premium_customer", "lifestage"]

# Sales are summed as exact decimals so that equal totals compare equal
# whatever order the lines are added in; rankings break such ties by key.
# Six decimals keep sums up to 10^12 on Spark's fast long-backed decimals.
EXACT_SALES = "decimal(38,6)"


def sales_sum(col: str = "tot_sales") -> Column:
    """Exact sum of a sales column, returned as a double."""
    return F.sum(F.col(col).cast(EXACT_SALES)).cast("double")


# ---------------------------------------------------------------------------
# Preparation


def enrich_transactions(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines joined to their customer's segments, with the calendar sale date.

    Lines whose card has no customer row are dropped (inner join).  Repeated
    rows are kept.
    """
    joined = txns.join(customers.select(CARD, "lifestage", "premium_customer"), CARD, "inner")
    return joined.select(
        "txn_date", serial_to_date("txn_date").alias("sale_date"), *[c for c in TX_COLUMNS[2:]]
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each fully identical row."""
    return df.dropDuplicates()


def duplicate_rows(df: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Every repeat of a row after its first occurrence.

    A row present ``c`` times yields ``c - 1`` copies, so the output plus the
    distinct rows gives back the input.  Rows are counted per distinct value
    (partially aggregated before the shuffle) and only the surplus copies are
    generated again, a hot row's copies by many tasks (``expand_counts``).
    """
    cols = df.columns
    counts = df.groupBy(*cols).agg((F.count(F.lit(1)) - F.lit(1)).alias("_surplus")).where(F.col("_surplus") > 0)
    return expand_counts(counts, "_surplus", "_copy", chunk).select(*cols)


def prepare_transactions(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """``tx``: the joined sales lines without exact duplicates."""
    return drop_duplicate_rows(enrich_transactions(txns, customers))


# ---------------------------------------------------------------------------
# Profiling


def join_key_audit(left: DataFrame, right: DataFrame, key: str = CARD) -> DataFrame:
    """Distinct non-NULL keys on each side of a join and how they overlap.

    One aggregation over the union of both key columns: each key ends up in
    one group flagged with the sides it came from, so no join is needed.
    """
    keys = left.select(F.col(key).alias("_k"), F.lit(True).alias("_l"), F.lit(False).alias("_r")).unionByName(
        right.select(F.col(key).alias("_k"), F.lit(False).alias("_l"), F.lit(True).alias("_r"))
    )
    sides = keys.where(F.col("_k").isNotNull()).groupBy("_k").agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
    return sides.agg(
        F.count_if(F.col("_l")).alias("txn_cards"),
        F.count_if(F.col("_r")).alias("customer_cards"),
        F.count_if(F.col("_l") & F.col("_r")).alias("both"),
        F.count_if(F.col("_l") & ~F.col("_r")).alias("txn_only"),
        F.count_if(~F.col("_l") & F.col("_r")).alias("customer_only"),
    )


def column_cardinality(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct non-NULL values per column, one row per column, in column order."""
    cols = cols or df.columns
    counts = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in cols])
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("distinct")) for c in cols]))
    )


def _basic_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: table rows and columns, count, mean, sample deviation, min and max."""
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[
            agg(F.col(c)).alias(f"{name}_{i}")
            for i, c in enumerate(cols)
            for name, agg in [
                ("count", F.count),
                ("mean", lambda x: F.avg(x.cast("double"))),
                ("std", lambda x: F.stddev_samp(x.cast("double"))),
                ("min", lambda x: F.min(x).cast("double")),
                ("max", lambda x: F.max(x).cast("double")),
            ]
        ],
    )
    n_columns = len(df.columns)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.col("_rows").alias("n_rows"),
                        F.lit(n_columns).alias("n_columns"),
                        F.col(f"count_{i}").alias("count"),
                        F.col(f"mean_{i}").alias("mean"),
                        F.col(f"std_{i}").alias("std"),
                        F.col(f"min_{i}").alias("min"),
                        F.col(f"max_{i}").alias("max"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    )


QUARTILES = (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))


def _long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """The columns stacked into (column, value) rows, NULLs removed."""
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols]))
    )
    return stacked.where(F.col("value").isNotNull())


def exact_quartiles(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact quartiles per column by linear interpolation at ``q * (count - 1)`` (0-based).

    The columns are stacked and collapsed to (column, value, weight) runs with
    a partial aggregation, so a column with few distinct values costs little
    and a hot value costs one row.  The runs are put in global (column, value)
    order without a single-task window; each quartile then needs the values at
    two ranks, found by comparing each run's rank range with per-column
    targets (one small row per column, broadcast).
    """
    runs = _long_values(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("weight"))
    ordered = with_global_order(runs, ["column", "value"], position="_run", running={"_upto": F.col("weight")})
    # Ranks within a column: subtract the weight of all earlier columns.
    starts = ordered.groupBy("column").agg(
        F.min(F.col("_upto") - F.col("weight")).alias("_before"), F.sum("weight").alias("_count")
    )
    targets = starts.select(
        "column",
        "_before",
        *[
            expr
            for name, q in QUARTILES
            for expr in (
                F.floor(F.lit(q) * (F.col("_count") - 1)).cast("long").alias(f"_{name}_lo"),
                F.ceil(F.lit(q) * (F.col("_count") - 1)).cast("long").alias(f"_{name}_hi"),
                (F.lit(q) * (F.col("_count") - 1) - F.floor(F.lit(q) * (F.col("_count") - 1))).alias(f"_{name}_frac"),
            )
        ],
    )
    # One row per column: bounded by the number of columns, not by the data.
    located = ordered.join(F.broadcast(targets), "column").select(
        "column",
        "value",
        (F.col("_upto") - F.col("weight") - F.col("_before")).alias("_first"),
        (F.col("_upto") - F.col("_before") - 1).alias("_last"),
        *[c for c in targets.columns if c.startswith("_p")],
    )

    def value_at(rank: str) -> Column:
        return F.max(F.when(F.col(rank).between(F.col("_first"), F.col("_last")), F.col("value")))

    picked = located.groupBy("column").agg(
        *[value_at(f"_{name}_lo").alias(f"_{name}_lo_v") for name, _ in QUARTILES],
        *[value_at(f"_{name}_hi").alias(f"_{name}_hi_v") for name, _ in QUARTILES],
        *[F.first(f"_{name}_frac").alias(f"_{name}_frac") for name, _ in QUARTILES],
    )
    return picked.select(
        "column",
        *[
            (F.col(f"_{n}_lo_v") + (F.col(f"_{n}_hi_v") - F.col(f"_{n}_lo_v")) * F.col(f"_{n}_frac")).alias(n)
            for n, _ in QUARTILES
        ],
    )


def approx_quartiles(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """Quartiles per column from Spark's mergeable quantile sketch, in one pass.

    With ``accuracy = 10000`` the rank error is at most 0.01% of the count;
    each quartile is a value present in the column.
    """
    wide = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), [q for _, q in QUARTILES], accuracy).alias(c) for c in cols]
    )
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), *[F.col(c)[i].alias(n) for i, (n, _) in enumerate(QUARTILES)])
                    for c in cols
                ]
            )
        )
    )


PROFILE_COLUMNS = ["column", "n_rows", "n_columns", "count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def table_profile(df: DataFrame, cols: list[str] | None = None, exact: bool = True) -> DataFrame:
    """Row and column counts, and per numeric column count, mean, deviation, min, quartiles, max."""
    cols = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    basic = _basic_stats(df, cols)
    quart = exact_quartiles(df, cols) if exact else approx_quartiles(df, cols)
    # Both sides hold one row per profiled column.
    return basic.join(F.broadcast(quart), "column", "left").select(*PROFILE_COLUMNS)


# ---------------------------------------------------------------------------
# Line-level statistics


def weighted_median_quantity(txns: DataFrame, value: str = "prod_qty") -> DataFrame:
    """Median of a column from its (value, frequency) table, rounded to 1 decimal."""
    return weighted_median(weighted_runs(txns, value)).select(
        F.col("n"), F.round(F.col("median"), 1).alias("median")
    )


def above_average_rate(txns: DataFrame) -> DataFrame:
    """Flag lines whose unit price beats the pooled price and the mean unit price.

    The pooled price (total sales over total packs) and the mean unit price
    are one global aggregate, attached to every line.  Comparisons are exact:
    both sides are multiplied out as decimals, so equal prices stay equal.
    """
    sales = F.col("tot_sales").cast("decimal(16,4)")
    lines = txns.where(F.col("prod_qty") > 0).select(
        "txn_id", "prod_nbr", "tot_sales", "prod_qty", (F.col("tot_sales") / F.col("prod_qty")).alias("unit_price"),
        sales.alias("_sales"), (sales / F.col("prod_qty")).cast("decimal(20,8)").alias("_price"),
    )
    totals = lines.agg(
        F.sum("_sales").cast("decimal(24,4)").alias("_all_sales"),
        F.sum(F.when(F.col("_sales").isNotNull(), F.col("prod_qty"))).cast("decimal(14,0)").alias("_all_packs"),
        F.sum("_price").cast("decimal(30,8)").alias("_all_prices"), F.count("_price").cast("decimal(14,0)").alias("_lines"),
    )
    price = F.col("unit_price")
    own, pooled = F.col("_sales") * F.col("_all_packs"), F.col("_all_sales") * F.col("prod_qty").cast("decimal(10,0)")
    return attach_totals(lines, totals).select(
        "txn_id",
        "prod_nbr",
        "unit_price",
        (own >= pooled).alias("at_or_above_pooled"),
        F.when(own > pooled, price).alias("above_pooled_price"),
        (F.col("_price") * F.col("_lines") > F.col("_all_prices")).alias("above_mean"),
    )


ROW_ID_ORDER = ["txn_date", "store_nbr", "txn_id", "prod_nbr", "prod_qty", "tot_sales", "lylty_card_nbr", "prod_name"]


def assign_row_ids(txns: DataFrame, order: list[str] | None = None, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """A dense 1..n ``row_id`` in the given order, without moving all rows into one task.

    Identical rows are collapsed to (row, count) runs first, so only distinct
    rows are sorted and a row repeated a third of the table is one sort key;
    each run then receives the consecutive ids after the runs before it, its
    copies generated by many tasks (``expand_counts``).
    """
    order = order or ROW_ID_ORDER
    cols = txns.columns
    runs = txns.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    placed = with_global_order(runs, [F.col(c).asc() for c in order + [c for c in cols if c not in order]],
                               position="_run", running={"_through": F.col("_n")})
    copies = expand_counts(placed, "_n", "_copy", chunk)
    row_id = F.col("_through") - F.col("_n") + F.col("_copy") + F.lit(1)
    return copies.select(row_id.alias("row_id"), *cols)


# ---------------------------------------------------------------------------
# Rankings over tx


def largest_transactions(tx: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` lines with the largest sales; outliers are reported, not removed."""
    return tx.orderBy(F.col("tot_sales").desc_nulls_last()).limit(k)


# Per-key totals.  A ranking needs, per value of one key, the number of lines
# and the exact sales sum.  Alone, a ranking aggregates ``tx`` itself; the
# sales report computes the totals of every key in one grouping-sets pass
# (``report_totals``) and hands each ranking its slice (``per_key``).
PerKey = Callable[[str], DataFrame]
REPORT_KEYS = ["prod_name", CARD, "store_nbr", "sale_date", "premium_customer", "lifestage"]


def key_totals(tx: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``: ``lines`` and ``exact_sales`` (decimal)."""
    return tx.groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("tot_sales").cast(EXACT_SALES)).alias("exact_sales")
    )


def report_totals(tx: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The totals of every key from one scan and one shuffle of ``tx`` (grouping sets), stored once.

    One row per value of each key (products, cards, stores, days, segment
    values), far fewer than the lines; ``_g_<key>`` is 0 on the rows of that key.
    """
    keys = keys or REPORT_KEYS
    cube = tx.groupingSets([[k] for k in keys], *keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("tot_sales").cast(EXACT_SALES)).alias("exact_sales"),
        *[F.grouping(k).alias(f"_g_{k}") for k in keys],
    )
    return materialize(cube)


def slice_totals(totals: DataFrame) -> PerKey:
    """The per-key view of ``report_totals``."""
    return lambda key: totals.where(F.col(f"_g_{key}") == 0).select(key, "lines", "exact_sales")


def _per_key(tx: DataFrame, per_key: PerKey | None) -> PerKey:
    return per_key or (lambda key: key_totals(tx, key))


def _sales() -> Column:
    return F.col("exact_sales").cast("double").alias("sales")


def sales_by_segment(tx: DataFrame, dims: list[str] | None = None, per_key: PerKey | None = None) -> DataFrame:
    """Sales per value of each segment dimension.

    Alone it reads ``tx`` once for all dimensions: each line is expanded to one
    (dimension, value) pair per dimension before the partial aggregation.
    """
    dims = dims or SEGMENTS
    if per_key is not None:
        parts = [
            per_key(d).select(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"), _sales())
            for d in dims
        ]
        return reduce(DataFrame.unionByName, parts)
    pairs = tx.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"), F.col("tot_sales").alias("sales"))
                    for d in dims
                ]
            )
        )
    )
    return pairs.groupBy("dimension", "value").agg(sales_sum("sales").alias("sales"))


def top_products_by_frequency(tx: DataFrame, k: int = 15, per_key: PerKey | None = None) -> DataFrame:
    """The ``k`` products on the most sales lines (lines, not packs)."""
    counts = _per_key(tx, per_key)("prod_name").select("prod_name", F.col("lines").alias("transactions"))
    return counts.orderBy(F.col("transactions").desc(), F.col("prod_name").asc()).limit(k)


def _top_with_position(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    The window runs after the limit, over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def product_sales_rank(tx: DataFrame, k: int = 15, per_key: PerKey | None = None) -> DataFrame:
    """The best and the worst ``k`` products by total sales, with positions."""
    # One row per product, stored once for both rankings.
    per_product = materialize(_per_key(tx, per_key)("prod_name").select("prod_name", _sales()))
    best = _top_with_position(per_product, k, [F.col("sales").desc(), F.col("prod_name").asc()])
    worst = _top_with_position(per_product, k, [F.col("sales").asc(), F.col("prod_name").asc()])
    out = best.select(F.lit("best").alias("ranking"), "position", "prod_name", "sales").unionByName(
        worst.select(F.lit("worst").alias("ranking"), "position", "prod_name", "sales")
    )
    return out.select("ranking", F.col("position").cast("int").alias("position"), "prod_name", "sales")


def top_customers(tx: DataFrame, k: int = 10, per_key: PerKey | None = None) -> DataFrame:
    """The ``k`` loyalty cards with the highest total sales."""
    per_card = _per_key(tx, per_key)(CARD).select(CARD, _sales())
    return per_card.orderBy(F.col("sales").desc(), F.col(CARD).asc()).limit(k)


def customer_transactions(tx: DataFrame, card: int | DataFrame) -> DataFrame:
    """All lines of one loyalty card.

    ``card`` is a card number (the filter reaches the Parquet scan), or a
    one-row DataFrame holding it in ``lylty_card_nbr`` (such as a top-1
    report), which is semi-joined instead of collected.
    """
    if isinstance(card, DataFrame):
        return tx.join(card.select(CARD), CARD, "left_semi").select(*tx.columns)
    return tx.where(F.col(CARD) == F.lit(card))


def store_sales_rank(tx: DataFrame, k: int | None = None, per_key: PerKey | None = None) -> DataFrame:
    """Every store with its sales, rank from the top and rank from the bottom.

    Ties in sales go to the lower store number in both directions.  With
    ``k`` only the best and worst ``k`` stores are kept.
    """
    per_store = _per_key(tx, per_key)("store_nbr").select("store_nbr", _sales())
    high = with_global_order(per_store, [F.col("sales").desc(), F.col("store_nbr").asc()], position="rank")
    both = with_global_order(high, [F.col("sales").asc(), F.col("store_nbr").asc()], position="rank_low")
    out = both.select(
        "store_nbr", "sales", F.col("rank").cast("int").alias("rank"), F.col("rank_low").cast("int").alias("rank_low")
    )
    if k is not None:
        out = out.where((F.col("rank") <= k) | (F.col("rank_low") <= k))
    return out


def daily_sales(tx: DataFrame, per_key: PerKey | None = None) -> DataFrame:
    """Total sales per calendar day that has sales."""
    return _per_key(tx, per_key)("sale_date").select("sale_date", _sales())


def monthly_seasonality(tx: DataFrame, per_key: PerKey | None = None) -> DataFrame:
    """Total sales per month of the year, pooled across years (summed from the exact daily totals)."""
    days = _per_key(tx, per_key)("sale_date")
    return days.groupBy(F.month("sale_date").alias("month")).agg(
        F.sum("exact_sales").cast("double").alias("sales")
    )


# ---------------------------------------------------------------------------
# Jobs


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "retail_txns"), read_table(spark, base_dir, "retail_customers")


def _tx(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_transactions(*_inputs(spark, base_dir))


def write_prepared_transactions(spark: SparkSession, txns: DataFrame, customers: DataFrame, folder: str) -> DataFrame:
    """Profile the inputs, audit the join key, record duplicates and write ``tx``.

    The audit tables are written beside the clean table (``profile_txns``,
    ``profile_customers``, ``join_key_audit``, ``duplicate_rows``) so they are
    available to whoever checks the run; the key figures are also logged.
    Returns the stored clean table.
    """
    joined = enrich_transactions(txns, customers)
    clean = drop_duplicate_rows(joined)
    # The five tables are independent and are written as concurrent jobs.
    write_tables([
        (lambda: table_profile(txns), f"{folder}/profile_txns"),
        (lambda: table_profile(customers), f"{folder}/profile_customers"),
        (lambda: join_key_audit(txns, customers), f"{folder}/join_key_audit"),
        (lambda: duplicate_rows(joined), f"{folder}/duplicate_rows"),
        (lambda: clean, f"{folder}/tx"),
    ])
    tx = read_back(spark, f"{folder}/tx", clean)
    cards = spark.read.parquet(f"{folder}/join_key_audit").first()
    removed = spark.read.parquet(f"{folder}/duplicate_rows").count()
    log.info("retail cards %s; duplicate rows removed: %d", cards.asDict() if cards else {}, removed)
    return tx


RANKINGS = [
    ("largest_transactions", largest_transactions),
    ("sales_by_segment", sales_by_segment),
    ("top_products_by_frequency", top_products_by_frequency),
    ("product_sales_rank", product_sales_rank),
    ("top_customers", top_customers),
    ("store_sales_rank", store_sales_rank),
    ("daily_sales", daily_sales),
    ("monthly_seasonality", monthly_seasonality),
]


def sales_report(spark: SparkSession, txns: DataFrame, customers: DataFrame, folder: str) -> DataFrame:
    """Prepare ``tx`` once, write every ranking table below ``folder``; rows written per table.

    The rankings read one stored table of per-key totals (one grouping-sets
    pass over ``tx``) instead of each scanning and shuffling ``tx``; only the
    largest lines are read from ``tx`` itself.
    """
    tx = write_prepared_transactions(spark, txns, customers, folder)
    per_key = slice_totals(report_totals(tx))
    builds = [
        ("largest_transactions", lambda: largest_transactions(tx)),
        ("sales_by_segment", lambda: sales_by_segment(tx, per_key=per_key)),
        ("top_products_by_frequency", lambda: top_products_by_frequency(tx, per_key=per_key)),
        ("product_sales_rank", lambda: product_sales_rank(tx, per_key=per_key)),
        ("top_customers", lambda: top_customers(tx, per_key=per_key)),
        ("store_sales_rank", lambda: store_sales_rank(tx, per_key=per_key)),
        ("daily_sales", lambda: daily_sales(tx, per_key=per_key)),
        ("monthly_seasonality", lambda: monthly_seasonality(tx, per_key=per_key)),
    ]
    # The tables are independent; they are written as concurrent jobs.
    write_tables([(build, f"{folder}/{name}") for name, build in builds])
    written = [(name, spark.read.parquet(f"{folder}/{name}").count()) for name, _ in builds]
    # One small row per written table.
    return spark.createDataFrame(written, "output string, rows bigint")


def run_retail_prepare_transactions(spark, base_dir):
    return write_prepared_transactions(spark, *_inputs(spark, base_dir), new_output_path(spark, "retail"))


def run_retail_sales_report(spark, base_dir):
    return sales_report(spark, *_inputs(spark, base_dir), new_output_path(spark, "retail_report"))


def run_duplicate_rows(spark, base_dir):
    return duplicate_rows(enrich_transactions(*_inputs(spark, base_dir)))


def run_largest_transactions(spark, base_dir):
    return largest_transactions(_tx(spark, base_dir))


def run_sales_by_segment(spark, base_dir):
    return sales_by_segment(_tx(spark, base_dir))


def run_top_products_by_frequency(spark, base_dir):
    return top_products_by_frequency(_tx(spark, base_dir))


def run_product_sales_rank(spark, base_dir):
    return product_sales_rank(_tx(spark, base_dir))


def run_top_customers(spark, base_dir):
    return top_customers(_tx(spark, base_dir))


def run_customer_transactions(spark, base_dir):
    """All lines of the card with the highest sales (a semi-join with the one-row top card)."""
    tx = _tx(spark, base_dir)
    return customer_transactions(tx, top_customers(tx, k=1))


def run_store_sales_rank(spark, base_dir):
    return store_sales_rank(_tx(spark, base_dir))


def run_daily_sales(spark, base_dir):
    return daily_sales(_tx(spark, base_dir))


def run_monthly_seasonality(spark, base_dir):
    return monthly_seasonality(_tx(spark, base_dir))


def run_weighted_median(spark, base_dir):
    return weighted_median_quantity(read_table(spark, base_dir, "retail_txns"))


def run_above_average_rate(spark, base_dir):
    return above_average_rate(read_table(spark, base_dir, "retail_txns"))


def run_assign_row_ids(spark, base_dir):
    return assign_row_ids(read_table(spark, base_dir, "retail_txns"))


def run_table_profile(spark, base_dir):
    return table_profile(read_table(spark, base_dir, "retail_txns"), NUMERIC_COLUMNS)


def run_table_profile_approx(spark, base_dir):
    return table_profile(read_table(spark, base_dir, "retail_txns"), NUMERIC_COLUMNS, exact=False)


def run_column_cardinality(spark, base_dir):
    return column_cardinality(read_table(spark, base_dir, "retail_txns"), TXN_COLUMNS)


def run_join_key_audit(spark, base_dir):
    return join_key_audit(*_inputs(spark, base_dir))
