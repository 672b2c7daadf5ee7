"""Retail comparisons across customers and stores: products bought together, control stores, drivers of sales.

All work on ``tx``, the joined sales lines without exact duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import month_start
from revlens.operators.scalars import attach_totals
from revlens.operators.tables import materialize
from revlens.plans.retail import CARD, prepare_transactions, sales_sum
from revlens.sources import read_table

#: Products of one basket in a block, and stores in a block: what one join key pairs at most, on average.
BLOCK_ROWS = 256


def _blocks(rows: Column, size: int) -> Column:
    """How many blocks ``rows`` rows need."""
    return F.ceil(rows / F.lit(size)).cast("int")


def product_affinity(tx: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How often the same cards bought two products: cards_both, support, confidence and lift for each ordered pair.

    A card that bought very many products is cut into blocks of products, and each
    pair of blocks is a join key of its own, so its pairs are counted by many tasks.
    Pairs are counted in one order and mirrored at the end.
    """
    bought = materialize(tx.select(CARD, "prod_nbr").distinct())
    cards = bought.agg(F.count_distinct(CARD).alias("_cards"))
    sizes = bought.groupBy(CARD).agg(_blocks(F.count("*"), block_rows).alias("blocks"))
    placed = bought.join(sizes, CARD).withColumn("block", F.pmod(F.xxhash64("prod_nbr"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    left = placed.select(CARD, F.col("prod_nbr").alias("a"), F.col("block").alias("i"), F.explode(every).alias("j"))
    right = placed.select(CARD, F.col("prod_nbr").alias("b"), F.explode(every).alias("i"), F.col("block").alias("j"))
    pairs = materialize(left.join(right, [CARD, "i", "j"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("cards_both")))
    ordered = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "cards_both")
    buyers = materialize(bought.groupBy("prod_nbr").agg(F.count("*").alias("n")))
    both = ordered.select(F.col("p.a").alias("prod_nbr"), F.col("p.b").alias("other_prod_nbr"), "cards_both")
    both = both.join(buyers.withColumnRenamed("n", "_own"), "prod_nbr")
    both = both.join(buyers.select(F.col("prod_nbr").alias("other_prod_nbr"), F.col("n").alias("_other")), "other_prod_nbr")
    confidence = F.col("cards_both") / F.col("_own")
    return attach_totals(both, cards).select(
        "prod_nbr", "other_prod_nbr", "cards_both", (F.col("cards_both") / F.col("_cards")).alias("support"),
        confidence.alias("confidence"), (F.col("cards_both") * F.col("_cards") / (F.col("_own") * F.col("_other"))).alias("lift"),
    )


def _monthly(tx: DataFrame, **sums: Column) -> DataFrame:
    """Sums per store and month, with every month from the first to the last of ``tx``; missing ones are NULL."""
    rows = tx.withColumn("month", month_start("sale_date"))
    span = rows.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    found = rows.groupBy("store_nbr", "month").agg(*(c.alias(name) for name, c in sums.items()))
    stores = attach_totals(found.select("store_nbr").distinct(), span)
    months = stores.select("store_nbr", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    return months.join(found, ["store_nbr", "month"], "left")


def store_control_match(tx: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each store the other one whose monthly sales correlate best with its own.

    A store's months become one vector of mean 0 and length 1, so a correlation is
    a sum of products.  Stores are dealt into blocks; every store meets every block,
    and only its best partner within a task leaves that task.
    """
    sales = _monthly(tx, sales=sales_sum())
    # Sums of money are equal or not to the cent, whatever the rounding of their doubles.
    series = sales.groupBy("store_nbr").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("month", F.coalesce("sales", F.lit(0.0)).alias("sales")))), lambda m: m["sales"]).alias("sales")
    )
    total = F.aggregate("sales", F.lit(0.0), lambda a, x: a + x)
    centred = series.where(F.array_max("sales") > F.array_min("sales")).select("store_nbr", total.alias("total"), "sales").withColumn("mean", F.col("total") / F.size("sales"))
    centred = centred.withColumn("sales", F.transform("sales", lambda x: x - F.col("mean")))
    length = F.sqrt(F.aggregate("sales", F.lit(0.0), lambda a, x: a + x * x))
    units = materialize(centred.select("store_nbr", "total", F.transform("sales", lambda x: x / length).alias("unit")))
    blocks = attach_totals(units, units.agg(F.greatest(_blocks(F.count("*"), block_rows), F.lit(1)).alias("blocks")))
    stores = blocks.select("store_nbr", "unit", F.col("total").alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    others = blocks.select(F.col("store_nbr").alias("other"), F.col("unit").alias("other_unit"), "total", F.pmod(F.xxhash64("store_nbr"), F.col("blocks")).cast("int").alias("block"))
    likeness = F.round(F.aggregate(F.zip_with("unit", "other_unit", lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x), 4)
    met = stores.join(others, "block").where("store_nbr <> other").select("store_nbr", "own", likeness.alias("correlation"), "other", "total")
    best = met.groupBy("store_nbr").agg(F.max(F.struct("correlation", (-F.col("other")).alias("first"), "total")).alias("best"), F.first("own").alias("own"))
    return best.select(
        "store_nbr", (-F.col("best.first")).alias("control_store_nbr"), F.col("best.correlation").alias("correlation"),
        F.when(F.col("own") != 0, F.col("best.total") / F.col("own")).alias("sales_ratio"),
    )


def sales_change_drivers(tx: DataFrame) -> DataFrame:
    """Each store's change in sales from month to month, split into customers, packs per customer and price per pack.

    The three effects are shares of the change in proportion to the logarithms of
    their drivers' growth, so they add up to it.
    """
    now = materialize(_monthly(tx, sales=F.round(sales_sum(), 2), customers=F.count_distinct(CARD), packs=F.sum("prod_qty")))
    before = now.select("store_nbr", F.add_months("month", 1).alias("month"), *(F.col(c).alias(f"last_{c}") for c in ("sales", "customers", "packs")))
    both = now.join(before, ["store_nbr", "month"]).where("customers IS NOT NULL OR last_customers IS NOT NULL")
    sales, last = F.coalesce("sales", F.lit(0.0)), F.coalesce("last_sales", F.lit(0.0))
    change = F.round(sales - last, 2)
    sold = (F.col("sales") > 0) & (F.col("last_sales") > 0) & (F.col("packs") > 0) & (F.col("last_packs") > 0)
    weight = F.when(F.col("change") == 0, F.col("sales")).otherwise(F.col("change") / F.ln(F.col("sales") / F.col("previous_sales")))

    def effect(driver: str, per: str | None = None) -> Column:
        value, past = F.col(driver), F.col(f"last_{driver}")
        if per is not None:
            value, past = value / F.col(per), past / F.col(f"last_{per}")
        return F.when(sold, F.round(weight * F.ln(value / past), 2))

    both = both.withColumn("previous_sales", last).withColumn("change", change)
    return both.select(
        "store_nbr", "month", sales.alias("sales"), "previous_sales", "change",
        effect("customers").alias("customers_effect"), effect("packs", "customers").alias("volume_effect"), effect("sales", "packs").alias("price_effect"),
    )


def _tx(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_transactions(read_table(spark, base_dir, "retail_txns"), read_table(spark, base_dir, "retail_customers"))


def run_product_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_affinity(_tx(spark, base_dir))


def run_store_control_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_control_match(_tx(spark, base_dir))


def run_sales_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_change_drivers(_tx(spark, base_dir))
