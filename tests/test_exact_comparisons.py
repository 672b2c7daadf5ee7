"""Comparisons with averages and ties stay exact where doubles or rounded means would not."""

from pyspark.sql import functions as F

from revlens.plans import retail, revenue


def test_payments_below_the_mean_do_not_count(spark):
    paid = spark.range(100_000).select(
        F.lit("g").alias("game_name"), F.when(F.col("id") == 0, 1.01).otherwise(1.0).cast("decimal(18,2)").alias("revenue_amount_usd")
    )
    assert revenue.top_earners(paid).count() == 0


def test_equal_prices_are_not_above_their_average(spark):
    lines = spark.range(10).select(
        F.col("id").alias("txn_id"), F.lit(1).alias("prod_nbr"), F.lit(0.1).alias("tot_sales"), F.lit(1).cast("long").alias("prod_qty")
    )
    got = retail.above_average_rate(lines).collect()
    assert [(r.at_or_above_pooled, r.above_pooled_price, r.above_mean) for r in got] == [(True, None, False)] * 10


def test_rolling_average_over_calendar_days(spark):
    days = ["2026-01-01", "2026-01-01", "2026-01-02", "2026-01-09"]
    paid = spark.createDataFrame([("u", d) for d in days], "user_id string, payment_date string").withColumn(
        "payment_date", F.col("payment_date").cast("date")
    )
    got = revenue.rolling_average(paid, 3, unit="days").orderBy("payment_date").collect()
    assert [r.rolling_avg for r in got] == [2.0, 1.5, 1.0]
