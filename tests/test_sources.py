"""Delimited-text input and SQL-callable functions."""

import tempfile

from pyspark.sql import functions as F

from revlens.functions import percent_decode, register_sql_functions
from revlens.sources import read_delimited, read_table
from tests.conftest import data_dir


def test_delimited_round_trip_keeps_text_exactly(spark):
    txns = read_table(spark, data_dir("odd"), "retail_txns")
    folder = tempfile.mkdtemp(prefix="csv-")
    (
        txns.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{folder}/retail_txns")
    )
    back = read_delimited(spark, f"{folder}/retail_txns", "retail_txns")
    assert back.schema == txns.schema
    assert back.exceptAll(txns).count() == 0 and txns.exceptAll(back).count() == 0
    assert back.where(F.col("prod_name").contains("  ")).count() > 0


def test_sql_decode_equals_column_decode(spark):
    register_sql_functions(spark)
    ev = read_table(spark, data_dir("sf0.01"), "web_events")
    urls = ev.select(
        F.get(F.filter("event_params", lambda p: p["key"] == "page_location"), 0)["value"]["string_value"].alias("u")
    ).union(spark.createDataFrame([("a+b%2",), ("%C3%28",), (None,), ("plain",)], "u string"))
    urls.createOrReplaceTempView("decode_check_urls")
    got = spark.sql("SELECT u, decode_url_part(u) AS d FROM decode_check_urls")
    diff = got.where(~F.col("d").eqNullSafe(percent_decode(F.col("u"))))
    assert diff.count() == 0
    assert got.where(F.col("d") != F.col("u")).count() > 0
