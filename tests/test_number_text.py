"""Which texts count as numbers."""

from pyspark.sql import functions as F

from tickwindow.functions.messages import number_value


def test_only_json_numbers_are_read(spark):
    texts = {"14000.5": 14000.5, "-3": -3.0, "1e2": 100.0, "0": 0.0, "Infinity": None, "NaN": None, "1d": None,
             "0x1p3": None, "abc": None, "": None}
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select("text", number_value(F.col("text")).alias("value"))
    assert {row["text"]: row["value"] for row in rows.collect()} == texts
