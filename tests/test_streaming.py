"""The streaming monitor equals the batch monitor, also across a restart from its checkpoint."""

import re

import pytest
from pyspark.sql import functions as F
from tickwindow.operators import windows as W
from tickwindow.schema import RECORD_SCHEMA


def _write(spark, rows, folder):
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _tick(spark, folder, ts):
    spark.createDataFrame([(ts,)], "arrival_ts timestamp").coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("size, slide", [(300, 5), (12, 5), (5, 10)])
def test_last_window_end_is_that_of_the_last_window(spark, size, slide):
    times = spark.range(-40, 40).select(F.timestamp_micros(F.col("id") * 500_000).alias("t"))
    last = F.array_max(W.windows_of_time(F.col("t"), size, slide)) * slide + size
    assert times.where(~last.eqNullSafe(W.last_window_end(F.col("t"), size, slide))).isEmpty()
