"""Hourly publication with corrections, on a feed made up for the test and against the batch monitor."""

from feed_times import EPOCH
from pyspark.sql import functions as F

from tickwindow.plans import monitor as MON
from tickwindow.plans import revisions as REV
from tickwindow.sources import feed

HOUR_START = -EPOCH % 3600


def test_last_revisions_equal_the_batch_monitor(spark, data_dir, scratch):
    records = feed.read_table(spark, f"{data_dir}/sf0.001", "feed_records")
    got = REV.published_revisions(spark, records, f"{scratch}/work")
    last = got.groupBy("window_start", "window_end", "key").agg(F.max_by("value", "revision").alias("value")).collect()
    assert sorted(last) == sorted(MON.monitor_results(records).collect())
