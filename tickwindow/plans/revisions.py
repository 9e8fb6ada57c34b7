"""Metric windows published every hour, and corrected when late records change them.

Each hour's new records are reduced to window accumulators, which are appended to a table. Only windows that these
records touch, or that ended in this hour, are put together again and compared with what was last published.
Published rows never change; a correction is a new row with the next revision number.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwindow.functions.text import double_text, long_text
from tickwindow.operators import metrics as MX
from tickwindow.operators import windows as W
from tickwindow.operators.feed_quality import with_clock
from tickwindow.settings import MonitorSettings
from tickwindow.sources import feed
from tickwindow.work import materialize

HOUR = 3600
WINDOW = ["spec", "window_start", "window_end"]
REVISION_SCHEMA = "window_start timestamp, window_end timestamp, key string, revision bigint, published_at timestamp, value string"


def arrivals(records: DataFrame, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """Metric inputs of each distinct record with ``due``, the first full hour (since the epoch) after it arrived.

    A record arrives once all smaller offsets of its partition have: at the largest timestamp up to its own.
    """
    inputs = feed.record_metric_inputs(records, settings).distinct().withColumn("t", F.unix_micros("arrival_ts"))
    return with_clock(inputs).withColumn("due", W.floor_div(F.greatest("clock", "t"), HOUR * W.MICROS) + 1).drop("clock", "t")


def publish_hour(arrived: DataFrame, hour: int, work_dir: str, settings: MonitorSettings = MonitorSettings()) -> None:
    """Publish what the records that ``arrived`` in the hour before ``hour`` add to or change in ended windows."""
    spark, now = arrived.sparkSession, F.timestamp_seconds(F.lit(hour * HOUR))
    specs = [(settings.window_long, settings.slide), (settings.window_short, settings.slide)]
    slot = gcd(gcd(settings.window_long, settings.slide), settings.window_short)
    new = materialize(MX.rollup_many(MX.slot_partials(arrived, slot), slot, specs), f"{work_dir}/accumulators/hour={hour}")
    ended_now = (F.col("window_end") > now - F.expr("INTERVAL 1 HOUR")) & (F.col("window_end") <= now)
    oldest = new.agg(F.min("window_end")).first()[0]
    since = F.least(F.lit(oldest).cast("timestamp"), now - F.expr("INTERVAL 1 HOUR"))

    stored = spark.read.parquet(f"{work_dir}/accumulators").where((F.col("window_end") >= since) & (F.col("window_end") <= now))
    current = (stored.groupBy(*WINDOW).agg(*[F.sum(c).alias(c) for c in ("messages", "trades", "volume_sum")], F.max("price_max").alias("price_max"),
                                           F.max("hour").alias("changed"))
               .where(ended_now | (F.col("changed") == hour)))
    is_long = F.col("spec") == 0
    values = current.select("window_start", "window_end", F.when(is_long, settings.volume_key).otherwise(settings.price_key).alias("key"),
                            F.when(is_long, long_text(MX.avg_value())).otherwise(double_text(MX.max_value())).alias("value"))
    last = (spark.read.schema(REVISION_SCHEMA).parquet(f"{work_dir}/published").where(F.col("window_end") >= since)
            .groupBy("window_start", "key").agg(F.max("revision").alias("last"), F.max_by("value", "revision").alias("shown")))
    changed = values.join(last, ["window_start", "key"], "left").where(~F.col("value").eqNullSafe(F.col("shown")))
    materialize(changed.select("window_start", "window_end", "key", (F.coalesce("last", F.lit(0)) + 1).cast("bigint").alias("revision"),
                               now.alias("published_at"), "value"), f"{work_dir}/published/hour={hour}")


def published_revisions(spark: SparkSession, records: DataFrame, work_dir: str, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """Captured records published hour by hour, as they arrived: ``window_start, window_end, key, revision, published_at, value``."""
    arrivals(records, settings).write.partitionBy("due").parquet(f"{work_dir}/arrivals")
    arrived = spark.read.parquet(f"{work_dir}/arrivals")
    spark.createDataFrame([], REVISION_SCHEMA).write.parquet(f"{work_dir}/published/hour=0")
    span = arrived.agg(F.min("due").alias("first"), F.max("due").alias("last")).first()
    if span["first"] is not None:
        # The last windows end up to one window length after the last record.
        for hour in range(span["first"], span["last"] + -(-max(settings.window_long, settings.window_short) // HOUR) + 1):
            publish_hour(arrived.where(F.col("due") == hour), hour, work_dir, settings)
    return spark.read.schema(REVISION_SCHEMA).parquet(f"{work_dir}/published").drop("hour")
