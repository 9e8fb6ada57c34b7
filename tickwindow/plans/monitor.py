"""The trade monitor in batch: both moving metrics, their console lines and the store.

``monitor_results`` is the pure plan. ``run_backfill`` is the job: it writes
the metric rows to a table, prints every row as ``(key,value)`` and sets each
key's newest value in the key/value store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwindow.functions import messages as M
from tickwindow.operators import metrics as MX
from tickwindow.operators.windows import slot_seconds
from tickwindow.settings import MonitorSettings
from tickwindow.sources import feed
from tickwindow.streaming.sinks import print_lines, write_latest
from tickwindow.work import materialize

RECORD_KEY = ("topic", "partition", "offset")


def monitor_inputs(records: DataFrame, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """Metric inputs of the valid messages among topic records."""
    return feed.record_metric_inputs(records, settings)


def monitor_results(records: DataFrame, settings: MonitorSettings = MonitorSettings(),
                    plan: str = "rollup", dedup: bool = True) -> DataFrame:
    """``window_start, window_end, key, value`` of both metrics from topic records.

    A record read twice counts once (``dedup``); invalid records open no window.
    """
    inputs = monitor_inputs(records, settings)
    return MX.both_metrics(inputs, settings.window_long, settings.window_short, settings.slide,
                           settings.volume_key, settings.price_key,
                           dedup_keys=RECORD_KEY if dedup else (), plan=plan)


def tick_results(ticks: DataFrame, settings: MonitorSettings = MonitorSettings(),
                 plan: str = "rollup") -> DataFrame:
    """Both metrics from typed messages, where every row is one message."""
    inputs = feed.tick_metric_inputs(ticks, settings)
    return MX.both_metrics(inputs, settings.window_long, settings.window_short, settings.slide,
                           settings.volume_key, settings.price_key, plan=plan)


def frame_results(frames: DataFrame, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """Both metrics from captured feed frames, each frame one published record."""
    return monitor_results(feed.frames_as_records(frames, settings.kafka_topic), settings, dedup=False)


def publish_results(spark: SparkSession, results: DataFrame, out_dir: str, store=None,
                    print_results: bool = True) -> DataFrame:
    """Write the metric rows to ``out_dir/metrics``, print them and set the store's newest values."""
    written = materialize(results, f"{out_dir}/metrics")
    if print_results:
        print_lines(written)
    if store is not None:
        write_latest(store, written)
    return written


def run_backfill(spark: SparkSession, records: DataFrame, out_dir: str, store=None,
                 settings: MonitorSettings = MonitorSettings(), print_results: bool = True) -> DataFrame:
    """The batch trade monitor over captured topic records."""
    return publish_results(spark, monitor_results(records, settings), out_dir, store, print_results)


class InvalidRecordError(RuntimeError):
    """A record that would stop the job: not a JSON object, or missing a field it needs."""

    def __init__(self, partition, offset, status):
        super().__init__(f"invalid record at partition {partition}, offset {offset}: {status}")
        self.partition, self.offset, self.status = partition, offset, status


def strict_results(spark: SparkSession, records: DataFrame, work_dir: str,
                   settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """Both metrics, failing on the first invalid record instead of setting it aside.

    One decode pass: the distinct records are reduced to per-slot partials that
    also count invalid records and keep the smallest invalid record key. The
    partials are written to ``work_dir``; if any slot holds an invalid record the
    job raises before a single result is produced.
    """
    decoded = feed.decode_records(feed.topic_records(records, settings.kafka_topic), settings)
    slim = feed.metric_inputs(decoded, settings, valid=F.col("status") == M.VALID,
                              extra=RECORD_KEY + ("status",))
    distinct = slim.distinct()
    slot = slot_seconds(settings.window_long, settings.slide)
    slot = slot_seconds(slot, settings.window_short)
    bad = ~F.col("is_message")
    partials = MX.slot_partials(
        distinct, slot, keep_empty=True,
        extra_aggs=(F.count(F.when(bad, F.lit(1))).alias("invalid"),
                    F.min(F.when(bad, F.struct("partition", "offset", "status"))).alias("first_invalid")))
    partials = materialize(partials, f"{work_dir}/slot_partials")
    first = partials.where("invalid > 0").agg(F.min("first_invalid")).first()[0]
    if first is not None:
        raise InvalidRecordError(first["partition"], first["offset"], first["status"])
    partials = partials.where("messages > 0").drop("invalid", "first_invalid")
    long_acc = MX.rollup_windows(partials, slot, settings.window_long, settings.slide)
    short_acc = MX.rollup_windows(partials, slot, settings.window_short, settings.slide)
    vol = MX.label_avg_volume(long_acc, settings.volume_key).withColumn("value", F.col("value").cast("string"))
    price = MX.label_max_price(short_acc, settings.price_key).withColumn("value", F.col("value").cast("string"))
    return vol.unionByName(price)


def run_strict(spark: SparkSession, records: DataFrame, out_dir: str, store=None,
               settings: MonitorSettings = MonitorSettings(), print_results: bool = True) -> DataFrame:
    """The trade monitor that stops on invalid input; nothing is written when it fails."""
    results = strict_results(spark, records, f"{out_dir}/strict", settings)
    return publish_results(spark, results, out_dir, store, print_results)
