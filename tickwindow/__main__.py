"""Start the live trade monitor: ``python -m tickwindow [--name value ...]``.

Reads the trade topic from Kafka, computes both moving metrics, prints every
result as ``(key,value)`` and sets each metric key's newest value in Redis.
Wall-clock ticks close the windows of an idle feed. The query checkpoints
under ``spark.checkpoint.dir`` and resumes from there after a restart.

Extra arguments beyond the monitor's own: ``--checkpoint`` (folder of the
query checkpoint), ``--results`` (folder of the result table), ``--lateness``
(seconds a window waits for late records, default one slide), ``--records``
(read topic records from a folder of Parquet files instead of Kafka),
``--processing_time`` (windows by the clock at which records are processed, not
by their own timestamps, so that none is late) and
``--once`` (process what is available and stop, without wall-clock ticks, as
for a replay).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tickwindow.settings import MonitorSettings
from tickwindow.sources import kafka
from tickwindow.streaming import monitor as SM
from tickwindow.streaming.clock_windows import clock_stream
from tickwindow.streaming.sinks import RedisStore
from tickwindow.work import shared_dir


def start_monitor(spark: SparkSession, argv: list[str], store=None):
    """Build and start the monitor query from named arguments; returns the running query."""
    extra = argparse.ArgumentParser(add_help=False)
    extra.add_argument("--checkpoint")
    extra.add_argument("--results")
    extra.add_argument("--lateness", type=int)
    extra.add_argument("--records")
    extra.add_argument("--processing_time", action="store_true")
    extra.add_argument("--once", action="store_true")
    own, rest = extra.parse_known_args(argv)
    settings = MonitorSettings.from_args(rest)
    base = f"{shared_dir(spark)}/tickwindow/monitor"
    checkpoint = own.checkpoint or f"{base}/checkpoint"
    results = own.results or f"{base}/results"
    lateness = settings.slide if own.lateness is None else own.lateness
    if own.records:
        records = kafka.record_stream(spark, own.records)
    else:
        records = kafka.kafka_stream(spark, settings)
    # Ticks also make a restarted query run its timers, which Spark leaves alone until there is new input.
    ticks = None if own.once else kafka.clock_ticks(spark, settings.slide)
    inputs = SM.record_inputs(records, settings, ticks=ticks)
    if own.processing_time:
        metrics = clock_stream(inputs, settings)
    else:
        metrics = SM.monitor_stream(inputs, settings, lateness_seconds=lateness, dedup_keys=SM.KEY_COLUMNS)
    store = store if store is not None else RedisStore(settings.redis_host, settings.redis_port)
    trigger = {"availableNow": True} if own.once else {"processingTime": f"{settings.slide} seconds"}
    return SM.start(metrics, SM.ResultSink(results, store), checkpoint, trigger=trigger, name="trade-monitor")


def main(argv: list[str] | None = None) -> None:
    spark = SparkSession.builder.appName("trade-monitor").getOrCreate()
    start_monitor(spark, list(sys.argv[1:] if argv is None else argv)).awaitTermination()


if __name__ == "__main__":
    main()
