"""Price bars of each market from a stream of topic records: one-minute bars, and hour bars built from them.

The minute bars are written as they close; a second stream reads them and closes the hours. So the feed is read and
decoded once, and the hours work on at most one row per market and minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwindow.functions import messages as M
from tickwindow.functions import trades as TR
from tickwindow.settings import MonitorSettings
from tickwindow.sources import feed

MARKET = ("M", "FSYM", "TSYM")
MINUTE, HOUR = 60, 3600
TRADE_ORDER = "struct<arrival_ts: timestamp, partition: int, offset: bigint>"
BAR_SCHEMA = ("M string, FSYM string, TSYM string, bar_seconds int, bar_start timestamp, open double, high double, low double, "
              f"close double, volume double, trades bigint, first {TRADE_ORDER}, last {TRADE_ORDER}")


def bar_columns() -> list[str]:
    """The columns of a bar without the places of its first and last trade."""
    return [*MARKET, "bar_seconds", "bar_start", "open", "high", "low", "close", "volume", "trades"]


def with_ticks(rows: DataFrame, ticks: DataFrame, time_column: str) -> DataFrame:
    """``rows`` and one row without a market per tick, which only moves the clock on."""
    return rows.unionByName(ticks.select(F.col("arrival_ts").alias(time_column)), allowMissingColumns=True)


def closed_bars(rows: DataFrame, time_column: str, seconds: int) -> DataFrame:
    """Bars of ``seconds`` merged from shorter bars or single trades, each emitted once, when it closes."""
    merged = rows.groupBy(F.window(time_column, f"{seconds} seconds").alias("bar"), *MARKET).agg(
        F.min_by("open", "first").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "last").alias("close"), F.sum("volume").alias("volume"), F.sum("trades").alias("trades"),
        F.min("first").alias("first"), F.max("last").alias("last"))
    return merged.where(F.col("M").isNotNull()).select(
        *MARKET, F.lit(seconds).alias("bar_seconds"), F.col("bar.start").alias("bar_start"),
        "open", "high", "low", "close", "volume", "trades", "first", "last")


def minute_bars(records: DataFrame, ticks: DataFrame, lateness_seconds: int = 0,
                settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """One-minute bars of the trades that name their market and price; a record read twice counts once."""
    decoded = feed.decode_records(feed.topic_records(records, settings.kafka_topic), settings)
    usable = (F.col("status") == M.VALID) & TR.is_trade(F.col("TYPE"))
    for name in (*MARKET, "P"):
        usable = usable & F.col(name).isNotNull()
    trades = decoded.where(usable).select(*feed.RECORD_KEY, *MARKET, "P", "Q", "arrival_ts")
    rows = (with_ticks(trades, ticks, "arrival_ts").withWatermark("arrival_ts", f"{lateness_seconds} seconds")
            .dropDuplicates([*feed.RECORD_KEY, "arrival_ts"]))
    place = F.struct("arrival_ts", "partition", "offset")
    single = rows.select(*MARKET, "arrival_ts", *[F.col("P").alias(name) for name in ("open", "high", "low", "close")],
                         F.coalesce("Q", F.lit(0.0)).alias("volume"), F.lit(1).cast("bigint").alias("trades"),
                         place.alias("first"), place.alias("last"))
    return closed_bars(single, "arrival_ts", MINUTE)


def hour_bars(minutes: DataFrame, ticks: DataFrame, lateness_seconds: int = 0) -> DataFrame:
    """Hour bars from a stream of minute bars; a minute bar that was written again after a restart counts once."""
    rows = (with_ticks(minutes, ticks, "bar_start").withWatermark("bar_start", f"{lateness_seconds} seconds")
            .dropDuplicates([*MARKET, "bar_start"]))
    return closed_bars(rows, "bar_start", HOUR)


class BarTable:
    """``foreachBatch`` handler that keeps the bars of each micro-batch; a replayed batch replaces its own."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
