"""Metrics for every configured window size, slide, pair, side flags and output key.

Settings are a small configuration table, read once when the job is planned.
The messages are reduced once to partial aggregates per time slot and trade
signature ``(is trade, FSYM, TSYM, F)``; every setting then picks the
signatures it qualifies and merges the slots into its own windows. The large
input is scanned once however many settings there are.
"""

from __future__ import annotations

from functools import reduce
from math import gcd

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tickwindow.functions import trades as TR
from tickwindow.functions.text import double_text, long_text
from tickwindow.operators import metrics as MX
from tickwindow.operators import windows as W
from tickwindow.work import materialize

METRICS = ("avg_volume", "max_price")
# Settings are configuration; a table beyond this size is not a settings table.
MAX_SETTINGS = 10_000


def settings_check(settings: DataFrame) -> DataFrame:
    """``setting_id, runnable, reason`` for every configuration row."""
    metric, size, slide = F.col("metric"), F.col("window_seconds"), F.col("slide_seconds")
    reason = (F.when(metric.isNull() | ~metric.isin(*METRICS),
                     F.concat(F.lit("unknown metric "), F.coalesce(metric, F.lit("null"))))
              .when(size.isNull(), F.lit("window size is missing"))
              .when(size <= 0, F.lit("window size must be positive"))
              .when(slide.isNull(), F.lit("slide is missing"))
              .when(slide <= 0, F.lit("slide must be positive")))
    return settings.select("setting_id", reason.isNull().alias("runnable"), reason.alias("reason"))


def runnable_settings(settings: DataFrame) -> list[Row]:
    checked = settings.join(settings_check(settings).where("runnable"), "setting_id", "left_semi")
    rows = checked.limit(MAX_SETTINGS + 1).collect()
    if len(rows) > MAX_SETTINGS:
        raise ValueError(f"more than {MAX_SETTINGS} settings; split the configuration")
    return sorted(rows, key=lambda r: r["setting_id"])


def signature_partials(inputs: DataFrame, slot: int) -> DataFrame:
    """Per slot and trade signature: rows, volume sum and maximum price."""
    j = W.slot_index(F.col("arrival_ts"), slot).alias("slot")
    return inputs.groupBy(j, TR.is_trade(F.col("TYPE")).alias("is_trade"), "FSYM", "TSYM", "F").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(TR.volume_value(F.col("TOTAL"))).alias("volume_sum"),
        F.max(TR.price_value(F.col("P"))).alias("price_max"))


def _tagged_slots(base: DataFrame, unit: int, s: Row) -> DataFrame:
    """The shared partials seen through one setting: its slot size, pair and flags."""
    size, slide = int(s["window_seconds"]), int(s["slide_seconds"])
    g = W.slot_seconds(size, slide)
    ok = F.col("is_trade") & TR.on_side(F.col("FSYM"), F.col("TSYM"), F.col("F"),
                                        s["base"], s["quote"], s["flag"], s["reversed_flag"])
    return base.select(
        F.lit(s["setting_id"]).cast("bigint").alias("setting_id"),
        W.floor_div(F.col("slot") * F.lit(unit), g).alias("slot"),
        F.lit(g).cast("bigint").alias("g"), F.lit(size).cast("bigint").alias("size"),
        F.lit(slide).cast("bigint").alias("slide"),
        F.lit(s["metric"]).alias("metric"), F.lit(s["label"]).alias("key"),
        F.col("n").alias("messages"),
        F.when(ok, F.col("n")).otherwise(F.lit(0)).alias("trades"),
        F.when(ok, F.col("volume_sum")).otherwise(F.lit(0)).alias("volume_sum"),
        F.when(ok, F.col("price_max")).alias("price_max"))


def sweep_results(ticks: DataFrame, settings: DataFrame, work_dir: str | None = None) -> DataFrame:
    """``setting_id, window_start, window_end, key, value`` for every runnable setting.

    The messages are reduced once to partials per slot and signature; with
    ``work_dir`` these are written there and read back. Each setting then views
    the partials through its own slot size and predicate (narrow projections
    unioned together), and two aggregations serve all settings: per setting
    and slot, then per setting and window.
    """
    rows = runnable_settings(settings)
    spark = ticks.sparkSession
    if not rows:
        return spark.createDataFrame([], "setting_id bigint, window_start timestamp, window_end timestamp, "
                                         "key string, value string")
    unit = reduce(gcd, [int(r["window_seconds"]) for r in rows] + [int(r["slide_seconds"]) for r in rows])
    base = signature_partials(ticks, unit)
    if work_dir is not None:
        base = materialize(base, f"{work_dir}/signature_partials")
    tagged = MX.union_all([_tagged_slots(base, unit, r) for r in rows])
    params = ["setting_id", "g", "size", "slide", "metric", "key"]
    slots = tagged.groupBy(*params, "slot").agg(
        F.sum("messages").alias("messages"), F.sum("trades").alias("trades"),
        F.sum("volume_sum").alias("volume_sum"), F.greatest(F.lit(0.0), F.max("price_max")).alias("price_max"))
    k = F.explode(W.windows_of_slot_by(F.col("slot"), F.col("g"), F.col("size"), F.col("slide"))).alias("k")
    windows = (slots.select(*params, k, *MX.PARTIAL_COLUMNS)
               .groupBy(*params, "k")
               .agg(F.sum("messages").alias("messages"), F.sum("trades").alias("trades"),
                    F.sum("volume_sum").alias("volume_sum"), F.max("price_max").alias("price_max"))
               .where(F.col("messages") > 0))
    start_us = F.col("k") * F.col("slide") * F.lit(W.MICROS)
    value = F.when(F.col("metric") == "avg_volume", long_text(MX.avg_value())) \
        .otherwise(double_text(MX.max_value()))
    return windows.select("setting_id", F.timestamp_micros(start_us).alias("window_start"),
                          F.timestamp_micros(start_us + F.col("size") * F.lit(W.MICROS)).alias("window_end"),
                          "key", value.alias("value"))


def newest_per_label(results: DataFrame) -> DataFrame:
    """``key, value`` per output key: the greatest window_end wins, then the greater setting_id."""
    return results.groupBy("key").agg(F.max_by("value", F.struct("window_end", "setting_id")).alias("value"))


def sweep_stream(inputs: DataFrame, settings: DataFrame, lateness_seconds: int = 0) -> DataFrame:
    """Every runnable setting from one read of a stream, each window emitted when it closes.

    ``inputs`` carries ``TYPE, FSYM, TSYM, F`` so each setting applies its own
    pair and flags; all settings share one stateful aggregation.
    """
    from tickwindow.streaming.monitor import kinds_stream

    rows = runnable_settings(settings)
    if not rows:
        return inputs.where(F.lit(False)).select(F.lit(0).cast("bigint").alias("setting_id"), F.col("arrival_ts").alias("window_start"),
                                                 F.col("arrival_ts").alias("window_end"), F.lit("").alias("key"), F.lit("").alias("value"))
    kinds = []
    for s in rows:
        ok = TR.is_trade(F.col("TYPE")) & TR.on_side(F.col("FSYM"), F.col("TSYM"), F.col("F"),
                                                     s["base"], s["quote"], s["flag"], s["reversed_flag"])
        kinds.append((int(s["window_seconds"]), int(s["slide_seconds"]), ok))
    acc = kinds_stream(inputs, kinds, lateness_seconds)

    def by_kind(values):
        out = F.lit(values[-1])
        for i in range(len(values) - 2, -1, -1):
            out = F.when(F.col("kind") == i, F.lit(values[i])).otherwise(out)
        return out

    setting_id = by_kind([int(s["setting_id"]) for s in rows]).cast("bigint")
    key = by_kind([s["label"] for s in rows])
    is_avg = by_kind([s["metric"] == "avg_volume" for s in rows])
    value = F.when(is_avg, long_text(MX.avg_value())).otherwise(double_text(MX.max_value()))
    return acc.select(setting_id.alias("setting_id"), "window_start", "window_end", key.alias("key"),
                      value.alias("value"))
