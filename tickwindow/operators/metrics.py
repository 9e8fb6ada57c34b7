"""The two moving metrics: average trade volume and maximum price.

Inputs are the slim metric columns (``arrival_ts``, ``is_message``,
``qualifies``, ``price``, ``volume``). Any message opens the windows it falls
into; only qualifying trades feed the values, so a window holding only other
messages reports 0 and 0.0, and a window holding nothing reports nothing.

Two plans give the same rows:

* ``rollup`` (default): aggregate each ``gcd(size, slide)``-second slot once,
  with partial aggregation before the shuffle, then merge the slot partials into
  windows. The per-row work does not grow with the number of windows a row
  falls into, and the merge only touches one row per non-empty slot.
* ``direct``: Spark's ``window()``, which copies every row into each of its
  ``size / slide`` windows before aggregating. Kept as a cross-check and a
  timing baseline.

Topic records can be read twice; with ``dedup_keys`` each record counts once.
Only the count and the sum need exact deduplication (existence and maximum are
idempotent), so only qualifying trades are grouped by their record key and
all other messages collapse into one group per slot before the shuffle.
"""

from __future__ import annotations

from functools import reduce
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwindow.functions.text import double_text, long_text
from tickwindow.operators import windows as W

PARTIAL_COLUMNS = ("messages", "trades", "volume_sum", "price_max")


def _cols(names) -> list[Column]:
    return [F.col(c) for c in names]


def slot_partials(inputs: DataFrame, slot: int, group_cols: tuple[str, ...] = (),
                  dedup_keys: tuple[str, ...] = (), keep_empty: bool = False,
                  extra_aggs: tuple[Column, ...] = ()) -> DataFrame:
    """Per-slot accumulators: ``slot`` index, messages, trades, volume_sum and price_max.

    ``price_max`` is already floored at 0.0, which commutes with the maximum.
    Rows that are not messages only count in ``extra_aggs``; slots without a
    message are dropped unless ``keep_empty``.
    """
    q = F.col("qualifies")
    m = F.col("is_message")
    j = W.slot_index(F.col("arrival_ts"), slot).alias("slot")
    if not dedup_keys:
        out = inputs.groupBy(*_cols(group_cols), j).agg(
            F.count(F.when(m, F.lit(1))).alias("messages"),
            F.count(F.when(q, F.lit(1))).alias("trades"),
            F.coalesce(F.sum(F.when(q, F.col("volume"))), F.lit(0).cast("bigint")).alias("volume_sum"),
            F.greatest(F.lit(0.0), F.max(F.when(q, F.col("price")))).alias("price_max"),
            *extra_aggs,
        )
        return out if keep_empty else out.where(F.col("messages") > 0)
    if extra_aggs:
        raise ValueError("extra aggregates need distinct input rows; deduplicate first")
    keys = [F.when(q, F.col(k)).alias(f"_key_{i}") for i, k in enumerate(dedup_keys)]
    per_record = inputs.groupBy(*_cols(group_cols), j, q.alias("_q"), *keys).agg(
        F.count(F.when(m, F.lit(1))).alias("_rows"),
        F.max(F.when(q, F.col("volume"))).alias("_volume"),
        F.max(F.when(q, F.col("price"))).alias("_price"),
    )
    qq = F.col("_q")
    out = per_record.groupBy(*_cols(group_cols), F.col("slot")).agg(
        F.sum(F.when(qq, F.lit(1)).otherwise(F.col("_rows"))).alias("messages"),
        F.count(F.when(qq, F.lit(1))).alias("trades"),
        F.coalesce(F.sum(F.when(qq, F.col("_volume"))), F.lit(0).cast("bigint")).alias("volume_sum"),
        F.greatest(F.lit(0.0), F.max(F.col("_price"))).alias("price_max"),
    )
    return out if keep_empty else out.where(F.col("messages") > 0)


def rollup_windows(partials: DataFrame, slot: int, size: int, slide: int,
                   group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Merge slot partials into windows of ``size`` seconds sliding by ``slide``."""
    if size % slot or slide % slot:
        raise ValueError(f"slot of {slot} s does not divide window {size} s / slide {slide} s")
    k = F.explode(W.windows_of_slot(F.col("slot"), slot, size, slide)).alias("k")
    merged = (partials.select(*_cols(group_cols), k, *_cols(PARTIAL_COLUMNS))
              .groupBy(*_cols(group_cols), "k")
              .agg(F.sum("messages").alias("messages"),
                   F.sum("trades").alias("trades"),
                   F.sum("volume_sum").alias("volume_sum"),
                   F.max("price_max").alias("price_max"))
              .where(F.col("messages") > 0))
    start, end = W.window_bounds(F.col("k"), size, slide)
    return merged.select(*_cols(group_cols), start.alias("window_start"), end.alias("window_end"),
                         *_cols(PARTIAL_COLUMNS))


def _by_spec(values: list[int]) -> Column:
    out = F.lit(values[-1]).cast("bigint")
    for i in range(len(values) - 2, -1, -1):
        out = F.when(F.col("spec") == i, F.lit(values[i]).cast("bigint")).otherwise(out)
    return out


def rollup_many(partials: DataFrame, slot: int, specs: list[tuple[int, int]],
                group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Merge one set of slot partials into several window kinds at once.

    ``specs`` lists ``(size, slide)`` pairs; the result carries ``spec``, the
    index of the pair. One explode and one aggregation serve every kind, so the
    input behind the partials is read once.
    """
    for size, slide in specs:
        if size % slot or slide % slot:
            raise ValueError(f"slot of {slot} s does not divide window {size} s / slide {slide} s")
    def tag(i: int):
        return lambda k: F.struct(F.lit(i).alias("spec"), k.alias("k"))

    tagged = [F.transform(W.windows_of_slot(F.col("slot"), slot, size, slide), tag(i))
              for i, (size, slide) in enumerate(specs)]
    exploded = partials.select(*_cols(group_cols), F.inline(F.concat(*tagged)), *_cols(PARTIAL_COLUMNS))
    merged = (exploded.groupBy(*_cols(group_cols), "spec", "k")
              .agg(F.sum("messages").alias("messages"),
                   F.sum("trades").alias("trades"),
                   F.sum("volume_sum").alias("volume_sum"),
                   F.max("price_max").alias("price_max"))
              .where(F.col("messages") > 0))
    slide_us = _by_spec([sl * W.MICROS for _, sl in specs])
    size_us = _by_spec([sz * W.MICROS for sz, _ in specs])
    start = F.timestamp_micros(F.col("k") * slide_us)
    end = F.timestamp_micros(F.col("k") * slide_us + size_us)
    return merged.select(*_cols(group_cols), "spec", start.alias("window_start"), end.alias("window_end"),
                         *_cols(PARTIAL_COLUMNS))


def direct_windows(inputs: DataFrame, size: int, slide: int, group_cols: tuple[str, ...] = (),
                   dedup_keys: tuple[str, ...] = ()) -> DataFrame:
    """Window accumulators with Spark's ``window()``; each row is copied into its windows."""
    window, keep = W.spark_window(F.col("arrival_ts"), size, slide)
    rows = inputs
    if dedup_keys:
        rows = rows.dropDuplicates(list(dedup_keys))
    if keep is not None:
        rows = rows.where(keep)
    q = F.col("qualifies")
    agg = rows.groupBy(*_cols(group_cols), window.alias("window")).agg(
        F.count(F.when(F.col("is_message"), F.lit(1))).alias("messages"),
        F.count(F.when(q, F.lit(1))).alias("trades"),
        F.coalesce(F.sum(F.when(q, F.col("volume"))), F.lit(0).cast("bigint")).alias("volume_sum"),
        F.greatest(F.lit(0.0), F.max(F.when(q, F.col("price")))).alias("price_max"),
    )
    agg = agg.where(F.col("messages") > 0)
    start = F.col("window.start")
    end = start + F.expr(f"INTERVAL {size} SECONDS")
    return agg.select(*_cols(group_cols), start.alias("window_start"), end.alias("window_end"),
                      *_cols(PARTIAL_COLUMNS))


def window_accumulators(inputs: DataFrame, size: int, slide: int, plan: str = "rollup",
                        group_cols: tuple[str, ...] = (), dedup_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per window: messages, trades, volume_sum, price_max, by either plan."""
    if plan == "direct":
        return direct_windows(inputs, size, slide, group_cols, dedup_keys)
    if plan != "rollup":
        raise ValueError(f"unknown plan {plan!r}; use 'rollup' or 'direct'")
    slot = W.slot_seconds(size, slide)
    return rollup_windows(slot_partials(inputs, slot, group_cols, dedup_keys), slot, size, slide, group_cols)


def avg_value() -> Column:
    """Sum of volumes integer-divided by the trade count, truncated toward zero; 0 without trades."""
    return F.when(F.col("trades") > 0, F.expr("volume_sum div trades")).otherwise(F.lit(0).cast("bigint"))


def max_value() -> Column:
    return F.greatest(F.lit(0.0), F.coalesce(F.col("price_max"), F.lit(0.0)))


def label_avg_volume(acc: DataFrame, key, group_cols: tuple[str, ...] = ()) -> DataFrame:
    key_col = key if isinstance(key, Column) else F.lit(key)
    return acc.select(*_cols(group_cols), "window_start", "window_end", key_col.alias("key"),
                      avg_value().alias("value"))


def label_max_price(acc: DataFrame, key, group_cols: tuple[str, ...] = ()) -> DataFrame:
    key_col = key if isinstance(key, Column) else F.lit(key)
    return acc.select(*_cols(group_cols), "window_start", "window_end", key_col.alias("key"),
                      max_value().alias("value"))


def avg_volume(inputs: DataFrame, size: int = 300, slide: int = 5, key: str = "BTC-USD-SELL",
               plan: str = "rollup", group_cols: tuple[str, ...] = (),
               dedup_keys: tuple[str, ...] = ()) -> DataFrame:
    """Moving average trade volume: ``window_start, window_end, key, value bigint``."""
    acc = window_accumulators(inputs, size, slide, plan, group_cols, dedup_keys)
    return label_avg_volume(acc, key, group_cols)


def max_price(inputs: DataFrame, size: int = 10, slide: int = 5, key: str = "BTC-USD-SELL-P",
              plan: str = "rollup", group_cols: tuple[str, ...] = (),
              dedup_keys: tuple[str, ...] = ()) -> DataFrame:
    """Moving maximum price, never below 0.0: ``window_start, window_end, key, value double``."""
    acc = window_accumulators(inputs, size, slide, plan, group_cols, dedup_keys)
    return label_max_price(acc, key, group_cols)


def both_metrics(inputs: DataFrame, long_size: int, short_size: int, slide: int, volume_key: str,
                 price_key: str, group_cols: tuple[str, ...] = (), dedup_keys: tuple[str, ...] = (),
                 plan: str = "rollup") -> DataFrame:
    """Both metrics with values as text, ``window_start, window_end, key, value string``.

    With the roll-up plan both metrics merge one shared set of slot partials,
    so the input is scanned and shuffled once.
    """
    if plan == "rollup":
        slot = gcd(gcd(long_size, slide), short_size)
        partials = slot_partials(inputs, slot, group_cols, dedup_keys)
        acc = rollup_many(partials, slot, [(long_size, slide), (short_size, slide)], group_cols)
        is_long = F.col("spec") == 0
        key = F.when(is_long, F.lit(volume_key)).otherwise(F.lit(price_key))
        value = F.when(is_long, long_text(avg_value())).otherwise(double_text(max_value()))
        return acc.select(*_cols(group_cols), "window_start", "window_end", key.alias("key"),
                          value.alias("value"))
    else:
        long_acc = direct_windows(inputs, long_size, slide, group_cols, dedup_keys)
        short_acc = direct_windows(inputs, short_size, slide, group_cols, dedup_keys)
    vol = label_avg_volume(long_acc, volume_key, group_cols).withColumn("value", long_text(F.col("value")))
    price = label_max_price(short_acc, price_key, group_cols).withColumn("value", double_text(F.col("value")))
    return vol.unionByName(price)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
