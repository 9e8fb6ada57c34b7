"""Checks on the feed itself: lateness, quiet slots, repeated payloads, frame parsing.

These size the monitor's settings (how long windows wait for late records)
and explain its output (why the store holds a stale value, how much weight
repeated publications carry).
"""

from __future__ import annotations

from functools import reduce
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwindow.functions import messages as M
from tickwindow.operators import windows as W

# Offsets per chunk when running maxima are computed: a hot partition is split
# into chunks so no task has to order a whole partition.
OFFSET_CHUNK = 1 << 20


def with_clock(records: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Add ``clock``: the largest ``t`` among smaller offsets of the partition, null for its first record.

    ``records`` holds each (topic, partition, offset) once. The running maximum is
    computed in two levels: a maximum per chunk of offsets, a prefix maximum
    over the (few) chunks, then a running maximum inside each chunk seeded
    with the prefix of the chunks before it.
    """
    chunked = records.withColumn("chunk", W.floor_div(F.col("offset"), chunk))
    per_chunk = chunked.groupBy("topic", "partition", "chunk").agg(F.max("t").alias("chunk_max"))
    before = Window.partitionBy("topic", "partition").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    seeds = per_chunk.select("topic", "partition", "chunk", F.max("chunk_max").over(before).alias("seed"))
    inside = Window.partitionBy("topic", "partition", "chunk").orderBy("offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (chunked.join(seeds, ["topic", "partition", "chunk"])
            .withColumn("clock", F.greatest(F.max("t").over(inside), F.col("seed"))).drop("chunk", "seed"))


def arrival_lateness(records: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Per partition: records, late_records, max_lateness_ms.

    A record is late by how far its timestamp lies before the largest
    timestamp of earlier offsets in its partition.
    """
    distinct = (records.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("t"))
                .dropDuplicates(["topic", "partition", "offset"]))
    late_us = F.greatest(F.col("clock") - F.col("t"), F.lit(0))
    return (with_clock(distinct, chunk).select("partition", F.coalesce(late_us, F.lit(0)).alias("late_us"))
            .groupBy("partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("late_us") > 0, F.lit(1))).alias("late_records"),
                 W.floor_div(F.max("late_us"), 1000).alias("max_lateness_ms")))


def lateness_drops(statuses: DataFrame, sizes: tuple[int, ...] = (300, 10), slide: int = 5, delay: int = 5,
                   chunk: int = OFFSET_CHUNK) -> DataFrame:
    """``window_seconds, window_start, window_end, messages, left_out`` of windows that a live stream would close too early.

    ``statuses`` has the ``topic, partition, offset, timestamp, status`` of each distinct record. A window
    misses a valid message if the partition's clock has passed its end by ``delay`` seconds when the message
    is read. Only late messages are copied into windows; the totals come from counts per slot.
    """
    read = with_clock(statuses.withColumn("t", F.unix_micros("timestamp")), chunk).where(F.col("status") == M.VALID)
    slot = reduce(gcd, sizes, slide)
    slots = read.groupBy(W.slot_index(F.col("timestamp"), slot).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    out = []
    for size in sizes:
        start, end = W.window_bounds(F.col("k"), size, slide)
        last_closed = W.floor_div(F.col("clock") - F.lit((size + delay) * W.MICROS), slide * W.MICROS)
        missed = (read.where(F.col("clock") >= F.col("t") + delay * W.MICROS)
                  .select(F.explode(W.windows_of_time(F.col("timestamp"), size, slide)).alias("k"), last_closed.alias("last"))
                  .where("k <= last").groupBy("k").agg(F.count(F.lit(1)).alias("left_out")))
        all_of = (slots.select(F.explode(W.windows_of_slot(F.col("slot"), slot, size, slide)).alias("k"), "n")
                  .groupBy("k").agg(F.sum("n").alias("messages")))
        out.append(missed.join(all_of, "k").select(F.lit(size).alias("window_seconds"), start.alias("window_start"),
                                                   end.alias("window_end"), "messages", "left_out"))
    return reduce(DataFrame.unionByName, out)


MARKET = ["M", "FSYM", "TSYM"]


def lost_numbers(trades: DataFrame, span: int = 1 << 16) -> DataFrame:
    """``M, FSYM, TSYM, first_seq, last_seq, lost``: unbroken runs of numbers that no trade of a market holds.

    A market's numbers are split into ranges of ``span``, so no task orders a whole market. Gaps inside a range come
    from neighbouring numbers, gaps across ranges from the ends of ranges that follow each other.
    """
    numbers = (trades.where("M IS NOT NULL AND FSYM IS NOT NULL AND TSYM IS NOT NULL AND CCSEQ IS NOT NULL")
               .select(*MARKET, F.col("CCSEQ").alias("seq")).distinct()
               .withColumn("range", F.expr(f"(seq - pmod(seq, {span})) div {span}")))
    inside = numbers.withColumn("before", F.lag("seq").over(Window.partitionBy(*MARKET, "range").orderBy("seq")))
    ends = numbers.groupBy(*MARKET, "range").agg(F.min("seq").alias("seq"), F.max("seq").alias("top"))
    between = ends.withColumn("before", F.lag("top").over(Window.partitionBy(*MARKET).orderBy("range")))
    gaps = inside.select(*MARKET, "before", "seq").union(between.select(*MARKET, "before", "seq")).where("seq > before + 1")
    return gaps.select(*MARKET, (F.col("before") + 1).alias("first_seq"), (F.col("seq") - 1).alias("last_seq"),
                       (F.col("seq") - F.col("before") - 1).alias("lost"))


def delays(trades: DataFrame, coarse: int = 1024) -> DataFrame:
    """``M, trades, median_ms, p99_ms, max_ms``: how long after their exchange time trades reached the topic.

    Quantiles are exact: the smallest delay that at least that share of the trades does not exceed. Trades are
    counted per millisecond; ranges of ``coarse`` milliseconds are ordered first, then only the values in a range.
    """
    nanos = F.unix_micros("arrival_ts") * 1000 - F.coalesce("TSNS", F.lit(0))
    late = trades.where("TS IS NOT NULL").select("M", nanos.alias("nanos"), "TS")
    late = late.select("M", F.expr("(nanos - pmod(nanos, 1000000)) div 1000000 - TS * 1000").alias("ms"))
    counts = (late.groupBy("M", "ms").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("range", F.expr(f"(ms - pmod(ms, {coarse})) div {coarse}")))
    ranges = counts.groupBy("M", "range").agg(F.sum("n").alias("n"))
    exchange = Window.partitionBy("M")
    ranges = ranges.select(F.col("M").alias("of"), F.col("range").alias("in"), F.sum("n").over(exchange).alias("trades"),
                           (F.sum("n").over(exchange.orderBy("range")) - F.col("n")).alias("below"))
    up_to = F.col("below") + F.sum("n").over(Window.partitionBy("M", "range").orderBy("ms"))
    placed = (counts.join(ranges, F.col("M").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in")))
              .select("M", "ms", "trades", up_to.alias("up_to")))

    def quantile(percent: int):
        return F.min(F.when(100 * F.col("up_to") >= percent * F.col("trades"), F.col("ms")))

    return placed.groupBy("M").agg(F.max("trades").alias("trades"), quantile(50).alias("median_ms"),
                                   quantile(99).alias("p99_ms"), F.max("ms").alias("max_ms"))


def quiet_slots(times: DataFrame, slot: int = 5) -> DataFrame:
    """``slot_start, slot_end`` of every slot between the first and last message that holds none.

    ``times`` has one ``arrival_ts`` per message. All slots in the span are
    generated with ``range`` on the cluster and anti-joined with the occupied
    ones.
    """
    occupied = times.select(W.slot_index(F.col("arrival_ts"), slot).alias("slot")).distinct()
    bounds = occupied.agg(F.min("slot").alias("lo"), F.max("slot").alias("hi")).first()
    spark = times.sparkSession
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "slot_start timestamp, slot_end timestamp")
    every = spark.range(bounds["lo"], bounds["hi"] + 1).withColumnRenamed("id", "slot")
    quiet = every.join(occupied, "slot", "left_anti")
    start, end = W.slot_bounds(F.col("slot"), slot)
    return quiet.select(start.alias("slot_start"), end.alias("slot_end"))


def frame_parse_split(frames: DataFrame) -> DataFrame:
    """``frame_seq, parses``: whether each frame is one complete JSON value."""
    return frames.select("frame_seq", M.parses_as_json(F.col("payload")).alias("parses"))
