"""The two metrics by the wall clock: a message counts in the windows that are open when it is processed.

Unlike event-time windows these close by themselves. One state entry holds the accumulators of the open slots, and a
processing-time timer at the end of the next window emits it even if no further message arrives. Each task adds
up its messages of a micro-batch first, so the task that owns the state receives one short row per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from functools import reduce
from math import gcd

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tickwindow.functions.text import double_text, long_text
from tickwindow.operators import metrics as MX
from tickwindow.settings import MonitorSettings

SUMS = "messages long, trades long, volume_sum long, price_max double"
STATE = "slots array<struct<slot: long, messages: long, trades: long, volume_sum: long, price_max: double>>, done long"
WINDOWS = f"is_long boolean, window_start timestamp, window_end timestamp, {SUMS}"


def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row of sums for all messages of a task."""
    messages = trades = volume = 0
    price = 0.0
    for frame in frames:
        chosen = frame[frame["qualifies"]]
        messages, trades = messages + len(frame), trades + len(chosen)
        volume, price = volume + int(chosen["volume"].sum()), max(price, *chosen["price"].tolist(), 0.0)
    if messages:
        yield pd.DataFrame({"messages": [messages], "trades": [trades], "volume_sum": [volume], "price_max": [price]})


def merged(sums: list[tuple]) -> tuple:
    """One accumulator from several ``(messages, trades, volume_sum, price_max)``."""
    messages, trades, volume, price = zip(*sums)
    return sum(messages), sum(trades), sum(volume), max(price)


def closed_windows(slots: dict[int, tuple], sizes: tuple[int, int], slide: int, slot: int, after: int, now: int) -> list[tuple]:
    """``(size, start, *sums)`` of windows with a message that ended after second ``after``, up to ``now``."""
    out = []
    for size in dict.fromkeys(sizes):
        starts = {start for at in slots for start in range(-(-(at * slot + slot - size) // slide) * slide, at * slot + 1, slide)}
        for start in sorted(start for start in starts if after < start + size <= now):
            out.append((size, start, *merged([sums for at, sums in slots.items() if start <= at * slot < start + size])))
    return out


def window_clock(settings: MonitorSettings):
    """The state function: adds new sums to the slot of this moment, emits what has closed and sets the next timer."""
    sizes, slide = (settings.window_long, settings.window_short), settings.slide
    slot = reduce(gcd, sizes, slide)

    def run(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs() // 1000
        known, done = state.get if state.exists else ([], now - 1)
        slots = {at: tuple(sums) for at, *sums in known}
        if not state.hasTimedOut:
            for frame in frames:
                for sums in frame[["messages", "trades", "volume_sum", "price_max"]].itertuples(index=False, name=None):
                    slots[now // slot] = merged([slots[now // slot], sums]) if now // slot in slots else sums
        closed = closed_windows(slots, sizes, slide, slot, done, now)
        slots = {at: sums for at, sums in slots.items() if at * slot + max(sizes) > now}
        if slots:
            state.update(([(at, *sums) for at, sums in slots.items()], now))
            state.setTimeoutDuration((slot - now % slot) * 1000)
        elif state.exists:
            state.remove()
        when = [(start, start + size) for size, start, *_ in closed]
        times = [[datetime.fromtimestamp(second, timezone.utc) for second in column] for column in zip(*when)] or [[], []]
        frame = pd.DataFrame([sums for _, _, *sums in closed], columns=["messages", "trades", "volume_sum", "price_max"])
        frame.insert(0, "is_long", [size == settings.window_long for size, *_ in closed])
        frame.insert(1, "window_start", pd.to_datetime(times[0], utc=True))
        frame.insert(2, "window_end", pd.to_datetime(times[1], utc=True))
        yield frame
    return run


def clock_stream(inputs: DataFrame, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """``window_start, window_end, key, value`` of both metrics, each window once, when the clock passes its end.

    A restart from the checkpoint goes on with the open windows; those that ended meanwhile are emitted first. A
    record read again counts again, as it is processed again.
    """
    if settings.window_long == settings.window_short:
        raise ValueError("the two windows need different sizes")
    sums = (inputs.where("is_message").select("qualifies", "volume", "price").mapInPandas(add_up, SUMS)
            .withColumn("all", F.lit(0)))
    windows = sums.groupBy("all").applyInPandasWithState(window_clock(settings), WINDOWS, STATE, "append",
                                                         GroupStateTimeout.ProcessingTimeTimeout)
    key = F.when(F.col("is_long"), F.lit(settings.volume_key)).otherwise(F.lit(settings.price_key))
    value = F.when(F.col("is_long"), long_text(MX.avg_value())).otherwise(double_text(MX.max_value()))
    return windows.select("window_start", "window_end", key.alias("key"), value.alias("value"))
