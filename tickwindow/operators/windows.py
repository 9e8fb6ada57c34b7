"""Sliding-window arithmetic on microsecond timestamps.

A window of ``size`` seconds sliding every ``slide`` seconds is
``[k * slide, k * slide + size)`` for an integer ``k``, counted from the epoch.
With ``g = gcd(size, slide)`` every window is a union of whole ``g``-second
slots, so per-slot partial aggregates can be merged into windows. This works
for every positive size and slide: a size that is not a multiple of the slide,
and a slide larger than the size (the slots in the gaps then belong to no
window).
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def check_window(size: int, slide: int) -> None:
    if not (isinstance(size, int) and isinstance(slide, int)) or size <= 0 or slide <= 0:
        raise ValueError(f"window size and slide must be positive whole seconds, got {size!r}/{slide!r}")


def slot_seconds(size: int, slide: int) -> int:
    check_window(size, slide)
    return gcd(size, slide)


def floor_div(value: Column, divisor) -> Column:
    """Exact floor division of a long column by a positive constant or column."""
    d = divisor.cast("bigint") if isinstance(divisor, Column) else F.lit(int(divisor)).cast("bigint")
    return ((value - F.pmod(value, d)) / d).cast("bigint")


def ceil_div(value: Column, divisor) -> Column:
    return -floor_div(-value, divisor)


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def slot_index(ts: Column, slot: int) -> Column:
    """Index ``j`` of the ``slot``-second slot ``[j * slot, (j + 1) * slot)`` holding ``ts``."""
    return floor_div(micros(ts), slot * MICROS)


def slot_bounds(index: Column, slot: int) -> tuple[Column, Column]:
    start = F.timestamp_micros(index * F.lit(slot * MICROS))
    end = F.timestamp_micros((index + 1) * F.lit(slot * MICROS))
    return start, end


def windows_of_slot(index: Column, slot: int, size: int, slide: int) -> Column:
    """Array of window numbers ``k`` whose window covers slot ``index`` (empty in a gap)."""
    lo = ceil_div((index + 1) * F.lit(slot) - F.lit(size), slide)
    hi = floor_div(index * F.lit(slot), slide)
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def windows_of_slot_by(index: Column, slot: Column, size: Column, slide: Column) -> Column:
    """As ``windows_of_slot`` with slot, size and slide taken from columns."""
    lo = ceil_div((index + 1) * slot - size, slide)
    hi = floor_div(index * slot, slide)
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def windows_of_time(ts: Column, size: int, slide: int) -> Column:
    """Array of window numbers ``k`` with ``k * slide <= ts < k * slide + size``."""
    t = micros(ts)
    lo = floor_div(t - F.lit(size * MICROS), slide * MICROS) + 1
    hi = floor_div(t, slide * MICROS)
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def last_window_end(ts: Column, size: int, slide: int) -> Column:
    """End, in seconds, of the last window that holds ``ts``; null in a gap."""
    start = floor_div(micros(ts), slide * MICROS) * F.lit(slide)
    return F.when(micros(ts) < (start + F.lit(size)) * F.lit(MICROS), start + F.lit(size))


def window_bounds(k: Column, size: int, slide: int) -> tuple[Column, Column]:
    start = F.timestamp_micros(k * F.lit(slide * MICROS))
    end = F.timestamp_micros(k * F.lit(slide * MICROS) + F.lit(size * MICROS))
    return start, end


def spark_window(ts: Column, size: int, slide: int) -> tuple[Column, Column | None]:
    """Spark's own window column for the direct plan, and a row filter for gapped windows.

    Spark requires ``slide <= size``. For a larger slide the window is a
    tumbling window of ``slide`` whose rows past ``size`` seconds are dropped;
    its end is reported as ``start + size``.
    """
    check_window(size, slide)
    if slide <= size:
        return F.window(ts, f"{size} seconds", f"{slide} seconds"), None
    keep = F.pmod(micros(ts), F.lit(slide * MICROS)) < F.lit(size * MICROS)
    return F.window(ts, f"{slide} seconds"), keep
