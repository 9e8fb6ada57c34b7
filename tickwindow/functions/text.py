"""Metric values as the text the store and the console receive.

Longs are written in decimal. Doubles use the shortest digits that read back
as the same value, plain between 0.001 and 10^7 and in ``d.dddE<exp>`` form
otherwise (``14000.0``, ``1.0E7``, ``7.0E-5``). Spark's cast of a double to a
string produces exactly this notation, so no formatting code is needed; it
must be applied to each metric in its own type, before the metrics are
combined, or a long would widen to a double and print as ``95.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_text(value: Column) -> Column:
    return value.cast("bigint").cast("string")


def double_text(value: Column) -> Column:
    return value.cast("double").cast("string")


def console_line(key: Column, value_text: Column) -> Column:
    """The printed form of one result, ``(key,value)``."""
    return F.concat(F.lit("("), key, F.lit(","), value_text, F.lit(")"))
