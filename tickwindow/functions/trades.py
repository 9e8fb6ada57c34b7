"""Trade selection and the values the metrics aggregate.

A trade is a message whose type reads as the text ``0``. The metrics take
buys on one pair: ``(FSYM, TSYM, F)`` equal to ``(base, quote, flag)`` or, for
the reversed pair, ``(quote, base, reversed_flag)``. Matching is exact text
comparison; null never matches and the exchange is not looked at.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def is_trade(type_text: Column) -> Column:
    return F.coalesce(type_text == F.lit("0"), F.lit(False))


def on_side(fsym: Column, tsym: Column, flag: Column, base="BTC", quote="USD",
            side_flag="2", reversed_flag="10") -> Column:
    """Direct or reversed pair with the matching side flag; null settings match nothing."""
    b, q, f, rf = (_lit(v) for v in (base, quote, side_flag, reversed_flag))
    direct = (fsym == b) & (tsym == q) & (flag == f)
    reverse = (fsym == q) & (tsym == b) & (flag == rf)
    return F.coalesce(direct, F.lit(False)) | F.coalesce(reverse, F.lit(False))


def qualifies(type_text: Column, fsym: Column, tsym: Column, flag: Column, base="BTC", quote="USD",
              side_flag="2", reversed_flag="10") -> Column:
    """True for a trade on the selected pair and side."""
    return is_trade(type_text) & on_side(fsym, tsym, flag, base, quote, side_flag, reversed_flag)


def price_value(p: Column) -> Column:
    """Price as aggregated: ``P``, 0.0 when null or NaN."""
    return F.coalesce(F.nanvl(p, F.lit(None).cast("double")), F.lit(0.0))


def volume_value(total: Column) -> Column:
    """Volume as aggregated: ``TOTAL`` truncated toward zero, 0 when null, NaN or beyond a long."""
    return F.coalesce(total.try_cast("bigint"), F.lit(0).cast("bigint"))


def channel_of(type_text: Column, exchange: Column, fsym: Column, tsym: Column) -> Column:
    """Subscription channel ``TYPE~M~FSYM~TSYM``; null parts are left out."""
    return F.concat_ws("~", type_text, exchange, fsym, tsym)
