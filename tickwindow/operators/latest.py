"""What the key/value store holds after a run of ``SET`` writes.

Each metric result overwrites its key, so the store ends with the value of
each key's latest-ending window. Windows that emitted nothing leave the last
value in place. These are aggregations with partial aggregation before the
shuffle; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_values(results: DataFrame, order_cols: tuple[str, ...] = ("window_end",)) -> DataFrame:
    """``key, value`` from each key's row with the greatest ``order_cols``."""
    order = F.struct(*[F.col(c) for c in order_cols]) if len(order_cols) > 1 else F.col(order_cols[0])
    return results.groupBy("key").agg(F.max_by("value", order).alias("value"))


def latest_values_at(results: DataFrame, cutoff) -> DataFrame:
    """``key, value, as_of``: the store at ``cutoff``, from windows ended by then."""
    ended = results.where(F.col("window_end") <= F.lit(cutoff).cast("timestamp"))
    return ended.groupBy("key").agg(F.max_by("value", "window_end").alias("value"),
                                    F.max("window_end").alias("as_of"))


def upsert(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Store content after setting every key of ``updates``; other keys are untouched.

    Keys are exact text: keys that differ in case or white space are other keys.
    """
    new = updates.select("key", F.col("value").cast("string").alias("value"))
    kept = store.select("key", "value").join(new.select("key"), on="key", how="left_anti")
    return kept.unionByName(new)
