"""Record-level views of the topic: decoding, validity, coercion and trade selection.

Every view counts a record read twice once. Deduplication happens after the
payload has been reduced to the few columns a view returns, so the shuffle
carries slim rows instead of raw payloads. A re-read record is an identical
copy, and so is everything decoded from it; ``distinct`` over the record key
and the view's columns therefore keeps each record once, and runs as a hash
aggregation instead of the sort that ``dropDuplicates`` needs for text columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwindow.functions import messages as M
from tickwindow.functions import trades as TR
from tickwindow.operators import windows as W
from tickwindow.schema import MESSAGE_FIELDS
from tickwindow.settings import MonitorSettings
from tickwindow.sources import feed
from tickwindow.work import materialize

KEY = ["topic", "partition", "offset"]


def _decoded(records: DataFrame, settings: MonitorSettings) -> DataFrame:
    return feed.decode_records(feed.topic_records(records, settings.kafka_topic), settings)


def source_rows(records: DataFrame, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """The records as a topic reader returns them, each (partition, offset) once."""
    return feed.distinct_records(feed.topic_records(records, settings.kafka_topic)).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def record_statuses(records: DataFrame, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """``topic, partition, offset, timestamp, status`` of every distinct record."""
    return _decoded(records, settings).select(*KEY, "timestamp", "status").distinct()


def message_validity(records: DataFrame, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """``partition, offset, status`` for every distinct record."""
    return (_decoded(records, settings).select(*KEY, "status").distinct()
            .select("partition", "offset", "status"))


def decode_messages(records: DataFrame, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """Typed message columns of every distinct record whose payload is one JSON object."""
    decoded = _decoded(records, settings).where(F.col("status") != M.MALFORMED)
    return (decoded.select(*KEY, *MESSAGE_FIELDS, "arrival_ts").distinct()
            .select("partition", "offset", *MESSAGE_FIELDS, "arrival_ts"))


def valid_messages(records: DataFrame, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """Decoded valid messages, each distinct record once, with the record key."""
    decoded = _decoded(records, settings).where(F.col("status") == M.VALID)
    return decoded.select(*KEY, *MESSAGE_FIELDS, "arrival_ts").distinct()


def coerce_fields(records: DataFrame, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """Type and flag as text, price and volume as the metrics read them, per valid message."""
    decoded = _decoded(records, settings).where(F.col("status") == M.VALID)
    return (decoded.select(*KEY, F.col("TYPE").alias("type_text"), F.col("F").alias("flag_text"),
                           TR.price_value(F.col("P")).alias("price"),
                           TR.volume_value(F.col("TOTAL")).alias("volume"))
            .distinct().drop("topic"))


def trade_messages(records: DataFrame, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """Valid messages whose type reads as the text ``0``: exchange, pair and flag."""
    decoded = _decoded(records, settings).where((F.col("status") == M.VALID) & TR.is_trade(F.col("TYPE")))
    return (decoded.select(*KEY, "M", "FSYM", "TSYM", "F").distinct().drop("topic"))


def qualifying_trades(records: DataFrame, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """The selected buy trades with the price and volume the metrics aggregate."""
    decoded = _decoded(records, settings)
    ok = (F.col("status") == M.VALID) & TR.qualifies(
        F.col("TYPE"), F.col("FSYM"), F.col("TSYM"), F.col("F"),
        settings.base, settings.quote, settings.flag, settings.reversed_flag)
    return (decoded.where(ok)
            .select(*KEY, "arrival_ts", TR.price_value(F.col("P")).alias("price"),
                    TR.volume_value(F.col("TOTAL")).alias("volume"))
            .distinct().drop("topic"))


def split_records(records: DataFrame, settings: MonitorSettings = MonitorSettings()
                  ) -> tuple[DataFrame, DataFrame]:
    """(valid messages, quarantine): every distinct record lands in exactly one of them.

    The quarantine keeps ``partition, offset, status, timestamp`` and the
    unchanged ``value`` bytes of malformed and missing_field records.
    """
    scoped = feed.topic_records(records, settings.kafka_topic)
    decoded = feed.decode_records(scoped, settings, keep=("topic", "partition", "offset", "timestamp", "value"))
    bad = (decoded.where(F.col("status") != M.VALID)
           .select(*KEY, "status", "timestamp", "value").distinct()
           .select("partition", "offset", "status", "timestamp", "value"))
    good = (decoded.where(F.col("status") == M.VALID)
            .select(*KEY, *MESSAGE_FIELDS, "arrival_ts").distinct())
    return good, bad


def window_assignment(records: DataFrame, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """Every (valid message, window kind, window) with the message inside the window."""
    valid = (_decoded(records, settings).where(F.col("status") == M.VALID)
             .select(*KEY, "arrival_ts").distinct())
    kinds = []
    for size in (settings.window_long, settings.window_short):
        k = F.explode(W.windows_of_time(F.col("arrival_ts"), size, settings.slide)).alias("k")
        rows = valid.select("partition", "offset", k)
        start, end = W.window_bounds(F.col("k"), size, settings.slide)
        kinds.append(rows.select("partition", "offset", F.lit(size).alias("window_seconds"),
                                 start.alias("window_start"), end.alias("window_end")))
    return kinds[0].unionByName(kinds[1])


def publish_rows(ticks: DataFrame, topic: str = "crypto-trade", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed messages as unkeyed JSON topic records, to replay an archive.

    Null fields are left out of the JSON object, and so are NaN and infinite
    numbers, which JSON cannot write; ``arrival_ts`` is not part of the message. Columns in ``keep`` go along.
    """
    fields = []
    for name in MESSAGE_FIELDS:
        c = F.col(name)
        if name in ("Q", "P", "TOTAL"):
            c = F.when(F.abs(c) < float("inf"), c)  # NaN counts as larger than any number
        fields.append(c.alias(name))
    value = F.encode(F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}), "UTF-8")
    return ticks.select(F.lit(None).cast("binary").alias("key"), value.alias("value"),
                        F.lit(topic).alias("topic"), *keep)


def published_records(ticks: DataFrame, work_dir: str, topic: str = "crypto-trade") -> DataFrame:
    """Typed messages published as topic records in ``work_dir``, each at its arrival time and with an offset of its own."""
    rows = publish_rows(ticks, topic, keep=("arrival_ts",)).withColumn("id", F.monotonically_increasing_id())
    return materialize(rows.select("key", "value", "topic", F.shiftright("id", 33).cast("int").alias("partition"),
                                   F.col("id").bitwiseAND((1 << 33) - 1).alias("offset"),
                                   F.col("arrival_ts").alias("timestamp"), F.lit(0).alias("timestampType")), f"{work_dir}/topic")


def repeated_trade_payloads(records: DataFrame, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """``value, copies, first_ts, last_ts`` of trade payloads held by two or more distinct records.

    Payloads are compared byte for byte. A first pass groups trade records by
    a 64-bit hash and the length of their bytes, shuffling only slim rows.
    Only records whose hash repeats are then decoded again and grouped by their
    exact bytes, so hash collisions cannot merge different payloads.
    """
    scoped = feed.topic_records(records, settings.kafka_topic).withColumns(
        {"_h": F.xxhash64("value"), "_n": F.length("value")})

    def trades(df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
        decoded = feed.decode_records(df, settings, keep=keep)
        return decoded.where((F.col("status") == M.VALID) & TR.is_trade(F.col("TYPE")))

    slim = trades(scoped, ("topic", "partition", "offset", "timestamp", "_h", "_n")) \
        .select(*KEY, "_h", "_n").distinct()
    repeated = slim.groupBy("_h", "_n").agg(F.count(F.lit(1)).alias("_c")).where("_c > 1").select("_h", "_n")
    candidates = scoped.join(repeated, ["_h", "_n"], "left_semi")
    copies = (trades(candidates, ("topic", "partition", "offset", "timestamp", "value"))
              .select(*KEY, "timestamp", "value").distinct())
    return (copies.groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts"))
            .where("copies > 1"))
