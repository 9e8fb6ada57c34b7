"""Fixed schemas of the feed: topic records, decoded messages and metric rows."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of a trade message, in their documented order. The first six are read
# as text, the integer ones only from JSON integers, the numbers from JSON
# numbers or numeric strings.
MESSAGE_FIELDS = ("TYPE", "M", "FSYM", "TSYM", "F", "ID", "TS", "Q", "P", "TOTAL",
                  "RTS", "CCSEQ", "TSNS", "RTSNS")
TEXT_FIELDS = ("TYPE", "M", "FSYM", "TSYM", "F", "ID")
INTEGER_FIELDS = ("TS", "RTS", "CCSEQ", "TSNS", "RTSNS")
NUMBER_FIELDS = ("Q", "P", "TOTAL")

# Columns of one topic record as a Kafka reader returns them.
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# A typed message as archived for backfills, with the time it was received.
TICK_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in TEXT_FIELDS]
    + [T.StructField("TS", T.LongType()),
       T.StructField("Q", T.DoubleType()),
       T.StructField("P", T.DoubleType()),
       T.StructField("TOTAL", T.DoubleType()),
       T.StructField("RTS", T.LongType()),
       T.StructField("CCSEQ", T.LongType()),
       T.StructField("TSNS", T.LongType()),
       T.StructField("RTSNS", T.LongType()),
       T.StructField("arrival_ts", T.TimestampType())]
)

# Captured frames of the market-data connection.
FRAME_SCHEMA = T.StructType([
    T.StructField("frame_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


def parse_element_type() -> T.StructType:
    """Struct read from one JSON object: text and numbers as strings, integers as longs."""
    parts = []
    for name in MESSAGE_FIELDS:
        kind = T.LongType() if name in INTEGER_FIELDS else T.StringType()
        parts.append(T.StructField(name, kind))
    return T.StructType(parts)


PARSE_SCHEMA = T.ArrayType(parse_element_type())
