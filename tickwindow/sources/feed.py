"""Reading the feed: topic records, typed message archives and captured frames.

Every later stage works on plain DataFrames, batch or streaming, so a Kafka
topic, a table of captured records or a folder of files all feed the same code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwindow.functions import messages as M
from tickwindow.functions import trades as TR
from tickwindow.schema import FRAME_SCHEMA, MESSAGE_FIELDS, RECORD_SCHEMA, TICK_SCHEMA
from tickwindow.settings import MonitorSettings

RECORD_KEY = ("topic", "partition", "offset")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Captured topic records with the Kafka reader's columns."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_ticks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TICK_SCHEMA).parquet(path)


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FRAME_SCHEMA).parquet(path)


def spread(records: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Rebalance records round-robin when they arrive in fewer partitions than there are cores.

    Decoding is the CPU-heavy step. A large input already spans many splits and
    is left alone (no shuffle); a small one, say a single file, would otherwise
    decode in one task.
    """
    target = min_partitions or records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= target:
        return records
    return records.repartition(target)


def topic_records(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Records of one topic (all topics when ``topic`` is None)."""
    if topic is None:
        return records
    return records.where(F.col("topic") == F.lit(topic))


def distinct_records(records: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once; a re-read record is an identical copy."""
    return records.distinct()


def frames_as_records(frames: DataFrame, topic: str = "crypto-trade") -> DataFrame:
    """Frames as the records the feed publishes for them: payload bytes, unkeyed, at receive time.

    ``frame_seq`` stands in for the offset, so each frame stays its own record.
    """
    return frames.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("payload"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.col("frame_seq").alias("offset"),
        F.col("received_at").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def decode_records(records: DataFrame, settings: MonitorSettings = MonitorSettings(),
                   keep: tuple[str, ...] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Records with their validity status and typed message fields.

    Adds ``status`` and the message columns; ``arrival_ts`` is the record
    timestamp. Non-object payloads keep a row, with null message fields, so that
    they can be set aside rather than lost.
    """
    text = M.payload_text(F.col("value"))
    # The payload is parsed inside a one-row generator: filters on the decoded
    # columns then stay above it instead of being pushed down and re-parsing.
    parsed = records.select(
        *[F.col(c) for c in keep],
        F.inline(F.array(F.struct(text.alias("_text"), M.parse_payload(text).alias("_parsed")))))
    msg = M.message_struct(F.col("_parsed"))
    return parsed.select(
        *[F.col(c) for c in keep],
        M.record_status(F.col("_text"), F.col("_parsed"), settings.base, settings.quote).alias("status"),
        *M.message_columns(msg),
        F.col("timestamp").alias("arrival_ts"),
    )


def metric_inputs(messages: DataFrame, settings: MonitorSettings = MonitorSettings(),
                  valid: Column | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """The slim columns the metrics aggregate.

    ``is_message`` marks rows that open windows, ``qualifies`` the selected
    trades, and ``price`` and ``volume`` the coerced values.
    """
    ok = TR.qualifies(F.col("TYPE"), F.col("FSYM"), F.col("TSYM"), F.col("F"),
                      settings.base, settings.quote, settings.flag, settings.reversed_flag)
    is_message = F.lit(True) if valid is None else F.coalesce(valid, F.lit(False))
    return messages.select(
        *[F.col(c) for c in extra],
        F.col("arrival_ts"),
        is_message.alias("is_message"),
        (is_message & ok).alias("qualifies"),
        TR.price_value(F.col("P")).alias("price"),
        TR.volume_value(F.col("TOTAL")).alias("volume"),
    )


def record_metric_inputs(records: DataFrame, settings: MonitorSettings = MonitorSettings(),
                         extra: tuple[str, ...] = ()) -> DataFrame:
    """Metric inputs of topic records, record key kept for deduplication.

    Every record keeps a row so that no filter sits between the parse and the
    aggregation; invalid records have ``is_message`` false and open no window.
    """
    decoded = decode_records(topic_records(records, settings.kafka_topic), settings)
    return metric_inputs(decoded, settings, valid=F.col("status") == M.VALID,
                         extra=("topic", "partition", "offset") + extra)


def tick_metric_inputs(ticks: DataFrame, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """Metric inputs of typed messages: every row is one message."""
    return metric_inputs(ticks, settings)


def message_fields() -> list[str]:
    return list(MESSAGE_FIELDS)
