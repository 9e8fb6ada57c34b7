"""Which fields the messages of the topic carry, with their JSON types, whatever the fixed schema reads of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwindow.functions import messages as M
from tickwindow.settings import MonitorSettings
from tickwindow.sources import feed

#: A JSON string, a number with a fraction or an exponent, or (in parts 2 and 3) an integer of 18 digits or more.
LONG_INTEGER = r'''("[^"\\]*+(?:\\.[^"\\]*+)*+"|-?\d++(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+))|(-?\d)\d{17,}+'''
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "list", "OBJECT": "object", "BIGINT": "integer"}


def json_type(value: Column) -> Column:
    """The JSON type of a variant; numbers that are not integers are ``decimal``."""
    kind = F.regexp_extract(F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "^[A-Z]+", 0)
    names = F.create_map(*[F.lit(part) for item in JSON_TYPES.items() for part in item])
    return F.coalesce(F.try_element_at(names, kind), F.lit("decimal"))


def typed_fields(text: Column) -> Column:
    """``field, json_type`` of each top-level field of a JSON object, repeated names included.

    Integers too long for a number type are cut short first, so that they still read as integers.
    """
    fields = F.map_entries(F.from_json(F.regexp_replace(text, LONG_INTEGER, "$1$2"), "map<string,variant>", M.JSON_OPTIONS))
    return F.transform(fields, lambda f: F.struct(f["key"].alias("field"), json_type(f["value"]).alias("json_type")))


def last_of_each_name(column: str) -> Column:
    """The sorted ``field, json_type`` rows of an array column; of a repeated name, the last value counts."""
    typed, names = F.col(column), F.col(column)["field"]
    last = F.filter(typed, lambda f, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), f["field"]))
    return F.array_sort(F.when(F.size(F.array_distinct(names)) == F.size(names), typed).otherwise(last))


def field_census(records: DataFrame, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """``message_type, field, json_type, messages, first_ts, last_ts`` over every distinct record that holds a JSON object.

    ``message_type`` is the text of ``TYPE``, null if that is absent, null, a list or an object. Fields in any order and
    spelling count, also ones that no schema names. Objects inside fields may repeat names only in sessions that
    set ``spark.sql.variant.allowDuplicateKeys``.
    """
    scoped = feed.topic_records(records, settings.kafka_topic).select(*feed.RECORD_KEY, "timestamp", "value").distinct()
    decoded = feed.decode_records(scoped, settings, keep=("timestamp", "value")).where(F.col("status") != M.MALFORMED)
    # The generator keeps the fields a column of their own: inside the functions below they would be parsed again for each field.
    typed = decoded.select("timestamp", "TYPE", F.inline(F.array(F.struct(typed_fields(M.payload_text(F.col("value"))).alias("typed")))))
    seen = (F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    # Most messages have the same fields as many others, so they are counted before their fields become rows.
    alike = (typed.select("TYPE", last_of_each_name("typed").alias("fields"), F.col("timestamp").alias("first_ts"), F.col("timestamp").alias("last_ts"))
             .groupBy("TYPE", "fields").agg(F.count("*").alias("n"), *seen))
    nested = F.exists("fields", lambda f: (f["field"] == "TYPE") & f["json_type"].isin("list", "object"))
    return (alike.select(F.when(~nested, F.col("TYPE")).alias("message_type"), "n", "first_ts", "last_ts", F.inline("fields"))
            .groupBy("message_type", "field", "json_type").agg(F.sum("n").alias("messages"), *seen))
