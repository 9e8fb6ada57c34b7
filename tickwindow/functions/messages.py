"""Column expressions that read feed payloads.

All of them are built-in Spark expressions, so decoding runs inside the JVM
and is planned together with the rest of a query. Each payload is parsed once:
the text is wrapped as ``[payload, end mark]`` and read as an array of message
structs. A payload is one JSON object exactly when that array has one non-null
element before the end mark; trailing text, a second value, a stray bracket, a
bare scalar, an array or an empty payload all fail this test. Integer fields that are not JSON integers come back
null without failing the rest of the record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwindow.schema import INTEGER_FIELDS, MESSAGE_FIELDS, NUMBER_FIELDS, PARSE_SCHEMA, TEXT_FIELDS

# Strict JSON: no single quotes, no NaN/Infinity literals, no unquoted names.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
}

VALID = "valid"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"


def payload_text(value: Column) -> Column:
    """Record bytes as text, null when they are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


#: Stands after the payload; it is only read when the payload's brackets are balanced. It is drawn anew in each
#: process, so that no payload can hold it.
END_MARK = f"end of payload {uuid.uuid4().hex}"

#: A text field with a number as its value. Quotes inside JSON strings are escaped, so none of them can match.
NUMBER_IN_TEXT_FIELD = (r'(?<!\\)"(' + "|".join(TEXT_FIELDS) + r')"(\s*:\s*)'
                        r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])")


def parse_payload(text: Column) -> Column:
    """Array of message structs read from the text and the end mark; null when the text is not JSON.

    Numbers in text fields are quoted first, or the parser would write 1.10 as 1.1.
    """
    quoted = F.regexp_replace(text, NUMBER_IN_TEXT_FIELD, '"$1"$2"$3"')
    wrapped = F.concat(F.lit("["), quoted, F.lit(f',{{"TYPE":"{END_MARK}"}}]'))
    return F.from_json(wrapped, PARSE_SCHEMA, JSON_OPTIONS)


def is_json_object(parsed: Column) -> Column:
    """True when the parsed payload is exactly one JSON object."""
    one = ((F.size(parsed) == 2) & F.try_element_at(parsed, F.lit(1)).isNotNull()
           & (F.try_element_at(parsed, F.lit(2)).getField("TYPE") == END_MARK))
    return F.coalesce(one, F.lit(False))


def message_struct(parsed: Column) -> Column:
    """The single parsed object (null when the payload is not one object)."""
    return F.try_element_at(parsed, F.lit(1))


def parses_as_json(text: Column) -> Column:
    """True when the text is one complete JSON value of any kind, white space around allowed."""
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]'))
    values = F.from_json(wrapped, "array<string>", JSON_OPTIONS)
    return F.coalesce((F.size(values) == 2) & (F.try_element_at(values, F.lit(2)) == END_MARK), F.lit(False))


def number_value(text: Column) -> Column:
    """A JSON number, also one sent as a string, as a double; other text, such as NaN or 1d, gives null."""
    return F.when(text.rlike(JSON_NUMBER), text.try_cast("double"))


def has_field(text: Column, name: str) -> Column:
    """True when the JSON object text has a top-level field ``name`` (JSON null included)."""
    return F.coalesce(F.array_contains(F.json_object_keys(text), F.lit(name)), F.lit(False))


def message_columns(msg: Column) -> list[Column]:
    """Typed message columns in their documented order, from a parsed struct."""
    cols = []
    for name in MESSAGE_FIELDS:
        raw = msg.getField(name)
        if name in NUMBER_FIELDS:
            cols.append(number_value(raw).alias(name))
        elif name in INTEGER_FIELDS:
            cols.append(raw.cast("bigint").alias(name))
        else:
            cols.append(raw.alias(name))
    return cols


def _lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def record_status(text: Column, parsed: Column, base="BTC", quote="USD") -> Column:
    """``valid``, ``malformed`` or ``missing_field`` for one payload.

    ``missing_field`` covers the inputs a strict reader cannot evaluate: an
    object with no ``TYPE``, a trade with no ``FSYM`` or ``TSYM``, and a trade on
    the configured pair (either order) with no ``F``. A field present as JSON
    null is not absent. The key scan only runs when a needed field reads null.
    """
    msg = message_struct(parsed)
    type_text, fsym, tsym, flag = (msg.getField(n) for n in ("TYPE", "FSYM", "TSYM", "F"))
    base_c, quote_c = _lit(base), _lit(quote)
    is_trade = F.coalesce(type_text == "0", F.lit(False))
    on_pair = F.coalesce(((fsym == base_c) & (tsym == quote_c)) | ((fsym == quote_c) & (tsym == base_c)),
                         F.lit(False))
    no_type = type_text.isNull() & ~has_field(text, "TYPE")
    no_symbol = is_trade & ((fsym.isNull() & ~has_field(text, "FSYM"))
                            | (tsym.isNull() & ~has_field(text, "TSYM")))
    no_flag = is_trade & on_pair & flag.isNull() & ~has_field(text, "F")
    return (F.when(~is_json_object(parsed), F.lit(MALFORMED))
            .when(no_type, F.lit(MISSING_FIELD))
            .when(no_symbol, F.lit(MISSING_FIELD))
            .when(no_flag, F.lit(MISSING_FIELD))
            .otherwise(F.lit(VALID)))
