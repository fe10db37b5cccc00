"""Decoding of JSON event texts with the fixed ten-field event schema.

A text is an event when, without a leading byte-order mark and outer white
space, it is exactly one JSON object.  Fields that are absent, JSON null or of
the wrong JSON type (a quoted number where an integer is declared) become
null; the other fields of that object are kept.  ``event_ts`` is ISO-8601
text: a trailing ``Z`` or ``+hh:mm`` / ``-hh:mm`` offset is honoured and text
without an offset is read as UTC, whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.schema import EVENT_COLUMNS, JSON_EVENT_SCHEMA

_CORRUPT = "_corrupt_text"

# Characters that count as white space around a line: ASCII tab, newline,
# vertical tab, form feed, carriage return, the separators 0x1C-0x1F, space,
# NEL, no-break space and the other Unicode space separators.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"
# What turns the allowed forms of a time into the full one: separators, then midnight, seconds and offset where they are missing.
_TO_FULL_TIME = [
    (r"^(\d{4})(\d{2})(\d{2})[T ](\d{2})(\d{2})(\d{2})", "$1-$2-$3T$4:$5:$6"),
    (r"^(\d{4}-\d{2}-\d{2})\z", "$1T00:00"),
    (r"^(.{10}[T ]\d{2}:\d{2})(?=$|[Zz+-])", "$1:00"),
    (r"^(.{10}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?)$", "$1Z"),
]
_FULL_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:[Zz]|[+-]\d{2}(?::?\d{2})?)$"

_TYPED_SCHEMA = T.StructType(list(JSON_EVENT_SCHEMA.fields) + [T.StructField(_CORRUPT, T.StringType())])
_LIST_SCHEMA = T.ArrayType(T.StructType([T.StructField("event_id", T.StringType())]))
_OBJECT_SCHEMA = T.StructType([T.StructField("event", _LIST_SCHEMA.elementType), T.StructField(_CORRUPT, T.StringType())])
# Text that a JSON number, truth value, object or list may have left in a text field.
_NO_TEXT = r"^(-?\d[\d.eE+-]*|true|false|[{\[](?s:.*))$"
# One pair of braces around all the rest: nothing can follow an object that ends with its only brace.
_FLAT_OBJECT = r"^\{[^{}]*\}\z"
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
}


def strip_text(text: Column) -> Column:
    """Drop a leading byte-order mark and the white space around a text."""
    no_bom = F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(text)
    return F.btrim(no_bom, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """True for an empty or white-space-only text (a byte-order mark is ignored)."""
    return strip_text(text) == F.lit("")


def parse_event_time(text: Column) -> Column:
    """Parse ISO-8601 text to a ``timestamp``; no offset means UTC; bad text gives null.

    A time given to the minute (``2026-06-01T09:00``) gets zero seconds, a
    date alone is its midnight. Anything less than a date is no time.
    """
    for form, full in _TO_FULL_TIME:
        text = F.regexp_replace(text, form, full)
    return F.try_to_timestamp(F.regexp_extract(text, _FULL_TIME, 0))


def with_event(texts: DataFrame, text: str) -> DataFrame:
    """Add the JSON event of a column of (already stripped) texts as ``_parsed`` and ``_is_event``.

    ``_parsed`` is a struct of the ten typed fields (``event_ts`` still text)
    and ``_is_event`` tells whether the text is exactly one JSON object. Spark
    stops reading after the first object, so the text is also put in brackets
    and in an object: whatever follows a first object can't close both. A sound
    object without inner braces needs no second look.

    A field that holds another kind of value than its type is null. Spark turns
    a number or an object in a text field into text, and a quoted ``"NaN"``
    into a number; only values that look so are looked up in the text again.
    """
    typed = texts.withColumn("_typed", F.from_json(text, _TYPED_SCHEMA, _JSON_OPTIONS))
    value = F.col(text)
    in_list = F.size(F.from_json(F.concat(F.lit("["), value, F.lit("]")), _LIST_SCHEMA, {"allowSingleQuotes": "false"})) == 1
    in_object = F.from_json(F.concat(F.lit('{"event":'), value, F.lit("}")), _OBJECT_SCHEMA, _JSON_OPTIONS)[_CORRUPT].isNull()
    flat = F.col("_typed")[_CORRUPT].isNull() & value.rlike(_FLAT_OBJECT)
    single = F.when(flat, True).when(value.startswith("{") & value.endswith("}"), in_list & in_object)

    def checked(name: str, kind: T.DataType) -> Column:
        field = F.col("_typed")[name]
        if not isinstance(kind, (T.StringType, T.DoubleType)):
            return field.alias(name)
        is_text = F.schema_of_variant(F.try_variant_get(F.try_parse_json(value), f"$.{name}", "variant")) == "STRING"
        wrong, doubtful = (~is_text, field.rlike(_NO_TEXT)) if isinstance(kind, T.StringType) else (is_text, F.isnan(field) | (F.abs(field) == float("inf")))
        return F.when(~(doubtful & wrong) | field.isNull(), field).alias(name)

    parsed = F.struct(*(checked(f.name, f.dataType) for f in JSON_EVENT_SCHEMA.fields))
    return typed.withColumns({"_parsed": parsed, "_is_event": F.coalesce(single, F.lit(False))}).drop("_typed")


def event_columns(parsed: Column) -> list[Column]:
    """The ten event columns of a decoded struct, ``event_ts`` parsed to a timestamp."""
    cols = []
    for name in EVENT_COLUMNS:
        if name == "event_ts":
            cols.append(parse_event_time(parsed["event_ts"]).alias("event_ts"))
        else:
            cols.append(parsed[name].alias(name))
    return cols
