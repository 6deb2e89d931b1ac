"""Decoding of JSON message values.

A message value is parsed once with ``from_json``. A field that is missing,
JSON null or of the wrong type becomes NULL on its own. A value that is not a
JSON object at all (truncated text, an array, a bare scalar, invalid UTF-8)
is flagged so that callers can drop it or keep an all-NULL row.

The parse is materialised as one struct column and read in a later
projection: reading fields straight off ``from_json`` lets the optimizer
split it into one pruned parse per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How event times are written: ISO text, not a number of seconds.
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}"


def event_time(text: Column) -> Column:
    """A time written as ISO text; NULL for numbers and other text."""
    return F.when(text.rlike(_ISO_TIME), F.try_to_timestamp(text))


def json_object_check(text: Column) -> Column:
    """True when ``text`` is valid UTF-8 holding one JSON object.

    Inside brackets the text must be an array of one element, which rejects
    malformed text and objects joined by commas. But for white space, the text
    must start and end with the braces of an object.
    """
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    return F.coalesce(F.is_valid_utf8(text) & trimmed.startswith("{") & trimmed.endswith("}") & single, F.lit(False))


def parse_json_object(df: DataFrame, value: str, schema: T.StructType, alias: str,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """``df`` reduced to ``keep`` plus ``alias``, the payload parsed against
    ``schema``, and ``alias + '_ok'``, the JSON-object check of the value.

    The payload is parsed once per row; a missing, NULL or mistyped field is
    NULL on its own.
    """
    text = F.col(value).cast("string")
    # A one-element explode is a generator: filters on the parsed fields stay
    # above it instead of being pushed down as one re-parse per field.
    times = {f.name for f in schema.fields if isinstance(f.dataType, T.TimestampType)}
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name in times else f.dataType)
                            for f in schema.fields])
    parsed = F.explode(F.array(F.from_json(text, as_text)))
    rows = df.select(parsed.alias(alias), json_object_check(text).alias(f"{alias}_ok"), *keep)

    def field(name: str) -> Column:
        value = F.col(f"{alias}.{name}")
        if name in times:
            value = event_time(value)
        return value.alias(name)

    return rows.withColumn(alias, F.struct(*(field(f.name) for f in schema.fields)))
