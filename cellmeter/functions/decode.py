"""Permissive decoding of JSON message payloads into event columns.

A payload is parsed once, JVM-side, with ``from_json`` against a fixed schema.
Bad fields become null while the good ones survive; a payload that is not a
JSON object yields a row of nulls. Event times are accepted as ISO-8601 text
with a zone (kept to the microsecond, converted to UTC) or as a JSON number of
epoch seconds; any other text yields null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellmeter.schemas import DEVICE_EVENT, TELEMETRY_EVENT

# Accepted text form of an event time: ISO-8601 date and time, up to six
# fractional digits, and a mandatory zone (``Z`` or ``+hh:mm``). Numbers bypass
# the pattern and are read as epoch seconds.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def payload_text(value: Column) -> Column:
    """The binary message value as UTF-8 text."""
    return value.cast("string")


def parse_payload(value: Column, schema: T.StructType) -> Column:
    """Struct column holding the decoded payload fields (never a null struct
    unless the payload itself is null)."""
    return F.from_json(payload_text(value), schema, {"timestampFormat": EVENT_TIME_FORMAT})


def decode_payloads(messages: DataFrame, schema: T.StructType, value_col: str = "value",
                    keep: list[str] | None = None) -> DataFrame:
    """One row per message with the schema's fields decoded from ``value_col``.

    ``keep`` names message columns to carry along in front of the fields, such
    as ``partition`` and ``offset``.
    """
    decoded = parse_payload(F.col(value_col), schema).alias("event")
    keep_cols = [F.col(c) for c in (keep or [])]
    return messages.select(*keep_cols, decoded).select(
        *[F.col(c) for c in (keep or [])], *[F.col(f"event.{f.name}") for f in schema.fields]
    )


def decode_device_events(messages: DataFrame, schema: T.StructType = DEVICE_EVENT,
                         keep: list[str] | None = None) -> DataFrame:
    """Device usage messages as ``bytes, timestamp, app, id, antenna_id``."""
    return decode_payloads(messages, schema, keep=keep)


def decode_telemetry_events(messages: DataFrame, schema: T.StructType = TELEMETRY_EVENT,
                            keep: list[str] | None = None) -> DataFrame:
    """Antenna telemetry messages as ``timestamp, id, metric, value``."""
    return decode_payloads(messages, schema, keep=keep)


def is_json_object(value: Column) -> Column:
    """True when the payload is a well-formed JSON object, false otherwise
    (null, truncated, not JSON, or a JSON array, string or number)."""
    return F.coalesce(F.json_object_keys(payload_text(value)).isNotNull(), F.lit(False))
