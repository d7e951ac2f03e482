"""Decode topic messages into JSON documents, and encode events as messages.

All transformations are row-wise and support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import format_iso_timestamp
from shoptrail.functions.documents import json_variant, is_valid_json, with_parsed_json
from shoptrail.functions.numbers import finite_or_null
from shoptrail.schemas import EVENT_TEXT_FIELDS, MESSAGE_KEYS

POSITION_COLUMNS = ("topic_partition", "topic_offset")

# Matches JSON numbers that a variant would store as a double, possibly losing precision.
_INEXACT_NUMBER_PATTERN = r"[:,\[]\s*+-?(?:[\d.]{39}|[\d.]++[eE])"


def decode_events(messages: DataFrame, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """Add the payload text (``event_data``), its parsed ``keys`` and a rejection ``reason``.

    The reason is null if the payload is valid UTF-8 containing exactly one JSON value of any
    type. Otherwise it is 'empty', 'not_utf8' or 'not_json'. Malformed payloads never raise.
    """
    decoded = messages.withColumn(
        "event_data", F.try_validate_utf8(F.col("payload").cast("string"))
    )
    reason = (
        F.when(F.isnull("payload") | (F.length("payload") == 0), "empty")
        .when(F.isnull("event_data"), "not_utf8")
        .when(~is_valid_json(), "not_json")
    )
    return with_parsed_json(decoded, F.col("event_data"), keys).withColumn(
        "reason", reason
    )


def is_readable() -> Column:
    """Return a predicate for decoded messages that contain a valid JSON document."""
    return F.isnull("reason")


def raw_text() -> Column:
    """Return the JSON text to store in the raw table for a valid message.

    The original text is preserved unless it has duplicate keys. JSON parsers handle those
    inconsistently, so such a document is reserialized with the last value for each key, unless
    that could lose numeric precision.
    """
    keys = F.json_object_keys("event_data")
    has_duplicate_keys = F.array_size(keys) > F.array_size(F.array_distinct(keys))
    should_reserialize = has_duplicate_keys & ~F.col("event_data").rlike(
        _INEXACT_NUMBER_PATTERN
    )
    return F.coalesce(
        F.when(should_reserialize, F.to_json(json_variant())), "event_data"
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return undecodable messages with their reason and payload size, to report to producers."""
    payload_bytes = F.coalesce(F.length("payload"), F.lit(0)).cast("bigint")
    return (
        decode_events(messages, keys=[])
        .filter(~is_readable())
        .select(
            *POSITION_COLUMNS,
            "produced_at",
            "reason",
            payload_bytes.alias("payload_bytes"),
        )
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event as a UTF-8 JSON ``payload`` in the producers' message format.

    Every key is written. Null values and non-finite prices become JSON null.
    """
    message = F.struct(
        *EVENT_TEXT_FIELDS,
        finite_or_null(F.col("price")).alias("price"),
        format_iso_timestamp(F.col("event_timestamp")).alias("timestamp"),
    )
    json_text = F.to_json(message, {"ignoreNullFields": "false"})
    return events.select(json_text.cast("binary").alias("payload"))
