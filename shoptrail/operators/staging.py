"""Parsing of JSON documents into typed events, and event deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import parse_iso_timestamp
from shoptrail.functions.documents import (
    has_key,
    has_value,
    json_exact_text,
    json_number,
    json_text,
    with_parsed_json,
)
from shoptrail.functions.events import VIEW, is_event_type, all_not_null
from shoptrail.functions.ordering import nulls_last
from shoptrail.operators.messages import POSITION_COLUMNS, decode_events
from shoptrail.schemas import EVENT_FIELDS, EVENT_TEXT_FIELDS, MESSAGE_KEYS

# Tiebreakers for rows with the same event id and load time.
_DEDUP_TIEBREAK_COLUMNS = (
    "event_timestamp",
    "user_id",
    "session_id",
    "event_type",
    "product_id",
    "product_name",
    "price",
)


def parse_raw(raw: DataFrame, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """Parse ``keys`` from each raw row's JSON document and add the result to the row."""
    return with_parsed_json(raw, F.col("event_data"), keys)


def is_event() -> Column:
    """Check whether a document is an event: an object with an event_type key of any value."""
    return has_key("event_type")


def event_fields() -> dict[str, Column]:
    """Return the typed columns of a parsed document. Missing or unconvertible values are null."""
    return {
        **{key: json_exact_text(key) for key in EVENT_TEXT_FIELDS},
        "price": json_number("price"),
        "event_timestamp": parse_iso_timestamp(json_text("timestamp")),
    }


def conversion_failures() -> dict[str, Column]:
    """Return predicates that flag a price or timestamp that is present but converts to null."""
    fields = event_fields()
    return {
        key: has_value(key) & fields[column].isNull()
        for key, column in (("price", "price"), ("timestamp", "event_timestamp"))
    }


def typed_events(
    documents: DataFrame, passthrough_columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Project parsed documents to the event columns, followed by ``passthrough_columns``.

    With ``strict``, a price or timestamp that cannot be converted fails the job.
    """
    if strict:
        for key, failed in conversion_failures().items():
            message = F.concat(F.lit(f"Cannot convert {key}: "), json_text(key))
            documents = documents.filter(F.assert_true(~failed, message).isNull())
    return documents.select(
        *(value.alias(name) for name, value in event_fields().items()),
        *passthrough_columns,
    )


def flatten_events(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Return one typed row per raw row, whether or not its document is an event."""
    return typed_events(parse_raw(raw), ["loaded_at"], strict)


def stg_events(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Build the typed event table, dropping non-events but keeping unknown types and duplicates."""
    return typed_events(parse_raw(raw).filter(is_event()), ["loaded_at"], strict)


def staged_messages(messages: DataFrame) -> DataFrame:
    """Extract typed events and their positions from topic messages, bypassing the raw table."""
    return typed_events(decode_events(messages).filter(is_event()), POSITION_COLUMNS)


def filter_events(
    events: DataFrame, event_type: str = VIEW, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Filter by event type and select ``columns``. Both are pushed down to the Parquet scan."""
    return events.filter(is_event_type(event_type)).select(*columns)


def dedup_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by event id, keeping the earliest loaded row.

    ``copies`` counts the id's rows, and ``conflicting`` flags whether they differ in anything but
    load time. Rows with a null id cannot be matched, so all of them are kept. Deduplication uses an
    aggregate, so a heavily duplicated id is reduced to one row per task before the shuffle.
    """
    payload = F.struct(*_DEDUP_TIEBREAK_COLUMNS)
    deduplicated = (
        events.filter(all_not_null("event_id"))
        .groupBy("event_id")
        .agg(
            F.min(F.struct("loaded_at", *nulls_last(*_DEDUP_TIEBREAK_COLUMNS))).alias(
                "first"
            ),
            F.count("*").alias("copies"),
            (F.min(payload) != F.max(payload)).alias("conflicting"),
        )
        .select("event_id", "first.*", "copies", "conflicting")
        .select(*EVENT_FIELDS, "loaded_at", "copies", "conflicting")
    )
    null_id_events = events.filter(F.isnull("event_id")).select(
        *EVENT_FIELDS,
        "loaded_at",
        F.lit(1).alias("copies"),
        F.lit(False).alias("conflicting"),
    )
    return deduplicated.unionByName(null_id_events)
