"""Streaming ingestion of raw, typed and deduplicated events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.events import all_not_null
from shoptrail.operators.messages import (
    POSITION_COLUMNS,
    decode_events,
    is_readable,
    raw_text,
)
from shoptrail.operators.staging import event_fields, is_event
from shoptrail.schemas import EVENT_FIELDS
from shoptrail.sources.stored import Table
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.novelty import deduplicate_stream
from shoptrail.streaming.runner import cached, start_upsert_stream, start_stream


def ingest_raw_events(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append readable messages to ``raw_events`` and unreadable ones to ``quarantine``."""
    routed = _route_messages(
        decode_events(messages, []), is_readable(), {"event_data": raw_text()}
    )
    return _start_ingest_stream(warehouse, routed, "raw_events", "quarantine", interval)


def stream_stg_events(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append typed events to ``live_events`` and unreadable messages to ``live_quarantine``."""
    routed = _route_messages(decode_events(messages), is_event(), event_fields())
    return _start_ingest_stream(
        warehouse, routed, "live_events", "live_quarantine", interval
    )


def stream_dedup_events(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated events to ``unique_events``, no matter how late duplicates arrive.

    Duplicates are identical in every event field. Rows with a null event ID are always kept.
    """
    projected = events.select(*EVENT_FIELDS)
    deduplicated = deduplicate_stream(
        projected.filter(all_not_null("event_id")), EVENT_FIELDS
    )
    output = deduplicated.unionByName(projected.filter(F.isnull("event_id")))
    write = partial(_append, warehouse.table("unique_events"))
    return start_stream(warehouse, "unique_events", output, write, interval)


def track_topic(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the message count and offset range per topic partition in ``topic_positions``."""
    positions = messages.groupBy("topic_partition").agg(
        F.count("*").alias("messages"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
    )
    return start_upsert_stream(warehouse, "topic_positions", positions, interval)


def _route_messages(
    decoded: DataFrame, is_valid: Column, columns: dict[str, Column]
) -> DataFrame:
    """Flag valid messages and select only the columns needed by the target or quarantine table."""
    return decoded.select(
        *POSITION_COLUMNS,
        is_valid.alias("accepted"),
        *(F.when(is_valid, value).alias(name) for name, value in columns.items()),
        F.when(~is_readable(), F.col("payload")).alias("payload"),
        "produced_at",
        "reason",
    )


def _start_ingest_stream(
    warehouse: Warehouse,
    routed: DataFrame,
    table: str,
    quarantine_table: str,
    interval: str | None,
) -> StreamingQuery:
    def write(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            _append(
                warehouse.table(quarantine_table), batch.filter(~is_readable()), load_id
            )
            _append(warehouse.table(table), batch.filter("accepted"), load_id)

    return start_stream(warehouse, table, routed, write, interval)


def _append(table: Table, rows: DataFrame, load_id: str) -> None:
    table.append(rows, load_id)
    table.compact_if_due()
