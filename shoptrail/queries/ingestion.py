"""Queries that ingest topic messages into the typed event table and republish events to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.documents import (
    document_type,
    json_number,
    json_string,
    json_text,
)
from shoptrail.operators import messages, relational, staging
from shoptrail.plans.models import build_model
from shoptrail.schemas import EVENT_TEXT_FIELDS
from shoptrail.sources import scratch, topic
from shoptrail.sources.replay import stream_table
from shoptrail.sources.tables import scan_table
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming import history, ingest


def read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offset and return each partition's offset range."""
    warehouse = Warehouse.temporary(spark)
    stream = stream_table(warehouse, data_dir, "topic_messages")
    ingest.track_topic(warehouse, stream).awaitTermination()
    return warehouse.read("topic_positions")


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message and report its JSON type or the reason decoding failed."""
    json_type = F.when(messages.is_readable(), document_type())
    return messages.decode_events(
        scan_table(spark, data_dir, "topic_messages"), keys=[]
    ).select(
        *messages.POSITION_COLUMNS, "event_data", json_type.alias("json_type"), "reason"
    )


def ingest_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty raw table and return the ingested rows."""
    warehouse = Warehouse.temporary(spark)
    stream = stream_table(warehouse, data_dir, "topic_messages")
    ingest.ingest_raw_events(warehouse, stream).awaitTermination()
    return staging.parse_raw(warehouse.read("raw_events"), ["event_id"]).select(
        *messages.POSITION_COLUMNS,
        json_string("event_id").alias("event_id"),
        "event_data",
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages that the loader quarantines, with the rejection reason."""
    return messages.rejected_messages(scan_table(spark, data_dir, "topic_messages"))


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event history to a file-backed topic and decode it as the loader would."""
    target_topic = topic.FolderTopic(f"{scratch.create_scratch_folder(spark)}/topic")
    topic.publish_events(scan_table(spark, data_dir, "shop_events"), target_topic)
    return messages.decode_events(target_topic.read(spark)).select(
        *(json_text(key).alias(key) for key in EVENT_TEXT_FIELDS),
        json_number("price").alias("price"),
        json_text("timestamp").alias("timestamp_text"),
        F.col("event_data").alias("message"),
    )


def scan_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table by name, with its declared schema."""
    return scan_table(spark, data_dir, "raw_events")


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all raw JSON documents into typed columns, including non-event documents."""
    return staging.flatten_events(scan_table(spark, data_dir, "raw_events"))


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw table and publish the typed events as the view ``stg_events``."""
    warehouse = Warehouse.temporary(spark).link_sources(data_dir, "raw_events")
    return build_model(warehouse, "stg_events", "view")


def filter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user ID and product name of each view event."""
    events = scan_table(spark, data_dir, "shop_events")
    return staging.filter_events(events, columns=["user_id", "product_name"])


def all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the event history with the newly staged events, keeping duplicates."""
    staged_events = staging.stg_events(scan_table(spark, data_dir, "raw_events"))
    return relational.union_all(
        scan_table(spark, data_dir, "shop_events"), staged_events
    )


def append_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw events, append them to the history in micro-batches and count rows per date."""
    warehouse = Warehouse.temporary(spark)
    history.initialize_history(warehouse, scan_table(spark, data_dir, "shop_events"))
    raw_stream = stream_table(warehouse, data_dir, "raw_events")
    history.append_staged_events(warehouse, raw_stream).awaitTermination()
    return history.history_by_date(warehouse)


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by ID and materialize the result.

    Keeps the earliest loaded record and flags IDs with conflicting duplicates.
    """
    deduplicated = staging.dedup_events(scan_table(spark, data_dir, "shop_events"))
    return Warehouse.temporary(spark).materialize(
        deduplicated, "deduplicated_events", "table"
    )
