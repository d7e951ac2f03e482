"""Streaming alerts for suspiciously fast purchases, event bursts and malformed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.clock import HOUR, MINUTE, time_bucket_start
from shoptrail.functions.events import PURCHASE, is_event_type, all_not_null
from shoptrail.functions.text import check_status
from shoptrail.operators.anomalies import Thresholds, is_fast_purchase
from shoptrail.operators.checks import CRITICAL_KEYS, lacks_critical_key
from shoptrail.operators.messages import decode_events, is_readable
from shoptrail.operators.sessions import session_aggregates
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.novelty import has_new_max_in_batch, with_batch_time
from shoptrail.streaming.runner import start_upsert_stream, start_stream


def stream_fast_purchase_alerts(
    warehouse: Warehouse,
    events: DataFrame,
    interval: str | None = None,
    max_seconds: int = Thresholds.max_seconds,
) -> StreamingQuery:
    """Maintain the sessions currently matching the fast-purchase rule in ``fast_purchase_alerts``.

    An alert is inserted in the batch where its session first matches the rule, and deleted in the
    batch where further events make the session too long to qualify.
    """
    alerts = warehouse.keyed_table("fast_purchase_alerts")

    def write(batch: DataFrame, load_id: str) -> None:
        alerts.upsert(batch, load_id, delete_if=~is_fast_purchase(max_seconds))

    # Only sessions with a start time and a purchase in an earlier batch can have alerts to delete.
    changes = (
        with_batch_time(events)
        .groupBy(*SESSION_KEY)
        .agg(
            has_new_max_in_batch(is_event_type(PURCHASE)).alias("just_bought"),
            *session_aggregates(),
        )
        .filter((F.col("purchased") == 1) & all_not_null("session_start"))
        .filter(is_fast_purchase(max_seconds) | ~F.col("just_bought"))
        .select(*alerts.columns, "purchased")
    )
    return start_stream(warehouse, "fast_purchase_alerts", changes, write, interval)


def stream_user_bursts(
    warehouse: Warehouse,
    events: DataFrame,
    interval: str | None = None,
    min_events: int = 20,
) -> StreamingQuery:
    """Maintain ``user_bursts``: one row per user and minute with at least ``min_events`` events."""
    event_time = F.col("event_timestamp")
    bursts = (
        events.filter(all_not_null("user_id", "event_timestamp"))
        .groupBy("user_id", time_bucket_start(event_time, MINUTE).alias("minute_start"))
        .agg(
            F.count("*").alias("event_rows"),
            F.min(event_time).alias("first_event_at"),
            F.max(event_time).alias("last_event_at"),
        )
        .filter(F.col("event_rows") >= min_events)
    )
    return start_upsert_stream(warehouse, "user_bursts", bursts, interval)


def stream_quality_monitor(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of unreadable and incomplete messages in ``hourly_topic_quality``."""
    hourly_counts = (
        decode_events(messages, CRITICAL_KEYS)
        .groupBy(time_bucket_start(F.col("produced_at"), HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~is_readable()).alias("unreadable"),
            F.count_if(is_readable() & lacks_critical_key()).alias("missing_critical"),
        )
        .withColumn(
            "status", check_status(F.greatest("unreadable", "missing_critical") > 0)
        )
    )
    return start_upsert_stream(
        warehouse, "hourly_topic_quality", hourly_counts, interval
    )
