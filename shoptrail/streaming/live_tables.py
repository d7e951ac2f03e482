"""Orchestration of the streaming jobs that maintain the live tables directly from the topic."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.enrichment.backends import ModelBackend
from shoptrail.functions.events import PURCHASE, is_event_type
from shoptrail.functions.numbers import money_sum
from shoptrail.operators.intents import READY_TO_BUY
from shoptrail.operators.relational import union_all
from shoptrail.operators.staging import staged_messages
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming import activity, alerts, ingest, marts, users

# Streaming jobs that consume typed events, keyed by target table.
EVENT_STREAMS: dict[str, Callable[..., StreamingQuery]] = {
    "unique_events": ingest.stream_dedup_events,
    "fct_sessions": marts.stream_fct_sessions,
    "fct_users": users.stream_fct_users,
    "live_intents": marts.stream_session_intent,
    "fast_purchase_alerts": alerts.stream_fast_purchase_alerts,
    "user_bursts": alerts.stream_user_bursts,
    "trending_products": activity.stream_trending_products,
    "cart_conversions": activity.stream_cart_conversions,
    "user_visits": activity.stream_user_visits,
}

_REVENUE_COLUMNS = ("session_revenue", "lifetime_revenue", "revenue")
_POLL_SECONDS = 1


def run_live_table_streams(
    warehouse: Warehouse,
    messages: DataFrame,
    backend: ModelBackend,
    interval: str | None = None,
) -> None:
    """Run all event streams on the topic, plus the stream that quarantines unreadable messages.

    Each query has its own checkpoint, so a slow one does not delay the others. Blocks until all
    have caught up, or indefinitely if ``interval`` is set. If one fails, the others are stopped;
    call this function again to resume them all.
    """
    events = staged_messages(messages)
    queries = [ingest.stream_stg_events(warehouse, messages, interval)]
    try:
        for job in EVENT_STREAMS.values():
            start_job = (
                partial(job, backend=backend)
                if job is marts.stream_session_intent
                else job
            )
            queries.append(start_job(warehouse, events, interval=interval))
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def live_table_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, main metric and any revenue per job and user (product for rankings)."""
    metrics = {
        "unique_events": F.count_if(is_event_type(PURCHASE)),
        "fct_users": F.sum("total_sessions"),
        "live_intents": F.count_if(F.col("intent") == READY_TO_BUY),
        "user_bursts": F.sum("event_rows"),
        "trending_products": F.sum("views"),
        "cart_conversions": F.count_if("converted"),
    }

    def summarize_table(table: str) -> DataFrame:
        df = warehouse.read(table)
        revenue_sums = [
            money_sum(name) for name in _REVENUE_COLUMNS if name in df.columns
        ]
        return df.groupBy(
            F.lit(EVENT_STREAMS[table].__name__).alias("job"),
            F.col("user_id" if "user_id" in df.columns else "product_id").alias(
                "subject"
            ),
        ).agg(
            F.count("*").alias("row_count"),
            metrics.get(table, F.sum("total_events")).alias("figure"),
            F.coalesce(*revenue_sums, F.lit(None).cast("double")).alias("revenue"),
        )

    return union_all(*map(summarize_table, EVENT_STREAMS))
