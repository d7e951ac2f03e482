"""Streaming jobs that maintain the session mart, KPIs and intent labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.enrichment.asking import label_sessions
from shoptrail.enrichment.backends import ModelBackend
from shoptrail.functions.clock import descending_time_key
from shoptrail.functions.events import CART, PURCHASE, VIEW, is_event_type, all_not_null
from shoptrail.functions.numbers import money_sum
from shoptrail.operators.intents import MODEL_INPUTS
from shoptrail.operators.reports import with_cart_to_purchase
from shoptrail.operators.sessions import fct_sessions, session_aggregates
from shoptrail.operators.staging import staged_messages
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources import scratch
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.novelty import (
    BATCH_TIME,
    deduplicate_stream,
    has_new_max_in_batch,
    with_batch_time,
)
from shoptrail.streaming.runner import start_upsert_stream, start_stream

_STAGE_TOTALS = {VIEW: "total_viewed", CART: "total_cart", PURCHASE: "total_purchased"}


def stream_fct_sessions(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``fct_sessions``, upserting only the sessions affected by each batch.

    Running totals are held in the state store, so the stream must process all events from the
    beginning. To update a mart built by another job, use ``merge_sessions``.
    """
    return start_upsert_stream(
        warehouse, "fct_sessions", fct_sessions(events), interval
    )


def stream_live_kpis(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the single-row ``live_kpis`` table directly from the topic.

    A session counts toward a metric in the batch where it first qualifies, so each batch adds its
    deltas to the previous totals without recounting sessions.
    """
    table = warehouse.table("live_kpis")
    count_columns = ("total_sessions", *_STAGE_TOTALS.values())

    def write(batch: DataFrame, load_id: str) -> None:
        batch_totals = batch.agg(
            *(F.count_if(F.col("total") == name).alias(name) for name in count_columns),
            money_sum("amount").alias("total_revenue"),
        )
        combined = batch_totals.unionByName(table.read().select(*batch_totals.columns))
        totals = combined.agg(
            *(F.sum(name).alias(name) for name in count_columns),
            money_sum("total_revenue").alias("total_revenue"),
        )
        table.replace(with_cart_to_purchase(totals), load_id)

    deltas = _compute_kpi_deltas(staged_messages(messages))
    return start_stream(warehouse, "live_kpis", deltas, write, interval)


def stream_session_intent(
    warehouse: Warehouse,
    events: DataFrame,
    backend: ModelBackend,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain an intent label in ``live_intents`` for each session with a non-null ID.

    A session is reclassified only when its funnel stages, products, start or end change. Changes
    are detected from streaming state, so the stored labels are never read.
    """
    labels = warehouse.keyed_table("live_intents")

    def write(batch: DataFrame, load_id: str) -> None:
        with scratch.scope(warehouse.spark):
            labels.upsert(label_sessions(scratch.save(batch), backend), load_id)

    event_time = F.col("event_timestamp")
    has_changed = (
        has_new_max_in_batch(F.when(is_event_type(VIEW), F.struct("product_name")))
        | has_new_max_in_batch(F.when(is_event_type(CART), True))
        | has_new_max_in_batch(
            F.when(is_event_type(PURCHASE), F.struct("product_name"))
        )
        | has_new_max_in_batch(descending_time_key(event_time))
        | has_new_max_in_batch(event_time)
    )
    changes = (
        with_batch_time(events)
        .filter(all_not_null("session_id"))
        .groupBy(*SESSION_KEY)
        .agg(has_changed.alias("changed"), *session_aggregates())
        .filter("changed")
        .select(*SESSION_KEY, *MODEL_INPUTS)
    )
    return start_stream(warehouse, "live_intents", changes, write, interval)


def _compute_kpi_deltas(events: DataFrame) -> DataFrame:
    """Emit one row per newly qualifying (session, metric) pair, plus one revenue row per batch."""
    is_revenue = F.col("total") == "total_revenue"
    metrics = F.array(
        F.lit("total_sessions"),
        *(
            F.when(is_event_type(event_type), name)
            for event_type, name in _STAGE_TOTALS.items()
        ),
        F.when(is_event_type(PURCHASE), "total_revenue"),
    )
    # Key revenue by batch instead of session so that deduplication never drops it.
    contributions = (
        with_batch_time(events)
        .withColumn("total", F.explode(metrics))
        .filter(all_not_null("total"))
        .select(
            "total",
            *(F.when(~is_revenue, F.col(key)).alias(key) for key in SESSION_KEY),
            F.when(is_revenue, F.col(BATCH_TIME)).alias("batch"),
            F.when(is_revenue, F.col("price")).alias("amount"),
        )
    )
    dedup_keys = ["total", *SESSION_KEY, "batch"]
    return deduplicate_stream(
        contributions, dedup_keys, money_sum("amount").alias("amount")
    )
