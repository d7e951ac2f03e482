"""Queries that run a streaming job over a replayed source table and return its output table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.enrichment.backends import ModelBackend, RuleBasedBackend
from shoptrail.sources.replay import stream_table
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming import activity, alerts, ingest, live_tables, marts, users


def stream_stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the topic's messages as they arrive."""
    warehouse = _replay(spark, data_dir, "topic_messages", ingest.stream_stg_events)
    return warehouse.read("live_events").drop("loaded_at")


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, keeping the first delivery of each."""
    warehouse = _replay(spark, data_dir, "shop_events", ingest.stream_dedup_events)
    return warehouse.read("unique_events").drop("loaded_at")


def stream_fct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the session mart."""
    return _replay(spark, data_dir, "shop_events", marts.stream_fct_sessions).read(
        "fct_sessions"
    )


def stream_fct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the user mart."""
    return _replay(spark, data_dir, "shop_events", users.stream_fct_users).read(
        "fct_users"
    )


def stream_live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the KPIs directly from the topic as messages arrive."""
    return _replay(spark, data_dir, "topic_messages", marts.stream_live_kpis).read(
        "live_kpis"
    )


def stream_session_intent(
    spark: SparkSession, data_dir: str, backend: ModelBackend = RuleBasedBackend()
) -> DataFrame:
    """Update each session's intent label as events arrive."""
    job = partial(marts.stream_session_intent, backend=backend)
    return _replay(spark, data_dir, "shop_events", job).read("live_intents")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed and incomplete topic messages per hour."""
    warehouse = _replay(
        spark, data_dir, "topic_messages", alerts.stream_quality_monitor
    )
    return warehouse.read("hourly_topic_quality")


def stream_fast_purchase_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and retract alerts for purchase sessions lasting at most two seconds."""
    warehouse = _replay(
        spark, data_dir, "shop_events", alerts.stream_fast_purchase_alerts
    )
    return warehouse.read("fast_purchase_alerts")


def stream_user_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts for users with 20 or more events in a one-minute window."""
    return _replay(spark, data_dir, "shop_events", alerts.stream_user_bursts).read(
        "user_bursts"
    )


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the five most viewed products in each one-hour sliding window."""
    warehouse = _replay(
        spark, data_dir, "shop_events", activity.stream_trending_products
    )
    return warehouse.read("trending_products")


def stream_cart_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which carts convert to a purchase within 30 minutes."""
    warehouse = _replay(
        spark, data_dir, "shop_events", activity.stream_cart_conversions
    )
    return warehouse.read("cart_conversions")


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits using a 30-minute inactivity gap."""
    return _replay(spark, data_dir, "shop_events", activity.stream_user_visits).read(
        "user_visits"
    )


def stream_marts_from_topic(
    spark: SparkSession, data_dir: str, backend: ModelBackend = RuleBasedBackend()
) -> DataFrame:
    """Stream the topic into all nine live tables and return their totals by user or product."""
    warehouse = Warehouse.temporary(spark)
    messages = stream_table(warehouse, data_dir, "topic_messages")
    live_tables.run_live_table_streams(warehouse, messages, backend)
    return live_tables.live_table_totals(warehouse)


def _replay(
    spark: SparkSession,
    data_dir: str,
    source: str,
    job: Callable[[Warehouse, DataFrame], StreamingQuery],
) -> Warehouse:
    """Run a job on a temporary warehouse until it has processed the entire source table."""
    warehouse = Warehouse.temporary(spark)
    job(warehouse, stream_table(warehouse, data_dir, source)).awaitTermination()
    return warehouse
