"""Queries for individual dashboard panels and the full dashboard refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.enrichment.backends import ModelBackend, RuleBasedBackend
from shoptrail.operators import reports
from shoptrail.plans import dashboard, flow
from shoptrail.queries.inputs import (
    read_events,
    read_intents,
    read_sessions,
    create_temp_warehouse,
)
from shoptrail.sources.replay import stream_table
from shoptrail.sources.tables import scan_table
from shoptrail.sources.warehouse import Warehouse


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary KPIs: sessions, funnel totals, revenue and cart-to-purchase rate."""
    return reports.kpi_summary(read_sessions(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the summary KPIs as the five cards at the top of the dashboard."""
    return reports.kpi_cards(kpi_summary(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each funnel stage: view, add-to-cart and purchase."""
    return reports.conversion_funnel(read_sessions(spark, data_dir))


def recent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twenty most recent sessions."""
    return reports.recent_sessions(read_sessions(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most active users."""
    return reports.top_users_from_events(read_events(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten products by revenue."""
    catalog = scan_table(spark, data_dir, "product_catalog")
    return reports.top_products(read_events(spark, data_dir), catalog)


def intent_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged intent to its session's viewed and purchased products."""
    return reports.intent_details(
        read_intents(spark, data_dir), read_sessions(spark, data_dir)
    )


def intent_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of labelled sessions by intent."""
    return reports.intent_breakdown(
        read_intents(spark, data_dir), read_sessions(spark, data_dir)
    )


def recent_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the six most recent intent labels with the model's reasoning."""
    return reports.recent_intents(
        read_intents(spark, data_dir), read_sessions(spark, data_dir)
    )


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged anomaly flags by type, with a grand total."""
    return reports.anomaly_summary(scan_table(spark, data_dir, "session_anomalies"))


def anomaly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all logged anomaly flags, most recent first."""
    return reports.anomaly_feed(scan_table(spark, data_dir, "session_anomalies"))


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all panels from one snapshot of the marts and logs, and return their metrics."""
    warehouse = create_temp_warehouse(
        spark, data_dir, fct_sessions="table", fct_users="view"
    )
    warehouse.link_sources(data_dir, "session_intent", "session_anomalies")
    return dashboard.panel_figures(dashboard.refresh_dashboard(warehouse))


def topic_to_dashboard(
    spark: SparkSession, data_dir: str, backend: ModelBackend = RuleBasedBackend()
) -> DataFrame:
    """Run the end-to-end pipeline on copies of the raw table and logs.

    Returns each table's row count before and after the run.
    """
    warehouse = Warehouse.temporary(spark).import_sources(
        data_dir, "raw_events", *flow.LOG_TABLES
    )
    messages = stream_table(warehouse, data_dir, "topic_messages")
    return flow.topic_to_dashboard(warehouse, messages, backend, run_id="first")
