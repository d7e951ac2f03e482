"""Data quality queries: routine checks, column tests and detailed audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.enrichment import asking
from shoptrail.enrichment.backends import ModelBackend, RuleBasedBackend
from shoptrail.operators import audits, checks
from shoptrail.plans import models, monitoring
from shoptrail.queries.inputs import (
    read_events,
    read_intents,
    read_sessions,
    create_temp_warehouse,
)
from shoptrail.sources import scratch
from shoptrail.sources.tables import scan_table
from shoptrail.sources.warehouse import Warehouse


def check_null_critical_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every raw document has the ``event_type`` and ``session_id`` keys."""
    return checks.check_null_critical_fields(_read_raw_events(spark, data_dir))


def check_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw table for duplicate event ids."""
    return checks.check_duplicate_events(_read_raw_events(spark, data_dir))


def check_negative_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no session in the event history has a negative duration."""
    return checks.check_negative_duration(read_sessions(spark, data_dir))


def check_unclassified_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the number of unparseable model responses is within the threshold."""
    return checks.check_unclassified_intents(read_intents(spark, data_dir))


def explain_quality_failures(
    spark: SparkSession, data_dir: str, backend: ModelBackend = RuleBasedBackend()
) -> DataFrame:
    """Run the four checks and generate explanations for failures, without logging the results."""
    results = checks.run_checks(
        _read_raw_events(spark, data_dir), None, read_intents(spark, data_dir)
    )
    return asking.explain_quality_failures(scratch.save(results), backend)


def quality_report(
    spark: SparkSession, data_dir: str, backend: ModelBackend = RuleBasedBackend()
) -> DataFrame:
    """Run the four checks, write the results to a new quality log and return them."""
    warehouse = Warehouse.temporary(spark).link_sources(
        data_dir, "raw_events", "session_intent"
    )
    return monitoring.quality_report(warehouse, backend).select(
        "check_name", "status", "violations", "details", "ai_explanation"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate event ids in the event history."""
    return checks.check_unique(read_events(spark, data_dir), "event_id")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events with a null session id."""
    return checks.check_not_null(read_events(spark, data_dir), "session_id")


def model_column_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tests declared on each model's key column."""
    warehouse = create_temp_warehouse(
        spark, data_dir, fct_sessions="view", fct_users="view"
    )
    return checks.run_column_tests(models.MODEL_TESTS, warehouse.read)


def daily_raw_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete and duplicate documents per load date."""
    return audits.daily_raw_quality(_read_raw_events(spark, data_dir))


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON keys and types in the raw documents, flagging whether each is expected."""
    return audits.raw_schema_drift(_read_raw_events(spark, data_dir))


def staging_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the prices and timestamps that fail to cast during staging."""
    return audits.staging_cast_failures(_read_raw_events(spark, data_dir))


def reconcile_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile event ids across the event history, the raw table and the topic."""
    messages = scan_table(spark, data_dir, "topic_messages")
    return audits.reconcile_event_ids(
        read_events(spark, data_dir), _read_raw_events(spark, data_dir), messages
    )


def invalid_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sessions with invalid or suspicious data."""
    return audits.invalid_sessions(read_events(spark, data_dir))


def catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products whose events do not match the product catalog."""
    catalog = scan_table(spark, data_dir, "product_catalog")
    return audits.catalog_mismatches(read_events(spark, data_dir), catalog)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of late-arriving and duplicate events on daily revenue."""
    return audits.revenue_restatement(read_events(spark, data_dir))


def quality_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failures of each check in the quality log into incidents."""
    return audits.quality_incidents(scan_table(spark, data_dir, "data_quality_log"))


def _read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "raw_events")
