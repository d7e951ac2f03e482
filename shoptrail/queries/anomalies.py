"""Bot and fraud detection queries: anomaly rules, the anomaly log and linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.enrichment import asking
from shoptrail.enrichment.backends import ModelBackend, RuleBasedBackend
from shoptrail.operators import accounts, anomalies, outliers
from shoptrail.operators.sessions import PRODUCT_COLUMNS
from shoptrail.operators.users import session_measures
from shoptrail.plans import monitoring
from shoptrail.queries.inputs import read_events, read_sessions
from shoptrail.sources import scratch
from shoptrail.sources.tables import scan_table
from shoptrail.sources.warehouse import Warehouse


def fast_purchase_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that contain a purchase and last at most two seconds."""
    return anomalies.fast_purchase_anomalies(read_sessions(spark, data_dir))


def high_activity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with an abnormally high session count."""
    return anomalies.high_activity_anomalies(
        session_measures(read_sessions(spark, data_dir))
    )


def perfect_conversion_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with at least three sessions and a 100% conversion rate."""
    return anomalies.perfect_conversion_anomalies(
        session_measures(read_sessions(spark, data_dir))
    )


def detect_anomalies(
    spark: SparkSession, data_dir: str, backend: ModelBackend = RuleBasedBackend()
) -> DataFrame:
    """Apply the three rules, log each anomaly with an explanation and return the logged flags."""
    warehouse = Warehouse.temporary(spark)
    return _select_flag_columns(
        monitoring.detect_anomalies(warehouse, *_build_marts(spark, data_dir), backend)
    )


def flag_new_anomalies(
    spark: SparkSession, data_dir: str, backend: ModelBackend = RuleBasedBackend()
) -> DataFrame:
    """Append only new anomalies to a copy of the anomaly log and return them."""
    warehouse = Warehouse.temporary(spark).import_sources(data_dir, "session_anomalies")
    marts = _build_marts(spark, data_dir)
    return _select_flag_columns(
        monitoring.detect_anomalies(warehouse, *marts, backend, skip_existing=True)
    )


def explain_anomalies(
    spark: SparkSession, data_dir: str, backend: ModelBackend = RuleBasedBackend()
) -> DataFrame:
    """Count the occurrences of each distinct finding and generate one explanation per finding."""
    findings = anomalies.distinct_findings(
        anomalies.apply_anomaly_rules(*_build_marts(spark, data_dir))
    )
    return asking.explain_anomalies(scratch.save(findings), backend)


def compact_anomaly_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the anomaly log to one row per finding and materialize the result."""
    warehouse = Warehouse.temporary(spark).link_sources(data_dir, "session_anomalies")
    return monitoring.compact_anomaly_log(warehouse)


def kpis_by_flag_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by flag status to show the contribution of flagged traffic."""
    anomaly_log = scan_table(spark, data_dir, "session_anomalies")
    return anomalies.kpis_by_flag_status(read_sessions(spark, data_dir), anomaly_log)


def backtest_activity_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the activity rule's threshold and flagged user count at the end of each load date."""
    return outliers.backtest_activity_rule(read_events(spark, data_dir))


def peel_activity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with outlier session counts iteratively, removing the most extreme first."""
    return outliers.find_activity_outliers_iteratively(
        session_measures(read_sessions(spark, data_dir))
    )


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly traffic spikes and the most active user's contribution to each."""
    return outliers.traffic_spikes(read_events(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components based on shared session IDs."""
    return accounts.linked_accounts(read_events(spark, data_dir))


def flag_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's distance to the nearest flagged user, in shared-session hops."""
    anomaly_log = scan_table(spark, data_dir, "session_anomalies")
    return accounts.flag_proximity(read_events(spark, data_dir), anomaly_log)


def _build_marts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Build the session and user inputs for the anomaly rules in one pass over the events."""
    sessions = scratch.save(read_sessions(spark, data_dir).drop(*PRODUCT_COLUMNS))
    return sessions, session_measures(sessions)


def _select_flag_columns(flags: DataFrame) -> DataFrame:
    return flags.select(*anomalies.FINDING_KEY, "details", "ai_reasoning")
