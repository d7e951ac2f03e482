"""Jobs that write the anomaly and data quality logs. Each job returns the rows it wrote."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from shoptrail.enrichment.asking import explain_anomalies, explain_quality_failures
from shoptrail.enrichment.backends import ModelBackend
from shoptrail.operators.anomalies import (
    FINDING_KEY,
    Thresholds,
    aggregate_anomaly_log,
    apply_anomaly_rules,
)
from shoptrail.operators.checks import run_checks
from shoptrail.operators.relational import join_on_keys
from shoptrail.sources import scratch
from shoptrail.sources.stored import new_load_id
from shoptrail.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def detect_anomalies(
    warehouse: Warehouse,
    sessions: DataFrame,
    users: DataFrame,
    backend: ModelBackend,
    *,
    skip_existing: bool = False,
    thresholds: Thresholds = Thresholds(),
    run_id: str | None = None,
) -> DataFrame:
    """Apply the three anomaly rules and append the results, with explanations, to the anomaly log.

    With ``skip_existing``, previously logged anomalies are neither explained nor appended, so
    reruns do not inflate the counts. Retries with the same ``run_id`` are idempotent.
    """
    anomaly_log = warehouse.table("session_anomalies")
    run_id = run_id or new_load_id()
    if not anomaly_log.has_load(run_id):
        anomalies = apply_anomaly_rules(sessions, users, thresholds)
        if skip_existing:
            existing_keys = anomaly_log.read().select(*FINDING_KEY).distinct()
            anomalies = join_on_keys(anomalies, existing_keys, FINDING_KEY, "anti")
        with scratch.scope(warehouse.spark):
            anomaly_log.append(
                explain_anomalies(scratch.save(anomalies), backend), run_id
            )
    flags = anomaly_log.read_loads(run_id)
    logger.info("Run %s logged %d anomaly flags.", run_id, flags.count())
    return flags


def compact_anomaly_log(warehouse: Warehouse) -> DataFrame:
    """Aggregate the anomaly log to one row per finding and overwrite ``anomaly_findings``."""
    findings = aggregate_anomaly_log(warehouse.read("session_anomalies"))
    return warehouse.materialize(findings, "anomaly_findings", "table")


def quality_report(
    warehouse: Warehouse, backend: ModelBackend, run_id: str | None = None
) -> DataFrame:
    """Run the four quality checks, explain any failures and append all results to the quality log.

    Reads raw_events, session_intent and, if stored, fct_sessions. A failed check does not raise an
    exception.
    """
    quality_log = warehouse.table("data_quality_log")
    run_id = run_id or new_load_id()
    if not quality_log.has_load(run_id):
        raw_events = warehouse.read("raw_events")
        intents = warehouse.read("session_intent")
        sessions_table = warehouse.table("fct_sessions")
        sessions = sessions_table.read() if sessions_table.loads() else None
        with scratch.scope(warehouse.spark):
            check_results = scratch.save(run_checks(raw_events, sessions, intents))
            quality_log.append(explain_quality_failures(check_results, backend), run_id)
    return quality_log.read_loads(run_id)
