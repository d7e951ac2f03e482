"""The end-to-end pipeline, from the topic to the dashboard."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.enrichment.backends import ModelBackend
from shoptrail.operators.relational import union_all
from shoptrail.plans.dashboard import refresh_dashboard
from shoptrail.plans.incremental import update_models
from shoptrail.plans.labelling import classify_intent
from shoptrail.plans.models import MODELS, build_models
from shoptrail.plans.monitoring import detect_anomalies, quality_report
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.ingest import ingest_raw_events

logger = logging.getLogger(__name__)

LOG_TABLES = ("session_intent", "session_anomalies", "data_quality_log")
RELATIONS = ("raw_events", "quarantine", *MODELS, *LOG_TABLES)


def topic_to_dashboard(
    warehouse: Warehouse,
    messages: DataFrame,
    backend: ModelBackend,
    run_id: str,
    incremental: bool = False,
) -> DataFrame:
    """Ingest pending messages, rebuild the models, append to the three logs and refresh the panels.

    To resume a run interrupted at any point, call this again with the same ``run_id``. Appends are
    idempotent: the stream is checkpointed, labelling skips logged sessions, and the other logs
    deduplicate by run id. Returns each relation's row count before and after the run.

    An ``incremental`` run merges only the new messages into the models, and logs only new anomalies.
    """
    runs = warehouse.table("flow_runs")
    runs.append(_count_rows(warehouse, "rows_before"), run_id)

    logger.info("Run %s: loading messages.", run_id)
    ingest_raw_events(warehouse, messages).awaitTermination()
    logger.info("Run %s: building models.", run_id)
    if incremental:
        update_models(warehouse)
    else:
        build_models(warehouse)
    logger.info("Run %s: adding to the logs.", run_id)
    sessions = warehouse.read("fct_sessions")
    users = warehouse.read("fct_users")
    classify_intent(warehouse, sessions, backend)
    detect_anomalies(
        warehouse, sessions, users, backend, skip_existing=incremental, run_id=run_id
    )
    quality_report(warehouse, backend, run_id)
    logger.info("Run %s: refreshing the dashboard.", run_id)
    refresh_dashboard(warehouse)

    return runs.read_loads(run_id).join(
        _count_rows(warehouse, "rows_after"), "relation"
    )


def _count_rows(warehouse: Warehouse, count_column: str) -> DataFrame:
    counts = [
        warehouse.read(name).agg(
            F.lit(name).alias("relation"), F.count("*").alias(count_column)
        )
        for name in RELATIONS
    ]
    return union_all(*counts)
