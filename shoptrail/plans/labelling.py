"""Jobs that write intent labels. Returned DataFrames are read back from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.enrichment.asking import ResponseCheckpoint, label_sessions
from shoptrail.enrichment.backends import ModelBackend
from shoptrail.enrichment.prompts import parse_intent_replies
from shoptrail.operators import intents
from shoptrail.operators.relational import join_on_keys
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources import scratch
from shoptrail.sources.warehouse import IMPORT_LOAD, Warehouse


def classify_intent(
    warehouse: Warehouse,
    sessions: DataFrame,
    backend: ModelBackend,
    limit: int | None = None,
    prompts_per_commit: int | None = None,
) -> DataFrame:
    """Label the sessions whose id is not in the intent log yet, and append the labels to it.

    Model responses are checkpointed per batch, so a resumed run sends only the remaining prompts.
    ``limit`` bounds the inference work per run. A logged session id counts as processed for all its
    users, so sessions that share an id are always labelled together, even if that exceeds the limit.
    """
    intent_log = warehouse.table("session_intent")
    pending = intents.next_intent_batch(
        intents.pending_sessions(sessions, intent_log.read()), None
    )
    if limit is not None:
        pending = pending.join(
            intents.next_intent_batch(pending, limit), "session_id", "semi"
        )
    with scratch.scope(warehouse.spark):
        return _classify_and_log(
            warehouse, scratch.save(pending), backend, prompts_per_commit
        )


def relabel_stale_intents(
    warehouse: Warehouse,
    events: DataFrame,
    backend: ModelBackend,
    prompts_per_commit: int | None = None,
) -> DataFrame:
    """Relabel sessions that received events after their last label; compare old and new labels."""
    stale_sessions = scratch.save(
        intents.stale_sessions(events, warehouse.table("session_intent").read())
    )
    logged_labels = _classify_and_log(
        warehouse, stale_sessions, backend, prompts_per_commit
    )
    new_labels = logged_labels.select(*SESSION_KEY, F.col("intent").alias("new_intent"))
    old_labels = intents.count_late_events(stale_sessions, events)
    comparison = join_on_keys(old_labels, new_labels, SESSION_KEY, "inner")
    is_unchanged = F.coalesce(F.col("old_intent") == F.col("new_intent"), F.lit(False))
    return comparison.withColumn("changed", ~is_unchanged)


def init_current_intents(warehouse: Warehouse, intent_log: DataFrame) -> None:
    """Initialize current_intents with the top-ranked logged label per session id. Idempotent."""
    labels = intents.deduplicate_labels(intent_log.withColumn("origin", F.lit("log")))
    warehouse.table("current_intents").replace(labels, IMPORT_LOAD)


def merge_intent_replies(
    warehouse: Warehouse, responses: DataFrame, load_id: str
) -> DataFrame:
    """Parse raw model responses and upsert the top-ranked label per session id to current_intents."""
    current_intents = warehouse.keyed_table("current_intents")
    incoming = parse_intent_replies(responses).withColumns(
        {"classified_at": F.col("replied_at"), "origin": F.lit("reply")}
    )
    existing = current_intents.read_matching(responses.select("session_id"))
    current_intents.upsert(
        intents.deduplicate_labels(
            existing.unionByName(incoming.select(*existing.columns))
        ),
        load_id,
    )
    return current_intents.read_loads(load_id)


def _classify_and_log(
    warehouse: Warehouse,
    sessions: DataFrame,
    backend: ModelBackend,
    prompts_per_commit: int | None,
) -> DataFrame:
    """Label materialized sessions and append the labels to the intent log.

    Checkpointed responses are reused until the log's next commit.
    """
    intent_log = warehouse.table("session_intent")
    checkpoint_id = f"after-{len(intent_log.loads())}"
    checkpoint = ResponseCheckpoint(
        warehouse.table("intent_journal"), checkpoint_id, prompts_per_commit
    )
    return intent_log.read_loads(
        intent_log.append(label_sessions(sessions, backend, checkpoint))
    )
