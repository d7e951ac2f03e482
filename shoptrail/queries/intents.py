"""Shopping intent queries: model classification, reply parsing and label audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.enrichment import prompts
from shoptrail.enrichment.backends import ModelBackend, RuleBasedBackend
from shoptrail.functions.clock import epoch_micros, utc_now
from shoptrail.operators import intents
from shoptrail.plans import labelling
from shoptrail.queries.inputs import read_events, read_intents, read_sessions
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources.tables import scan_table
from shoptrail.sources.warehouse import Warehouse


def pending_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unlabelled sessions with the model's input columns."""
    return intents.pending_sessions(
        read_sessions(spark, data_dir), read_intents(spark, data_dir)
    )


def next_intent_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the next twenty sessions that a run with a batch limit would label."""
    return intents.next_intent_batch(pending_sessions(spark, data_dir))


def intent_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the intent classification prompt for each session."""
    return prompts.intent_prompts(read_sessions(spark, data_dir))


def parse_intent_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the intent label and reasoning from each raw model reply."""
    replies = scan_table(spark, data_dir, "model_replies")
    return prompts.parse_intent_replies(
        replies.select("reply_id", "session_id", "reply")
    )


def log_intent_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append parsed replies to a copy of the intent log and flag rows timestamped in this run."""
    intent_log = _create_intent_warehouse(spark, data_dir).table("session_intent")
    labels = parse_intent_replies(spark, data_dir)
    start_micros = spark.range(1).select(epoch_micros(utc_now())).first()[0]
    intent_log.append(labels.withColumn("user_id", F.lit(None).cast("string")))
    is_new = epoch_micros(F.col("classified_at")).between(
        start_micros, epoch_micros(utc_now())
    )
    return intent_log.read().select(
        "session_id", "intent", "reasoning", is_new.alias("stamped_now")
    )


def classify_intent(
    spark: SparkSession, data_dir: str, backend: ModelBackend = RuleBasedBackend()
) -> DataFrame:
    """Classify pending sessions, append the labels to a copy of the intent log and return them."""
    warehouse = _create_intent_warehouse(spark, data_dir)
    labels = labelling.classify_intent(
        warehouse, read_sessions(spark, data_dir), backend
    )
    return labels.select(*SESSION_KEY, "intent", "reasoning")


def relabel_stale_intents(
    spark: SparkSession, data_dir: str, backend: ModelBackend = RuleBasedBackend()
) -> DataFrame:
    """Reclassify sessions with events newer than their label and report whether it changed."""
    warehouse = _create_intent_warehouse(spark, data_dir)
    return labelling.relabel_stale_intents(
        warehouse, read_events(spark, data_dir), backend
    )


def merge_intent_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw model replies into ``current_intents`` and return the table.

    The table is initialized with each session's best label from the intent log.
    """
    warehouse = Warehouse.temporary(spark)
    labelling.init_current_intents(warehouse, read_intents(spark, data_dir))
    replies = scan_table(spark, data_dir, "model_replies")
    labelling.merge_intent_replies(warehouse, replies, load_id="replies")
    return warehouse.read("current_intents")


def intent_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged intent labels with observed session behaviour."""
    return intents.intent_label_audit(
        read_intents(spark, data_dir), read_sessions(spark, data_dir)
    )


def intent_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase rate within the following week for each intent label."""
    return intents.intent_outcomes(
        read_intents(spark, data_dir), read_events(spark, data_dir)
    )


def _create_intent_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.temporary(spark).import_sources(data_dir, "session_intent")
