"""Select sessions for intent labelling, resolve current labels and evaluate label quality."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import WEEK, descending_time_key
from shoptrail.functions.events import (
    PURCHASE,
    is_event_type,
    all_not_null,
    session_outcome,
)
from shoptrail.functions.ordering import first_row, nulls_last, asc_nulls_last_keys
from shoptrail.operators.relational import lookup_join, share_of_group_total
from shoptrail.operators.sessions import (
    FUNNEL_FLAG_COLUMNS,
    PRODUCT_COLUMNS,
    fct_sessions,
    session_aggregates,
)
from shoptrail.operators.skew import salted_join
from shoptrail.operators.timeline import asof_join_forward
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources import scratch

# Label values as stored in the intent log. UNCLASSIFIED marks a response that could not be parsed.
BROWSING = "browsing"
COMPARISON_SHOPPING = "comparison_shopping"
ABANDONED_CART = "abandoned_cart"
READY_TO_BUY = "ready_to_buy"
UNCLASSIFIED = "unclassified"
INTENTS = (BROWSING, COMPARISON_SHOPPING, ABANDONED_CART, READY_TO_BUY)

# The (intent, session outcome) pairs that are considered consistent.
PLAUSIBLE_INTENT_OUTCOMES = (
    (BROWSING, "viewed"),
    (COMPARISON_SHOPPING, "viewed"),
    (ABANDONED_CART, "carted"),
    (READY_TO_BUY, "carted"),
    (READY_TO_BUY, "purchased"),
)

MODEL_INPUTS = (*FUNNEL_FLAG_COLUMNS, *PRODUCT_COLUMNS, "session_duration_seconds")


def pending_sessions(sessions: DataFrame, intents: DataFrame) -> DataFrame:
    """Return the key and model inputs of sessions whose ID is not in the intent log."""
    labelled_ids = intents.select("session_id").distinct()
    return lookup_join(
        sessions.select(*SESSION_KEY, *MODEL_INPUTS),
        labelled_ids,
        ["session_id"],
        "anti",
    )


def next_intent_batch(pending: DataFrame, n: int | None = 20) -> DataFrame:
    """Return the first ``n`` pending sessions, or all of them if ``n`` is None.

    Sessions with a null ID cannot be labelled and are excluded.
    """
    candidates = pending.filter(all_not_null("session_id"))
    return (
        candidates
        if n is None
        else candidates.orderBy(*asc_nulls_last_keys(*SESSION_KEY)).limit(n)
    )


def latest_labels(intents: DataFrame) -> DataFrame:
    """Return the latest intent and its timestamp per session ID. Ties go to the smallest intent."""
    sort_keys = [descending_time_key(F.col("classified_at")), *nulls_last("intent")]
    return (
        intents.filter(all_not_null("session_id"))
        .groupBy("session_id")
        .agg(first_row(["intent", "classified_at"], sort_keys).alias("label"))
        .select("session_id", "label.*")
    )


def deduplicate_labels(candidates: DataFrame) -> DataFrame:
    """Keep one label per session ID, preferring valid intents and then the latest timestamp.

    A retry can therefore replace a failed label, but a failure never overwrites a valid label. The
    ordering is total, so merging labels is order-independent and idempotent.
    """
    sort_keys = [
        F.when(F.col("intent").isin(*INTENTS), 0).otherwise(1),
        descending_time_key(F.col("classified_at")),
        *nulls_last("origin", "intent", "reasoning"),
    ]
    return (
        candidates.filter(all_not_null("session_id"))
        .groupBy("session_id")
        .agg(
            first_row(
                ["intent", "reasoning", "classified_at", "origin"], sort_keys
            ).alias("label")
        )
        .select("session_id", "label.*")
    )


def stale_sessions(events: DataFrame, intents: DataFrame) -> DataFrame:
    """Return sessions with events loaded after their latest label.

    The result includes that label and the model inputs.
    """
    sessions = events.groupBy(*SESSION_KEY).agg(
        F.max("loaded_at").alias("last_loaded_at"), *session_aggregates()
    )
    return (
        lookup_join(
            sessions.filter(all_not_null("session_id")),
            latest_labels(intents),
            ["session_id"],
            "inner",
        )
        .filter(F.col("last_loaded_at") > F.col("classified_at"))
        .withColumnRenamed("intent", "old_intent")
        .select(
            *SESSION_KEY, "classified_at", "old_intent", "total_events", *MODEL_INPUTS
        )
    )


def count_late_events(stale: DataFrame, events: DataFrame) -> DataFrame:
    """Return each ``stale_sessions`` row's old label and the number of events loaded after it."""
    load_times = events.select(*SESSION_KEY, "loaded_at")
    return (
        salted_join(load_times, stale, SESSION_KEY, "inner", row_count="total_events")
        .filter(F.col("loaded_at") > F.col("classified_at"))
        .groupBy(*SESSION_KEY, "classified_at", "old_intent")
        .agg(F.count("*").alias("late_events"))
        .select(*SESSION_KEY, "classified_at", "late_events", "old_intent")
    )


def intent_label_audit(intents: DataFrame, sessions: DataFrame) -> DataFrame:
    """Cross-tabulate all logged labels against actual session outcomes and flag plausible pairs."""
    label_counts = intents.groupBy("session_id", "intent").agg(
        F.count("*").alias("labels")
    )
    outcome_counts = sessions.groupBy(
        "session_id", session_outcome().alias("outcome")
    ).agg(F.count("*").alias("owners"))
    plausible_pairs = F.lit([list(pair) for pair in PLAUSIBLE_INTENT_OUTCOMES])
    return (
        label_counts.join(outcome_counts, "session_id", "left")
        .fillna({"outcome": "no_session", "owners": 1})
        .groupBy("intent", "outcome")
        .agg(F.sum(F.col("labels") * F.col("owners")).alias("label_count"))
        .withColumn("share_of_intent", share_of_group_total("label_count", "intent"))
        .withColumn(
            "plausible", F.array_contains(plausible_pairs, F.array("intent", "outcome"))
        )
    )


def intent_outcomes(
    intents: DataFrame, events: DataFrame, horizon: timedelta = WEEK
) -> DataFrame:
    """Compute, per current label, how often the user buys within ``horizon`` after session end."""
    sessions = fct_sessions(
        events.filter(all_not_null(*SESSION_KEY, "event_timestamp"))
    )
    labelled_sessions = lookup_join(
        sessions, latest_labels(intents), ["session_id"], "inner"
    )
    purchases = events.filter(is_event_type(PURCHASE)).select(
        "user_id", F.col("event_timestamp").alias("bought_at")
    )
    with_next_purchase = asof_join_forward(
        scratch.save(labelled_sessions.select("user_id", "session_end", "intent")),
        purchases,
        ["user_id"],
        "session_end",
        "bought_at",
        within=horizon,
        strictly=True,
    )
    return with_next_purchase.groupBy("intent").agg(
        F.count("*").alias("sessions"),
        F.count("bought_at").alias("followed_sessions"),
        (F.count("bought_at") / F.count("*")).alias("follow_rate"),
    )
