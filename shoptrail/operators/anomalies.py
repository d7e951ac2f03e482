"""Anomaly detection rules for bot-like sessions and users, and reports on the resulting flags."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import descending_time_key
from shoptrail.functions.numbers import square, upper_sigma_threshold
from shoptrail.functions.ordering import first_row
from shoptrail.operators.relational import lookup_join, union_all
from shoptrail.operators.reports import session_totals, with_cart_to_purchase
from shoptrail.schemas import SESSION_KEY

# Anomaly type labels as stored in the log, and the details template for each.
FAST_PURCHASE = "Superhuman session speed"
HIGH_ACTIVITY = "Abnormally high session count"
PERFECT_CONVERSION = "Perfect conversion rate"
DETAIL_TEMPLATES = {
    FAST_PURCHASE: "Session went from view to purchase in %d seconds",
    HIGH_ACTIVITY: "User has %d sessions, far above the average",
    PERFECT_CONVERSION: "User purchased in all %d of their sessions (100%% conversion)",
}

FINDING_KEY = (*SESSION_KEY, "anomaly_type")


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the three anomaly rules."""

    max_seconds: int = 2
    sigmas: float = 2
    min_sessions: int = 3


def is_fast_purchase(max_seconds: int = Thresholds.max_seconds) -> Column:
    """Return whether a session has a purchase and lasts at most ``max_seconds``."""
    return (F.col("purchased") == 1) & (
        F.col("session_duration_seconds") <= max_seconds
    )


def fast_purchase_anomalies(
    sessions: DataFrame, max_seconds: int = Thresholds.max_seconds
) -> DataFrame:
    """Flag sessions with an implausibly fast purchase, including single-event purchase sessions."""
    fast_sessions = sessions.filter(is_fast_purchase(max_seconds))
    return fast_sessions.select(
        *SESSION_KEY, *_finding_columns(FAST_PURCHASE, "session_duration_seconds")
    )


def high_activity_anomalies(
    users: DataFrame, sigmas: float = Thresholds.sigmas
) -> DataFrame:
    """Flag users whose session count is more than ``sigmas`` standard deviations above the mean."""
    session_count = F.col("total_sessions")
    threshold = users.agg(
        upper_sigma_threshold(
            F.count("*"), F.sum(session_count), F.sum(square(session_count)), sigmas
        )
    )
    return _user_hits(users.filter(session_count > threshold.scalar()), HIGH_ACTIVITY)


def perfect_conversion_anomalies(
    users: DataFrame, min_sessions: int = Thresholds.min_sessions
) -> DataFrame:
    """Flag users with at least ``min_sessions`` sessions and a rounded purchase rate of 1."""
    always_converts = (F.col("purchase_rate") == 1) & (
        F.col("total_sessions") >= min_sessions
    )
    return _user_hits(users.filter(always_converts), PERFECT_CONVERSION)


def apply_anomaly_rules(
    sessions: DataFrame, users: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the anomalies from all three rules. A user can match more than one rule."""
    return union_all(
        fast_purchase_anomalies(sessions, thresholds.max_seconds),
        high_activity_anomalies(users, thresholds.sigmas),
        perfect_conversion_anomalies(users, thresholds.min_sessions),
    )


def distinct_findings(anomalies: DataFrame) -> DataFrame:
    """Count hits and users per anomaly type and details, the only inputs to an explanation."""
    return anomalies.groupBy("anomaly_type", "details").agg(
        F.count("*").alias("hits"), F.count_distinct("user_id").alias("users")
    )


def aggregate_anomaly_log(anomalies: DataFrame) -> DataFrame:
    """Return the flag count, first and last flag times, and latest reasoning per finding key."""
    latest = first_row(
        ["ai_reasoning"],
        [descending_time_key(F.col("flagged_at")), F.col("ai_reasoning")],
    )
    return anomalies.groupBy(*FINDING_KEY).agg(
        F.count("*").alias("times_flagged"),
        F.min("flagged_at").alias("first_flagged_at"),
        F.max("flagged_at").alias("last_flagged_at"),
        latest["ai_reasoning"].alias("ai_reasoning"),
    )


def kpis_by_flag_status(sessions: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Compute KPIs for sessions of flagged users, other flagged sessions, and clean sessions."""

    def get_flagged_keys(flags: DataFrame, key: str, status: str) -> DataFrame:
        return flags.select(key).distinct().withColumn(status, F.lit(status))

    flagged_users = get_flagged_keys(
        anomalies.filter(F.isnull("session_id")), "user_id", "user_flagged"
    )
    flagged_sessions = get_flagged_keys(anomalies, "session_id", "session_flagged")
    with_flags = lookup_join(
        lookup_join(sessions, flagged_users, ["user_id"]),
        flagged_sessions,
        ["session_id"],
    )
    status = F.coalesce("user_flagged", "session_flagged", F.lit("clean"))
    return with_cart_to_purchase(
        with_flags.groupBy(status.alias("flag_status")).agg(*session_totals())
    )


def _finding_columns(anomaly_type: str, metric_col: str) -> list[Column]:
    return [
        F.lit(anomaly_type).alias("anomaly_type"),
        F.format_string(DETAIL_TEMPLATES[anomaly_type], metric_col).alias("details"),
    ]


def _user_hits(users: DataFrame, anomaly_type: str) -> DataFrame:
    null_session_id = F.lit(None).cast("string").alias("session_id")
    return users.select(
        null_session_id, "user_id", *_finding_columns(anomaly_type, "total_sessions")
    )
