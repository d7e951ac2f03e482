"""Predict user churn to support win-back campaigns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import MICROSECOND, micros_between
from shoptrail.functions.events import all_not_null
from shoptrail.learning.holdout import HOLDOUT, TEST, TRAIN, holdout_cutoff
from shoptrail.learning.regression import with_probability
from shoptrail.sources import scratch

_DAY = timedelta(days=1)
# Decay time constants of the two frequency features: the days until a weight falls to 1/e.
_DECAY_DAYS = (7, 21)
# Longer periods add no signal. The model also sees less history in training than in scoring.
_MAX_RECENCY_DAYS = 60
_MAX_TENURE_DAYS = 28


def predict_user_churn(events: DataFrame, horizon: timedelta = HOLDOUT) -> DataFrame:
    """Predict the probability that each user has no events at or after the cutoff.

    The cutoff is ``horizon`` before the latest load. The model is trained on a snapshot one horizon
    earlier, so no post-cutoff data leaks into its features or labels. The features are recency,
    frequency and tenure. ``churned`` is the observed outcome.
    """
    event_time = F.col("event_timestamp")
    cutoff = holdout_cutoff(events, "loaded_at", horizon)
    age_days = micros_between(event_time, cutoff) / (_DAY / MICROSECOND)
    active_days = (
        events.filter(all_not_null("user_id", "event_timestamp"))
        .groupBy("user_id", F.ceil(age_days), age_days > horizon / _DAY)
        .agg(F.min(age_days).alias("age"), F.max(event_time).alias("latest"))
    )
    snapshots = F.array(
        _user_snapshot(TRAIN, horizon / _DAY, 0), _user_snapshot(TEST, 0, float("-inf"))
    )
    examples = scratch.save(
        active_days.groupBy("user_id")
        .agg(snapshots.alias("views"))
        .select("user_id", F.inline("views"))
        .filter(all_not_null("last_event_at"))
    )
    return (
        with_probability(examples, "churned", "churn_probability")
        .filter(F.col("data_split") == TEST)
        .select("user_id", "last_event_at", "churned", "churn_probability")
    )


def _user_snapshot(split: str, snapshot_age: float, label_end_age: float) -> Column:
    """Aggregate a user's features and churn label. Both ages are in days before the cutoff."""
    is_before_snapshot = F.col("age") > snapshot_age
    age_days = F.when(is_before_snapshot, F.col("age") - snapshot_age)
    features = F.array(
        F.log1p(F.least(F.min(age_days), F.lit(_MAX_RECENCY_DAYS))),
        F.log1p(F.least(F.max(age_days), F.lit(_MAX_TENURE_DAYS))),
        *(F.log1p(F.sum(F.exp(-age_days / decay_days))) for decay_days in _DECAY_DAYS),
    )
    is_retained = F.bool_or(~is_before_snapshot & (F.col("age") > label_end_age))
    return F.struct(
        F.lit(split).alias("data_split"),
        F.max(F.when(is_before_snapshot, F.col("latest"))).alias("last_event_at"),
        features.alias("features"),
        (~is_retained).cast("int").alias("churned"),
    )
