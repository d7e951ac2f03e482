"""Predictions from ML models trained on the event history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.learning import (
    cart_purchase,
    churn,
    intent_labels,
    recommendations,
    user_profiles,
)
from shoptrail.queries.inputs import read_events, read_intents, read_sessions


def learn_intent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each session's intent with a decision tree trained on the older logged labels."""
    sessions = read_sessions(spark, data_dir)
    return intent_labels.predict_intent_labels(sessions, read_intents(spark, data_dir))


def predict_cart_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each cart's purchase probability from features as of its first add-to-cart event."""
    return cart_purchase.predict_cart_purchase(read_events(spark, data_dir))


def predict_user_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's probability of inactivity in the last two weeks from earlier events."""
    return churn.predict_user_churn(read_events(spark, data_dir))


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments."""
    return user_profiles.segment_users(read_sessions(spark, data_dir))


def score_user_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for each user's behaviour."""
    return user_profiles.score_user_outliers(read_sessions(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products for each user."""
    return recommendations.recommend_products(read_events(spark, data_dir))
