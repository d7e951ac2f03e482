"""Sketch-based approximate queries: distinct users, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import sketches
from shoptrail.queries.inputs import read_events, read_sessions


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 7-day and trailing 28-day active users for each date."""
    return sketches.approx_active_users(read_events(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session duration quantiles by furthest funnel stage reached."""
    return sketches.approx_session_quantiles(read_sessions(spark, data_dir))


def approx_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event ingestion lag for each load date."""
    return sketches.approx_load_lag(read_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, sessions and products that each account for at least 0.5% of all events."""
    return sketches.approx_heavy_hitters(read_events(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap among the twenty most viewed products."""
    return sketches.approx_audience_overlap(read_events(spark, data_dir))
