"""Time-based train/test split that holds out the latest data for model evaluation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT = timedelta(days=14)

TRAIN = "train"
TEST = "test"


def holdout_cutoff(df: DataFrame, timestamp_col: str, holdout: timedelta) -> Column:
    """Return the maximum of ``timestamp_col`` minus ``holdout`` as a literal column."""
    cutoff_str = df.agg((F.max(timestamp_col) - F.lit(holdout)).cast("string")).first()[
        0
    ]
    return F.lit(cutoff_str).cast("timestamp_ntz")


def data_split(timestamp: Column, cutoff: Column) -> Column:
    """Return 'train' before the cutoff, 'test' at or after it, and null for a null timestamp."""
    return F.when(timestamp < cutoff, TRAIN).when(timestamp >= cutoff, TEST)
