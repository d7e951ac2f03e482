"""Micro-batch change detection and deduplication using streaming aggregation state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_TIME = "_batch_time"


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch start time to each row. The value is stable across batch replays."""
    return stream.withColumn(BATCH_TIME, _current_time_micros())


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in its first micro-batch, with ``aggregates`` computed over that batch.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas aggregation
    combines them map-side. A key is new if all of its rows come from a single batch.
    """
    return (
        with_batch_time(stream)
        .groupBy(*keys)
        .agg((F.min(BATCH_TIME) == F.max(BATCH_TIME)).alias("_is_new"), *aggregates)
        .filter("_is_new")
        .drop("_is_new")
    )


def has_new_max_in_batch(value: Column) -> Column:
    """Return an aggregate that is true if the group or its maximum ``value`` is new in this batch.

    Requires the column added by ``with_batch_time``.
    """
    max_row = F.max(
        F.struct(value.alias("value"), (-F.col(BATCH_TIME)).alias("earliest_first"))
    )
    return max_row["earliest_first"] == -_current_time_micros()


def _current_time_micros() -> Column:
    return F.unix_micros(F.current_timestamp())
