"""Time-ordered operations per key: running aggregates, as-of joins and state transitions.

A window partitioned only by key would sort all rows of a hot key, such as a crawler, in one task.
These operators instead pre-aggregate rows by timestamp, split each key into short time buckets and
sort within each bucket. Only one summary row per bucket enters the per-key window, so its size is
bounded by the time range rather than the event volume. The bucket width never affects results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import MICROSECOND, descending_time_key, time_bucket
from shoptrail.functions.events import all_not_null
from shoptrail.functions.ordering import nulls_last
from shoptrail.operators.skew import salted_join

TIME_BUCKET_WIDTH = timedelta(minutes=10)

Aggregate = Callable[[str], Column]


def add_running_aggregates(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: Column,
    right_time: Column,
    aggregates: Mapping[str, Aggregate],
    *,
    forward: bool = False,
    width: timedelta = TIME_BUCKET_WIDTH,
) -> DataFrame:
    """Add to each left row aggregates over the right rows with the same keys at or before its time.

    ``aggregates`` maps columns of ``right`` to ``F.sum``, ``F.min`` or ``F.max``. With ``forward``
    they cover the right rows at or after that time instead. A null key or time matches nothing.
    ``left`` is read several times, so materialize it first if it is expensive to compute.
    """
    left = left.withColumn("_time", left_time)
    lookup_times = left.select(*keys, "_time", F.lit(True).alias("_asked"))
    agg_exprs = [
        *(agg(name).alias(name) for name, agg in aggregates.items()),
        F.max("_asked").alias("_asked"),
    ]
    per_timestamp = (
        right.select(*keys, right_time.alias("_time"), *aggregates)
        .unionByName(lookup_times, allowMissingColumns=True)
        .filter(all_not_null(*keys, "_time"))
        .groupBy(*keys, "_time")
        .agg(*agg_exprs)
        .withColumn("_slice", time_bucket(F.col("_time"), width))
    )

    def accumulate(
        df: DataFrame, partition_by: Sequence[str], order_by: str, frame_end: int
    ) -> DataFrame:
        order = F.desc_nulls_first(order_by) if forward else F.asc_nulls_first(order_by)
        window = Window.partitionBy(*partition_by).orderBy(order)
        window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return df.withColumns(
            {name: agg(name).over(window) for name, agg in aggregates.items()}
        )

    # Seed each bucket with the aggregate of preceding buckets, as a null-time row that sorts first.
    per_bucket = per_timestamp.groupBy(*keys, "_slice").agg(*agg_exprs)
    bucket_seeds = accumulate(per_bucket, keys, "_slice", frame_end=-1).filter("_asked")
    seeded = per_timestamp.unionByName(bucket_seeds, allowMissingColumns=True)
    running_aggregates = (
        accumulate(seeded, [*keys, "_slice"], "_time", Window.currentRow)
        .filter(F.col("_asked") & all_not_null("_time"))
        .select(*keys, "_time", *aggregates)
    )
    return salted_join(left, running_aggregates, [*keys, "_time"], "left").drop("_time")


def asof_join_forward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_on: str,
    right_on: str,
    *,
    within: timedelta | None = None,
    strictly: bool = False,
) -> DataFrame:
    """As-of join: add the earliest ``right_on`` time at or after ``left_on`` for the same keys.

    It is null if there is no match ``within`` the tolerance. ``strictly`` excludes equal times.
    """
    left_time = F.col(left_on)
    right_time = F.col(right_on)
    start = left_time + F.lit(MICROSECOND) if strictly else left_time
    joined = add_running_aggregates(
        left, right, keys, start, right_time, {right_on: F.min}, forward=True
    )
    if within is None:
        return joined
    return joined.withColumn(
        right_on, F.when(right_time <= left_time + F.lit(within), right_time)
    )


def asof_join_backward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_on: str,
    right_on: str,
    *,
    within: timedelta,
) -> DataFrame:
    """As-of join: add the latest right row with the same keys at or before the ``left_on`` time.

    The added columns are null if there is no match ``within`` the tolerance. Ties on time are
    broken by the remaining right columns, ascending with nulls last.
    """
    left_time = F.col(left_on)
    right_time = F.col(right_on)
    value_columns = [
        column for column in right.columns if column not in (*keys, right_on)
    ]
    candidates = right.withColumn(
        "_mark",
        F.struct(
            descending_time_key(right_time), *nulls_last(*value_columns), right_time
        ),
    )
    within_tolerance = F.col("_mark")[right_on] >= left_time - F.lit(within)
    return add_running_aggregates(
        left, candidates, keys, left_time, right_time, {"_mark": F.min}
    ).select(
        *left.columns,
        *(
            F.when(within_tolerance, F.col("_mark")[name]).alias(name)
            for name in (right_on, *value_columns)
        ),
    )


def count_transitions(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    state: Column,
    width: timedelta = TIME_BUCKET_WIDTH,
) -> DataFrame:
    """Count transitions between consecutive states within the same key.

    Events are ordered by time, then by state; neither may be null. Returns from_state, to_state and
    transitions, where a null state marks the start or end of a key's event sequence.
    """
    runs = (
        events.groupBy(*keys, time_column, state.alias("state"))
        .agg((F.count("*") - 1).alias("repeats"))
        .withColumn("slice", time_bucket(F.col(time_column), width))
    )
    bucket_window = Window.partitionBy(*keys, "slice").orderBy(time_column, "state")
    with_next_state = runs.withColumns(
        {
            "next": F.lead("state").over(bucket_window),
            "opening": F.first("state").over(bucket_window),
        }
    )

    def make_transition(
        source: str | None, target: str | None, count: Column
    ) -> Column:
        source_state, target_state = (
            F.col(name) if name else F.lit(None) for name in (source, target)
        )
        return F.struct(
            source_state.alias("from_state"),
            target_state.alias("to_state"),
            count.cast("bigint").alias("transitions"),
        )

    run_transitions = [
        make_transition("state", "state", F.col("repeats")),
        make_transition("state", "next", F.lit(1)),
    ]
    interior_transitions = with_next_state.filter(all_not_null("next")).select(
        F.inline(F.array(*run_transitions))
    )
    # The last row of each bucket transitions to the next bucket's first state, or to the end.
    key_window = Window.partitionBy(*keys).orderBy("slice")
    boundary_transitions = (
        with_next_state.filter(F.isnull("next"))
        .withColumns(
            {
                "next": F.lead("opening").over(key_window),
                "begins": F.row_number().over(key_window) == 1,
            }
        )
        .select(
            F.inline(
                F.array(
                    *run_transitions, make_transition(None, "opening", F.col("begins"))
                )
            )
        )
    )
    return (
        interior_transitions.unionByName(boundary_transitions)
        .filter(F.col("transitions") > 0)
        .groupBy("from_state", "to_state")
        .agg(F.sum("transitions").alias("transitions"))
    )
