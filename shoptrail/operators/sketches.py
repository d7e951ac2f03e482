"""Approximate metrics from mergeable sketches, where exact results would shuffle every id."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import micros_between
from shoptrail.functions.events import (
    VIEW,
    is_event_type,
    all_not_null,
    session_outcome,
)

# 2^14 buckets or entries give distinct counts a standard error of about 0.8%.
_LOG_SKETCH_SIZE = 14
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
# A frequent item's count error is at most 3.5 / _MAX_TRACKED_ITEMS of the total row count.
_MAX_TRACKED_ITEMS = 10_000
# Table-wide sketches are pre-merged in this many groups to avoid merging them all in one task.
_MERGE_GROUPS = 256


def approx_active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct users over trailing windows of calendar days ending on each day.

    Events are sketched once per day. Longer windows merge the daily sketches.
    """
    daily_sketches = (
        events.filter(all_not_null("user_id", "event_timestamp"))
        .groupBy(F.col("event_timestamp").cast("date").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(_user_hash(), _LOG_SKETCH_SIZE).alias("users"),
        )
    )
    age_days = F.col("age")

    def estimate_users(days: int) -> Column:
        merged = F.hll_union_agg(F.when(age_days < days, F.col("users")))
        return F.hll_sketch_estimate(merged).alias(f"users_{days}d")

    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .withColumn("event_date", F.date_add("day", age_days))
        # Merge in one step to preserve precision: an empty partial union would lower it.
        .repartition("event_date")
        .groupBy("event_date")
        .agg(
            F.sum(F.when(age_days == 0, F.col("rows"))).alias("event_rows"),
            *map(estimate_users, window_days),
        )
        .filter(all_not_null("event_rows"))
    )


def approx_session_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate session duration quantiles per outcome, for tuning the speed rule's threshold."""
    probabilities = {
        "p05_seconds": 0.05,
        "p50_seconds": 0.5,
        "p90_seconds": 0.9,
        "p99_seconds": 0.99,
    }
    return (
        sessions.filter(all_not_null("session_duration_seconds"))
        .groupBy(session_outcome().alias("outcome"))
        .agg(
            F.count("*").alias("sessions"),
            *_quantiles("session_duration_seconds", probabilities),
        )
    )


def approx_load_lag(events: DataFrame) -> DataFrame:
    """Return the maximum and approximate quantiles of event-to-load lag per load date."""
    probabilities = {
        "p50_lag_micros": 0.5,
        "p95_lag_micros": 0.95,
        "p99_lag_micros": 0.99,
    }
    return (
        events.filter(all_not_null("event_timestamp"))
        .withColumn("lag", micros_between(F.col("event_timestamp"), F.col("loaded_at")))
        .groupBy(F.col("loaded_at").cast("date").alias("load_date"))
        .agg(
            F.count("*").alias("event_rows"),
            F.max("lag").alias("max_lag_micros"),
            *_quantiles("lag", probabilities),
        )
    )


def approx_heavy_hitters(
    events: DataFrame,
    dimensions: Sequence[str] = ("user_id", "session_id", "product_id"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find values that occur in at least ``min_share`` of rows, with estimated counts, in one pass.

    There are no false negatives. Values below the threshold by less than the sketch's error bound
    may appear as false positives.
    """
    cutoff = min_share - 3.5 / _MAX_TRACKED_ITEMS
    if cutoff < min_share / 2:
        raise ValueError(
            f"A share of {min_share} is too small for the sketch to tell apart."
        )
    num_candidates = math.ceil(2 / cutoff)
    partial_sketches = (
        events.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("rows"),
            *(
                _top_k("accumulate", F.col(name), _MAX_TRACKED_ITEMS).alias(name)
                for name in dimensions
            ),
        )
    )
    top_items = _top_k(
        "estimate",
        _top_k("combine", F.col("sketch"), _MAX_TRACKED_ITEMS),
        num_candidates,
    )
    return (
        partial_sketches.unpivot("rows", list(dimensions), "dimension", "sketch")
        .groupBy("dimension")
        .agg(top_items.alias("items"), F.sum("rows").alias("total_rows"))
        .select(
            "dimension", F.inline("items").alias("item", "estimated_rows"), "total_rows"
        )
        .filter(
            all_not_null("item")
            & (F.col("estimated_rows") >= cutoff * F.col("total_rows"))
        )
    )


def approx_audience_overlap(events: DataFrame, n: int = 20) -> DataFrame:
    """Estimate viewer union and intersection sizes for each pair of the ``n`` most viewed products."""
    views = events.filter(is_event_type(VIEW) & all_not_null("user_id", "product_id"))
    top_products = (
        views.groupBy("product_id")
        .count()
        .orderBy(F.desc("count"), "product_id")
        .limit(n)
    )
    audience_sketches = (
        views.join(F.broadcast(top_products), "product_id", "semi")
        .groupBy("product_id")
        .agg(F.theta_sketch_agg(_user_hash(), _LOG_SKETCH_SIZE).alias("users"))
    )
    # The array holds at most n fixed-size sketches, regardless of table size.
    collected_sketches = audience_sketches.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("all")
    )
    pairs = collected_sketches.select(
        "all", F.posexplode("all").alias("index", "a")
    ).select("a", F.explode(F.slice("all", F.col("index") + 2, n)).alias("b"))
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.users", "b.users", _LOG_SKETCH_SIZE)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.users", "b.users")
    )
    return pairs.select(
        F.col("a.product_id").alias("product_a"),
        F.col("b.product_id").alias("product_b"),
        union_size.alias("combined_users"),
        F.least(intersection_size, union_size).alias("shared_users"),
    )


def _user_hash() -> Column:
    """Hash the user id. Sketches skip empty strings, but an empty id must count as a user."""
    return F.xxhash64("user_id")


def _quantiles(column: str, probabilities: Mapping[str, float]) -> list[Column]:
    """Return aggregate expressions for several named quantiles that share one sketch."""
    estimates = F.percentile_approx(
        column, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def _top_k(operation: str, column: Column, size: int) -> Column:
    return F.call_function(f"approx_top_k_{operation}", column, F.lit(size))
