"""Detect hourly traffic spikes, and backtest or iteratively apply the high-session-count rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import HOUR, time_bucket_start
from shoptrail.functions.events import all_not_null
from shoptrail.functions.numbers import square, upper_sigma_threshold
from shoptrail.functions.ordering import first_row
from shoptrail.operators.anomalies import Thresholds
from shoptrail.operators.relational import union_all
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources import scratch


def traffic_spikes(events: DataFrame, sigmas: float = 2) -> DataFrame:
    """Return hours with unusually high traffic for that hour of day, with the most active user."""
    hour = time_bucket_start(F.col("event_timestamp"), HOUR).alias("hour_start")
    user_counts = (
        events.filter(all_not_null("event_timestamp")).groupBy(hour, "user_id").count()
    )
    top_user = first_row(
        ["user_id", "count"], [F.isnull("user_id"), -F.col("count"), F.col("user_id")]
    )
    hourly_counts = user_counts.groupBy("hour_start").agg(
        F.sum("count").alias("event_rows"), top_user.alias("top")
    )
    hour_window = Window.partitionBy(F.hour("hour_start"))
    row_count = F.col("event_rows")
    moments = (
        agg.over(hour_window)
        for agg in (F.count("*"), F.sum(row_count), F.sum(square(row_count)))
    )
    return hourly_counts.select(
        "hour_start",
        "event_rows",
        upper_sigma_threshold(*moments, sigmas).alias("threshold"),
        F.col("top.user_id").alias("top_user_id"),
        F.when(all_not_null("top.user_id"), F.col("top.count")).alias("top_user_rows"),
    ).filter(row_count > F.col("threshold"))


def backtest_activity_rule(
    events: DataFrame, sigmas: float = Thresholds.sigmas
) -> DataFrame:
    """Replay the high-session-count rule as it would have run at the end of each load day.

    The rule needs only the histogram of session counts. A user who gains sessions moves from one
    bin to another, and a running sum of these deltas gives every day's histogram from a single pass
    over the events, without a daily snapshot of the users.
    """
    deltas = _histogram_deltas(events)
    max_load_date = deltas.agg(F.max("load_date")).scalar()
    bin_window = Window.partitionBy("total_sessions").orderBy("load_date")
    valid_until = F.coalesce(
        F.date_sub(F.lead("load_date").over(bin_window), 1), max_load_date
    )
    daily_histograms = deltas.select(
        "total_sessions",
        F.col("load_date").alias("changed_on"),
        F.sum("users").over(bin_window).alias("users"),
        valid_until.alias("valid_until"),
    ).withColumn("load_date", F.explode(F.sequence("changed_on", "valid_until")))

    day_window = Window.partitionBy("load_date")
    threshold = upper_sigma_threshold(
        *(agg.over(day_window) for agg in _histogram_moments()), sigmas
    )
    user_count, session_count, _ = _histogram_moments()
    flagged_count = F.when(
        F.col("total_sessions") > F.col("threshold"), F.col("users")
    ).otherwise(0)
    return (
        daily_histograms.withColumn("threshold", threshold)
        .groupBy("load_date")
        .agg(
            user_count.alias("users"),
            (session_count / user_count).alias("mean_sessions"),
            F.max("threshold").alias("threshold"),
            F.sum(flagged_count).alias("flagged_users"),
            F.max("changed_on").alias("last_load_date"),
        )
        .filter(F.col("load_date") == F.col("last_load_date"))
        .drop("last_load_date")
    )


def find_activity_outliers_iteratively(
    users: DataFrame, sigmas: float = 3
) -> DataFrame:
    """Apply the high-session-count rule repeatedly, excluding flagged users (sigma clipping).

    One very active bot can inflate the standard deviation enough to mask smaller outliers. Each
    iteration is one small aggregation over the histogram of session counts, not over the users.
    """
    user_counts = scratch.save(
        users.filter(all_not_null("user_id")).select("user_id", "total_sessions")
    )
    histogram = scratch.save(
        user_counts.groupBy("total_sessions").agg(F.count("*").alias("users"))
    )
    session_count = F.col("total_sessions")
    thresholds: list[float] = []
    remaining = histogram
    aggregates = upper_sigma_threshold(*_histogram_moments(), sigmas), F.max(
        session_count
    )
    while True:
        threshold, max_sessions = remaining.agg(*aggregates).first()
        if threshold is None or max_sessions <= threshold:
            break
        thresholds.append(threshold)
        remaining = histogram.filter(session_count <= threshold)

    # Thresholds only decrease, so a user is flagged in the round after the last one they passed.
    threshold_array = F.lit(thresholds).cast("array<double>")
    rounds_passed = F.array_size(
        F.filter(threshold_array, lambda threshold: session_count <= threshold)
    )
    return user_counts.filter(session_count > F.array_min(threshold_array)).withColumns(
        {
            "flagged_round": rounds_passed + 1,
            "threshold": F.get(threshold_array, rounds_passed),
        }
    )


def _histogram_moments() -> tuple[Column, Column, Column]:
    """Return the count, sum and sum of squares that ``upper_sigma_threshold`` needs.

    The expressions aggregate over (total_sessions, users) histogram rows.
    """
    user_count = F.col("users")
    session_count = F.col("total_sessions")
    return (
        F.sum(user_count),
        F.sum(user_count * session_count),
        F.sum(user_count * square(session_count)),
    )


def _histogram_deltas(events: DataFrame) -> DataFrame:
    """Return the net change in the number of users per load day and session count.

    Every load day has at least one row, even if all of its deltas are zero.
    """
    load_date = F.col("loaded_at").cast("date")
    new_sessions = (
        events.groupBy(*SESSION_KEY)
        .agg(F.min(load_date).alias("load_date"))
        .groupBy("user_id", "load_date")
        .agg(F.count("session_id").alias("gained"))
    )
    user_window = Window.partitionBy("user_id").orderBy("load_date")
    running_counts = new_sessions.select(
        "load_date",
        F.sum("gained").over(user_window).alias("after"),
        F.sum("gained")
        .over(user_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
    )
    delta_expr = F.stack(F.lit(2), "after", F.lit(1), "before", F.lit(-1))
    deltas = running_counts.select(
        "load_date", delta_expr.alias("total_sessions", "users")
    )
    zero_deltas = events.select(
        load_date.alias("load_date"),
        F.lit(0).alias("total_sessions"),
        F.lit(0).alias("users"),
    )
    return scratch.save(
        union_all(deltas.filter(all_not_null("total_sessions")), zero_deltas)
        .groupBy("load_date", "total_sessions")
        .agg(F.sum("users").alias("users"))
    )
