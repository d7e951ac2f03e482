"""Daily KPIs, cohort retention and customer RFM scores."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import epoch_micros, week_start
from shoptrail.functions.events import PURCHASE, is_event_type, all_not_null, revenue
from shoptrail.functions.numbers import finite_or_null, money_sum, sum_or_zero
from shoptrail.operators.ranks import exact_quantiles
from shoptrail.operators.reports import session_totals
from shoptrail.sources import scratch


def daily_kpis(sessions: DataFrame) -> DataFrame:
    """Compute KPIs per session start date, with trailing seven-day revenue."""
    total_sessions, *other_totals = session_totals()
    daily_totals = (
        sessions.filter(all_not_null("session_start"))
        .groupBy(F.col("session_start").cast("date").alias("session_date"))
        .agg(total_sessions, F.count_distinct("user_id").alias("users"), *other_totals)
    )
    # Each day's revenue also counts towards the next six days. Dates without sessions are dropped.
    current_day_row = F.max(F.when(F.col("age") == 0, F.struct(*daily_totals.columns)))
    return (
        daily_totals.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("session_date", "age"))
        .agg(
            current_day_row.alias("day"), money_sum("total_revenue").alias("revenue_7d")
        )
        .filter(all_not_null("day"))
        .select("day.*", "revenue_7d")
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for user cohorts defined by first active week.

    Events are first aggregated to one row per user and week, which bounds the partition size of
    both windows.
    """
    active_weeks = (
        events.filter(all_not_null("user_id", "event_timestamp"))
        .groupBy("user_id", week_start(F.col("event_timestamp")).alias("week"))
        .agg(revenue().alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohort_activity = active_weeks.groupBy(
        "cohort_week", weeks_since.alias("weeks_since")
    ).agg(F.count("*").alias("active_users"), money_sum("revenue").alias("revenue"))
    # The whole cohort is active in its first week, so the maximum equals the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity.select(
        "cohort_week",
        "weeks_since",
        cohort_users.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort_users).alias("retention"),
        "revenue",
    )


def customer_value_scores(events: DataFrame, num_bins: int = 5) -> DataFrame:
    """Score each buyer on recency, frequency and spend (RFM), from 1 to ``num_bins`` (best).

    A buyer who ranks above L of N buyers scores 1 + floor(num_bins * L / N). That equals one plus
    the number of quantile boundaries below their value, so exact quantiles replace a global
    ranking. Spend is clamped to the bigint range.
    """

    def clamp(value: Column, limit: float) -> Column:
        return (
            F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
        )

    cents = clamp(finite_or_null(F.col("price")), 1e20).cast("decimal(23,2)") * 100
    buyers = scratch.save(
        events.filter(
            is_event_type(PURCHASE) & all_not_null("user_id", "event_timestamp")
        )
        .groupBy("user_id")
        .agg(
            F.max("event_timestamp").alias("last_purchase_at"),
            F.count_distinct("session_id").alias("purchase_sessions"),
            clamp(sum_or_zero(cents), 2**63 - 1).cast("bigint").alias("spend_cents"),
        )
    )
    metrics = {
        "recency_score": epoch_micros(F.col("last_purchase_at")),
        "frequency_score": F.col("purchase_sessions"),
        "spend_score": F.col("spend_cents"),
    }
    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "value"
    )
    probabilities = [Fraction(i, num_bins) for i in range(1, num_bins)]
    quantiles = exact_quantiles(
        metric_values, "score", "value", probabilities
    ).collect()

    def compute_score(name: str) -> Column:
        comparisons = (
            metrics[name] > row["lower"] for row in quantiles if row["score"] == name
        )
        return sum((is_above.cast("int") for is_above in comparisons), F.lit(1))

    return buyers.withColumns({name: compute_score(name) for name in metrics})
