"""View-to-purchase journey analyses that depend on event order and timing."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import WEEK, micros_between, time_bucket
from shoptrail.functions.events import (
    CART,
    PURCHASE,
    VIEW,
    first_event_time,
    is_event_type,
    all_not_null,
    has_event_flag,
)
from shoptrail.operators.ranks import exact_quantiles
from shoptrail.operators.relational import share_of_group_total
from shoptrail.operators.reports import STAGES
from shoptrail.operators.skew import salted_join
from shoptrail.operators.timeline import (
    asof_join_forward,
    asof_join_backward,
    count_transitions,
)
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources import scratch

USER_PRODUCT_KEY = ("user_id", "product_id")


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count sessions that view, add to cart and buy in order, with median times between steps."""
    funnel_events = events.filter(
        is_event_type(VIEW, CART, PURCHASE)
        & all_not_null("session_id", "event_timestamp")
    )
    viewed = scratch.save(
        funnel_events.groupBy(*SESSION_KEY)
        .agg(*(first_event_time(step).alias(step) for step in (VIEW, CART, PURCHASE)))
        .filter(all_not_null(VIEW))
    )
    conversion_events = scratch.save(
        funnel_events.filter(is_event_type(CART, PURCHASE)).select(
            *SESSION_KEY, "event_type", "event_timestamp"
        )
    )
    carted = scratch.save(
        _apply_funnel_step(viewed, conversion_events, CART, after=VIEW)
    )
    purchased = _apply_funnel_step(carted, conversion_events, PURCHASE, after=CART)

    def compute_durations(
        sessions: DataFrame, stage: int, start_col: str, end_col: str
    ) -> DataFrame:
        duration_micros = micros_between(F.col(start_col), F.col(end_col))
        return sessions.select(
            F.lit(stage).alias("stage_order"), duration_micros.alias("wait")
        )

    durations = scratch.save(
        compute_durations(carted, 2, VIEW, CART).unionByName(
            compute_durations(purchased, 3, CART, PURCHASE)
        )
    )
    later_stages = exact_quantiles(durations, "stage_order", "wait", [Fraction(1, 2)])
    first_stage = viewed.agg(F.lit(1).alias("stage_order"), F.count("*").alias("size"))
    stages = events.sparkSession.range(1, len(STAGES) + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("stage_order")
    )
    stage_metrics = first_stage.unionByName(later_stages, allowMissingColumns=True)
    return (
        stages.join(stage_metrics, "stage_order", "left")
        .select(
            "stage_order",
            F.element_at(F.lit(list(STAGES)), F.col("stage_order")).alias("stage"),
            F.coalesce("size", F.lit(0)).alias("sessions"),
            ((F.col("lower") + F.col("upper")) / 2_000_000).alias("median_seconds"),
        )
        .orderBy("stage_order")
    )


def event_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between event types within sessions. Null marks session start and end."""
    valid_events = events.filter(
        all_not_null("session_id", "event_type", "event_timestamp")
    )
    return (
        count_transitions(
            valid_events, SESSION_KEY, "event_timestamp", F.col("event_type")
        )
        .withColumnsRenamed({"from_state": "from_type", "to_state": "to_type"})
        .withColumn("share", share_of_group_total("transitions", "from_type"))
    )


def abandoned_carts(events: DataFrame, horizon: timedelta = WEEK) -> DataFrame:
    """Return products added to the cart but not purchased in the same session.

    ``recovered_at`` is the time of the user's next purchase of the product within ``horizon``.
    """
    carts = (
        events.filter(
            is_event_type(CART, PURCHASE) & all_not_null(*SESSION_KEY, "product_id")
        )
        .groupBy(*SESSION_KEY, "product_id")
        .agg(
            F.max("event_timestamp").alias("carted_at"),
            F.max("price").alias("cart_price"),
            has_event_flag(PURCHASE).alias("purchased"),
        )
        .filter(F.col("purchased") == 0)
        .drop("purchased")
    )
    # The cart's own session has no purchase of the product, so any match comes from outside it.
    purchases = events.filter(is_event_type(PURCHASE)).select(
        *USER_PRODUCT_KEY, F.col("event_timestamp").alias("recovered_at")
    )
    return asof_join_forward(
        scratch.save(carts),
        purchases,
        USER_PRODUCT_KEY,
        "carted_at",
        "recovered_at",
        within=horizon,
        strictly=True,
    )


def purchase_attribution(events: DataFrame, horizon: timedelta = WEEK) -> DataFrame:
    """Attribute each purchase to the user's last view of that product, in any session."""
    event_time = F.col("event_timestamp")
    purchases = scratch.save(
        events.filter(is_event_type(PURCHASE)).select(
            "event_id",
            "user_id",
            "session_id",
            "product_id",
            "price",
            event_time.alias("purchased_at"),
        )
    )
    views = events.filter(is_event_type(VIEW)).select(
        *USER_PRODUCT_KEY,
        event_time.alias("viewed_at"),
        F.col("session_id").alias("view_session_id"),
    )
    # Most views lead to no purchase, so prune them before sorting. A view is eligible only
    # if it falls in the same time bucket as a purchase, or in the preceding bucket.
    purchase_bucket = time_bucket(F.col("purchased_at"), horizon)
    candidate_buckets = F.explode(F.array(purchase_bucket - 1, purchase_bucket))
    purchase_keys = purchases.select(*USER_PRODUCT_KEY, candidate_buckets.alias("span"))
    views = views.withColumn("span", time_bucket(F.col("viewed_at"), horizon))
    views = salted_join(
        views, purchase_keys.distinct(), purchase_keys.columns, "semi"
    ).drop("span")
    return asof_join_backward(
        purchases, views, USER_PRODUCT_KEY, "purchased_at", "viewed_at", within=horizon
    )


def _apply_funnel_step(
    sessions: DataFrame, events: DataFrame, step: str, after: str
) -> DataFrame:
    """Keep sessions that reach ``step`` at or after the previous step, with that step's timestamp.

    ``sessions`` has a timestamp column for each event type. The first event of the type nearly
    always qualifies; only sessions where it occurred too early are joined back to their events.
    """
    is_out_of_order = F.col(step) < F.col(after)
    out_of_order_sessions = sessions.filter(is_out_of_order).drop(step)
    step_events = events.filter(is_event_type(step)).select(
        *SESSION_KEY, "event_timestamp"
    )
    corrected = (
        salted_join(step_events, out_of_order_sessions, SESSION_KEY, "inner")
        .filter(F.col("event_timestamp") >= F.col(after))
        .groupBy(*out_of_order_sessions.columns)
        .agg(F.min("event_timestamp").alias(step))
    )
    return sessions.filter(~is_out_of_order).unionByName(corrected)
