"""The session mart.

A session is the set of events that share a session id and a user id. Null ids are grouped like any
other value, and a session id shared by two users produces two sessions. The mart is a single
aggregation with a map-side combine, and it runs unchanged on a stream. Catalyst prunes the
aggregates that a caller does not select, so the projections here compute only what they return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import second_boundaries_between
from shoptrail.functions.events import (
    CART,
    PURCHASE,
    VIEW,
    is_event_type,
    has_event_flag,
    revenue,
)
from shoptrail.functions.numbers import money_sum
from shoptrail.schemas import SESSION_KEY

PRODUCT_COLUMNS = ("viewed_product", "purchased_product")
FUNNEL_FLAG_COLUMNS = ("viewed", "added_to_cart", "purchased")
TIMING_COLUMNS = (
    "session_start",
    "session_end",
    "session_duration_seconds",
    "total_events",
)


def fct_sessions(events: DataFrame) -> DataFrame:
    """Aggregate products, funnel flags, revenue and timing per session, without deduplicating."""
    return events.groupBy(*SESSION_KEY).agg(*session_aggregates())


def session_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute the mart's measures from a session's events."""
    return [
        F.max(F.when(is_event_type(VIEW), F.col("product_name"))).alias(
            "viewed_product"
        ),
        F.max(F.when(is_event_type(PURCHASE), F.col("product_name"))).alias(
            "purchased_product"
        ),
        has_event_flag(VIEW).alias("viewed"),
        has_event_flag(CART).alias("added_to_cart"),
        has_event_flag(PURCHASE).alias("purchased"),
        revenue().alias("session_revenue"),
        *_timing_columns(F.min("event_timestamp"), F.max("event_timestamp")),
        F.count("*").alias("total_events"),
    ]


def combine_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial session aggregates built from disjoint sets of events."""
    return partial_sessions.groupBy(*SESSION_KEY).agg(
        *(
            F.max(column).alias(column)
            for column in (*PRODUCT_COLUMNS, *FUNNEL_FLAG_COLUMNS)
        ),
        money_sum("session_revenue").alias("session_revenue"),
        *_timing_columns(F.min("session_start"), F.max("session_end")),
        F.sum("total_events").alias("total_events"),
    )


def session_funnel_flags(events: DataFrame) -> DataFrame:
    """Return a 0/1 flag for each funnel stage of each session, regardless of event order."""
    return fct_sessions(events).select(*SESSION_KEY, *FUNNEL_FLAG_COLUMNS)


def session_products(events: DataFrame) -> DataFrame:
    """Return the lexicographically greatest viewed and purchased product names per session."""
    return fct_sessions(events).select(*SESSION_KEY, *PRODUCT_COLUMNS)


def session_revenue(events: DataFrame) -> DataFrame:
    """Return the sum of purchase prices per session, or 0 if there are none."""
    return fct_sessions(events).select(*SESSION_KEY, "session_revenue")


def session_timing(events: DataFrame) -> DataFrame:
    """Return the start, end, duration and event count of each session."""
    return fct_sessions(events).select(*SESSION_KEY, *TIMING_COLUMNS)


def _timing_columns(start: Column, end: Column) -> list[Column]:
    return [
        start.alias("session_start"),
        end.alias("session_end"),
        second_boundaries_between(start, end).alias("session_duration_seconds"),
    ]
