"""Funnel definitions: event types, stage flags, revenue and session outcomes."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.numbers import money_sum

# Funnel event types, exactly as producers send them.
VIEW = "view"
CART = "add_to_cart"
PURCHASE = "purchase"


def is_event_type(*event_types: str) -> Column:
    """Check whether ``event_type`` exactly matches one of the given types."""
    return F.col("event_type").isin(*event_types)


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def has_event_flag(event_type: str) -> Column:
    """Aggregate: return 1 if the group has an event of this type, otherwise 0."""
    return F.max(F.when(is_event_type(event_type), 1).otherwise(0))


def first_event_time(event_type: str) -> Column:
    """Aggregate: return the timestamp of the group's earliest event of this type."""
    return F.min(F.when(is_event_type(event_type), F.col("event_timestamp")))


def revenue() -> Column:
    """Aggregate: sum the group's purchase prices, or return 0 if it has no purchases."""
    return money_sum(F.when(is_event_type(PURCHASE), F.col("price")))


def session_outcome() -> Column:
    """Return the furthest funnel stage a session reached: purchased, carted, viewed or other."""
    return (
        F.when(F.col("purchased") == 1, "purchased")
        .when(F.col("added_to_cart") == 1, "carted")
        .when(F.col("viewed") == 1, "viewed")
        .otherwise("other")
    )
