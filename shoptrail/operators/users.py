"""The user mart.

Events are pre-aggregated into sessions and view counts, which limits skew by spreading a crawler's
rows over many keys. Only those results are grouped by user, again with a map-side combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import VIEW, is_event_type
from shoptrail.functions.numbers import money_sum, rounded_ratio
from shoptrail.functions.ordering import first_row, nulls_last, asc_nulls_last_keys

TOTAL_COLUMNS = (
    "total_sessions",
    "total_view_sessions",
    "total_cart_sessions",
    "total_purchase_sessions",
    "lifetime_revenue",
)
MOST_VIEWED_COLUMNS = ("most_viewed_product", "most_viewed_product_count")
ACTIVITY_SPAN_COLUMNS = ("first_seen", "last_seen")


def fct_users(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Compute session totals, revenue, purchase rate, most viewed product and activity span per user."""
    return build_user_mart(sessions, view_counts(events))


def build_user_mart(sessions: DataFrame, views: DataFrame) -> DataFrame:
    """Build the user mart from the session mart and ``view_counts``."""
    users = join_most_viewed(session_measures(sessions), most_viewed_product(views))
    return users.select(
        "user_id",
        *TOTAL_COLUMNS,
        "purchase_rate",
        *MOST_VIEWED_COLUMNS,
        *ACTIVITY_SPAN_COLUMNS,
    )


def session_measures(sessions: DataFrame) -> DataFrame:
    """Compute the user mart columns that depend only on the session mart.

    Session ids are unique per user, so a plain count equals a distinct count. The row with a null
    session id contributes to the flags and the revenue, but is not counted as a session.
    """
    session_count = F.count("session_id")
    return sessions.groupBy("user_id").agg(
        session_count.alias("total_sessions"),
        F.sum("viewed").alias("total_view_sessions"),
        F.sum("added_to_cart").alias("total_cart_sessions"),
        F.sum("purchased").alias("total_purchase_sessions"),
        money_sum("session_revenue").alias("lifetime_revenue"),
        rounded_ratio(F.sum("purchased"), session_count, places=2).alias(
            "purchase_rate"
        ),
        F.min("session_start").alias("first_seen"),
        F.max("session_start").alias("last_seen"),
    )


def user_delta_aggregates() -> list[Column]:
    """Return aggregate expressions that merge a user's stored mart row and delta rows.

    Totals are summed. Each most viewed product is a candidate with its cumulative count; since
    counts only increase, the top candidate is the user's most viewed. ``last_seen`` may be stale if
    it is at or before ``moved_until``, the latest session start that may have moved earlier.
    """
    view_count = F.col("most_viewed_product_count")
    top_product = first_row(
        MOST_VIEWED_COLUMNS,
        [view_count.isNull(), -view_count, *nulls_last("most_viewed_product")],
    )
    return [
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS[:-1]),
        money_sum("lifetime_revenue").alias("lifetime_revenue"),
        *(top_product[name].alias(name) for name in MOST_VIEWED_COLUMNS),
        F.min("first_seen").alias("first_seen"),
        *(F.max(name).alias(name) for name in ("last_seen", "moved_until")),
    ]


def with_derived_columns(totals: DataFrame) -> DataFrame:
    """Add the purchase rate to the output of ``user_delta_aggregates``.

    The most viewed product columns are set to null where the user id is null.
    """
    purchase_rate = rounded_ratio(
        F.col("total_purchase_sessions"), F.col("total_sessions"), places=2
    )
    most_viewed = {
        name: F.when(F.isnotnull("user_id"), F.col(name))
        for name in MOST_VIEWED_COLUMNS
    }
    return totals.withColumns({"purchase_rate": purchase_rate, **most_viewed})


def user_totals(sessions: DataFrame) -> DataFrame:
    """Return each user's session count, sessions per funnel stage and lifetime revenue."""
    return session_measures(sessions).select("user_id", *TOTAL_COLUMNS)


def user_purchase_rate(sessions: DataFrame) -> DataFrame:
    """Return purchase sessions / total sessions to two decimals; null if a user has no session ids."""
    return session_measures(sessions).select("user_id", "purchase_rate")


def user_activity_span(sessions: DataFrame) -> DataFrame:
    """Return the start times of each user's first and last sessions."""
    return session_measures(sessions).select("user_id", *ACTIVITY_SPAN_COLUMNS)


def view_counts(events: DataFrame) -> DataFrame:
    """Count views per user and product name."""
    views = events.filter(is_event_type(VIEW))
    return views.groupBy("user_id", "product_name").agg(
        F.count("*").alias("view_count")
    )


def combine_view_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum partial view counts computed from disjoint sets of events."""
    return partial_counts.groupBy("user_id", "product_name").agg(
        F.sum("view_count").alias("view_count")
    )


def user_product_views(events: DataFrame) -> DataFrame:
    """Rank each user's products by view count, most viewed first.

    The window runs over aggregated counts, so even a crawler contributes one row per product name.
    """
    window = Window.partitionBy("user_id").orderBy(
        F.desc("view_count"), *asc_nulls_last_keys("product_name")
    )
    return view_counts(events).withColumn("view_rank", F.row_number().over(window))


def most_viewed_product(views: DataFrame) -> DataFrame:
    """Return each user's most viewed product and its count, breaking ties by name ascending."""
    top_product = first_row(
        ["product_name", "view_count"],
        [-F.col("view_count"), *nulls_last("product_name")],
    )
    return views.groupBy("user_id").agg(
        top_product["product_name"].alias("most_viewed_product"),
        top_product["view_count"].alias("most_viewed_product_count"),
    )


def join_most_viewed(users: DataFrame, most_viewed: DataFrame) -> DataFrame:
    """Add each user's most viewed product; null for users with no views or a null user id."""
    return users.join(most_viewed, "user_id", "left")
