"""Dashboard panel queries. Aggregations run on the cluster, and top-N lists break all ties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import (
    CART,
    PURCHASE,
    VIEW,
    is_event_type,
    all_not_null,
    revenue,
)
from shoptrail.functions.numbers import money_sum, rounded_ratio, sum_or_zero
from shoptrail.functions.ordering import asc_nulls_last_keys
from shoptrail.operators.relational import top_overall
from shoptrail.operators.sessions import PRODUCT_COLUMNS, fct_sessions
from shoptrail.operators.users import fct_users, session_measures
from shoptrail.schemas import SESSION_KEY

# Display names of the funnel stages, in order.
STAGES = ("Viewed", "Added to Cart", "Purchased")
STAGE_TOTALS = ("total_viewed", "total_cart", "total_purchased")

_LABEL_COLUMNS = ("session_id", "intent", "reasoning", "classified_at")
_FLAG_COLUMNS = ("session_id", "user_id", "anomaly_type", "ai_reasoning", "flagged_at")
_SHORT_ID_LENGTH = 8


def panel_sort_keys(panel_name: str) -> list[Column]:
    """Return the sort keys for the named panel, or an empty list if none are defined."""
    label_tiebreakers = asc_nulls_last_keys(
        "session_id", "intent", "reasoning", *PRODUCT_COLUMNS
    )
    return {
        "conversion_funnel": [F.asc("stage_order")],
        "recent_sessions": [
            F.desc_nulls_last("session_start"),
            *asc_nulls_last_keys(*SESSION_KEY),
        ],
        "top_users": [F.desc("total_sessions"), *asc_nulls_last_keys("user_id")],
        "intent_breakdown": [F.desc("sessions"), F.asc("intent")],
        "recent_intents": [F.desc("classified_at"), *label_tiebreakers],
        "anomaly_summary": [F.desc("flags"), F.asc("anomaly_type")],
        "anomaly_feed": [F.desc("flagged_at"), *map(F.asc, SESSION_KEY)],
    }.get(panel_name, [])


def session_totals() -> list[Column]:
    """Return aggregate expressions for the session count, sessions per stage and total revenue."""
    return [
        F.count("*").alias("total_sessions"),
        sum_or_zero("viewed").alias("total_viewed"),
        sum_or_zero("added_to_cart").alias("total_cart"),
        sum_or_zero("purchased").alias("total_purchased"),
        money_sum("session_revenue").alias("total_revenue"),
    ]


def with_cart_to_purchase(totals: DataFrame) -> DataFrame:
    """Add the cart-to-purchase percentage, to one decimal place, or 0 if there are no carts."""
    rate = rounded_ratio(100 * F.col("total_purchased"), F.col("total_cart"), places=1)
    return totals.withColumn("cart_to_purchase_pct", F.coalesce(rate, F.lit(0.0)))


def kpi_summary(sessions: DataFrame) -> DataFrame:
    """Return the KPIs as a single row, all zero if there are no sessions."""
    return with_cart_to_purchase(sessions.agg(*session_totals()))


def kpi_cards(summary: DataFrame) -> DataFrame:
    """Format the ``kpi_summary`` row as five labelled display strings."""
    cards = {
        "Total Sessions": F.format_number("total_sessions", 0),
        "Added to Cart": F.format_number("total_cart", 0),
        "Purchases": F.format_number("total_purchased", 0),
        "Cart → Purchase Rate": F.format_string("%.1f%%", "cart_to_purchase_pct"),
        "Total Revenue": F.concat(F.lit("$"), F.format_number("total_revenue", 0)),
    }
    rows = [
        F.struct(
            F.lit(order).alias("card_order"),
            F.lit(label).alias("label"),
            text.alias("text"),
        )
        for order, (label, text) in enumerate(cards.items(), start=1)
    ]
    return summary.select(F.inline(F.array(*rows)))


def conversion_funnel(sessions: DataFrame) -> DataFrame:
    """Return the sessions per stage, as a count and as a percentage of the first stage.

    Stages are counted independently, so a later one may exceed an earlier one.
    """
    return funnel_from_summary(kpi_summary(sessions))


def funnel_from_summary(summary: DataFrame) -> DataFrame:
    """Unpivot the ``kpi_summary`` row into one row per funnel stage."""
    rows = [
        F.struct(
            F.lit(order).alias("stage_order"),
            F.lit(stage).alias("stage"),
            F.col(total_col).alias("sessions"),
            F.try_divide(100 * F.col(total_col), F.col("total_viewed")).alias(
                "pct_of_viewed"
            ),
        )
        for order, (stage, total_col) in enumerate(zip(STAGES, STAGE_TOTALS), start=1)
    ]
    return summary.select(F.inline(F.array(*rows)))


def recent_sessions(sessions: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most recently started sessions."""
    return sessions.orderBy(*panel_sort_keys("recent_sessions")).limit(n)


def top_users(users: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` users with the most sessions."""
    return users.orderBy(*panel_sort_keys("top_users")).limit(n)


def top_users_from_events(events: DataFrame, n: int = 10) -> DataFrame:
    """Compute ``top_users`` without a materialized mart, building full rows only for top users."""
    top_rows = (
        top_users(session_measures(fct_sessions(events)), n).select("user_id").collect()
    )
    top_ids = [row.user_id for row in top_rows]
    user_id = F.col("user_id")
    top_user_events = events.filter(
        user_id.isin(top_ids) | (user_id.isNull() & F.lit(None in top_ids))
    )
    return top_users(fct_users(fct_sessions(top_user_events), top_user_events), n)


def top_products(events: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue, with catalog names and event counts per stage.

    Revenue is rounded to cents for ranking, so floating-point summation order cannot break a tie.
    """
    totals = (
        events.filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(
            F.count_if(is_event_type(VIEW)).alias("views"),
            F.count_if(is_event_type(CART)).alias("carts"),
            F.count_if(is_event_type(PURCHASE)).alias("purchases"),
            revenue().alias("revenue"),
        )
    )
    sort_keys = [F.round("revenue", 2).desc(), "product_id"]
    ranked = top_overall(totals, sort_keys, n, "revenue_rank")
    return (
        ranked.join(catalog.select("product_id", "product_name"), "product_id", "left")
        .select("revenue_rank", "product_id", "product_name", *totals.columns[1:])
        .orderBy("revenue_rank")
    )


def intent_details(intents: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join each logged label to the product columns of every session with the same session ID."""
    products = sessions.select("session_id", *PRODUCT_COLUMNS)
    return intents.select(*_LABEL_COLUMNS).join(products, "session_id")


def intent_breakdown(intents: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the count and share of ``intent_details`` rows per non-null intent, largest first.

    Both sides are pre-aggregated per session ID and their counts multiplied to avoid join fan-out.
    """
    label_counts = (
        intents.filter(all_not_null("intent"))
        .groupBy("session_id", "intent")
        .agg(F.count("*").alias("labels"))
    )
    session_counts = sessions.groupBy("session_id").agg(F.count("*").alias("owners"))
    intent_counts = (
        label_counts.join(session_counts, "session_id")
        .groupBy("intent")
        .agg(F.sum(F.col("labels") * F.col("owners")).alias("sessions"))
    )
    share = F.col("sessions") / intent_counts.agg(F.sum("sessions")).scalar()
    return intent_counts.withColumn("share", share).orderBy(
        *panel_sort_keys("intent_breakdown")
    )


def recent_intents(intents: DataFrame, sessions: DataFrame, n: int = 6) -> DataFrame:
    """Return the ``n`` most recent rows of ``intent_details``.

    They all come from the ``n`` latest labels with a matching session, so only those are joined.
    """
    sort_keys = panel_sort_keys("recent_intents")
    matched_labels = intents.join(sessions, "session_id", "semi")
    recent_labels = matched_labels.orderBy(*sort_keys[: -len(PRODUCT_COLUMNS)]).limit(n)
    # If the sessions are computed on read, Spark pushes this semi join below the aggregation.
    matched_sessions = sessions.join(
        F.broadcast(recent_labels.select("session_id")), "session_id", "semi"
    )
    return intent_details(recent_labels, matched_sessions).orderBy(*sort_keys).limit(n)


def anomaly_summary(anomalies: DataFrame) -> DataFrame:
    """Count logged flags per anomaly type, largest first. The grand total row has a null type."""
    # A rollup of an empty log has no grand total row, so union in a zero count.
    zero_row = anomalies.sparkSession.range(1).select(F.lit(0).alias("count"))
    counts = (
        anomalies.rollup("anomaly_type")
        .count()
        .unionByName(zero_row, allowMissingColumns=True)
    )
    return (
        counts.groupBy("anomaly_type")
        .agg(F.sum("count").alias("flags"))
        .orderBy(*panel_sort_keys("anomaly_summary"))
    )


def anomaly_feed(anomalies: DataFrame) -> DataFrame:
    """Return all flags, newest first, with a truncated session ID, falling back to the user ID."""
    identifiers = [
        F.concat(F.lit(prefix), F.substring(column, 1, _SHORT_ID_LENGTH), F.lit("..."))
        for prefix, column in (("Session ", "session_id"), ("User ", "user_id"))
    ]
    labelled = anomalies.select(
        *_FLAG_COLUMNS, F.coalesce(*identifiers).alias("identifier")
    )
    return labelled.orderBy(*panel_sort_keys("anomaly_feed"))
