"""Cart probability per product page, modelling browsing as a Markov chain ending in cart or exit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import CART, VIEW, is_event_type, all_not_null
from shoptrail.functions.numbers import sum_or_zero
from shoptrail.operators.equations import solve
from shoptrail.operators.relational import lookup_join
from shoptrail.operators.timeline import count_transitions
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources import scratch


def product_cart_chance(events: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Compute the probability that browsing from each viewed product ends in a cart event.

    The probabilities satisfy a sparse linear system built from view transition counts. Every
    session ends, so the system has a unique solution. It is solved iteratively until no residual
    exceeds ``tolerance``.
    """
    transitions = scratch.save(_count_view_transitions(events))
    transition_count = F.col("transitions")
    is_reload = F.col("next_product").eqNullSafe(F.col("product_id"))
    pages = transitions.groupBy("product_id").agg(
        F.sum(transition_count).alias("views"),
        sum_or_zero(F.when(F.col("to_cart"), transition_count)).alias("direct_carts"),
        # Self-loops do not affect the cart probability, so exclude them from the denominator.
        F.sum(F.when(~is_reload, transition_count)).alias("departures"),
    )
    page_transitions = transitions.filter(all_not_null("next_product") & ~is_reload)
    terms = lookup_join(page_transitions, pages, ["product_id"], "inner").select(
        "product_id", "next_product", transition_count / F.col("departures")
    )
    constants = pages.select(
        "product_id", F.col("direct_carts") / F.col("departures"), "departures"
    )
    probabilities = solve(
        constants.toDF("unknown", "constant", "importance"),
        terms.toDF("unknown", "other", "factor"),
        tolerance,
    )
    clamped_probability = F.least(F.greatest("value", F.lit(0.0)), F.lit(1.0))
    return pages.join(probabilities.toDF("product_id", "value"), "product_id").select(
        "product_id", "views", "direct_carts", clamped_probability.alias("cart_chance")
    )


def _count_view_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from each product view to another view, a cart event, or an exit (null)."""
    has_required_fields = all_not_null("session_id", "product_id", "event_timestamp")
    valid_events = events.filter(is_event_type(VIEW, CART) & has_required_fields)
    state = F.struct(
        is_event_type(CART).alias("is_cart"),
        F.when(is_event_type(VIEW), F.col("product_id")).alias("page"),
    )
    return (
        count_transitions(valid_events, SESSION_KEY, "event_timestamp", state)
        .filter(all_not_null("from_state.page"))
        .select(
            F.col("from_state.page").alias("product_id"),
            F.col("to_state.page").alias("next_product"),
            F.col("to_state.is_cart").alias("to_cart"),
            "transitions",
        )
    )
