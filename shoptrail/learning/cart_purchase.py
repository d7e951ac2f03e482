"""Predict whether a session will end in a purchase, as of its first cart event."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import second_boundaries_between
from shoptrail.functions.events import (
    CART,
    PURCHASE,
    VIEW,
    first_event_time,
    is_event_type,
    all_not_null,
    has_event_flag,
)
from shoptrail.functions.numbers import finite_or_null
from shoptrail.learning.holdout import HOLDOUT, holdout_cutoff, data_split
from shoptrail.learning.regression import with_probability
from shoptrail.operators.timeline import add_running_aggregates
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources import scratch

# An add-to-cart within this many seconds of session start suggests a bot.
_FAST_ACTION_SECONDS = 3


def predict_cart_purchase(events: DataFrame, holdout: timedelta = HOLDOUT) -> DataFrame:
    """Predict the purchase probability of each session with a timestamped cart event.

    Trains a logistic regression on sessions whose first cart event is more than ``holdout`` before
    the latest load. Falls back to the smoothed purchase rate if the training set lacks either class.
    """
    split = data_split(
        F.col("first_cart_at"), holdout_cutoff(events, "loaded_at", holdout)
    )
    examples = scratch.save(cart_features(events).withColumn("data_split", split))
    return with_probability(examples, "purchased", "purchase_probability").select(
        *SESSION_KEY, "first_cart_at", "data_split", "purchased", "purchase_probability"
    )


def cart_features(events: DataFrame) -> DataFrame:
    """Build each cart session's label and point-in-time ``features`` as of its first cart event.

    The features cover session timing, price and the user's cart conversion history.
    """
    carts = scratch.save(_aggregate_cart_sessions(events))
    cart_time = F.col("first_cart_at")
    # A cart counts as paid only once both the cart event and the purchase have occurred.
    paid_time = F.when(
        all_not_null("first_purchase_at"), F.greatest("first_purchase_at", cart_time)
    )
    increments = F.stack(
        F.lit(2), cart_time, F.lit(1), F.lit(0), paid_time, F.lit(0), F.lit(1)
    )
    history = carts.select("user_id", increments.alias("time", "carts", "paid"))
    running_aggs = {"carts": F.sum, "paid": F.sum}
    enriched = add_running_aggregates(
        carts, history, ["user_id"], cart_time, F.col("time"), running_aggs
    )

    seconds_to_cart = second_boundaries_between(F.col("session_start"), cart_time)
    prior_unpaid_carts = F.greatest(F.col("carts") - F.col("paid") - 1, F.lit(0))
    features = [
        F.log1p(seconds_to_cart),
        seconds_to_cart <= _FAST_ACTION_SECONDS,
        F.coalesce(F.col("first_view_at") <= cart_time, F.lit(False)),
        F.log1p(F.coalesce("cart_price", F.lit(0))),
        F.isnull("cart_price"),
        F.log("carts"),
        F.log1p("paid") - F.log1p(prior_unpaid_carts),
    ]
    feature_array = F.array(*(feature.cast("double") for feature in features))
    return enriched.select(
        *SESSION_KEY, "first_cart_at", "purchased", feature_array.alias("features")
    )


def _aggregate_cart_sessions(events: DataFrame) -> DataFrame:
    event_time = F.col("event_timestamp")
    price = F.when(F.col("price") > 0, finite_or_null(F.col("price"))).alias("price")
    first_cart = F.min(
        F.when(
            is_event_type(CART) & event_time.isNotNull(), F.struct(event_time, price)
        )
    )
    return (
        events.filter(all_not_null(*SESSION_KEY))
        .groupBy(*SESSION_KEY)
        .agg(
            F.min(event_time).alias("session_start"),
            first_event_time(VIEW).alias("first_view_at"),
            first_event_time(CART).alias("first_cart_at"),
            first_cart["price"].alias("cart_price"),
            first_event_time(PURCHASE).alias("first_purchase_at"),
            has_event_flag(PURCHASE).alias("purchased"),
        )
        .filter(all_not_null("first_cart_at"))
    )
