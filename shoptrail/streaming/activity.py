"""Streaming jobs for shopper activity: trending products, cart conversions and user visits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.clock import time_bucket
from shoptrail.functions.events import (
    CART,
    PURCHASE,
    VIEW,
    is_event_type,
    all_not_null,
    revenue,
)
from shoptrail.functions.numbers import money_sum
from shoptrail.operators.relational import make_key_filter, top_per_group
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.runner import cached, start_stream

HALF_HOUR = timedelta(minutes=30)

_CART_KEY = (*SESSION_KEY, "product_id")
# Time slots per "shelf" partition. Partition pruning saves each batch a full history scan.
_SLOTS_PER_BUCKET = 500


def stream_trending_products(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None, n: int = 5
) -> StreamingQuery:
    """Maintain the ``n`` most viewed products per one-hour window in ``trending_products``.

    Windows slide every 15 minutes. Counts only increase, so a window's new top ``n`` must come from
    its previous top ``n`` and the products updated in the batch. No other counts or windows need
    to be read.
    """
    rankings = warehouse.keyed_table("trending_products")

    def write(updates: DataFrame, load_id: str) -> None:
        with cached(updates):
            existing = rankings.read_matching(
                updates.select("window_start"), near=updates
            )
            # A product retains its stored rank here only if its view count is unchanged.
            counts = (
                updates.unionByName(existing, allowMissingColumns=True)
                .groupBy("window_start", "product_id")
                .agg(
                    F.max("views").alias("views"),
                    F.max_by("view_rank", "views").alias("old_rank"),
                )
            )
            order = [F.desc("views"), "product_id"]
            top_products = top_per_group(
                counts, ["window_start"], order, n, "view_rank"
            )
            rankings.upsert(
                top_products.filter(~F.equal_null("view_rank", "old_rank")), load_id
            )

    views = (
        events.filter(
            is_event_type(VIEW) & all_not_null("product_id", "event_timestamp")
        )
        .groupBy(F.window("event_timestamp", "1 hour", "15 minutes"), "product_id")
        .agg(F.count("*").alias("views"))
        .select(F.col("window.start").alias("window_start"), "product_id", "views")
    )
    return start_stream(warehouse, "trending_products", views, write, interval)


def stream_cart_conversions(
    warehouse: Warehouse,
    events: DataFrame,
    interval: str | None = None,
    deadline: timedelta = HALF_HOUR,
) -> StreamingQuery:
    """Maintain ``cart_conversions``: each cart event and its first purchase within ``deadline``.

    Events may arrive out of order. A stream-stream join would pair every cart event with every
    purchase for the same key. Instead, events are bucketed into time slots of width ``deadline``,
    and purchases are also copied to the preceding slot. Each slot then contains all candidate
    purchases for its cart events, so a batch only recomputes the slots it adds rows to.
    """
    steps = warehouse.table("cart_steps")
    conversions = warehouse.keyed_table("cart_conversions")

    def write(batch: DataFrame, load_id: str) -> None:
        steps.append(batch, load_id)
        steps.compact_if_due(lambda df: df.distinct())
        new_steps = steps.read_loads(load_id)
        partitions = new_steps.agg(F.collect_set("shelf")).first()[0]
        candidates = steps.read().filter(F.col("shelf").isin(partitions))
        key_filter = make_key_filter(new_steps.select(*_CART_KEY, "slot"))
        conversions.upsert(
            _match_carts_to_next_purchase(key_filter(candidates), deadline), load_id
        )

    slot = time_bucket(F.col("event_timestamp"), deadline)
    slots = F.sequence(F.when(is_event_type(PURCHASE), slot - 1).otherwise(slot), slot)
    bucketed_events = (
        events.filter(
            is_event_type(CART, PURCHASE) & all_not_null(*_CART_KEY, "event_timestamp")
        )
        .select(
            *_CART_KEY, F.explode(slots).alias("slot"), "event_type", "event_timestamp"
        )
        .withColumn("shelf", F.floor(F.col("slot") / _SLOTS_PER_BUCKET))
    )
    return start_stream(warehouse, "cart_conversions", bucketed_events, write, interval)


def stream_user_visits(
    warehouse: Warehouse,
    events: DataFrame,
    interval: str | None = None,
    gap: timedelta = HALF_HOUR,
) -> StreamingQuery:
    """Sessionize events per user into ``user_visits``, splitting on inactivity longer than ``gap``.

    A late event can extend a visit or merge two. ``session_window`` would have to drop the event or
    rewrite all visits. Instead, visits are partitioned by week, and each batch is merged with its
    users' existing visits in the affected weeks.
    """
    visits = warehouse.keyed_table("user_visits")

    def write(batch: DataFrame, load_id: str) -> None:
        partial_visits = _aggregate_partial_visits(batch, gap)
        with cached(partial_visits):
            existing = visits.read_matching(
                partial_visits.select("user_id"),
                _candidate_visit_starts(partial_visits, gap),
            )
            changes = _merge_visits(existing, partial_visits, gap)
            visits.upsert(changes, load_id, delete_if=F.col("absorbed"))

    valid_events = events.filter(all_not_null("user_id", "event_timestamp")).select(
        "user_id", "event_timestamp", "event_type", "price"
    )
    return start_stream(warehouse, "user_visits", valid_events, write, interval)


def _match_carts_to_next_purchase(steps: DataFrame, deadline: timedelta) -> DataFrame:
    """Match each cart event to the next purchase in its time slot, if within ``deadline``."""
    event_time = F.col("event_timestamp")
    event_flags = steps.groupBy(*_CART_KEY, "slot", event_time).agg(
        F.bool_or(is_event_type(CART)).alias("carted"),
        F.bool_or(is_event_type(PURCHASE)).alias("bought"),
    )
    desc_window = Window.partitionBy(*_CART_KEY, "slot").orderBy(event_time.desc())
    next_purchase = F.min(F.when(F.col("bought"), event_time)).over(desc_window)
    purchased_at = F.when(next_purchase <= event_time + F.lit(deadline), next_purchase)
    return (
        event_flags.withColumn("purchased_at", purchased_at)
        .filter("carted")
        .withColumns(
            {"carted_at": event_time, "converted": all_not_null("purchased_at")}
        )
    )


def _aggregate_partial_visits(events: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate events into partial visits by user and time slot of width ``gap``.

    A user's events in one slot always share a visit, so even a hot key yields one row per slot.
    """
    event_time = F.col("event_timestamp")
    return (
        events.groupBy("user_id", time_bucket(event_time, gap).alias("slot"))
        .agg(
            F.min(event_time).alias("visit_start"),
            F.max(event_time).alias("visit_end"),
            F.count("*").alias("total_events"),
            revenue().alias("revenue"),
        )
        .drop("slot")
    )


def _candidate_visit_starts(partial_visits: DataFrame, gap: timedelta) -> DataFrame:
    """Return timestamps covering the possible start dates of mergeable visits up to a day long."""
    day = F.lit(timedelta(days=1))
    max_start = F.col("visit_end") + F.lit(gap)
    daily_starts = F.sequence(F.col("visit_start") - F.lit(gap) - day, max_start, day)
    starts = partial_visits.select(
        F.explode(F.array_append(daily_starts, max_start)).alias("visit_start")
    )
    return starts.withColumn("visit_end", F.col("visit_start"))


def _merge_visits(
    existing: DataFrame, partial_visits: DataFrame, gap: timedelta
) -> DataFrame:
    """Return new and updated visits, plus the superseded ones flagged as ``absorbed``."""
    start = F.col("visit_start")
    combined = existing.withColumn("stored_start", start).unionByName(
        partial_visits, allowMissingColumns=True
    )
    user_window = Window.partitionBy("user_id").orderBy("visit_start", "stored_start")
    previous_end = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        combined.withColumn("opens", start > previous_end + F.lit(gap))
        .withColumn("visit", F.count_if("opens").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min(start).alias("new_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("total_events").alias("total_events"),
            money_sum("revenue").alias("revenue"),
            F.collect_list("stored_start").alias("stored_starts"),
            F.bool_or(F.isnull("stored_start")).alias("changed"),
        )
        .filter("changed")
    )
    starts = F.explode(F.array_union("stored_starts", F.array("new_start")))
    return merged.withColumn("visit_start", starts).withColumn(
        "absorbed", start != F.col("new_start")
    )
