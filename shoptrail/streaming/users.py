"""Incremental updates to the user mart, with cost proportional to batch size rather than history.

The stream chains two aggregations. The first tracks sessions and view counts per user and product,
and emits the changes from each batch. The second rolls those changes up per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.clock import descending_time_key
from shoptrail.functions.events import CART, PURCHASE, VIEW, is_event_type, all_not_null
from shoptrail.operators.relational import join_on_keys, make_key_filter, union_all
from shoptrail.operators.users import user_delta_aggregates, with_derived_columns
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.novelty import has_new_max_in_batch, with_batch_time
from shoptrail.streaming.runner import cached, get_exclusive_table, start_stream

_STAGE_TOTALS = {
    VIEW: "total_view_sessions",
    CART: "total_cart_sessions",
    PURCHASE: "total_purchase_sessions",
}
# Spark rejects chained aggregations in update mode because each update would be counted again.
# That is intended here: the first aggregation emits deltas, or values that only feed a min or max.
_CHAINED_AGGREGATION_CONF = {"spark.sql.streaming.unsupportedOperationCheck": "false"}


def stream_fct_users(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``fct_users``. The stream must process all events from the beginning.

    All totals are held in the state store. Only ``last_seen`` can decrease, when a late event moves
    the start of a user's latest session earlier. It is recomputed from ``session_starts`` for those
    users only.
    """
    mart = get_exclusive_table(warehouse, "fct_users")
    starts = warehouse.table("session_starts")

    def write(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            starts.append(
                batch.filter(all_not_null("start")).select("user_id", "start.*"),
                load_id,
            )
            starts.compact_if_due(_earliest_starts)
            users = batch.filter(F.isnull("start"))
            ids_to_recompute = users.filter(
                F.col("last_seen") <= F.col("moved_until")
            ).select("user_id")
            if not ids_to_recompute.isEmpty():
                sessions = _earliest_starts(
                    make_key_filter(ids_to_recompute)(starts.read())
                )
                latest = sessions.groupBy("user_id").agg(
                    F.max("session_start").alias("latest")
                )
                users = join_on_keys(users, latest, ["user_id"], "left")
                users = users.withColumn("last_seen", F.coalesce("latest", "last_seen"))
            mart.upsert(with_derived_columns(users), load_id)

    totals = (
        _compute_user_deltas(events)
        .groupBy("user_id", "start")
        .agg(*user_delta_aggregates())
    )
    return start_stream(
        warehouse, "fct_users", totals, write, interval, _CHAINED_AGGREGATION_CONF
    )


def _compute_user_deltas(events: DataFrame) -> DataFrame:
    """Emit each batch's user deltas, plus a row for each new or changed session ``start``."""
    event_time = F.col("event_timestamp")
    is_new = has_new_max_in_batch(F.lit(True))
    has_new_start = F.min(event_time).isNotNull() & has_new_max_in_batch(
        descending_time_key(event_time)
    )
    had_timestamp = ~has_new_max_in_batch(event_time.isNotNull())
    increment_flags = {"total_sessions": is_new & all_not_null("session_id")} | {
        name: F.bool_or(is_event_type(stage))
        & has_new_max_in_batch(is_event_type(stage))
        for stage, name in _STAGE_TOTALS.items()
    }
    start = F.struct("session_id", F.min(event_time).alias("session_start"))
    sessions = (
        with_batch_time(events)
        .groupBy(*SESSION_KEY)
        .agg(
            *(
                F.when(flag, 1).otherwise(0).alias(name)
                for name, flag in increment_flags.items()
            ),
            F.min(event_time).alias("first_seen"),
            F.min(event_time).alias("last_seen"),
            # The session's end is an upper bound on its previous start time.
            F.when(has_new_start & had_timestamp, F.max(event_time)).alias(
                "moved_until"
            ),
            F.when(has_new_start, start).alias("start"),
        )
        .withColumn("start", F.explode(F.array_distinct(F.array(F.lit(None), "start"))))
    )
    views = (
        events.filter(is_event_type(VIEW))
        .groupBy("user_id", F.col("product_name").alias("most_viewed_product"))
        .agg(F.count("*").alias("most_viewed_product_count"))
    )
    purchases = events.filter(is_event_type(PURCHASE)).select(
        "user_id", F.col("price").alias("lifetime_revenue")
    )
    return union_all(sessions, views, purchases, fill_missing=True)


def _earliest_starts(starts: DataFrame) -> DataFrame:
    return starts.groupBy(*SESSION_KEY).agg(
        F.min("session_start").alias("session_start")
    )
