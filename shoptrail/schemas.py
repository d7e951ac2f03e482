"""Schemas of all source and warehouse tables. Timestamps are UTC, stored without a time zone."""

from __future__ import annotations

from dataclasses import dataclass

SESSION_KEY = ("session_id", "user_id")

# String fields of an event, in the order used by messages and tables.
EVENT_TEXT_FIELDS = (
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "product_id",
    "product_name",
)
MESSAGE_KEYS = (*EVENT_TEXT_FIELDS, "price", "timestamp")
EVENT_FIELDS = (*EVENT_TEXT_FIELDS, "price", "event_timestamp")

EVENTS = """
    event_id string, user_id string, session_id string, event_type string, product_id string,
    product_name string, price double, event_timestamp timestamp_ntz, loaded_at timestamp_ntz"""
POSITION = "topic_partition bigint, topic_offset bigint"
MESSAGES = f"{POSITION}, payload binary, produced_at timestamp_ntz"
QUARANTINE = f"{MESSAGES}, reason string, loaded_at timestamp_ntz"
RAW_EVENTS = "event_data string, loaded_at timestamp_ntz"
SESSIONS = """
    session_id string, user_id string, viewed_product string, purchased_product string,
    viewed int, added_to_cart int, purchased int, session_revenue double,
    session_start timestamp_ntz, session_end timestamp_ntz, session_duration_seconds bigint,
    total_events bigint"""
USERS = """
    user_id string, total_sessions bigint, total_view_sessions bigint, total_cart_sessions bigint,
    total_purchase_sessions bigint, lifetime_revenue double, purchase_rate double,
    most_viewed_product string, most_viewed_product_count bigint, first_seen timestamp_ntz,
    last_seen timestamp_ntz"""
INTENT_LOG = (
    "session_id string, intent string, reasoning string, classified_at timestamp_ntz"
)
ANOMALY_LOG = """
    session_id string, user_id string, anomaly_type string, ai_reasoning string,
    flagged_at timestamp_ntz"""
QUALITY_LOG = """
    check_name string, status string, details string, ai_explanation string,
    checked_at timestamp_ntz"""

# Tables that upstream systems deliver as plain Parquet.
SOURCE_TABLES = {
    "shop_events": EVENTS,
    "raw_events": RAW_EVENTS,
    "topic_messages": MESSAGES,
    "session_intent": INTENT_LOG,
    "model_replies": "reply_id bigint, session_id string, reply string, replied_at timestamp_ntz",
    "session_anomalies": ANOMALY_LOG,
    "data_quality_log": QUALITY_LOG,
    "product_catalog": "product_id string, product_name string, price double",
}


@dataclass(frozen=True)
class TableSpec:
    """Schema and storage layout of a warehouse table.

    ``keys`` is the primary key and enables upserts. ``written_at`` names the column that is set to
    the write timestamp on append. ``shelf`` is a numeric SQL expression for hidden partitioning: it
    enables partition pruning without adding a column to the table schema.
    """

    columns: str
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    written_at: str | None = None
    rows_per_file: int | None = None
    shelf: str | None = None


_WEEK_INDEX_SQL = "floor(unix_date(CAST({} AS DATE)) / 7)"

# Tables that the jobs write incrementally. The raw table and the logs have a few more columns than
# their sources; those are null in imported rows.
WAREHOUSE_TABLES = {
    "raw_events": TableSpec(f"{RAW_EVENTS}, {POSITION}", written_at="loaded_at"),
    "quarantine": TableSpec(QUARANTINE, written_at="loaded_at"),
    "stg_events": TableSpec(EVENTS),
    "live_events": TableSpec(f"{POSITION}, {EVENTS}", written_at="loaded_at"),
    "live_quarantine": TableSpec(QUARANTINE, written_at="loaded_at"),
    "unique_events": TableSpec(EVENTS, written_at="loaded_at"),
    "event_history": TableSpec(
        f"{EVENTS}, event_date date", partition_by=("event_date",)
    ),
    "fct_sessions": TableSpec(SESSIONS, keys=SESSION_KEY),
    "fct_users": TableSpec(USERS, keys=("user_id",)),
    "user_session_parts": TableSpec(SESSIONS, keys=SESSION_KEY),
    "user_view_parts": TableSpec(
        "user_id string, product_name string, view_count bigint",
        keys=("user_id", "product_name"),
    ),
    "session_starts": TableSpec(
        "session_id string, user_id string, session_start timestamp_ntz"
    ),
    "session_intent": TableSpec(
        f"{INTENT_LOG}, user_id string", written_at="classified_at"
    ),
    "intent_journal": TableSpec("prompt string, reply string"),
    "current_intents": TableSpec(f"{INTENT_LOG}, origin string", keys=("session_id",)),
    "session_anomalies": TableSpec(
        f"{ANOMALY_LOG}, details string", written_at="flagged_at"
    ),
    "data_quality_log": TableSpec(
        f"{QUALITY_LOG}, violations bigint", written_at="checked_at"
    ),
    "flow_runs": TableSpec("relation string, rows_before bigint"),
    "topic_positions": TableSpec(
        "topic_partition bigint, messages bigint, first_offset bigint, last_offset bigint",
        keys=("topic_partition",),
    ),
    "live_kpis": TableSpec(
        """total_sessions bigint, total_viewed bigint, total_cart bigint, total_purchased bigint,
        total_revenue double, cart_to_purchase_pct double"""
    ),
    "hourly_topic_quality": TableSpec(
        """hour_start timestamp_ntz, messages bigint, unreadable bigint, missing_critical bigint,
        status string""",
        keys=("hour_start",),
    ),
    "trending_products": TableSpec(
        "window_start timestamp_ntz, product_id string, views bigint, view_rank int",
        keys=("window_start", "view_rank"),
        shelf=_WEEK_INDEX_SQL.format("window_start"),
    ),
    "fast_purchase_alerts": TableSpec(
        """session_id string, user_id string, session_start timestamp_ntz,
        session_duration_seconds bigint, total_events bigint""",
        keys=SESSION_KEY,
    ),
    "user_bursts": TableSpec(
        """user_id string, minute_start timestamp_ntz, event_rows bigint,
        first_event_at timestamp_ntz, last_event_at timestamp_ntz""",
        keys=("user_id", "minute_start"),
    ),
    "cart_steps": TableSpec(
        """session_id string, user_id string, product_id string, slot bigint, event_type string,
        event_timestamp timestamp_ntz, shelf bigint""",
        partition_by=("shelf",),
    ),
    "cart_conversions": TableSpec(
        """session_id string, user_id string, product_id string, carted_at timestamp_ntz,
        purchased_at timestamp_ntz, converted boolean""",
        keys=(*SESSION_KEY, "product_id", "carted_at"),
    ),
    "user_visits": TableSpec(
        """user_id string, visit_start timestamp_ntz, visit_end timestamp_ntz, total_events bigint,
        revenue double""",
        keys=("user_id", "visit_start"),
        # The few visits that last longer than a day go to the null partition.
        shelf=f"""
            IF(visit_end > visit_start + INTERVAL 1 DAY, NULL, {_WEEK_INDEX_SQL.format("visit_start")})""",
    ),
    "live_intents": TableSpec(
        "session_id string, user_id string, intent string, reasoning string",
        keys=SESSION_KEY,
    ),
}
