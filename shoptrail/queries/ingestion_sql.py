"""DuckDB reference queries for ``ingestion``."""

from shoptrail.queries.shared_sql import (
    DECODED_MESSAGES,
    EVENT_COLUMNS,
    RAW_DOCUMENTS,
    json_type_name,
)

TOPIC_POSITIONS = """
    SELECT topic_partition, count(*) AS messages,
        min(topic_offset) AS first_offset, max(topic_offset) AS last_offset
    FROM topic_messages GROUP BY ALL"""

DECODED_EVENTS = f"""
    SELECT topic_partition, topic_offset, event_data,
        CASE WHEN reason IS NULL THEN {json_type_name("event_data")} END AS json_type, reason
    FROM ({DECODED_MESSAGES})"""

REJECTED_MESSAGES = f"""
    SELECT topic_partition, topic_offset, produced_at, reason,
        coalesce(octet_length(payload), 0) AS payload_bytes
    FROM ({DECODED_MESSAGES}) WHERE reason IS NOT NULL"""

RAW_TABLE = "SELECT event_data, loaded_at FROM raw_events"

FLATTENED_EVENTS = f"SELECT {EVENT_COLUMNS}, loaded_at FROM ({RAW_DOCUMENTS})"

STG_EVENTS = f"{FLATTENED_EVENTS} WHERE fields['event_type'] IS NOT NULL"

VIEW_EVENTS = "SELECT user_id, product_name FROM shop_events WHERE event_type = 'view'"

ALL_EVENTS = f"SELECT * FROM shop_events UNION ALL {STG_EVENTS}"

HISTORY_BY_DATE = f"""
    SELECT event_timestamp::DATE AS event_date,
        count(*) FILTER (NOT landed) AS rows_before, count(*) FILTER (landed) AS rows_added,
        count(*) AS rows_after, max(loaded_at) AS last_loaded_at
    FROM (SELECT *, false AS landed FROM shop_events UNION ALL SELECT *, true FROM ({STG_EVENTS}))
    GROUP BY ALL"""

DEDUPLICATED_EVENTS = """
    SELECT *, count(*) OVER id AS copies,
        count(DISTINCT (user_id, session_id, event_type, product_id, product_name, price,
            event_timestamp)) OVER id > 1 AS conflicting
    FROM shop_events WHERE event_id IS NOT NULL
    WINDOW id AS (PARTITION BY event_id)
    QUALIFY row_number() OVER (id ORDER BY loaded_at, event_timestamp, user_id, session_id,
        event_type, product_id, product_name, price) = 1
    UNION ALL
    SELECT *, 1, false FROM shop_events WHERE event_id IS NULL"""
