"""Shared SQL fragments for the DuckDB queries. Each source table must be registered as a view."""


def with_events_cte(events_sql: str, statement: str) -> str:
    """Wrap ``statement`` in a CTE that shadows ``shop_events`` with ``events_sql``."""
    return f"""
        WITH other_events AS ({events_sql})
        FROM (WITH shop_events AS (FROM other_events) FROM ({statement}))"""


def with_json_fields(source_sql: str, json_col: str) -> str:
    """Add ``fields``: a map from each top-level key of a JSON object to its last value."""
    return f"""
        WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({source_sql})),
        last_values AS (
            SELECT row_id, entry.key, arg_max(coalesce(entry.value, 'null'), entry.id) AS value
            FROM numbered,
                json_each(CASE WHEN try(json_type({json_col})) = 'OBJECT' THEN {json_col} END) AS entry
            GROUP BY ALL
        ),
        maps AS (
            SELECT row_id, map_from_entries(list((key, value))) AS fields
            FROM last_values GROUP BY ALL
        )
        SELECT * EXCLUDE (row_id) FROM numbered LEFT JOIN maps USING (row_id)"""


def string_field(key: str) -> str:
    """Build SQL that extracts ``key`` from ``fields`` if its value is a JSON string, else NULL."""
    return f"CASE WHEN json_type(fields['{key}']) = 'VARCHAR' THEN fields['{key}'] ->> '$' END"


def sum_money(amount: str, condition: str = "true") -> str:
    """Build SQL for a monetary sum, rounded to remove floating-point error and defaulting to 0."""
    return f"round(coalesce(sum({amount}) FILTER ({condition}), 0), 6)"


def json_type_name(value: str) -> str:
    """Build SQL that returns the JSON type name of ``value``."""
    return f"""
        CASE WHEN json_type({value}) = 'VARCHAR' THEN 'string'
            WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type({value})) END"""


DECODED_MESSAGES = """
    SELECT *, try(decode(payload)) AS event_data,
        CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN event_data IS NULL THEN 'not_utf8'
            WHEN NOT json_valid(event_data) THEN 'not_json' END AS reason
    FROM topic_messages"""

RAW_DOCUMENTS = with_json_fields("FROM raw_events", "event_data")
MESSAGE_DOCUMENTS = with_json_fields(DECODED_MESSAGES, "event_data")

MISSING_CRITICAL_KEY = "(fields['event_type'] IS NULL OR fields['session_id'] IS NULL)"

EVENT_COLUMNS = r"""
    fields['event_id'] ->> '$' AS event_id,
    fields['user_id'] ->> '$' AS user_id,
    fields['session_id'] ->> '$' AS session_id,
    fields['event_type'] ->> '$' AS event_type,
    fields['product_id'] ->> '$' AS product_id,
    fields['product_name'] ->> '$' AS product_name,
    CASE WHEN json_type(fields['price']) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR regexp_full_match(fields['price'] ->> '$', '[-+]?[0-9.]+')
        THEN try_cast(fields['price'] ->> '$' AS DOUBLE) END AS price,
    try_cast(
        regexp_extract(
            fields['timestamp'] ->> '$', '^(\d{4}-\d\d-\d\d([T ][0-9:.]+)?)(Z|[-+][0-9:]+)?$', 1
        ) AS TIMESTAMP
    ) AS event_timestamp"""

REVENUE = sum_money("price", "event_type = 'purchase'")

OUTCOME = """
    CASE WHEN purchased = 1 THEN 'purchased' WHEN added_to_cart = 1 THEN 'carted'
        WHEN viewed = 1 THEN 'viewed' WHEN viewed = 0 THEN 'other' END"""

KPI_COLUMNS = f"""
    count(*) AS total_sessions,
    count(*) FILTER (viewed = 1) AS total_viewed,
    count(*) FILTER (added_to_cart = 1) AS total_cart,
    count(*) FILTER (purchased = 1) AS total_purchased,
    {sum_money("session_revenue")} AS total_revenue,
    coalesce((10000 * total_purchased // nullif(total_cart, 0) + 5) // 10 / 10, 0)
        AS cart_to_purchase_pct"""
