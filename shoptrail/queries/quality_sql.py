"""DuckDB SQL equivalents of the ``quality`` queries. Model-generated explanations are excluded."""

from shoptrail.queries.ingestion_sql import DEDUPLICATED_EVENTS, STG_EVENTS
from shoptrail.queries.marts_sql import FCT_SESSIONS, USER_TOTALS
from shoptrail.queries.shared_sql import (
    EVENT_COLUMNS,
    MISSING_CRITICAL_KEY,
    MESSAGE_DOCUMENTS,
    RAW_DOCUMENTS,
    json_type_name,
    sum_money,
    with_events_cte,
    string_field,
)

NULL_CRITICAL_FIELDS_CHECK = f"""
    SELECT 'Null critical fields' AS check_name, if(n > 0, 'FAIL', 'PASS') AS status,
        n AS violations,
        if(n > 0, n || ' raw events missing event_type or session_id',
            'No missing critical fields found') AS details
    FROM (SELECT count(*) AS n FROM ({RAW_DOCUMENTS}) WHERE {MISSING_CRITICAL_KEY})"""

DUPLICATE_EVENTS_CHECK = f"""
    SELECT 'Duplicate events' AS check_name, if(n > 0, 'FAIL', 'PASS') AS status, n AS violations,
        if(n > 0, n || ' duplicate event_id(s) found', 'No duplicate events found') AS details
    FROM (
        SELECT count(*) AS n
        FROM (
            FROM ({RAW_DOCUMENTS}) QUALIFY row_number() OVER (PARTITION BY fields['event_id']) = 2
        )
    )"""

NEGATIVE_DURATION_CHECK = f"""
    SELECT 'Negative session duration' AS check_name, if(n > 0, 'FAIL', 'PASS') AS status,
        n AS violations,
        if(n > 0, n || ' sessions with negative duration', 'All session durations are valid')
            AS details
    FROM (SELECT count(*) FILTER (session_duration_seconds < 0) AS n FROM ({FCT_SESSIONS}))"""

UNCLASSIFIED_INTENTS_CHECK = """
    SELECT 'AI classification failures' AS check_name, if(n > 3, 'FAIL', 'PASS') AS status,
        n AS violations,
        n || if(n > 3, ' sessions the AI could not classify',
            ' unclassified sessions (within normal range)') AS details
    FROM (SELECT count(*) FILTER (intent = 'unclassified') AS n FROM session_intent)"""

CHECK_OUTCOMES = f"""
    {NULL_CRITICAL_FIELDS_CHECK}
    UNION ALL {DUPLICATE_EVENTS_CHECK}
    UNION ALL ({with_events_cte(STG_EVENTS, NEGATIVE_DURATION_CHECK)})
    UNION ALL {UNCLASSIFIED_INTENTS_CHECK}"""

REPEATED_EVENT_IDS = """
    SELECT event_id, count(*) AS n_records FROM shop_events
    GROUP BY event_id HAVING count(event_id) > 1"""

EVENTS_WITHOUT_SESSION = "SELECT * FROM shop_events WHERE session_id IS NULL"


def _build_column_tests_sql(model: str, source_sql: str, column: str) -> str:
    return f"""
        SELECT '{model}' AS model, '{column}' AS column_name, test_name, failures,
            if(failures > 0, 'FAIL', 'PASS') AS status
        FROM (
            SELECT 'unique' AS test_name, count(*) AS failures
            FROM (SELECT {column} FROM ({source_sql}) GROUP BY ALL HAVING count({column}) > 1)
            UNION ALL SELECT 'not_null', count(*) - count({column}) FROM ({source_sql})
        )"""


MODEL_COLUMN_TESTS = f"""
    {_build_column_tests_sql("stg_events", "FROM shop_events", "event_id")}
    UNION ALL {_build_column_tests_sql("fct_sessions", FCT_SESSIONS, "session_id")}
    UNION ALL {_build_column_tests_sql("fct_users", USER_TOTALS, "user_id")}"""

DAILY_RAW_QUALITY = f"""
    SELECT loaded_at::DATE AS load_date, count(*) AS raw_rows,
        count(*) FILTER (lacking) AS missing_critical,
        count(*) FILTER (NOT lacking AND 'null' IN (fields['event_type'], fields['session_id']))
            AS null_critical,
        count(id) FILTER (delivery > 1) AS redelivered,
        if(missing_critical + null_critical + redelivered > 0, 'FAIL', 'PASS') AS status
    FROM (
        SELECT *, {MISSING_CRITICAL_KEY} AS lacking, {string_field("event_id")} AS id,
            row_number() OVER (PARTITION BY id ORDER BY loaded_at) AS delivery
        FROM ({RAW_DOCUMENTS})
    )
    GROUP BY load_date"""

RAW_SCHEMA_DRIFT = f"""
    SELECT json_key, kind AS json_type, count(*) AS raw_rows,
        min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
        json_key = 'price' AND kind = 'number' OR kind = 'string' AND json_key IN ('event_id',
            'user_id', 'session_id', 'event_type', 'product_id', 'product_name', 'timestamp')
            AS expected
    FROM (
        SELECT loaded_at, entry.key AS json_key, {json_type_name("entry.value")} AS kind
        FROM (SELECT loaded_at, unnest(map_entries(fields)) AS entry FROM ({RAW_DOCUMENTS}))
    )
    GROUP BY json_key, kind"""

STAGING_CAST_FAILURES = f"""
    WITH staged AS (
        SELECT {EVENT_COLUMNS}, loaded_at, fields
        FROM ({RAW_DOCUMENTS}) WHERE fields['event_type'] IS NOT NULL
    )
    SELECT event_id, loaded_at, 'price' AS field, {string_field("price")} AS bad_text
    FROM staged WHERE price IS NULL AND json_type(fields['price']) <> 'NULL'
    UNION ALL
    SELECT event_id, loaded_at, 'timestamp', {string_field("timestamp")}
    FROM staged WHERE event_timestamp IS NULL AND json_type(fields['timestamp']) <> 'NULL'"""

EVENT_IDS_BY_LAYER = f"""
    SELECT 1 IN layers AS in_history, 2 IN layers AS in_raw, 3 IN layers AS in_topic,
        count(*) AS event_ids, sum(len(layers))::BIGINT AS deliveries
    FROM (
        SELECT list(layer) AS layers
        FROM (
            SELECT event_id, 1 AS layer FROM shop_events
            UNION ALL SELECT {string_field("event_id")}, 2 FROM ({RAW_DOCUMENTS})
            UNION ALL SELECT {string_field("event_id")}, 3 FROM ({MESSAGE_DOCUMENTS})
        )
        WHERE event_id IS NOT NULL GROUP BY event_id
    )
    GROUP BY ALL"""

INVALID_SESSIONS = """
    WITH sessions AS (
        SELECT session_id, user_id, count(*) AS total_events,
            list(event_type) AS types,
            count(*) OVER (PARTITION BY session_id) > 1 AS shared_id,
            contains(types, 'add_to_cart') AND NOT contains(types, 'view') AS cart_without_view,
            contains(types, 'purchase') AND NOT contains(types, 'add_to_cart')
                AS purchase_without_cart,
            min(event_timestamp) FILTER (event_type = 'purchase')
                < min(event_timestamp) FILTER (event_type = 'add_to_cart') AS purchase_before_cart,
            max(event_timestamp) > min(event_timestamp) + INTERVAL 24 HOUR AS over_one_day,
            bool_or(event_timestamp > loaded_at) AS event_after_load,
            count(event_timestamp) = 0 AS no_timestamp
        FROM shop_events WHERE session_id IS NOT NULL GROUP BY session_id, user_id
    )
    SELECT session_id, user_id, problem, total_events
    FROM sessions UNPIVOT (applies FOR problem IN (shared_id, cart_without_view,
        purchase_without_cart, purchase_before_cart, over_one_day, event_after_load, no_timestamp))
    WHERE applies"""

CATALOG_MISMATCHES = """
    SELECT product_id, listed, event_rows,
        if(listed, bad_names, NULL) AS wrong_names, if(listed, bad_prices, NULL) AS wrong_prices
    FROM (
        SELECT product_id, entry.price IS NOT NULL AS listed, count(*) AS event_rows,
            count(*) FILTER (sent.product_name <> entry.product_name) AS bad_names,
            count(*) FILTER (sent.price <= 0 OR sent.price > entry.price) AS bad_prices
        FROM shop_events AS sent LEFT JOIN product_catalog AS entry USING (product_id)
        WHERE product_id IS NOT NULL GROUP BY ALL
    )
    WHERE NOT listed OR bad_names + bad_prices > 0"""

REVENUE_RESTATEMENT = f"""
    SELECT event_timestamp::DATE AS event_date, count(*) FILTER (reported) AS purchases,
        {sum_money("price", "reported")} AS reported_revenue,
        {sum_money("price", "reported AND loaded_at::DATE <= event_timestamp::DATE")}
            AS on_time_revenue,
        {sum_money("price", "reported AND loaded_at::DATE > event_timestamp::DATE")} AS late_revenue,
        {sum_money("price", "NOT reported")} AS deduplicated_revenue
    FROM (
        SELECT *, true AS reported FROM shop_events
        UNION ALL BY NAME SELECT *, false AS reported FROM ({DEDUPLICATED_EVENTS})
    )
    WHERE event_type = 'purchase' AND event_timestamp IS NOT NULL GROUP BY event_date"""

QUALITY_INCIDENTS = """
    WITH runs AS (
        SELECT check_name, checked_at, bool_or(status = 'FAIL') AS failed
        FROM data_quality_log GROUP BY ALL
    )
    SELECT check_name, min(checked_at) AS started_at, max(checked_at) AS last_failed_at,
        count(*) AS failed_runs, last(next_run ORDER BY checked_at) AS resolved_at
    FROM (
        SELECT *, lead(checked_at) OVER history AS next_run,
            count(*) FILTER (NOT failed) OVER history AS passes
        FROM runs WINDOW history AS (PARTITION BY check_name ORDER BY checked_at)
    )
    WHERE failed GROUP BY check_name, passes"""
