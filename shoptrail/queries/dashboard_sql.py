"""DuckDB reference queries for ``dashboard``."""

from shoptrail.queries.anomalies_sql import RULE_HITS
from shoptrail.queries.intents_sql import PENDING_SESSIONS
from shoptrail.queries.marts_sql import FCT_SESSIONS, FCT_USERS
from shoptrail.queries.shared_sql import (
    DECODED_MESSAGES,
    EVENT_COLUMNS,
    KPI_COLUMNS,
    MESSAGE_DOCUMENTS,
    RAW_DOCUMENTS,
    REVENUE,
    with_events_cte,
)

KPI_SUMMARY = f"SELECT {KPI_COLUMNS} FROM ({FCT_SESSIONS})"

KPI_CARDS = f"""
    SELECT unnest([1, 2, 3, 4, 5]) AS card_order,
        unnest(['Total Sessions', 'Added to Cart', 'Purchases', 'Cart → Purchase Rate',
            'Total Revenue']) AS label,
        unnest([printf('%,d', total_sessions), printf('%,d', total_cart),
            printf('%,d', total_purchased), printf('%.1f%%', cart_to_purchase_pct),
            printf('$%,d', round_even(total_revenue, 0)::BIGINT)]) AS text
    FROM ({KPI_SUMMARY})"""

CONVERSION_FUNNEL = f"""
    SELECT stage_order, stage, sessions, 100 * sessions / nullif(total_viewed, 0) AS pct_of_viewed
    FROM (
        SELECT total_viewed, unnest([1, 2, 3]) AS stage_order,
            unnest(['Viewed', 'Added to Cart', 'Purchased']) AS stage,
            unnest([total_viewed, total_cart, total_purchased]) AS sessions
        FROM ({KPI_SUMMARY})
    )"""

RECENT_SESSIONS = f"""
    SELECT * FROM ({FCT_SESSIONS}) ORDER BY session_start DESC, session_id, user_id LIMIT 20"""

TOP_USERS = (
    f"SELECT * FROM ({FCT_USERS}) ORDER BY total_sessions DESC, user_id LIMIT 10"
)

TOP_PRODUCTS = f"""
    SELECT row_number() OVER (ORDER BY round(revenue, 2) DESC, product_id)::INT AS revenue_rank,
        product_id, product_name, views, carts, purchases, revenue
    FROM (
        SELECT product_id, count(*) FILTER (event_type = 'view') AS views,
            count(*) FILTER (event_type = 'add_to_cart') AS carts,
            count(*) FILTER (event_type = 'purchase') AS purchases, {REVENUE} AS revenue
        FROM shop_events WHERE product_id IS NOT NULL GROUP BY ALL
    ) LEFT JOIN product_catalog USING (product_id)
    ORDER BY revenue_rank LIMIT 10"""

INTENT_DETAILS = f"""
    SELECT session_id, intent, reasoning, classified_at, viewed_product, purchased_product
    FROM session_intent JOIN ({FCT_SESSIONS}) USING (session_id)"""

INTENT_BREAKDOWN = f"""
    SELECT intent, count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share
    FROM ({INTENT_DETAILS}) WHERE intent IS NOT NULL
    GROUP BY intent ORDER BY sessions DESC, intent"""

RECENT_INTENTS = f"""
    {INTENT_DETAILS}
    ORDER BY classified_at DESC, session_id, intent, reasoning, viewed_product, purchased_product
    LIMIT 6"""

ANOMALY_SUMMARY = """
    SELECT anomaly_type, count(*) AS flags FROM session_anomalies
    GROUP BY ROLLUP (anomaly_type) ORDER BY flags DESC, anomaly_type NULLS FIRST"""

ANOMALY_FEED = """
    SELECT *,
        CASE WHEN session_id IS NULL THEN 'User ' || left(user_id, 8)
            ELSE 'Session ' || left(session_id, 8) END || '...' AS identifier
    FROM session_anomalies ORDER BY flagged_at DESC"""

PANEL_FIGURES = f"""
    SELECT 'kpi_summary' AS panel, item, figure
    FROM (SELECT COLUMNS(*)::DOUBLE FROM ({KPI_SUMMARY})) UNPIVOT (figure FOR item IN (COLUMNS(*)))
    UNION ALL SELECT 'conversion_funnel', stage, sessions FROM ({CONVERSION_FUNNEL})
    UNION ALL SELECT 'intent_breakdown', intent, sessions FROM ({INTENT_BREAKDOWN})
    UNION ALL SELECT 'anomaly_summary', anomaly_type, flags FROM ({ANOMALY_SUMMARY})
    UNION ALL SELECT 'recent_sessions', 'rows', count(*) FROM ({RECENT_SESSIONS})
    UNION ALL SELECT 'top_users', 'rows', count(*) FROM ({TOP_USERS})
    UNION ALL SELECT 'recent_intents', 'rows', count(*) FROM ({RECENT_INTENTS})
    UNION ALL SELECT 'anomaly_feed', 'rows', count(*) FROM ({ANOMALY_FEED})"""

FLOW_ROW_COUNTS = with_events_cte(
    f"""
    SELECT {EVENT_COLUMNS}
    FROM (SELECT fields FROM ({RAW_DOCUMENTS}) UNION ALL SELECT fields FROM ({MESSAGE_DOCUMENTS}))
    WHERE fields['event_type'] IS NOT NULL""",
    f"""
    SELECT relation, rows_before, rows_before + added AS rows_after
    FROM (
        SELECT 'raw_events' AS relation, (SELECT count(*) FROM raw_events) AS rows_before,
            count(*) - count(reason) AS added
        FROM ({DECODED_MESSAGES})
        UNION ALL SELECT 'quarantine', 0, count(reason) FROM ({DECODED_MESSAGES})
        UNION ALL SELECT 'stg_events', 0, count(*) FROM shop_events
        UNION ALL SELECT 'fct_sessions', 0, count(*) FROM ({FCT_SESSIONS})
        UNION ALL SELECT 'fct_users', 0, count(*) FROM (SELECT DISTINCT user_id FROM shop_events)
        UNION ALL SELECT 'session_intent', (SELECT count(*) FROM session_intent), count(session_id)
            FROM ({PENDING_SESSIONS})
        UNION ALL SELECT 'session_anomalies', (SELECT count(*) FROM session_anomalies), count(*)
            FROM ({RULE_HITS})
        UNION ALL SELECT 'data_quality_log', count(*), 4 FROM data_quality_log
    )""",
)
