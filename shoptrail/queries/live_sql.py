"""DuckDB SQL equivalents of the ``live`` queries, computing their final results in one batch."""

from shoptrail.queries.dashboard_sql import KPI_SUMMARY
from shoptrail.queries.intents_sql import STUB_INTENT
from shoptrail.queries.marts_sql import FCT_SESSIONS, FCT_USERS
from shoptrail.queries.shared_sql import (
    EVENT_COLUMNS,
    MISSING_CRITICAL_KEY,
    MESSAGE_DOCUMENTS,
    REVENUE,
    sum_money,
    with_events_cte,
)

STAGED_MESSAGES = f"""
    SELECT topic_partition, topic_offset, {EVENT_COLUMNS}
    FROM ({MESSAGE_DOCUMENTS}) WHERE fields['event_type'] IS NOT NULL"""

UNIQUE_EVENTS = """
    SELECT DISTINCT * EXCLUDE (loaded_at) FROM shop_events WHERE event_id IS NOT NULL
    UNION ALL SELECT * EXCLUDE (loaded_at) FROM shop_events WHERE event_id IS NULL"""

TOPIC_KPIS = with_events_cte(STAGED_MESSAGES, KPI_SUMMARY)

SESSION_LABELS = f"""
    SELECT session_id, user_id, {STUB_INTENT} AS intent
    FROM ({FCT_SESSIONS}) WHERE session_id IS NOT NULL"""

HOURLY_TOPIC_QUALITY = f"""
    SELECT date_trunc('hour', produced_at) AS hour_start, count(*) AS messages,
        count(reason) AS unreadable,
        count(*) FILTER (reason IS NULL AND {MISSING_CRITICAL_KEY}) AS missing_critical,
        if(unreadable + missing_critical > 0, 'FAIL', 'PASS') AS status
    FROM ({MESSAGE_DOCUMENTS}) GROUP BY hour_start"""

FAST_PURCHASE_ALERTS = f"""
    SELECT session_id, user_id, session_start, session_duration_seconds, total_events
    FROM ({FCT_SESSIONS}) WHERE purchased = 1 AND session_duration_seconds <= 2"""

USER_BURSTS = """
    SELECT user_id, date_trunc('minute', event_timestamp) AS minute_start, count(*) AS event_rows,
        min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at
    FROM shop_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 20"""

TRENDING_PRODUCTS = """
    SELECT window_start, product_id, count(*) AS views,
        rank() OVER (PARTITION BY window_start ORDER BY -count(*), product_id)::INT AS view_rank
    FROM (
        SELECT product_id,
            time_bucket(INTERVAL 15 MINUTE, event_timestamp) - to_minutes(unnest([0, 15, 30, 45]))
                AS window_start
        FROM shop_events
        WHERE event_type = 'view' AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
    )
    GROUP BY window_start, product_id QUALIFY view_rank <= 5"""

CART_CONVERSIONS = """
    SELECT cart.session_id, cart.user_id, cart.product_id, cart.event_timestamp AS carted_at,
        min(sale.event_timestamp) AS purchased_at, count(sale.event_timestamp) > 0 AS converted
    FROM shop_events AS cart
    LEFT JOIN shop_events AS sale
        ON sale.event_type = 'purchase' AND sale.session_id = cart.session_id
        AND sale.user_id = cart.user_id AND sale.product_id = cart.product_id
        AND sale.event_timestamp
            BETWEEN cart.event_timestamp AND cart.event_timestamp + INTERVAL 30 MINUTE
    WHERE cart.event_type = 'add_to_cart' AND cart.session_id IS NOT NULL
        AND cart.user_id IS NOT NULL AND cart.product_id IS NOT NULL
        AND cart.event_timestamp IS NOT NULL
    GROUP BY ALL"""

USER_VISITS = f"""
    WITH gaps AS (
        SELECT *,
            event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id
                ORDER BY event_timestamp) AS gap
        FROM shop_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
    )
    SELECT user_id, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end,
        count(*) AS total_events, {REVENUE} AS revenue
    FROM (
        SELECT *,
            count(*) FILTER (gap > INTERVAL 30 MINUTE)
                OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit
        FROM gaps
    )
    GROUP BY user_id, visit"""


def _build_totals_sql(
    job: str,
    source_sql: str,
    metric: str,
    revenue: str = "NULL",
    subject: str = "user_id",
) -> str:
    return f"""
        SELECT 'stream_{job}' AS job, {subject} AS subject, count(*) AS row_count,
            coalesce(sum(({metric})::BIGINT), 0)::BIGINT AS figure, {revenue}::DOUBLE AS revenue
        FROM ({source_sql}) GROUP BY subject"""


_JOB_TOTALS = [
    _build_totals_sql("dedup_events", UNIQUE_EVENTS, "event_type = 'purchase'"),
    _build_totals_sql(
        "fct_sessions", FCT_SESSIONS, "total_events", sum_money("session_revenue")
    ),
    _build_totals_sql(
        "fct_users", FCT_USERS, "total_sessions", sum_money("lifetime_revenue")
    ),
    _build_totals_sql("session_intent", SESSION_LABELS, "intent = 'ready_to_buy'"),
    _build_totals_sql("fast_purchase_alerts", FAST_PURCHASE_ALERTS, "total_events"),
    _build_totals_sql("user_bursts", USER_BURSTS, "event_rows"),
    _build_totals_sql(
        "trending_products", TRENDING_PRODUCTS, "views", subject="product_id"
    ),
    _build_totals_sql("cart_conversions", CART_CONVERSIONS, "converted"),
    _build_totals_sql("user_visits", USER_VISITS, "total_events", sum_money("revenue")),
]

LIVE_TABLE_TOTALS = with_events_cte(
    f"SELECT * EXCLUDE (topic_partition, topic_offset), NULL AS loaded_at FROM ({STAGED_MESSAGES})",
    " UNION ALL ".join(_JOB_TOTALS),
)
