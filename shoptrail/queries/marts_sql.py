"""DuckDB SQL equivalents of the ``marts`` queries."""

from shoptrail.queries.ingestion_sql import ALL_EVENTS, STG_EVENTS
from shoptrail.queries.shared_sql import REVENUE, sum_money, with_events_cte

FCT_SESSIONS = f"""
    SELECT session_id, user_id,
        max(product_name) FILTER (event_type = 'view') AS viewed_product,
        max(product_name) FILTER (event_type = 'purchase') AS purchased_product,
        (count(*) FILTER (event_type = 'view') > 0)::INT AS viewed,
        (count(*) FILTER (event_type = 'add_to_cart') > 0)::INT AS added_to_cart,
        (count(*) FILTER (event_type = 'purchase') > 0)::INT AS purchased,
        {REVENUE} AS session_revenue,
        min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
        date_diff('second', session_start, session_end) AS session_duration_seconds,
        count(*) AS total_events
    FROM shop_events GROUP BY session_id, user_id"""

SESSION_FUNNEL_FLAGS = f"""
    SELECT session_id, user_id, viewed, added_to_cart, purchased FROM ({FCT_SESSIONS})"""

SESSION_PRODUCTS = f"""
    SELECT session_id, user_id, viewed_product, purchased_product FROM ({FCT_SESSIONS})"""

SESSION_REVENUE = f"SELECT session_id, user_id, session_revenue FROM ({FCT_SESSIONS})"

SESSION_TIMING = f"""
    SELECT session_id, user_id, session_start, session_end, session_duration_seconds, total_events
    FROM ({FCT_SESSIONS})"""

USER_PRODUCT_VIEWS = """
    SELECT user_id, product_name, count(*) AS view_count,
        rank() OVER (PARTITION BY user_id ORDER BY -count(*), product_name)::INT AS view_rank
    FROM shop_events WHERE event_type = 'view' GROUP BY user_id, product_name"""

MOST_VIEWED_PRODUCT = f"""
    SELECT user_id, product_name AS most_viewed_product, view_count AS most_viewed_product_count
    FROM ({USER_PRODUCT_VIEWS}) WHERE view_rank = 1"""

USER_TOTALS = f"""
    SELECT user_id, count(DISTINCT session_id) AS total_sessions,
        count(*) FILTER (viewed = 1) AS total_view_sessions,
        count(*) FILTER (added_to_cart = 1) AS total_cart_sessions,
        count(*) FILTER (purchased = 1) AS total_purchase_sessions,
        {sum_money("session_revenue")} AS lifetime_revenue
    FROM ({FCT_SESSIONS}) GROUP BY ALL"""

USER_PURCHASE_RATE = f"""
    SELECT user_id,
        (1000 * total_purchase_sessions // nullif(total_sessions, 0) + 5) // 10 / 100
            AS purchase_rate
    FROM ({USER_TOTALS})"""

USER_ACTIVITY_SPAN = f"""
    SELECT user_id, min(session_start) AS first_seen, max(session_start) AS last_seen
    FROM ({FCT_SESSIONS}) GROUP BY ALL"""

TOTALS_WITH_MOST_VIEWED = f"""
    SELECT * FROM ({USER_TOTALS}) LEFT JOIN ({MOST_VIEWED_PRODUCT}) USING (user_id)"""

FCT_USERS = f"""
    SELECT totals.*, purchase_rate, most_viewed_product, most_viewed_product_count,
        first_seen, last_seen
    FROM ({USER_TOTALS}) AS totals
    JOIN ({USER_PURCHASE_RATE}) AS rates ON rates.user_id IS NOT DISTINCT FROM totals.user_id
    JOIN ({USER_ACTIVITY_SPAN}) AS spans ON spans.user_id IS NOT DISTINCT FROM totals.user_id
    LEFT JOIN ({MOST_VIEWED_PRODUCT}) AS favourites ON favourites.user_id = totals.user_id"""

MODEL_CONTROL_TOTALS = with_events_cte(
    STG_EVENTS,
    f"""
    SELECT 'stg_events' AS model, count(*) AS row_count, count(DISTINCT user_id) AS users,
        {REVENUE} AS revenue
    FROM shop_events
    UNION ALL
    SELECT 'fct_sessions', count(*), count(DISTINCT user_id), {sum_money("session_revenue")}
    FROM ({FCT_SESSIONS})
    UNION ALL
    SELECT 'fct_users', count(*), count(DISTINCT user_id), {sum_money("lifetime_revenue")}
    FROM ({USER_TOTALS})""",
)


def _merged(mart_sql: str, key_columns: str) -> str:
    """Build SQL for a mart over historical and new events, with each row's merge action."""
    return f"""
        SELECT * EXCLUDE (key)
        FROM (SELECT *, [{key_columns}] AS key FROM ({with_events_cte(ALL_EVENTS, mart_sql)}))
        JOIN (
            SELECT [{key_columns}] AS key,
                CASE WHEN bool_and(landed) THEN 'inserted' WHEN bool_or(landed) THEN 'updated'
                    ELSE 'unchanged' END AS merge_action
            FROM (
                SELECT *, false AS landed FROM shop_events
                UNION ALL SELECT *, true FROM ({STG_EVENTS})
            )
            GROUP BY ALL
        ) USING (key)"""


MERGED_SESSIONS = _merged(FCT_SESSIONS, "session_id, user_id")

MERGED_USERS = _merged(FCT_USERS, "user_id")
