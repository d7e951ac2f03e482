"""DuckDB reference queries for ``behaviour``, kept as simple as possible."""

from shoptrail.queries.marts_sql import FCT_SESSIONS
from shoptrail.queries.shared_sql import KPI_COLUMNS, REVENUE, sum_money

DAILY_KPIS = f"""
    WITH days AS (
        SELECT session_start::DATE AS session_date, count(DISTINCT user_id) AS users, {KPI_COLUMNS}
        FROM ({FCT_SESSIONS}) WHERE session_start IS NOT NULL GROUP BY session_date
    )
    SELECT session_date, total_sessions, users, total_viewed, total_cart, total_purchased,
        total_revenue,
        (SELECT {sum_money("past.total_revenue")} FROM days AS past
            WHERE days.session_date - past.session_date BETWEEN 0 AND 6) AS revenue_7d
    FROM days"""

RETENTION_COHORTS = f"""
    WITH weekly AS (
        SELECT *, date_trunc('week', event_timestamp)::DATE AS monday,
            min(monday) OVER (PARTITION BY user_id) AS cohort_week
        FROM shop_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
    ),
    cohorts AS (
        SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weekly GROUP BY ALL
    )
    SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since, cohort_users,
        count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention,
        {REVENUE} AS revenue
    FROM weekly JOIN cohorts USING (cohort_week) GROUP BY cohort_week, monday, cohort_users"""

CUSTOMER_VALUE_SCORES = """
    SELECT *,
        (1 + 5 * (rank() OVER (ORDER BY last_purchase_at) - 1) // count(*) OVER ())::INT
            AS recency_score,
        (1 + 5 * (rank() OVER (ORDER BY purchase_sessions) - 1) // count(*) OVER ())::INT
            AS frequency_score,
        (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS spend_score
    FROM (
        SELECT user_id, max(event_timestamp) AS last_purchase_at,
            count(DISTINCT session_id) AS purchase_sessions,
            coalesce(sum(round(100 * price)) FILTER (isfinite(price)), 0)::BIGINT AS spend_cents
        FROM shop_events
        WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
        GROUP BY ALL
    )"""

ORDERED_FUNNEL = """
    WITH steps AS (
        SELECT viewed_at,
            list_min(list_filter(carts, lambda t: t >= viewed_at)) AS carted_at,
            list_min(list_filter(purchases, lambda t: t >= carted_at)) AS bought_at
        FROM (
            SELECT min(event_timestamp) FILTER (event_type = 'view') AS viewed_at,
                list(event_timestamp) FILTER (event_type = 'add_to_cart') AS carts,
                list(event_timestamp) FILTER (event_type = 'purchase') AS purchases
            FROM shop_events WHERE session_id IS NOT NULL GROUP BY session_id, user_id
        )
    )
    SELECT 1 AS stage_order, 'Viewed' AS stage, count(viewed_at) AS sessions,
        NULL::DOUBLE AS median_seconds
    FROM steps
    UNION ALL
    SELECT 2, 'Added to Cart', count(carted_at), median(epoch_us(carted_at - viewed_at)) / 1e6
    FROM steps
    UNION ALL
    SELECT 3, 'Purchased', count(bought_at), median(epoch_us(bought_at - carted_at)) / 1e6
    FROM steps"""

EVENT_TRANSITIONS = """
    WITH paths AS (
        SELECT list(event_type ORDER BY event_timestamp, event_type) AS types
        FROM shop_events
        WHERE session_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL
        GROUP BY session_id, user_id
    )
    SELECT from_type, to_type, count(*) AS transitions,
        count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
    FROM (
        SELECT unnest([NULL] || types) AS from_type, unnest(types || [NULL]) AS to_type FROM paths
    )
    GROUP BY from_type, to_type"""

ABANDONED_CARTS = """
    SELECT *, (
        SELECT min(event_timestamp) FROM shop_events AS later
        WHERE event_type = 'purchase' AND later.user_id = cart.user_id
            AND later.product_id = cart.product_id
            AND later.session_id IS DISTINCT FROM cart.session_id
            AND event_timestamp > carted_at AND event_timestamp <= carted_at + INTERVAL 168 HOUR
    ) AS recovered_at
    FROM (
        SELECT session_id, user_id, product_id, max(event_timestamp) AS carted_at,
            max(price) AS cart_price
        FROM shop_events
        ANTI JOIN (FROM shop_events WHERE event_type = 'purchase')
            USING (session_id, user_id, product_id)
        WHERE event_type = 'add_to_cart'
            AND session_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
        GROUP BY ALL
    ) AS cart"""

PURCHASE_ATTRIBUTION = """
    SELECT event_id, user_id, session_id, product_id, price, event_timestamp AS purchased_at,
        viewed_at, view_session_id
    FROM shop_events AS sale
    LEFT JOIN LATERAL (
        SELECT look.event_timestamp AS viewed_at, look.session_id AS view_session_id
        FROM shop_events AS look
        WHERE look.event_type = 'view' AND look.user_id = sale.user_id
            AND look.product_id = sale.product_id
            AND look.event_timestamp
                BETWEEN sale.event_timestamp - INTERVAL 168 HOUR AND sale.event_timestamp
        ORDER BY viewed_at DESC, view_session_id LIMIT 1
    ) ON true
    WHERE event_type = 'purchase'"""

PRODUCT_FUNNEL = """
    SELECT product_id, count(*) FILTER (contains(types, 'view')) AS view_sessions,
        count(*) FILTER (contains(types, 'add_to_cart')) AS cart_sessions,
        count(*) FILTER (contains(types, 'purchase')) AS purchase_sessions,
        count(*) FILTER (list_has_all(types, ['view', 'purchase'])) AS converted_sessions,
        converted_sessions / nullif(view_sessions, 0) AS conversion_rate
    FROM (
        SELECT product_id, list(event_type) AS types
        FROM shop_events WHERE product_id IS NOT NULL AND session_id IS NOT NULL
        GROUP BY product_id, session_id, user_id
    )
    GROUP BY product_id"""

CO_VIEWED_PRODUCTS = """
    WITH views AS (
        SELECT DISTINCT [session_id, user_id] AS session, product_id FROM shop_events
        WHERE event_type = 'view' AND session_id IS NOT NULL AND product_id IS NOT NULL
    ),
    pairs AS (
        SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_sessions
        FROM views AS a JOIN views AS b ON a.session = b.session AND a.product_id <> b.product_id
        GROUP BY ALL HAVING count(*) >= 2
    )
    SELECT product_id, other_product_id,
        rank() OVER (PARTITION BY product_id ORDER BY -shared_sessions, other_product_id)::INT
            AS pair_rank,
        shared_sessions, shared_sessions / sessions AS confidence
    FROM pairs
    JOIN (SELECT product_id, count(*) AS sessions FROM views GROUP BY ALL) USING (product_id)
    QUALIFY pair_rank <= 5"""

PRODUCT_HISTORY = """
    WITH days AS (
        SELECT DISTINCT ON (product_id, day) product_id, event_timestamp::DATE AS day, product_name,
            price, sum(count(*)) OVER (PARTITION BY product_id, day) AS event_rows
        FROM shop_events
        WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND event_timestamp IS NOT NULL
            AND isfinite(price) AND price > 0
        GROUP BY product_id, day, product_name, price ORDER BY count(*) DESC, product_name, price
    ),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day)
            - row_number() OVER (PARTITION BY product_id, product_name, price ORDER BY day) AS run
        FROM days
    )
    SELECT product_id, (row_number() OVER later)::INT AS version, product_name, price,
        min(day) AS valid_from, lead(min(day)) OVER later AS valid_to,
        sum(event_rows)::BIGINT AS event_rows
    FROM runs GROUP BY product_id, product_name, price, run
    WINDOW later AS (PARTITION BY product_id ORDER BY min(day))"""
