"""DuckDB reference queries for ``anomalies``, excluding model-generated explanations."""

from shoptrail.queries.marts_sql import FCT_SESSIONS, FCT_USERS, USER_TOTALS
from shoptrail.queries.shared_sql import KPI_COLUMNS

FAST_PURCHASE_HITS = f"""
    SELECT session_id, user_id, 'Superhuman session speed' AS anomaly_type,
        printf('Session went from view to purchase in %d seconds', session_duration_seconds)
            AS details
    FROM ({FCT_SESSIONS}) WHERE purchased = 1 AND session_duration_seconds <= 2"""

HIGH_ACTIVITY_HITS = f"""
    SELECT NULL::VARCHAR AS session_id, user_id, 'Abnormally high session count' AS anomaly_type,
        printf('User has %d sessions, far above the average', total_sessions) AS details
    FROM ({USER_TOTALS})
    QUALIFY total_sessions > avg(total_sessions) OVER () + 2 * stddev_samp(total_sessions) OVER ()
"""

PERFECT_CONVERSION_HITS = f"""
    SELECT NULL::VARCHAR AS session_id, user_id, 'Perfect conversion rate' AS anomaly_type,
        printf('User purchased in all %d of their sessions (100%% conversion)', total_sessions)
            AS details
    FROM ({FCT_USERS}) WHERE purchase_rate = 1 AND total_sessions >= 3"""

RULE_HITS = " UNION ALL ".join(
    [FAST_PURCHASE_HITS, HIGH_ACTIVITY_HITS, PERFECT_CONVERSION_HITS]
)

NEW_HITS = f"""
    SELECT * FROM ({RULE_HITS}) AS hit
    ANTI JOIN session_anomalies AS flag
        ON hit.session_id IS NOT DISTINCT FROM flag.session_id
        AND hit.user_id IS NOT DISTINCT FROM flag.user_id
        AND hit.anomaly_type = flag.anomaly_type"""

DISTINCT_FINDINGS = f"""
    SELECT anomaly_type, details, count(*) AS hits, count(DISTINCT user_id) AS users
    FROM ({RULE_HITS}) GROUP BY ALL"""

FOLDED_ANOMALY_LOG = """
    SELECT session_id, user_id, anomaly_type, count(*) AS times_flagged,
        min(flagged_at) AS first_flagged_at, max(flagged_at) AS last_flagged_at,
        first(ai_reasoning ORDER BY flagged_at DESC, ai_reasoning) AS ai_reasoning
    FROM session_anomalies GROUP BY ALL"""

KPIS_BY_FLAG_STATUS = f"""
    SELECT flag_status, {KPI_COLUMNS}
    FROM (
        SELECT *,
            CASE WHEN user_id IN (SELECT user_id FROM session_anomalies WHERE session_id IS NULL)
                    THEN 'user_flagged'
                WHEN session_id IN (SELECT session_id FROM session_anomalies) THEN 'session_flagged'
                ELSE 'clean' END AS flag_status
        FROM ({FCT_SESSIONS})
    )
    GROUP BY flag_status"""

ACTIVITY_RULE_BY_DAY = """
    WITH counts AS (
        SELECT load_date, user_id, count(DISTINCT session_id) AS sessions
        FROM (SELECT DISTINCT loaded_at::DATE AS load_date FROM shop_events)
        JOIN shop_events ON loaded_at::DATE <= load_date
        GROUP BY ALL
    ),
    days AS (
        SELECT load_date, count(*) AS users, avg(sessions) AS mean_sessions,
            avg(sessions) + 2 * stddev_samp(sessions) AS threshold
        FROM counts GROUP BY ALL
    )
    SELECT days.*, count(*) FILTER (sessions > threshold) AS flagged_users
    FROM days JOIN counts USING (load_date) GROUP BY ALL"""

ITERATIVE_OUTLIERS = f"""
    WITH RECURSIVE passes AS (
        SELECT user_id, total_sessions, 0 AS flagged_round, 'infinity'::DOUBLE AS threshold,
            true AS go_on
        FROM ({USER_TOTALS}) WHERE user_id IS NOT NULL
        UNION ALL
        SELECT user_id, total_sessions, flagged_round + 1, fence, most > fence
        FROM (
            SELECT *, max(total_sessions) OVER () AS most,
                avg(total_sessions) OVER () + 3 * stddev_samp(total_sessions) OVER () AS fence
            FROM passes WHERE go_on AND total_sessions <= threshold
        )
    )
    SELECT * EXCLUDE (go_on) FROM passes WHERE total_sessions > threshold"""

TRAFFIC_SPIKES = """
    WITH timed AS (
        SELECT date_trunc('hour', event_timestamp) AS hour_start, user_id
        FROM shop_events WHERE event_timestamp IS NOT NULL
    ),
    hours AS (
        SELECT hour_start, count(*) AS event_rows,
            avg(count(*)) OVER peers + 2 * stddev_samp(count(*)) OVER peers AS threshold
        FROM timed GROUP BY hour_start WINDOW peers AS (PARTITION BY hour(hour_start))
    ),
    busiest AS (
        SELECT DISTINCT ON (hour_start) hour_start, user_id AS top_user_id,
            count(*) AS top_user_rows
        FROM timed WHERE user_id IS NOT NULL GROUP BY ALL ORDER BY top_user_rows DESC, top_user_id
    )
    SELECT * FROM hours LEFT JOIN busiest USING (hour_start) WHERE event_rows > threshold"""

# All pairs of users connected through shared sessions, with their shortest path length.
_ACCOUNT_PATHS = """
    WITH RECURSIVE members AS (
        SELECT DISTINCT session_id, user_id FROM shop_events WHERE user_id IS NOT NULL
    ),
    links AS (
        SELECT DISTINCT a.user_id AS here, b.user_id AS there
        FROM members AS a JOIN members AS b USING (session_id)
    ),
    chains(origin, user_id, hops) USING KEY (origin, user_id) AS (
        SELECT DISTINCT user_id, user_id, 0 FROM members
        UNION ALL
        SELECT DISTINCT chains.origin, there, chains.hops + 1
        FROM chains JOIN links ON chains.user_id = here
        ANTI JOIN recurring.chains AS seen ON seen.origin = chains.origin AND seen.user_id = there
    )
    SELECT * FROM chains"""

LINKED_ACCOUNTS = f"""
    SELECT user_id, min(origin) AS group_id, count(*) AS group_size FROM ({_ACCOUNT_PATHS}) GROUP BY ALL"""

FLAG_PROXIMITY = f"""
    SELECT DISTINCT ON (user_id) user_id, hops, origin AS nearest_flagged_user
    FROM ({_ACCOUNT_PATHS}) WHERE origin IN (SELECT user_id FROM session_anomalies)
    ORDER BY hops, origin"""
