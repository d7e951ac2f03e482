"""DuckDB SQL equivalents of the ``intents`` queries. Free-form text columns are excluded."""

from shoptrail.queries.marts_sql import FCT_SESSIONS
from shoptrail.queries.shared_sql import OUTCOME, with_json_fields

STUB_INTENT = """
    CASE WHEN purchased = 1 OR added_to_cart = 1 AND session_duration_seconds >= 300
            THEN 'ready_to_buy'
        WHEN added_to_cart = 1 THEN 'abandoned_cart'
        WHEN viewed = 1 AND session_duration_seconds BETWEEN 1 AND 299 THEN 'comparison_shopping'
        ELSE 'browsing' END"""

LATEST_LABELS = """
    SELECT DISTINCT ON (session_id) * FROM session_intent ORDER BY classified_at DESC, intent"""

PENDING_SESSIONS = f"""
    SELECT session_id, user_id, viewed, added_to_cart, purchased, viewed_product, purchased_product,
        session_duration_seconds
    FROM ({FCT_SESSIONS}) ANTI JOIN session_intent USING (session_id)"""

NEXT_INTENT_BATCH = f"""
    {PENDING_SESSIONS} WHERE session_id IS NOT NULL ORDER BY session_id, user_id LIMIT 20"""

SESSION_TEXTS = f"""
    SELECT session_id, user_id,
        printf('%s (%s)', ['No', 'Yes'][viewed + 1], ifnull(viewed_product, 'None')) AS viewed_text,
        ['No', 'Yes'][added_to_cart + 1] AS cart_text,
        printf('%s (%s)', ['No', 'Yes'][purchased + 1], ifnull(purchased_product, 'None'))
            AS purchased_text,
        ifnull(session_duration_seconds::VARCHAR, 'None') || ' seconds' AS duration_text
    FROM ({FCT_SESSIONS})"""

NEW_LABELS = f"""
    SELECT session_id, user_id, {STUB_INTENT} AS intent
    FROM ({PENDING_SESSIONS}) WHERE session_id IS NOT NULL"""

_STRIPPED_REPLIES = r"""
    SELECT *, regexp_replace(
        coalesce(reply, ''), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
    ) AS stripped
    FROM model_replies"""

PARSED_REPLIES = f"""
    SELECT reply_id, session_id,
        fields['intent'] IS NOT NULL AND fields['reasoning'] IS NOT NULL AS parsed,
        if(parsed, fields['intent'] ->> '$', 'unclassified') AS intent,
        if(parsed, fields['reasoning'] ->> '$',
            'Could not parse model response: ' || left(stripped, 100)) AS reasoning
    FROM ({with_json_fields(_STRIPPED_REPLIES, "stripped")})"""

LOG_WITH_REPLIES = f"""
    SELECT session_id, intent, reasoning, false AS stamped_now FROM session_intent
    UNION ALL SELECT session_id, intent, reasoning, true FROM ({PARSED_REPLIES})"""

CURRENT_INTENTS = f"""
    SELECT DISTINCT ON (session_id) *
    FROM (
        SELECT session_id, intent, reasoning, classified_at, 'log' AS origin FROM session_intent
        UNION ALL
        SELECT answer.session_id, intent, reasoning, replied_at, 'reply'
        FROM ({PARSED_REPLIES}) AS answer JOIN model_replies USING (reply_id)
    )
    WHERE session_id IS NOT NULL
    ORDER BY
        (intent IN ('browsing', 'comparison_shopping', 'abandoned_cart', 'ready_to_buy'))
            IS NOT TRUE,
        classified_at DESC, origin, intent, reasoning"""

RELABELLED_SESSIONS = f"""
    SELECT late.*, {STUB_INTENT} AS new_intent,
        old_intent IS DISTINCT FROM new_intent AS changed
    FROM (
        SELECT session_id, user_id, classified_at, count(*) AS late_events, intent AS old_intent
        FROM shop_events JOIN ({LATEST_LABELS}) USING (session_id)
        WHERE loaded_at > classified_at GROUP BY ALL
    ) AS late
    JOIN ({FCT_SESSIONS}) AS mart
        ON mart.session_id = late.session_id AND mart.user_id IS NOT DISTINCT FROM late.user_id"""

INTENT_LABEL_AUDIT = f"""
    SELECT intent, outcome, count(*) AS label_count,
        count(*) / sum(count(*)) OVER (PARTITION BY intent) AS share_of_intent,
        CASE WHEN intent IN ('browsing', 'comparison_shopping') THEN outcome = 'viewed'
            WHEN intent = 'abandoned_cart' THEN outcome = 'carted'
            WHEN intent = 'ready_to_buy' THEN outcome IN ('carted', 'purchased')
            ELSE false END AS plausible
    FROM (
        SELECT intent, coalesce({OUTCOME}, 'no_session') AS outcome
        FROM session_intent LEFT JOIN ({FCT_SESSIONS}) USING (session_id)
    )
    GROUP BY intent, outcome"""

INTENT_OUTCOMES = f"""
    SELECT intent, count(*) AS sessions, count(*) FILTER (followed) AS followed_sessions,
        followed_sessions / sessions AS follow_rate
    FROM (
        SELECT intent, EXISTS (
            FROM shop_events AS later
            WHERE later.user_id = mart.user_id AND later.event_type = 'purchase'
                AND later.event_timestamp > session_end
                AND later.event_timestamp <= session_end + INTERVAL 168 HOUR
        ) AS followed
        FROM ({FCT_SESSIONS}) AS mart JOIN ({LATEST_LABELS}) USING (session_id)
        WHERE user_id IS NOT NULL AND session_end IS NOT NULL
    )
    GROUP BY intent"""
