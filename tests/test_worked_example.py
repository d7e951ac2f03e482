"""Test marts, anomaly rules and checks against hand-computed results for 15 synthetic messages."""

import json
from datetime import datetime

import pytest

from shoptrail.operators import anomalies, checks, messages, reports, users
from shoptrail.operators.sessions import combine_sessions, fct_sessions
from shoptrail.operators.staging import stg_events
from tests.support import (
    Event,
    assert_same_rows,
    make_events_df,
    make_df,
    make_messages_df,
    make_raw_df,
    collect_rows,
)

KEYS = (
    "event_id",
    "user_id",
    "event_type",
    "product_name",
    "price",
    "timestamp",
    "session_id",
)
SENT_EVENTS = [
    ("e1", "u1", "view", "Lamp", 20.0, "2024-01-01T10:00:00.900000", "s1"),
    ("e2", "u1", "add_to_cart", "Lamp", 20.0, "2024-01-01T10:00:02", "s1"),
    ("e3", "u1", "purchase", "Kettle", 35.5, "2024-01-01T10:00:03.100000", "s1"),
    ("e4", "u1", "view", "Kettle", 35.5, "2024-01-01T11:00:00.100000", "s2"),
    ("e5", "u1", "purchase", "Kettle", 35.5, "2024-01-01T11:00:02.900000", "s2"),
    ("e5", "u1", "purchase", "Kettle", 35.5, "2024-01-01T11:00:02.900000", "s2"),
    ("e6", "u1", "purchase", "Lamp", None, "2024-01-01T12:00:00", "s3"),
    ("e7", "u2", "view", "Mug", 8.0, "2024-01-01T13:00:00", "s4"),
    ("e8", "u2", "view", "Desk", 120.0, "2024-01-01T13:00:30", "s4"),
    ("e9", "u2", "add_to_cart", "Mug", 8.0, "2024-01-01T14:00:00", "s5"),
    ("e10", "u3", None, "Mug", 8.0, "2024-01-01T15:00:00", "s6"),
    ("e11", "u3", "view", "Mug", 8.0, "2024-01-01T16:00:00"),
]
PAYLOADS = [
    *(json.dumps(dict(zip(KEYS, row))) for row in SENT_EVENTS),
    *['{"probe": 1}'] * 2,
    "not json",
]


@pytest.fixture(scope="module")
def raw(spark):
    decoded_df = messages.decode_events(
        make_messages_df(spark, [text.encode() for text in PAYLOADS])
    )
    readable_rows = collect_rows(
        decoded_df.filter(messages.is_readable()).select(messages.raw_text())
    )
    return make_raw_df(spark, [text for (text,) in readable_rows])


@pytest.fixture(scope="module")
def sessions(raw):
    return fct_sessions(stg_events(raw))


@pytest.fixture(scope="module")
def user_mart(raw, sessions):
    return users.fct_users(sessions, stg_events(raw))


def test_row_counts(raw):
    assert (raw.count(), stg_events(raw).count()) == (14, 12)


def test_session_mart(sessions):
    assert_same_rows(
        collect_rows(sessions.drop("session_start", "session_end")),
        [
            ("s1", "u1", "Lamp", "Kettle", 1, 1, 1, 35.5, 3, 3),
            ("s2", "u1", "Kettle", "Kettle", 1, 0, 1, 71.0, 2, 3),
            ("s3", "u1", None, "Lamp", 0, 0, 1, 0.0, 0, 1),
            ("s4", "u2", "Mug", None, 1, 0, 0, 0.0, 30, 2),
            ("s5", "u2", None, None, 0, 1, 0, 0.0, 0, 1),
            ("s6", "u3", None, None, 0, 0, 0, 0.0, 0, 1),
            (None, "u3", "Mug", None, 1, 0, 0, 0.0, 0, 1),
        ],
    )


def test_combined_partial_sessions_match_full_aggregation(raw, sessions):
    events_df = stg_events(raw)
    is_low_price = events_df["price"].eqNullSafe(20.0) | events_df["price"].eqNullSafe(
        8.0
    )
    partial_df = fct_sessions(events_df.filter(is_low_price)).union(
        fct_sessions(events_df.filter(~is_low_price))
    )
    assert_same_rows(collect_rows(combine_sessions(partial_df)), collect_rows(sessions))


def test_user_mart(user_mart):
    def make_timestamp(hour, micros=0):
        return datetime(2024, 1, 1, hour, microsecond=micros)

    assert_same_rows(
        collect_rows(user_mart),
        [
            (
                "u1",
                3,
                2,
                1,
                3,
                106.5,
                1.0,
                "Kettle",
                1,
                make_timestamp(10, 900_000),
                make_timestamp(12),
            ),
            (
                "u2",
                2,
                1,
                1,
                0,
                0.0,
                0.0,
                "Desk",
                1,
                make_timestamp(13),
                make_timestamp(14),
            ),
            (
                "u3",
                1,
                1,
                0,
                0,
                0.0,
                0.0,
                "Mug",
                1,
                make_timestamp(15),
                make_timestamp(16),
            ),
        ],
    )


def test_kpis_and_conversion_funnel(sessions):
    summary_df = reports.kpi_summary(sessions)
    assert collect_rows(summary_df) == [(7, 4, 2, 3, 106.5, 150.0)]
    card_texts = [
        text for (text,) in collect_rows(reports.kpi_cards(summary_df), "text")
    ]
    assert card_texts == ["7", "2", "3", "150.0%", "$106"]
    assert collect_rows(reports.conversion_funnel(sessions)) == [
        (1, "Viewed", 4, 100.0),
        (2, "Added to Cart", 2, 50.0),
        (3, "Purchased", 3, 75.0),
    ]


def test_anomaly_rules_with_default_thresholds(sessions, user_mart):
    assert_same_rows(
        collect_rows(
            anomalies.apply_anomaly_rules(sessions, user_mart),
            "session_id",
            "user_id",
            "details",
        ),
        [
            ("s2", "u1", "Session went from view to purchase in 2 seconds"),
            ("s3", "u1", "Session went from view to purchase in 0 seconds"),
            (None, "u1", "User purchased in all 3 of their sessions (100% conversion)"),
        ],
    )


def test_anomaly_rules_with_custom_thresholds(sessions, user_mart):
    thresholds = anomalies.Thresholds(max_seconds=0, sigmas=0.5, min_sessions=4)
    assert_same_rows(
        collect_rows(
            anomalies.apply_anomaly_rules(sessions, user_mart, thresholds),
            "session_id",
            "anomaly_type",
        ),
        [("s3", anomalies.FAST_PURCHASE), (None, anomalies.HIGH_ACTIVITY)],
    )


def test_data_quality_checks(spark, raw, sessions):
    intents_df = make_df(spark, [("unclassified",)] * 3, "intent string")
    assert [
        row[1:] for row in collect_rows(checks.run_checks(raw, sessions, intents_df))
    ] == [
        ("FAIL", 3, "3 raw events missing event_type or session_id"),
        ("FAIL", 2, "2 duplicate event_id(s) found"),
        ("PASS", 0, "All session durations are valid"),
        ("PASS", 3, "3 unclassified sessions (within normal range)"),
    ]


def test_checks_fail_on_negative_duration_and_excess_unclassified_intents(spark):
    durations_df = make_df(
        spark, [(-1,), (0,), (None,)], "session_duration_seconds bigint"
    )
    result_df = checks.check_negative_duration(durations_df)
    assert collect_rows(result_df, "status", "violations") == [("FAIL", 1)]
    intents_df = make_df(spark, [("unclassified",)] * 4, "intent string")
    assert collect_rows(checks.check_unclassified_intents(intents_df), "status") == [
        ("FAIL",)
    ]
    assert collect_rows(
        checks.check_unclassified_intents(intents_df, tolerance=4), "status"
    ) == [("PASS",)]


def test_only_declared_column_tests_run(spark):
    models = {"m": make_df(spark, [(1,), (1,), (1,), (None,), (None,)], "id int")}
    column_tests = [
        checks.ColumnTests("m", "id", (test,)) for test in ("unique", "not_null")
    ]
    assert collect_rows(
        checks.run_column_tests(column_tests, models.get), "test_name", "failures"
    ) == [
        ("unique", 1),
        ("not_null", 2),
    ]
    with pytest.raises(ValueError, match="positive"):
        checks.run_column_tests(
            [checks.ColumnTests("m", "id", ("positive",))], models.get
        )


def test_perfect_conversion_rule_uses_rounded_purchase_rate(spark):
    events = [
        Event(
            user_id=user_id,
            session_id=str(n),
            event_type="purchase" if n < purchase_count else "view",
        )
        for user_id, purchase_count in (("seldom", 29), ("nearly always", 199))
        for n in range(200)
    ]
    events.append(Event(user_id="no ids", session_id=None, event_type="purchase"))
    measures_df = users.session_measures(fct_sessions(make_events_df(spark, events)))
    assert dict(collect_rows(measures_df, "user_id", "purchase_rate")) == {
        "seldom": 0.15,
        "nearly always": 1.0,
        "no ids": None,
    }
    anomalies_df = anomalies.perfect_conversion_anomalies(measures_df)
    assert collect_rows(anomalies_df, "user_id") == [("nearly always",)]


@pytest.mark.parametrize(
    "counts, flagged", [([1] * 9 + [20], 1), ([20], 0), ([3] * 7, 0)]
)
def test_high_activity_rule_flags_only_outliers(spark, counts, flagged):
    users_df = make_df(
        spark,
        [("u", count) for count in counts],
        "user_id string, total_sessions bigint",
    )
    assert anomalies.high_activity_anomalies(users_df).count() == flagged
