"""Tests comparing timestamp, numeric and string expressions with their Python equivalents."""

import statistics
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from math import floor

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.functions import clock
from shoptrail.functions.numbers import (
    money_sum,
    rounded_ratio,
    square,
    upper_sigma_threshold,
)
from shoptrail.functions.text import strip
from shoptrail.operators.customers import customer_value_scores
from tests.support import Event, make_events_df, make_df, collect_rows

DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 0, 900_000)
DST_OVERLAP_TIME = datetime(2025, 11, 2, 1, 30, 3, 100_000)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(st.datetimes(), st.datetimes()), min_size=20, max_size=40))
@example([(DST_GAP_TIME, DST_OVERLAP_TIME), (datetime.max, datetime.min)])
def test_time_arithmetic_ignores_session_timezone(spark, pairs):
    a, b = F.col("a"), F.col("b")
    result = make_df(spark, pairs, "a timestamp_ntz, b timestamp_ntz").select(
        clock.second_boundaries_between(a, b),
        clock.micros_between(a, b),
        clock.time_bucket_start(a, clock.HOUR),
        clock.format_iso_timestamp(a),
        clock.parse_iso_timestamp(clock.format_iso_timestamp(a)),
        clock.to_utc_ntz(F.timestamp_micros(clock.epoch_micros(a))),
    )
    assert collect_rows(result) == [
        (
            (end.replace(microsecond=0) - start.replace(microsecond=0))
            // timedelta(seconds=1),
            (end - start) // clock.MICROSECOND,
            start.replace(minute=0, second=0, microsecond=0),
            start.isoformat(),
            start,
            start,
        )
        for start, end in pairs
    ]


def test_utc_now_returns_current_utc_time(spark):
    timestamp = spark.range(1).select(clock.utc_now()).first()[0]
    assert (
        abs(timestamp.replace(tzinfo=timezone.utc) - datetime.now(timezone.utc))
        < clock.MINUTE
    )


@pytest.mark.parametrize(
    "amounts, total",
    [
        ([0.1] * 1000 + [19.99, -0.3], 119.69),
        ([0.125, 1.0, None], 1.125),
        ([1e307, 1.0], 1e307),
        ([float("inf"), 1.0], float("inf")),
        ([None], 0.0),
    ],
)
def test_money_sum_is_exact(spark, amounts, total):
    assert (
        make_df(spark, zip(amounts), "price double").agg(money_sum("price")).first()[0]
        == total
    )


def test_customer_spend_includes_extreme_prices(spark):
    prices = {"a": 2e16, "b": 1e300, "c": -0.005}
    events = [
        Event(user_id=user, event_type="purchase", price=p)
        for user, p in prices.items()
    ]
    scores = customer_value_scores(make_events_df(spark, events))
    spend_by_user = dict(collect_rows(scores, "user_id", "spend_cents"))
    assert spend_by_user == {"a": 2 * 10**18, "b": 2**63 - 1, "c": -1}


def test_ratios_round_half_up_exactly(spark):
    pairs = [(num, denom) for denom in (1, 3, 8, 200) for num in range(210)] + [(1, 0)]
    ratio = rounded_ratio(F.col("part"), F.col("whole"), places=2)
    assert collect_rows(
        make_df(spark, pairs, "part bigint, whole bigint").select(ratio)
    ) == [
        (floor(Fraction(100 * num, denom) + Fraction(1, 2)) / 100 if denom else None,)
        for num, denom in pairs
    ]


@pytest.mark.parametrize(
    "counts", [[7], [3] * 11, [1] * 9 + [20], range(10**12, 10**12 + 3)]
)
def test_upper_sigma_threshold(spark, counts):
    n = F.col("n")
    threshold_df = make_df(spark, zip(counts), "n bigint").agg(
        upper_sigma_threshold(F.count(n), F.sum(n), F.sum(square(n)), sigmas=2)
    )
    if len(counts) == 1:
        assert threshold_df.first()[0] is None
    else:
        expected = statistics.mean(counts) + 2 * statistics.stdev(counts)
        assert threshold_df.first()[0] == pytest.approx(expected, rel=1e-15)


def test_strip_matches_python_str_strip(spark):
    texts = [" \t\r\n a b \u00a0\u2003\u3000\x1f\x85", "\u200bkept\ufeff", "", "\n"]
    stripped = make_df(spark, zip(texts), "text string").select(strip(F.col("text")))
    assert collect_rows(stripped) == [(text.strip(),) for text in texts]
