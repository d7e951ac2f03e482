"""Check that sketch estimates match the exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import sketches
from shoptrail.queries import estimates
from shoptrail.queries.marts_sql import FCT_SESSIONS
from shoptrail.queries.shared_sql import OUTCOME
from tests.support import connect_duckdb, collect_rows


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(quantiles, probabilities, values):
    sorted_values = sorted(values)
    rank_error = 0.002 * len(values) + 1
    assert list(quantiles) == sorted(quantiles)
    for value, q in zip(quantiles, probabilities, strict=True):
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        assert (
            min_rank <= max_rank
            and min_rank - rank_error <= q * len(values) <= max_rank + rank_error
        )


def test_active_users(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT event_timestamp::DATE, list(user_id) FROM shop_events
        WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL""")
    users_by_day = dict(exact.fetchall())
    result = collect_rows(estimates.approx_active_users(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (day, len(users_by_day[day])) for day in users_by_day
    )
    for day, _, *counts in result:
        for window_days, count in zip((1, 7, 28), counts, strict=True):
            active_users = {
                u
                for d in users_by_day
                if 0 <= (day - d).days < window_days
                for u in users_by_day[d]
            }
            assert count == pytest.approx(len(active_users), rel=0.05, abs=2)


def test_session_quantiles(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT {OUTCOME}, list(session_duration_seconds) FROM ({FCT_SESSIONS})
        WHERE session_start IS NOT NULL GROUP BY ALL""")
    durations = dict(exact.fetchall())
    result = collect_rows(estimates.approx_session_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (k, len(v)) for k, v in durations.items()
    )
    for outcome, _, *quantiles in result:
        assert_quantiles(quantiles, (0.05, 0.5, 0.9, 0.99), durations[outcome])


def test_load_lag(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT loaded_at::DATE, list(epoch_us(loaded_at) - epoch_us(event_timestamp))
        FROM shop_events WHERE event_timestamp IS NOT NULL GROUP BY ALL""")
    lags = dict(exact.fetchall())
    result = collect_rows(estimates.approx_load_lag(spark, data_dir))
    assert sorted(row[:3] for row in result) == sorted(
        (k, len(v), max(v)) for k, v in lags.items()
    )
    for day, _, _, *quantiles in result:
        assert_quantiles(quantiles, (0.5, 0.95, 0.99), lags[day])


def test_heavy_hitters(spark, data_dir):
    connection = connect_duckdb(data_dir)
    [(total,)] = connection.sql("SELECT count(*) FROM shop_events").fetchall()
    exact = connection.sql("""
        SELECT dimension, item, count(*)
        FROM shop_events UNPIVOT (item FOR dimension IN (user_id, session_id, product_id))
        GROUP BY ALL""")
    counts = {(dimension, item): count for dimension, item, count in exact.fetchall()}
    result = collect_rows(estimates.approx_heavy_hitters(spark, data_dir))
    reported_keys = {row[:2] for row in result}
    assert len(reported_keys) == len(result)
    assert reported_keys >= {
        key for key, count in counts.items() if count >= 0.005 * total
    }
    for dimension, item, estimate, reported_total in result:
        assert reported_total == total and counts[dimension, item] >= 0.004 * total
        assert abs(estimate - counts[dimension, item]) <= 0.001 * total


def test_audience_overlap(spark, data_dir):
    top_products = connect_duckdb(data_dir).sql("""
        SELECT product_id, list(user_id) FROM shop_events
        WHERE event_type = 'view' AND user_id IS NOT NULL AND product_id IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC, product_id LIMIT 20""")
    audiences = {product: set(users) for product, users in top_products.fetchall()}
    result = collect_rows(estimates.approx_audience_overlap(spark, data_dir))
    assert sorted(row[:2] for row in result) == list(combinations(sorted(audiences), 2))
    for a, b, union_size, intersection_size in result:
        exact = len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b])
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[0])
        )
        assert 0 <= intersection_size <= union_size


@pytest.fixture
def crowd(spark):
    """Six days of 100,000 daily users, far above sketch capacity, with 50% next-day retention."""
    return spark.range(600_000, numPartitions=16).selectExpr(
        "CAST(id % 100000 + id DIV 100000 * 50000 AS string) AS user_id",
        "IF(id % 200 = 0, 'at the limit', IF(id % 256 = 1, 'below', STRING(id))) AS session_id",
        "CAST(id DIV 100000 AS string) AS product_id",
        "'view' AS event_type",
        "CAST(DATE '2025-03-01' + INT(id DIV 100000) AS timestamp_ntz) AS event_timestamp",
    )


def test_active_users_above_sketch_capacity(crowd):
    daily_df = sketches.approx_active_users(crowd).orderBy("event_date")
    for day_index, counts in enumerate(collect_rows(daily_df, "users_1d", "users_7d")):
        assert counts == pytest.approx(
            (100_000, 100_000 + 50_000 * day_index), rel=0.03
        )


def test_audience_overlap_above_sketch_capacity(crowd):
    for a, b, union_size, intersection_size in collect_rows(
        sketches.approx_audience_overlap(crowd)
    ):
        exact = 50_000 if int(b) - int(a) == 1 else 0
        assert (union_size, intersection_size) == pytest.approx(
            (200_000 - exact, exact), abs=5000
        )


def test_heavy_hitters_above_sketch_capacity(crowd):
    sessions_df = sketches.approx_heavy_hitters(crowd).filter(
        F.col("dimension") == "session_id"
    )
    assert collect_rows(sessions_df, "item", "estimated_rows") == [
        ("at the limit", pytest.approx(3000, abs=600))
    ]
