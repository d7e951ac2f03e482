"""Check that operators that partition their work return the same result for any partition size.

The test data would normally fit in a single partition, so these tests reduce bucket widths, block
sizes and thresholds to exercise the code paths used for large datasets.
"""

import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shoptrail.operators import (
    accounts,
    bitmaps,
    browsing,
    distances,
    products,
    timeline,
)
from shoptrail.operators.ranks import exact_quantiles
from shoptrail.operators.relational import make_key_filter
from shoptrail.queries import anomalies_sql, behaviour, behaviour_sql
from shoptrail.sources import files
from shoptrail.sources.tables import scan_table
from tests.support import (
    Event,
    assert_matches_sql,
    assert_same_rows,
    at,
    connect_duckdb,
    make_events_df,
    make_df,
    collect_rows,
    write_sources,
)

POINTS_SCHEMA = "key string, time timestamp_ntz, value bigint"
WIDTHS = [timedelta(seconds=1), timedelta(seconds=7), timedelta(days=1)]


def random_points(seed, size):
    rng = random.Random(seed)
    keys = ["hot", "hot", "a", "b", "c", None]
    return [
        (rng.choice(keys), at(rng.randrange(80) / 2), rng.randrange(3))
        for _ in range(size)
    ]


@pytest.mark.parametrize("width", WIDTHS)
@pytest.mark.parametrize("forward", [False, True])
def test_running_totals(spark, width, forward):
    points = random_points(1, 200)
    rows = [(key, time) for key, time, _ in random_points(2, 100)] + [
        ("hot", None),
        ("new", at(0)),
    ]
    result = timeline.add_running_aggregates(
        make_df(spark, rows, "key string, time timestamp_ntz"),
        make_df(spark, points, POINTS_SCHEMA),
        ["key"],
        F.col("time"),
        F.col("time"),
        {"value": F.sum},
        forward=forward,
        width=width,
    )

    def compute_total(key, time):
        if key is None or time is None:
            return None
        values = [
            v
            for k, t, v in points
            if k == key and (t >= time if forward else t <= time)
        ]
        return sum(values) if values else None

    assert_same_rows(
        collect_rows(result),
        [(key, time, compute_total(key, time)) for key, time in rows],
    )


@pytest.mark.parametrize("width", WIDTHS)
def test_transitions(spark, width):
    points = random_points(3, 400)
    expected = Counter()
    for key in {key for key, _, _ in points}:
        states = [
            state for _, state in sorted((t, v) for k, t, v in points if k == key)
        ]
        expected.update(pairwise([None, *states, None]))
    events_df = make_df(spark, points, POINTS_SCHEMA)
    result = timeline.count_transitions(
        events_df, ["key"], "time", F.col("value"), width
    )
    assert {
        (source, target): n for source, target, n in collect_rows(result)
    } == expected


def test_exact_quantiles_for_small_and_large_groups(spark):
    rng = random.Random(4)
    groups = {
        "one": [5],
        "even": [4, 1, 3, 2],
        "distinct": rng.sample(range(10**9), 60_000),
        "at the limit": rng.sample(range(10**9), 10_000),
        "mostly equal": [rng.choice([7, rng.randrange(1000)]) for _ in range(30_001)],
    }
    probabilities = [Fraction(1, 5), Fraction(1, 2), Fraction(99_999, 100_000)]
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = make_df(spark, rows, "name string, value bigint").repartition(5)
    assert_same_rows(
        collect_rows(exact_quantiles(df, "name", "value", probabilities)),
        [
            (
                name,
                size,
                index,
                sorted_values[math.ceil(q * size) - 1],
                sorted_values[math.floor(q * size)],
            )
            for name, sorted_values, size in (
                (n, sorted(v), len(v)) for n, v in groups.items()
            )
            for index, q in enumerate(probabilities)
        ],
    )


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_key_filter_with_and_without_broadcast(spark, limit):
    points = random_points(5, 50)
    keys_df = make_df(spark, [("a",), ("a",), (None,)], "key string")
    filtered_df = make_key_filter(keys_df, max_broadcast_bytes=limit)(
        make_df(spark, points, POINTS_SCHEMA)
    )
    assert_same_rows(
        collect_rows(filtered_df),
        [point for point in points if point[0] in ("a", None)],
    )


@pytest.mark.parametrize("long_session", [2, 4, 16])
def test_co_views_are_independent_of_long_session_threshold(
    spark, data_dir, long_session
):
    events_df = scan_table(spark, data_dir, "shop_events")
    result = products.co_viewed_products(events_df, long_session=long_session)
    assert_matches_sql(result, data_dir, behaviour_sql.CO_VIEWED_PRODUCTS)


def test_co_views_with_many_long_sessions_of_varying_size(spark, tmp_path):
    rng = random.Random(9)
    sizes = [rng.randint(70, 190) for _ in range(80)] + [
        rng.randint(2, 6) for _ in range(300)
    ]
    baskets = [rng.sample(range(200), size) for size in sizes]
    views = [
        (str(n), "u", str(product))
        for n, basket in enumerate(baskets)
        for product in basket
    ]
    events = [
        Event(session_id=session, product_id=product) for session, _, product in views
    ]
    data_dir = write_sources(tmp_path, shop_events=events)
    result = products.co_viewed_products(
        make_events_df(spark, events), products_per_block=50
    )
    assert_matches_sql(result, data_dir, behaviour_sql.CO_VIEWED_PRODUCTS)

    bitmaps_df = bitmaps.build_session_bitmaps(
        make_df(spark, views, "session_id string, user_id string, product_id string")
    )
    assert (
        bitmaps.find_top_cooccurrences(
            bitmaps_df, bitmaps_df, n=5, block_size=50
        ).count()
        <= 200 * 5 * 4
    )


@pytest.fixture(scope="module")
def tangle_dir(spark, tmp_path_factory):
    """Write an account graph with a long chain, a session with many users, a cycle and pairs."""
    users = [f"u{n}" for n in random.Random(6).sample(range(1000), 100)]
    groups = [
        *pairwise(users[:40]),
        users[40:70],
        *pairwise([*users[70:76], users[70]]),
        *zip(users[76:96:2], users[77:96:2]),
        *zip(users[96:]),
    ]
    events = [
        Event(session_id=f"u{n}", user_id=u)
        for n, group in enumerate(groups)
        for u in group
    ]
    flagged_users = [
        *users[2:40:4],
        *users[41:43],
        users[72],
        users[76],
        users[99],
        "absent",
    ]
    return write_sources(
        tmp_path_factory.mktemp("tangle"),
        shop_events=events,
        session_anomalies=[
            (None, user, "type", "reason", at(0)) for user in flagged_users
        ],
    )


@pytest.mark.parametrize("edges_per_task", [12, 1000])
def test_linked_accounts(spark, tangle_dir, edges_per_task):
    result = accounts.linked_accounts(
        scan_table(spark, tangle_dir, "shop_events"), edges_per_task
    )
    assert_matches_sql(result, tangle_dir, anomalies_sql.LINKED_ACCOUNTS)


def test_flag_proximity(spark, tangle_dir):
    tables = (
        scan_table(spark, tangle_dir, name)
        for name in ("shop_events", "session_anomalies")
    )
    assert_matches_sql(
        accounts.flag_proximity(*tables), tangle_dir, anomalies_sql.FLAG_PROXIMITY
    )


@pytest.fixture
def saves(monkeypatch):
    """Record the output path of each DataFrameWriter.parquet call made during a test."""
    original_parquet = DataFrameWriter.parquet
    written_paths = []

    def record_write(writer, path):
        written_paths.append(path)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_paths


def test_flag_proximity_on_long_chain_takes_logarithmic_iterations(spark, saves):
    users = [f"u{n}" for n in random.Random(7).sample(range(10_000), 500)]
    edges = [*pairwise(users), *pairwise("abcda")]
    events = [
        Event(session_id=str(n), user_id=user)
        for n, edge in enumerate(edges)
        for user in edge
    ]
    flagged_df = make_df(spark, [users[:1]], "user_id string")
    result = accounts.flag_proximity(make_events_df(spark, events), flagged_df)
    assert_same_rows(
        collect_rows(result),
        [(user, hops, users[0]) for hops, user in enumerate(users)],
    )
    assert len(saves) <= math.log2(len(users)) + 8
    assert sum(bool(files.glob(spark, path)) for path in saves) <= 4


def test_nearest_sources_on_weighted_path_with_leaf_nodes(spark, monkeypatch):
    monkeypatch.setattr(distances, "_FRONTIERS_PER_MERGE", 2)
    edges = (
        [(n, n + 1, 1) for n in range(8)]
        + [(n, n + 100, 5) for n in range(9)]
        + [(0, 4, 9)]
    )
    result = distances.find_nearest_sources(
        make_df(spark, edges, "node int, neighbour int, length int"),
        make_df(spark, [(0,), (8,)], "node int"),
    )
    path_rows = [(n, *min((n, 0), (8 - n, 8))) for n in range(9)]
    assert_same_rows(
        collect_rows(result), path_rows + [(n + 100, d + 5, s) for n, d, s in path_rows]
    )


def reference_cart_probabilities(data_dir):
    views = connect_duckdb(data_dir).sql("""
        SELECT product_id, lead(event_type) OVER visit, lead(product_id) OVER visit
        FROM shop_events
        WHERE event_type IN ('view', 'add_to_cart') AND session_id IS NOT NULL
            AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
        WINDOW visit AS (
            PARTITION BY session_id, user_id ORDER BY event_timestamp, event_type DESC, product_id
        )
        QUALIFY event_type = 'view'""")
    transitions = views.fetchall()
    index = {
        product: n
        for n, product in enumerate({transition[0] for transition in transitions})
    }
    view_counts, cart_counts = np.zeros((2, len(index)), int)
    transition_counts = np.zeros((len(index), len(index)))
    for product, next_type, next_product in transitions:
        view_counts[index[product]] += 1
        cart_counts[index[product]] += next_type == "add_to_cart"
        if next_type == "view":
            transition_counts[index[product], index[next_product]] += 1
    probabilities = np.linalg.solve(
        np.diag(view_counts) - transition_counts, cart_counts
    )
    return list(
        zip(index, view_counts.tolist(), cart_counts.tolist(), probabilities.tolist())
    )


def test_cart_probability_matches_reference(spark, data_dir):
    result = behaviour.product_cart_chance(spark, data_dir)
    assert_same_rows(collect_rows(result), reference_cart_probabilities(data_dir))


def test_cart_probability_after_many_view_cycles(spark):
    events = [Event(product_id="ab"[n % 2], event_timestamp=at(n)) for n in range(4000)]
    events.append(Event(event_type="add_to_cart", event_timestamp=at(4000)))
    events.append(Event(session_id="other", product_id="c"))
    assert_same_rows(
        collect_rows(browsing.product_cart_chance(make_events_df(spark, events))),
        [("a", 2000, 0, 1.0), ("b", 2000, 1, 1.0), ("c", 1, 0, 0.0)],
    )


def test_cart_probability_on_long_random_walk_and_chain_takes_few_iterations(
    spark, saves
):
    pages = random.Random(8).choices(range(10), k=3000) + list(range(10, 300))
    events = [
        Event(product_id=str(page), event_timestamp=at(n))
        for n, page in enumerate(pages)
    ]
    events.append(Event(event_type="add_to_cart", event_timestamp=at(len(pages))))
    result = browsing.product_cart_chance(make_events_df(spark, events))
    assert_same_rows(collect_rows(result, "cart_chance"), [(1.0,)] * 300)
    assert len(saves) <= 25
    assert sum(bool(files.glob(spark, path)) for path in saves) <= 3
