"""Tests for the ML models: performance on held-out data and absence of data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.learning import (
    cart_purchase,
    churn,
    intent_labels,
    recommendations,
    user_profiles,
)
from shoptrail.operators.intents import INTENTS
from shoptrail.operators.sessions import fct_sessions
from shoptrail.queries import predictions
from shoptrail.schemas import INTENT_LOG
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
)

CUTOFF = "(SELECT max(loaded_at) - INTERVAL 14 DAY FROM shop_events)"

LOGGED_LABELS = f"""
    SELECT session_id, user_id,
        CASE WHEN intent IS NULL THEN 'unlabelled'
            WHEN classified_at < (SELECT max(classified_at) - INTERVAL 14 DAY FROM session_intent)
            THEN 'train' ELSE 'test' END AS data_split,
        intent AS logged_intent
    FROM (SELECT DISTINCT session_id, user_id FROM shop_events WHERE session_id IS NOT NULL)
    LEFT JOIN (
        SELECT DISTINCT ON (session_id) * FROM session_intent WHERE intent IN {INTENTS}
        ORDER BY classified_at DESC, intent
    ) USING (session_id)"""

CART_SESSIONS = f"""
    SELECT session_id, user_id,
        min(event_timestamp) FILTER (event_type = 'add_to_cart') AS first_cart_at,
        if(min(event_timestamp) FILTER (event_type = 'add_to_cart') < {CUTOFF}, 'train', 'test')
            AS data_split,
        contains(list(event_type), 'purchase')::INT AS purchased
    FROM shop_events WHERE session_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY session_id, user_id HAVING first_cart_at IS NOT NULL"""

CHURNED_USERS = f"""
    SELECT user_id, max(event_timestamp) FILTER (event_timestamp < {CUTOFF}) AS last_event_at,
        (max(event_timestamp) < {CUTOFF})::INT AS churned
    FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id HAVING last_event_at IS NOT NULL"""

USER_FEATURES = """
    SELECT user_id, ln(count(DISTINCT session_id)) AS log_sessions,
        ln(count(*) / count(DISTINCT session_id)) AS log_events,
        count(DISTINCT session_id) FILTER (event_type = 'add_to_cart') / count(DISTINCT session_id)
            AS cart_share,
        count(DISTINCT session_id) FILTER (event_type = 'purchase') / count(DISTINCT session_id)
            AS purchase_share
    FROM shop_events WHERE session_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL"""


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_predicted_intents_beat_majority_class_baseline(spark, data_dir, large_dir):
    result = predictions.learn_intent_labels(spark, data_dir)
    assert_matches_sql(result.drop("predicted_intent"), data_dir, LOGGED_LABELS)
    assert {intent for (intent,) in collect_rows(result, "predicted_intent")} <= set(
        INTENTS
    )
    if data_dir == large_dir:
        held_out = result.where(F.col("data_split") == "test").toPandas()
        accuracy = (held_out["logged_intent"] == held_out["predicted_intent"]).mean()
        assert (
            accuracy
            >= held_out["logged_intent"].value_counts(normalize=True).max() + 0.2
        )


@pytest.mark.parametrize("age_in_days, prediction", [(15, "browsing"), (14, None)])
def test_intent_model_trains_only_on_labels_before_cutoff(
    spark, age_in_days, prediction
):
    log = [("0", "browsing", "", at(days=-age_in_days))]
    log += [(str(n), "ready_to_buy", "", at(0)) for n in range(1, 50)]
    sessions = fct_sessions(
        make_events_df(spark, [Event(session_id=str(n)) for n in range(60)])
    )
    result = intent_labels.predict_intent_labels(
        sessions, make_df(spark, log, INTENT_LOG)
    )
    assert collect_rows(result, "predicted_intent") == [(prediction,)] * 60


def test_purchase_probabilities_meet_auc_and_calibration_targets(
    spark, data_dir, large_dir
):
    result = predictions.predict_cart_purchase(spark, data_dir)
    assert_matches_sql(result.drop("purchase_probability"), data_dir, CART_SESSIONS)
    assert all(
        0 <= prob <= 1 for (prob,) in collect_rows(result, "purchase_probability")
    )
    if data_dir == large_dir:
        held_out = result.where(F.col("data_split") == "test").toPandas()
        prob = held_out["purchase_probability"]
        purchased = held_out["purchased"] == 1
        roc_auc = (prob.rank()[purchased].mean() - (purchased.sum() + 1) / 2) / (
            ~purchased
        ).sum()
        assert roc_auc >= 0.75
        assert prob.mean() == pytest.approx(purchased.mean(), abs=0.05)


def test_cart_features_do_not_depend_on_later_events(spark, data_dir):
    events = scan_table(spark, data_dir, "shop_events")
    all_features = cart_purchase.cart_features(events).drop("purchased")
    cart_times = sorted(time for (time,) in collect_rows(all_features, "first_cart_at"))
    cutoff = F.lit(cart_times[len(cart_times) // 2].isoformat()).cast("timestamp_ntz")
    as_of_features = cart_purchase.cart_features(
        events.where(F.col("event_timestamp") <= cutoff)
    )
    assert_same_rows(
        collect_rows(as_of_features.drop("purchased")),
        collect_rows(all_features.where(F.col("first_cart_at") <= cutoff)),
    )


def test_purchase_probability_without_training_data(spark):
    events = make_events_df(spark, [Event(event_type="add_to_cart", loaded_at=at(1))])
    result = cart_purchase.predict_cart_purchase(events)
    assert collect_rows(result, "data_split", "purchase_probability") == [("test", 0.5)]


def test_churn_probabilities_meet_auc_and_calibration_targets(
    spark, data_dir, large_dir
):
    result = predictions.predict_user_churn(spark, data_dir)
    assert_matches_sql(result.drop("churn_probability"), data_dir, CHURNED_USERS)
    users = result.toPandas()
    prob = users["churn_probability"]
    churned = users["churned"] == 1
    assert prob.between(0, 1).all()
    if data_dir == large_dir:
        assert (prob.rank()[churned].mean() - (churned.sum() + 1) / 2) / (
            ~churned
        ).sum() >= 0.8
        assert prob.mean() == pytest.approx(churned.mean(), abs=0.05)


def test_churn_probabilities_do_not_depend_on_the_last_two_weeks(spark):
    visits = [
        (str(user), day) for user in range(30) for day in range(user, 60, 3 + user)
    ]

    def predict_churn(end_day):
        events = [
            Event(user_id=u, event_timestamp=at(days=day))
            for u, day in visits
            if day < end_day
        ]
        return collect_rows(
            churn.predict_user_churn(make_events_df(spark, events)).drop("churned")
        )

    assert_same_rows(predict_churn(end_day=46), predict_churn(end_day=60))


def test_segments_are_compact_and_non_empty(spark, data_dir):
    result = predictions.segment_users(spark, data_dir)
    assert_matches_sql(result.drop("segment"), data_dir, USER_FEATURES)
    users = result.toPandas()
    features, segment = (
        users[list(user_profiles.FEATURES)].to_numpy(),
        users["segment"].to_numpy(),
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == set(range(5))
    centroids = np.array(
        [features[segment == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segment).mean() >= 0.95
    assert ((features - centroids[segment]) ** 2).sum() <= (features**2).sum() / 2


@pytest.mark.parametrize(
    "types", [["view"], ["view", "view"], ["view", "view", "purchase"]]
)
def test_user_profiles_handle_degenerate_features(spark, types):
    events = [
        Event(user_id=str(n), event_type=event_type)
        for n, event_type in enumerate(types)
    ]
    sessions = fct_sessions(make_events_df(spark, events))
    segments = set(
        collect_rows(user_profiles.segment_users(sessions), "purchase_share", "segment")
    )
    assert len(segments) == len({segment for _, segment in segments}) == len(set(types))
    assert set(
        collect_rows(user_profiles.score_user_outliers(sessions), "outlier_score")
    ) == {(None,)}


def test_five_distinct_profiles_produce_five_segments_despite_skew(spark):
    event_counts = [1] * 300 + [50, 51, 52, 2000]
    events = [
        Event(user_id=str(n))
        for n, count in enumerate(event_counts)
        for _ in range(count)
    ]
    segments = user_profiles.segment_users(fct_sessions(make_events_df(spark, events)))
    assert set(collect_rows(segments, "segment")) == set(zip(range(5)))


def test_outlier_scores_are_mahalanobis_distances(spark, data_dir):
    result = predictions.score_user_outliers(spark, data_dir)
    assert_matches_sql(result.drop("outlier_score"), data_dir, USER_FEATURES)
    users = result.toPandas()
    features = users[list(user_profiles.FEATURES)].to_numpy()
    deviations = features - features.mean(axis=0)
    expected = (deviations @ np.linalg.inv(np.cov(features.T)) * deviations).sum(axis=1)
    np.testing.assert_allclose(users["outlier_score"], expected, rtol=1e-9)


def test_outlier_scores_are_null_for_collinear_features(spark, awkward_dir):
    sessions = fct_sessions(scan_table(spark, awkward_dir, "shop_events"))
    collinear = sessions.withColumn("purchased", 1 - F.col("added_to_cart"))
    assert set(
        collect_rows(user_profiles.score_user_outliers(collinear), "outlier_score")
    ) == {(None,)}


def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, data_dir, large_dir
):
    interactions = connect_duckdb(data_dir).sql(f"""
        SELECT DISTINCT user_id, product_id, event_timestamp < {CUTOFF} FROM shop_events
        WHERE event_type IN ('view', 'add_to_cart', 'purchase') AND user_id IS NOT NULL
            AND product_id IS NOT NULL AND event_timestamp IS NOT NULL""")
    train = defaultdict(set)
    held_out = defaultdict(set)
    recs_by_user = defaultdict(list)
    for user, product, is_train in interactions.fetchall():
        (train if is_train else held_out)[user].add(product)
    for user, *rec in sorted(
        collect_rows(predictions.recommend_products(spark, data_dir))
    ):
        recs_by_user[user].append(rec)
    user_counts = Counter(
        product for products in train.values() for product in products
    )
    popularity_ranking = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )

    assert recs_by_user.keys() <= train.keys()
    hits = baseline_hits = 0
    for user, seen_products in train.items():
        candidates = [
            product for product in popularity_ranking if product not in seen_products
        ]
        ranks, products, scores = (
            [rec[n] for rec in recs_by_user[user]] for n in range(3)
        )
        assert ranks == list(range(1, len(candidates[:10]) + 1))
        assert len(set(products).intersection(candidates)) == len(ranks)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
        hits += not held_out[user].isdisjoint(products)
        baseline_hits += not held_out[user].isdisjoint(candidates[:10])
    if data_dir == large_dir:
        assert hits >= 1.3 * baseline_hits > 0


def test_recommendations_ignore_held_out_period(spark):
    events = [
        Event(user_id=user, product_id=product) for user, product in ("ax", "bx", "by")
    ]
    events.append(Event(user_id="a", product_id="y", event_timestamp=at(days=46)))
    events.append(Event(user_id="late", product_id="z", event_timestamp=at(days=46)))
    result = recommendations.recommend_products(make_events_df(spark, events))
    assert collect_rows(result, "user_id", "product_id") == [("a", "y")]
