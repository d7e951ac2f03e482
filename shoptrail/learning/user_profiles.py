"""User segmentation and outlier detection based on behavioural features."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import all_not_null
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources import scratch

FEATURES = ("log_sessions", "log_events", "cart_share", "purchase_share")

# Standard deviations and correlation eigenvalues below this are rounding error and count as zero.
_EPSILON = 1e-12
_K_MEANS_STARTS = 5


def build_user_features(sessions: DataFrame) -> DataFrame:
    """Compute each user's log session count, log mean events per session, and cart and purchase rates."""
    return (
        sessions.filter(all_not_null(*SESSION_KEY))
        .groupBy("user_id")
        .agg(
            F.log(F.count("*")).alias("log_sessions"),
            F.log(F.avg("total_events")).alias("log_events"),
            F.avg("added_to_cart").alias("cart_share"),
            F.avg("purchased").alias("purchase_share"),
        )
    )


def segment_users(
    sessions: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each user's features and ``segment``, assigned by k-means on standardized features."""
    users = scratch.save(build_user_features(sessions))
    scaled_cols, _ = _standardize(users)
    if not scaled_cols:
        return users.withColumn("segment", F.lit(0))
    user_vectors = users.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    expected_clusters = users.select(*FEATURES).distinct().limit(num_segments).count()
    k_means = KMeans(k=num_segments, predictionCol="segment", maxIter=100, tol=1e-2)
    # Poor initialization can leave a cluster empty. Retry with a new seed and more init steps.
    for attempt in range(_K_MEANS_STARTS):
        model = (
            k_means.setSeed(seed + attempt)
            .setInitSteps(2 + 2 * attempt)
            .fit(user_vectors)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) >= expected_clusters:
            break
    return model.transform(user_vectors).drop("features")


def score_user_outliers(sessions: DataFrame) -> DataFrame:
    """Return each user's features and squared Mahalanobis distance from the mean of all users.

    All scores are null if any feature is constant or linearly dependent on the others.
    """
    users = scratch.save(build_user_features(sessions))
    scaled_cols, correlations = _standardize(users)
    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    if len(scaled_cols) < len(FEATURES) or eigenvalues.min() < _EPSILON:
        return users.withColumn("outlier_score", F.lit(None).cast("double"))
    # After PCA whitening, the squared Mahalanobis distance is a sum of squares.
    whitening = (eigenvectors / np.sqrt(eigenvalues)).T.tolist()
    projections = [
        sum(weight * value for weight, value in zip(axis, scaled_cols))
        for axis in whitening
    ]
    return users.withColumn(
        "outlier_score", sum(projection * projection for projection in projections)
    )


def _standardize(users: DataFrame) -> tuple[list[Column], np.ndarray]:
    """Return z-score columns and the correlation matrix for the non-constant features."""
    pairs = list(combinations_with_replacement(range(len(FEATURES)), 2))
    means, covariances = users.agg(
        F.array(*(F.avg(name) for name in FEATURES)),
        F.array(*(F.covar_samp(FEATURES[i], FEATURES[j]) for i, j in pairs)),
    ).first()
    cov_matrix = np.zeros((len(FEATURES), len(FEATURES)))
    for (i, j), value in zip(pairs, covariances):
        cov_matrix[i, j] = cov_matrix[j, i] = value or 0.0

    stddevs = np.sqrt(cov_matrix.diagonal())
    non_constant = np.flatnonzero(stddevs > _EPSILON)
    scaled_cols = [
        (F.col(FEATURES[i]) - means[i]) / float(stddevs[i]) for i in non_constant
    ]
    scale = np.outer(stddevs[non_constant], stddevs[non_constant])
    return scaled_cols, cov_matrix[np.ix_(non_constant, non_constant)] / scale
