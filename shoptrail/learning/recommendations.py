"""Product recommendations based on the product-to-product transition graph.

Products with frequent direct transitions form a cluster (the ``aisle`` column). Users are
recommended the most popular unseen products in the clusters they have visited. All transitions and
products are used, yet the cost scales with interactions rather than with users times products.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import CART, PURCHASE, VIEW, is_event_type, all_not_null
from shoptrail.functions.numbers import sum_or_zero
from shoptrail.learning.holdout import HOLDOUT, holdout_cutoff
from shoptrail.operators.relational import (
    join_on_keys,
    lookup_join,
    top_per_group,
    union_all,
)
from shoptrail.operators.timeline import count_transitions
from shoptrail.sources import scratch

# Added to a cluster's total popularity to shrink the scores of clusters with few users.
_SHRINKAGE = 50
# Number of salt buckets used to rank equally popular products.
_TIE_GROUPS = 64


def recommend_products(
    events: DataFrame,
    n: int = 10,
    holdout: timedelta = HOLDOUT,
    num_iterations: int = 3,
) -> DataFrame:
    """Recommend the top ``n`` unseen products for each user, or all of them if fewer remain.

    Only interactions more than ``holdout`` before the latest load are used. A product's score is
    its popularity share within its cluster times the number of products the user has seen there,
    floored at its global share. The order within each ranking is the same for all users, so only
    the top ``n + k`` ranks need checking for a user who has seen ``k`` products in that ranking.
    """
    interactions = events.filter(
        is_event_type(VIEW, CART, PURCHASE)
        & all_not_null("user_id", "product_id")
        & (F.col("event_timestamp") < holdout_cutoff(events, "loaded_at", holdout))
    )
    seen_products = scratch.save(
        interactions.select("user_id", "product_id").distinct()
    )
    rankings = scratch.save(
        _rank_by_popularity(
            seen_products, cluster_products(interactions, num_iterations)
        )
    )

    seen_counts = (
        lookup_join(seen_products, rankings, ["product_id"], "inner")
        .groupBy("user_id", "aisle")
        .count()
    )
    candidate_ranks = seen_counts.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.col("count") + n))
    )
    weight = F.when(all_not_null("aisle"), F.col("count")).otherwise(1)
    scores = join_on_keys(
        candidate_ranks, rankings, ["aisle", "place"], "inner"
    ).select("user_id", "product_id", (weight * F.col("share")).alias("score"))
    candidates = (
        union_all(scores, seen_products, fill_missing=True)
        .groupBy("user_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_and(all_not_null("score")).alias("is_new"),
        )
        .filter("is_new")
    )
    recommendations = top_per_group(
        candidates, ["user_id"], [F.desc("score"), "product_id"], n, "pick_rank"
    )
    return recommendations.select("user_id", "pick_rank", "product_id", "score")


def cluster_products(interactions: DataFrame, num_iterations: int) -> DataFrame:
    """Assign a cluster (``aisle``) to each product in the transition graph by label propagation.

    Each iteration moves a product to the cluster with the highest modularity gain (observed minus
    expected transitions). In the first iteration it may only adopt the label of a higher-degree
    product, with ties broken by ID, to stop two products from swapping labels.
    """
    transitions = count_transitions(
        interactions, ["user_id"], "event_timestamp", F.col("product_id")
    )
    both_directions = F.stack(
        F.lit(2), "from_state", "to_state", "to_state", "from_state"
    )
    edges = scratch.save(
        transitions.filter(F.col("from_state") != F.col("to_state")).select(
            both_directions.alias("product_id", "neighbour"),
            F.col("transitions").alias("steps"),
        )
    )
    total_weight = edges.agg(sum_or_zero("steps")).first()[0]
    clusters = edges.groupBy("product_id").agg(
        F.col("product_id").alias("aisle"), F.sum("steps").alias("traffic")
    )
    checkpointer = scratch.IterationCheckpointer(interactions.sparkSession)
    for iteration in range(num_iterations):
        volumes = clusters.groupBy("aisle").agg(F.sum("traffic").alias("volume"))
        neighbours = clusters.select(F.col("product_id").alias("neighbour"), "aisle")
        cluster_weights = (
            lookup_join(edges, neighbours, ["neighbour"], "inner")
            .groupBy("product_id", "aisle")
            .agg(F.sum("steps").alias("steps"))
        )
        current = clusters.withColumnRenamed("aisle", "own_aisle")
        candidates = lookup_join(
            lookup_join(cluster_weights, volumes, ["aisle"], "inner"),
            current,
            ["product_id"],
            "inner",
        )
        degree, volume = F.col("traffic"), F.col("volume")
        volume_excl_self = volume - F.when(
            F.col("aisle") == F.col("own_aisle"), degree
        ).otherwise(0)
        best = F.max(
            F.struct(
                F.col("steps") - degree / total_weight * volume_excl_self,
                volume,
                "aisle",
            )
        )
        outranks_current = (best["volume"] > degree) | (
            (best["volume"] == degree) & (best["aisle"] > F.col("own_aisle"))
        )
        new_label = F.when(
            outranks_current | F.lit(iteration > 0), best["aisle"]
        ).otherwise(F.col("own_aisle"))
        updated = candidates.groupBy(*current.columns).agg(new_label.alias("aisle"))
        clusters = checkpointer.save(updated.select(*clusters.columns))
    return clusters.drop("traffic")


def _rank_by_popularity(seen_products: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compute each product's rank (``place``) and ``share`` per cluster and globally (null ``aisle``).

    The cluster-wide window sorts only the counts of equally popular products, not individual products.
    """
    user_counts = seen_products.groupBy("product_id").agg(
        F.count("*").alias("audience")
    )
    popularity = union_all(
        user_counts.join(clusters, "product_id"), user_counts, fill_missing=True
    )
    popularity = popularity.withColumn(
        "tie", F.pmod(F.xxhash64("product_id"), F.lit(_TIE_GROUPS))
    )
    group_keys = ["aisle", "audience", "tie"]
    group_size = F.col("count")
    cluster_window = Window.partitionBy("aisle")
    group_stats = (
        popularity.groupBy(*group_keys)
        .count()
        .withColumn(
            "ahead",
            F.sum(group_size).over(cluster_window.orderBy(F.desc("audience"), "tie"))
            - group_size,
        )
        .withColumn(
            "everyone",
            F.sum(group_size * F.col("audience")).over(cluster_window) + _SHRINKAGE,
        )
    )
    rank_in_group = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("product_id")
    )
    return join_on_keys(popularity, group_stats, group_keys, "inner").select(
        "aisle",
        (F.col("ahead") + rank_in_group).alias("place"),
        "product_id",
        (F.col("audience") / F.col("everyone")).alias("share"),
    )
