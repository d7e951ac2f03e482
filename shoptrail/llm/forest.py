"""A random forest trained with aggregations and evaluated as a column expression.

Unlike a fitted MLlib model, the expression can score the elements of an array in place.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.expressions import literal
from shoptrail.sources import scratch

# Probability that an example appears at most 0, 1, 2, ... times in a bootstrap sample.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(6)))
_NODES_SCHEMA = "array<array<struct<feature:int,threshold:double,chance:double>>>"


@dataclass(frozen=True)
class RandomForest:
    """Decision trees in heap layout: node 1 is the root, and node n has children 2n and 2n + 1.

    Each node stores the probability of a positive label (``chance``). Internal nodes also store a
    split ``feature`` and send values above their ``threshold`` to the right child.
    """

    trees: list[list[dict | None]]
    depth: int

    def predict(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array, averaged over the trees."""
        total = F.aggregate(
            literal(self.trees, _NODES_SCHEMA),
            F.lit(0.0),
            lambda acc, tree: acc + tree[self.leaf(tree, features)]["chance"],
        )
        return total / len(self.trees)

    def leaf(self, tree: Column, features: Column) -> Column:
        """Return the index of the leaf that ``features`` reaches in ``tree``."""

        def descend(node: Column, _: Column) -> Column:
            goes_right = features[tree[node]["feature"]] > tree[node]["threshold"]
            return F.coalesce(2 * node + goes_right.cast("int"), node)

        return F.aggregate(F.sequence(F.lit(1), F.lit(self.depth)), F.lit(1), descend)


def fit_forest(
    examples: DataFrame,
    trees: int = 24,
    depth: int = 8,
    feature_share: float = 0.5,
    seed: int = 0,
) -> RandomForest:
    """Fit a random forest on ``features``, an array of doubles, and a boolean ``label``.

    Each tree trains on a bootstrap sample. Each node evaluates a random subset of the features and
    selects the split with the lowest Gini impurity. One aggregation grows all trees by one level.
    Every distinct value is a split candidate, so round the features to keep the histogram small.
    Unlabelled rows are ignored; with no labelled rows the forest predicts 0.5. Row order does not
    affect the result.
    """
    example_counts = (
        examples.filter(F.isnotnull("label")).groupBy("features", "label").count()
    )
    draw = _uniform(seed, "tree", "features", "label")
    bootstrap_count = sum(
        (draw > probability).cast("int") for probability in _POISSON_CDF
    )
    heaps = [
        [None, {"chance": 0.5}] + [None] * ((2 << depth) - 2) for _ in range(trees)
    ]
    forest = RandomForest(heaps, depth)
    with scratch.scope(examples.sparkSession):
        sampled = scratch.save(
            example_counts.withColumn(
                "tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
            )
            .withColumn("weight", bootstrap_count * F.col("count"))
            .filter(F.col("weight") > 0)
            .coalesce(examples.sparkSession.sparkContext.defaultParallelism)
        )
        for level in range(depth):
            node = forest.leaf(
                literal(heaps, _NODES_SCHEMA)[F.col("tree")], F.col("features")
            )
            candidates = (
                sampled.withColumn("node", F.explode(F.array(node)))
                .filter(F.col("node") >= 1 << level)
                .select("*", F.posexplode("features").alias("feature", "threshold"))
                .filter(_uniform(seed, "tree", "node", "feature") < feature_share)
            )
            for tree_id, node_id, split in _find_best_splits(candidates).collect():
                heaps[tree_id][node_id] = {"chance": split.chance}
                if split.right is not None and 0 < split.chance < 1:
                    heaps[tree_id][node_id] |= {
                        "feature": split.feature,
                        "threshold": split.threshold,
                    }
                    heaps[tree_id][2 * node_id] = {"chance": split.left}
                    heaps[tree_id][2 * node_id + 1] = {"chance": split.right}
    return forest


def _uniform(seed: int, *columns: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / 2**53


def _find_best_splits(candidates: DataFrame) -> DataFrame:
    """Return each node's best split, with positive-class probabilities for it and both children."""
    # The histogram size depends on the trees and distinct values, not on the number of examples.
    histogram = (
        candidates.groupBy("tree", "node", "feature", "threshold")
        .agg(
            F.sum("weight").alias("all"),
            F.sum(F.col("weight") * F.col("label").cast("int")).alias("positive"),
        )
        .coalesce(1)
    )
    feature_window = Window.partitionBy("tree", "node", "feature")
    cumulative_window = feature_window.orderBy("threshold")
    size, positive = (F.sum(name).over(feature_window) for name in ("all", "positive"))
    left_size, left_positive = (
        F.sum(name).over(cumulative_window) for name in ("all", "positive")
    )
    left_prob = left_positive / left_size
    right_prob = F.try_divide(positive - left_positive, size - left_size)
    impurity = left_positive * (1 - left_prob) + (positive - left_positive) * (
        1 - right_prob
    )
    split = F.struct(
        F.coalesce(impurity, F.lit(math.inf)).alias("impurity"),
        "feature",
        ((F.col("threshold") + F.lead("threshold").over(cumulative_window)) / 2).alias(
            "threshold"
        ),
        (positive / size).alias("chance"),
        left_prob.alias("left"),
        right_prob.alias("right"),
    )
    return (
        histogram.withColumn("split", split).groupBy("tree", "node").agg(F.min("split"))
    )
