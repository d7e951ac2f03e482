"""Connected components of an undirected graph with string or integer node IDs.

Edges are rows of ``node`` and ``neighbour``. Plain label propagation needs one Spark job per hop
along a path. Here each task instead contracts a bounded partition of the edges in memory, and
Spark merges the results. Each iteration is checkpointed to shared storage, replacing the previous
checkpoint, so an executor failure loses at most the current iteration. Path length is not limited.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.relational import lookup_join
from shoptrail.sources import scratch

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each connected ``node`` with its ``component``, identified by its smallest node ID.

    Each iteration contracts the edge partitions and then merges across them with the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which
    need a number of iterations that is polylogarithmic in the number of nodes.
    """
    checkpointer = scratch.IterationCheckpointer(edges.sparkSession)
    edges = checkpointer.save(edges.where(F.col("node") != F.col("neighbour")))
    while True:
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        partition_id = F.pmod(F.xxhash64("node", "neighbour"), F.lit(num_partitions))
        partitions = edges.withColumn("share", partition_id).groupBy("share")
        stars = checkpointer.save(
            partitions.applyInPandas(_contract_partition, edges.schema).distinct()
        )
        if _is_star_forest(stars):
            break
        edges = checkpointer.save(_small_star(_large_star(stars)))
    members = stars.withColumnRenamed("neighbour", "component")
    roots = members.select(F.col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)


def build_star_forest(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map each non-root node to the smallest node in its component, using in-memory union-find."""
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    root = np.arange(len(nodes))
    left = node_indices[0::2]
    right = node_indices[1::2]
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood.

    Edges point from the larger node to the smaller one.
    """
    next_hops = _min_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined = lookup_join(edges, next_hops, ["neighbour"])
    return joined.select(
        "node", F.coalesce("smallest", "neighbour").alias("neighbour")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them.

    Edges point from the larger node to the smaller one.
    """
    joined = lookup_join(edges, _min_neighbours(edges), ["node"], "inner")
    source_node = F.coalesce(F.nullif("neighbour", "smallest"), "node")
    return joined.select(
        source_node.alias("node"), F.col("smallest").alias("neighbour")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other incoming or outgoing edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "neighbour")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()


def _contract_partition(share: pd.DataFrame) -> pd.DataFrame:
    nodes, roots = build_star_forest(share[["node", "neighbour"]].to_numpy())
    return pd.DataFrame({"node": nodes, "neighbour": roots})
