"""Cluster near-duplicate documents using BagMinHash LSH and exact similarity verification.

Two documents share an edge if the weighted Jaccard similarity of their shingle bags reaches the
threshold, and a cluster is a connected component. Documents whose signatures match in a band share
a bucket. Every edge within a bucket is accounted for without enumerating the bucket's pairs:

1. Identical bags are deduplicated into one node.
2. Each node is compared with a pivot, the most central node of its buckets. This resolves a group
   of near duplicates of any size with one comparison per member.
3. Buckets that still contain several clusters are split into blocks of bounded size. Blocks with
   nodes outside the largest cluster are paired with the other blocks to form tiles, and each tile
   emits only a spanning forest of the edges it finds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from shoptrail.llm.batches import (
    MEGABYTE,
    to_list_array,
    split_batches,
    list_lengths,
    run_offsets,
    run_ids,
)
from shoptrail.llm.documents import (
    DOCUMENT_KEY,
    select_representatives,
    select_keyed_text,
    join_documents,
    filter_to_representatives,
    text_or_empty,
)
from shoptrail.operators.graph import connected_components, build_star_forest
from shoptrail.operators.relational import join_on_keys
from shoptrail.operators.skew import HotKeys, salted_join
from shoptrail.sources import scratch

# Fixed cost per node on top of its shingles. Caps the number of nodes in a block of short texts.
_NODE_OVERHEAD = 4096
# Maximum number of cells of the node-by-shingle matrix that a tile holds in memory at once.
_MAX_MATRIX_CELLS = 1 << 22
_EPSILON = 1e-9
_SIGNATURE_SCHEMA = "doc_id bigint, text_hash bigint, digest binary, shingles bigint, buckets array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_slots) ** bands: by
    default 6e-5 at 0.8 and 3e-11 at 0.9. ``block_shingles`` bounds memory use per task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6
    block_shingles: int = 1 << 19


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document, with ``keep_id``, ``group_size`` and ``kept`` for its cluster.

    Matching ignores case and the type of whitespace. A text shorter than one shingle matches only
    texts with the same words, and null, empty and blank texts form one cluster. The smallest id is
    kept; a null id is kept only if there is no other. Duplicate rows produce one output row, but
    all count towards ``group_size``. Other columns are ignored, and empty input gives empty output.
    """
    signatures = scratch.save(
        select_keyed_text(docs).mapInArrow(
            partial(_minhash_batches, similarity), _SIGNATURE_SCHEMA
        )
    )
    nodes = scratch.save(
        signatures.groupBy("digest")
        .agg(
            F.first(F.struct(*DOCUMENT_KEY, "shingles", "buckets")).alias("any"),
            _rows(),
        )
        .select(
            "digest", "any.*", "rows", F.monotonically_increasing_id().alias("node")
        )
    )
    components = _find_node_components(docs.select("doc_id", "text"), nodes, similarity)
    labels = _with_cluster_labels(nodes.select("digest", "node"), components).drop(
        "node"
    )
    distinct_docs = signatures.groupBy(*DOCUMENT_KEY, "digest").agg(
        F.count("*").alias("deliveries")
    )
    hot_digests = HotKeys(nodes, ["digest"], "rows")
    members = hot_digests.join(
        distinct_docs, labels, "inner", F.xxhash64(*DOCUMENT_KEY)
    )
    return select_representatives(members.drop("digest"), "label").drop("label")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by ``find_near_duplicates``."""
    return filter_to_representatives(docs, find_near_duplicates(docs, similarity))


def _find_node_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of every node that has at least one edge."""
    node_hash = F.xxhash64("node")
    entries = nodes.select("node", "shingles", F.explode("buckets").alias("bucket"))
    shared_buckets = scratch.save(
        entries.groupBy("bucket").agg(_rows()).filter(F.col("rows") > 1)
    )
    hot_buckets = HotKeys(shared_buckets, ["bucket"], "rows")
    centrality = F.sum("rows").over(Window.partitionBy("node"))
    entries = scratch.save(
        hot_buckets.join(entries, shared_buckets, "inner", node_hash).withColumn(
            "centrality", centrality
        )
    )
    bags = _load_shingle_bags(
        docs, nodes.join(entries.select("node").distinct(), "node"), similarity
    )

    pivots = entries.groupBy("bucket").agg(_pivot_node(), _block_count(similarity))
    pivot_tiles = _build_pivot_tiles(
        hot_buckets.join(entries, pivots, "inner", node_hash)
    )
    components = connected_components(_verify_candidates(pivot_tiles, bags, similarity))

    entries = _with_cluster_labels(entries, components)
    unresolved_buckets = (
        entries.groupBy("bucket", "label")
        .agg(
            _rows(),
            _total_cost().alias("load"),
            F.min("shingles").alias("fewest_shingles"),
        )
        .groupBy("bucket")
        .agg(
            F.max_by("label", F.struct("rows", -F.col("label"))).alias("main_label"),
            (F.sum("load") > similarity.block_shingles).alias("crowded"),
            F.min("fewest_shingles").alias("fewest_shingles"),
            F.count("*").alias("labels"),
        )
        .filter(F.col("labels") > 1)
    )
    entries = scratch.save(
        hot_buckets.join(entries, unresolved_buckets, "inner", node_hash)
    )
    if not entries.filter("crowded").isEmpty():
        entries = scratch.save(_prune_isolated_nodes(entries, bags, similarity))
    edges = scratch.save(
        _verify_candidates(_build_block_tiles(entries, similarity), bags, similarity)
    )
    if edges.isEmpty():
        return components
    return connected_components(edges.union(components))


def _rows() -> Column:
    return F.count("*").alias("rows")


def _total_cost() -> Column:
    return F.sum(F.col("shingles") + _NODE_OVERHEAD)


def _block_count(similarity: SimilarityConfig) -> Column:
    return F.ceil(_total_cost() / similarity.block_shingles).alias("blocks")


def _pivot_node() -> Column:
    """Aggregate to the node with the most bucket collisions: among edited copies, the original."""
    return F.max_by("node", F.struct("centrality", "node")).alias("pivot")


def _block_key(*group_cols: str) -> Column:
    """Hash-partition a group's nodes into its ``blocks``. A key collision only merges two blocks."""
    return F.xxhash64(*group_cols, F.pmod(F.xxhash64("node"), F.col("blocks")))


def _with_cluster_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``label`` of each node's current cluster."""
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("label", F.coalesce("component", "node")).drop("component")


def _load_shingle_bags(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialise shingle bags for the candidate nodes only, as bags are larger than the text."""
    candidate_keys = scratch.save(candidates.select(*DOCUMENT_KEY, "node"))
    texts = join_documents(docs, candidate_keys, "inner").select(
        "node", text_or_empty().alias("text")
    )
    build_bags = partial(_shingle_batches, similarity.shingle_words)
    return scratch.save(
        texts.dropDuplicates(["node"]).mapInArrow(
            build_bags, "node bigint, bag array<bigint>"
        )
    )


def _build_pivot_tiles(entries: DataFrame) -> DataFrame:
    """Assign each node to a tile with the pivot chosen by the largest number of its buckets."""
    node_pivot_counts = (
        entries.filter(F.col("node") != F.col("pivot"))
        .repartition("node")
        .groupBy("node", "pivot")
        .agg(_rows(), F.max("blocks").alias("blocks"))
    )
    return (
        node_pivot_counts.groupBy("node")
        .agg(F.max(F.struct("rows", "pivot", "blocks")).alias("best"))
        .select("node", "best.*")
        .select(_block_key("pivot").alias("tile"), F.explode(F.array("node", "pivot")))
        .distinct()
        .select("tile", F.col("col").alias("node"), F.col("col").alias("label"))
    )


def _prune_isolated_nodes(
    entries: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Remove nodes from oversized buckets in which they provably have no edge.

    Shared boilerplate fills buckets with otherwise dissimilar documents, as do edited copies that
    fall just below the threshold. A node's overlap with any other is bounded by its shingles that
    also occur in other nodes, which can be counted in one pass regardless of bucket size. If that
    bound misses the threshold against the bucket's smallest bag, it misses it against every bag.
    """
    unique_counts = (
        bags.join(entries.filter("crowded"), "node", "semi")
        .select("node", F.explode("bag").alias("shingle"))
        .groupBy("shingle")
        .agg(F.max("node").alias("node"), _rows())
        .filter(F.col("rows") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    max_intersection = F.col("shingles") - F.coalesce("own", F.lit(0))
    min_union = (
        F.col("shingles")
        + F.greatest("fewest_shingles", max_intersection)
        - max_intersection
    )
    is_candidate = ~F.col("crowded") | (
        max_intersection / min_union >= similarity.threshold - _EPSILON
    )
    return entries.join(unique_counts, "node", "left").filter(is_candidate).drop("own")


def _build_block_tiles(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build tiles that compare each node outside a bucket's largest cluster with the whole bucket.

    Each node belongs to one block, with other nodes whose largest bucket has the same main cluster.
    A group that fills a bucket in every band is therefore tiled only once.
    """
    is_minority = F.col("label") != F.col("main_label")
    node_groups = entries.groupBy("node", "label", "shingles").agg(
        F.max_by("main_label", F.struct("rows", "bucket")).alias("home"),
        F.max(is_minority).alias("strays"),
    )
    group_cols = ["home", "strays"]
    group_totals = node_groups.groupBy(*group_cols).agg(
        _rows(), _block_count(similarity)
    )
    blocks = scratch.save(
        salted_join(
            node_groups, group_totals, group_cols, "inner", "rows", F.xxhash64("node")
        ).select("node", "label", _block_key(*group_cols).alias("block"))
    )
    bucket_blocks = (
        entries.join(blocks.drop("label"), "node")
        .groupBy("bucket", "block")
        .agg(F.max(is_minority).alias("strays"))
    )
    minority_blocks = bucket_blocks.filter("strays").select(
        "bucket", F.col("block").alias("other")
    )
    tiles = (
        join_on_keys(bucket_blocks, minority_blocks, ["bucket"], "inner")
        .select(
            F.array_distinct(F.sort_array(F.array("block", "other"))).alias("sides")
        )
        .distinct()
        .select(F.xxhash64("sides").alias("tile"), F.explode("sides").alias("block"))
    )
    return join_on_keys(tiles, blocks, ["block"], "inner").drop("block")


def _verify_candidates(
    tiles: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Check exact similarity within each tile and return edges connecting matching nodes' labels."""

    def find_edges(tile: pa.Table) -> pa.Table:
        tile_bags = tile["bag"].combine_chunks()
        sizes = list_lengths(tile_bags)
        labels = tile["label"].to_numpy()
        intersection = _intersection_sizes(tile_bags.flatten().to_numpy(), sizes)
        union = sizes[:, None] + sizes - intersection
        is_edge = (intersection >= (similarity.threshold - _EPSILON) * union) & (
            labels[:, None] < labels
        )
        node, neighbour = build_star_forest(labels[np.argwhere(is_edge)])
        return pa.table({"node": node, "neighbour": neighbour})

    tiles_with_bags = join_on_keys(tiles, bags, ["node"], "inner").drop("node")
    return tiles_with_bags.groupBy("tile").applyInArrow(
        find_edges, "node bigint, neighbour bigint"
    )


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between different sets as a matrix product over shared elements."""
    _, column, counts = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    shared_mask = is_shared[column]
    row = run_ids(sizes)[shared_mask]
    column = (np.cumsum(is_shared) - 1)[column[shared_mask]]
    num_columns = is_shared.sum()
    chunk_size = _MAX_MATRIX_CELLS // len(sizes)
    intersection = np.zeros((len(sizes), len(sizes)))
    for start in range(0, num_columns, chunk_size):
        in_chunk = (column >= start) & (column < start + chunk_size)
        matrix = np.zeros(
            (len(sizes), min(chunk_size, num_columns - start)), np.float32
        )
        matrix[row[in_chunk], column[in_chunk] - start] = 1
        intersection += matrix @ matrix.T
    return intersection


def _minhash_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_slots = similarity.bands * similarity.band_slots
    # Add a per-row cost, since even the shortest text needs several points per signature slot.
    for batch in split_batches(batches, MEGABYTE // 2, bytes_per_row=4 * num_slots):
        bags = build_shingle_bags(batch["text"], similarity.shingle_words)
        doc_bags = np.split(bags.shingles, run_offsets(bags.sizes)[1:-1])
        band_keys = compute_band_keys(
            compute_signatures(bags, num_slots), similarity.bands
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "digest": [
                    hashlib.blake2b(bag, digest_size=16).digest() for bag in doc_bags
                ],
                "shingles": bags.sizes,
                "buckets": to_list_array(
                    band_keys.ravel(), np.full(len(batch), similarity.bands)
                ),
            }
        )


def _shingle_batches(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, MEGABYTE):
        bags = build_shingle_bags(batch["text"], words)
        shingle_sets = to_list_array(bags.as_sets().view(np.int64), bags.sizes)
        yield pa.record_batch({"node": batch["node"], "bag": shingle_sets})
