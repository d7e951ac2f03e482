"""Count product co-occurrences with session bitmaps, avoiding quadratic pair enumeration.

Sessions are partitioned into chunks of up to 64. A product has one row per chunk that it occurs in,
with one bit per session.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.relational import join_on_keys
from shoptrail.schemas import SESSION_KEY

_BITS_PER_WORD = 64
# Sessions are numbered within hash buckets of about this size.
_SESSIONS_PER_GROUP = 16 * _BITS_PER_WORD
_PAIR_COUNTS_SCHEMA = (
    "product_id string, other_product_id string, shared_sessions bigint"
)


def build_session_bitmaps(views: DataFrame) -> DataFrame:
    """Build a bitmap per ``product_id`` and ``chunk`` from distinct session-product pairs."""
    sessions = views.select(*SESSION_KEY).distinct()
    num_buckets = max(1, math.ceil(sessions.count() / _SESSIONS_PER_GROUP))
    bucket = F.pmod(F.xxhash64(*SESSION_KEY), F.lit(num_buckets))
    index = F.row_number().over(Window.partitionBy(bucket).orderBy(*SESSION_KEY)) - 1
    indexed_sessions = sessions.withColumns(
        {
            "chunk": F.floor(index / _BITS_PER_WORD) * num_buckets + bucket,
            "bit": index % _BITS_PER_WORD,
        }
    )
    bitmask = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))
    indexed_views = join_on_keys(views, indexed_sessions, SESSION_KEY, "inner")
    return indexed_views.groupBy("product_id", "chunk").agg(
        F.bit_or(bitmask).alias("bits")
    )


def count_shared_sessions(pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Count ``shared_sessions`` for the given product pairs, with one row per pair and chunk."""
    other_bitmaps = bitmaps.toDF("other_product_id", "chunk", "other_bits")
    shared_count = F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits"))).cast(
        "bigint"
    )
    return (
        pairs.join(bitmaps, "product_id")
        .join(other_bitmaps, ["other_product_id", "chunk"])
        .select(*pairs.columns, shared_count.alias("shared_sessions"))
    )


def find_top_cooccurrences(
    products: DataFrame, bitmaps: DataFrame, n: int, block_size: int
) -> DataFrame:
    """Return a superset of the top ``n`` pairs by ``shared_sessions`` for each of ``products``.

    Products are hashed into blocks of about ``block_size``. For each pair of blocks, a task sums
    the counts from all chunks into a matrix and returns only the top ``n`` per row, breaking ties
    by the smaller id.
    """
    num_blocks = max(
        1, math.ceil(bitmaps.select("product_id").distinct().count() / block_size)
    )

    def group_into_blocks(df: DataFrame, side: str) -> DataFrame:
        block = F.pmod(F.xxhash64("product_id"), F.lit(num_blocks)).alias(
            f"{side}_block"
        )
        entries = F.collect_list(F.struct("product_id", "bits")).alias(side)
        return df.groupBy("chunk", block).agg(entries)

    query_blocks = group_into_blocks(
        bitmaps.join(products, "product_id", "semi"), "own"
    )
    return (
        query_blocks.join(group_into_blocks(bitmaps, "other"), "chunk")
        .repartition("own_block", "other_block")
        .sortWithinPartitions("own_block", "other_block")
        .mapInArrow(partial(_rank_tiles, n), _PAIR_COUNTS_SCHEMA)
    )


def _rank_tiles(n: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (row for batch in batches for row in batch.to_struct_array())
    for _, tile in groupby(chunks, lambda row: (row["own_block"], row["other_block"])):
        row_index, col_index, counts = {}, {}, np.zeros((0, 0), np.int64)
        for chunk in tile:
            rows, own_bits = _unpack_bitmaps(chunk["own"].values, row_index)
            columns, other_bits = _unpack_bitmaps(chunk["other"].values, col_index)
            if counts.shape != (len(row_index), len(col_index)):
                pad_widths = np.subtract((len(row_index), len(col_index)), counts.shape)
                counts = np.pad(counts, [(0, width) for width in pad_widths])
            counts[np.ix_(rows, columns)] += np.bitwise_count(
                own_bits[:, None] & other_bits
            )
        for product_id in row_index.keys() & col_index.keys():
            counts[row_index[product_id], col_index[product_id]] = 0
        other_ids = sorted(col_index)
        counts = counts[:, [col_index[other_id] for other_id in other_ids]]
        top_columns = np.argsort(-counts, axis=1, kind="stable")[:, :n]
        row, rank = np.nonzero(np.take_along_axis(counts, top_columns, axis=1))
        yield pa.record_batch(
            {
                "product_id": pa.array(list(row_index)).take(row),
                "other_product_id": pa.array(other_ids).take(top_columns[row, rank]),
                "shared_sessions": counts[row, top_columns[row, rank]],
            }
        )


def _unpack_bitmaps(
    entries: pa.StructArray, index_by_id: dict[str, int]
) -> tuple[list[int], np.ndarray]:
    """Return the products' matrix indices and bitmaps, adding new products to ``index_by_id``."""
    product_ids, bits = entries.flatten()
    indices = [
        index_by_id.setdefault(product_id, len(index_by_id))
        for product_id in product_ids.to_pylist()
    ]
    return indices, bits.to_numpy().view(np.uint64)
