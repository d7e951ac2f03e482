"""Pack tokenised documents into fixed-length training sequences.

Only documents longer than a sequence are split. Chunks are packed with the algorithm from
Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.llm.batches import (
    MEGABYTE,
    split_batches,
    list_lengths,
    run_offsets,
    run_ids,
    positions_in_run,
    release_memory,
)
from shoptrail.llm.documents import text_or_empty
from shoptrail.llm.token_ids import make_text_encoder
from shoptrail.operators.skew import SALT_COLUMN, HotKeys
from shoptrail.session import settings
from shoptrail.sources import scratch

SEQUENCE_TOKENS = 2048
CHUNKS_PER_SHARD = 16_384

_ID_TYPE = np.dtype("<u4")
# Limit memory use: workers with a tokenizer loaded should not also hold two default 64 MB batches.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "7600k"}


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each full text, append ``eos_id`` and split it into chunks of up to ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit integers). A null or empty text yields one chunk containing only ``eos_id``.
    Rows with null or duplicate ids are encoded like any other, and other columns are ignored.
    """
    encode = make_text_encoder(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 4 * MEGABYTE):
            encoded = encode(batch["text"])
            doc_lengths = list_lengths(encoded) + 1
            ids = np.insert(
                encoded.flatten().to_numpy(), run_offsets(doc_lengths - 1)[1:], eos_id
            )
            chunk_counts = -(-doc_lengths // capacity)
            row = run_ids(chunk_counts)
            chunk_index = positions_in_run(chunk_counts)
            length = np.minimum(doc_lengths[row] - chunk_index * capacity, capacity)
            byte_offsets = (run_offsets(length) * _ID_TYPE.itemsize).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(ids.astype(_ID_TYPE, copy=False)),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": chunk_index.astype(np.int32),
                    "start": chunk_index * capacity,
                    "length": length,
                    "ids": pa.Array.from_buffers(pa.binary(), len(length), buffers),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        chunk_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, keeping its other columns.

    Chunks need ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. They are
    hash-partitioned into shards of about ``pieces_per_shard``, which are packed independently.
    Shards have the same length distribution, so this is nearly as efficient as packing globally.
    Empty input gives empty output.
    """
    with settings(chunks.sparkSession, _SMALL_BATCH_CONF):
        chunks = scratch.save(chunks.drop("sequence_id", "offset"))
    num_shards = max(1, math.ceil(chunks.count() / pieces_per_shard))
    sharded = chunks.withColumn(
        "_shard", F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(num_shards))
    )
    # A shard can only become oversized through a large number of duplicate rows.
    hot_shards = HotKeys(
        sharded.groupBy("_shard").count(), ["_shard"], "count", 2 * pieces_per_shard
    )
    if hot_shards:
        sharded = scratch.save(
            hot_shards.salt(sharded, F.monotonically_increasing_id())
        )
        sharded = sharded.withColumn(
            "_shard", F.col("_shard") + F.col(SALT_COLUMN) * num_shards
        ).drop(SALT_COLUMN)

    def pack_shard(shard: pa.Table) -> pa.Table:
        release_memory()
        length = shard["length"].to_numpy()
        tie_breakers = (
            shard[name].fill_null(0).to_numpy() for name in ("piece", "doc_id")
        )
        order = np.lexsort((*tie_breakers, -length))
        sequence, offset = np.empty((2, len(shard)), np.int64)
        sequence[order], offset[order] = sum_of_squares_packing(length[order], capacity)
        first_id = shard["_shard"][0].as_py() << 32
        packed = shard.drop_columns("_shard").append_column(
            "sequence_id", [first_id + sequence]
        )
        return packed.append_column("offset", [offset])

    schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return sharded.groupBy("_shard").applyInArrow(pack_shard, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Split documents with ``chunk_documents`` and assign each chunk a sequence and an offset."""
    return pack_chunks(
        chunk_documents(docs, tokenizer_path, capacity, eos_id), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def sum_of_squares_packing(
    sizes: np.ndarray, capacity: int
) -> tuple[list[int], list[int]]:
    """Pack items in the given order and return the bin and offset of each.

    Let N(g) be the number of open bins with a gap (remaining capacity) of g. Each item goes to the
    bin that minimises the sum of N(g) squared. This keeps many different gaps available, so that
    later items can fill bins exactly. Ties are broken by best fit.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    bins_by_gap: list[list[int]] = [[] for _ in gap_counts]
    # Change in the sum of squares when a bin with a given gap is added or removed. Full and new
    # bins cost nothing.
    add_cost = np.ones(capacity + 1)
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost[0] = remove_cost[capacity] = 0

    def update_gap_count(gap: int, delta: int) -> None:
        gap_counts[gap] += delta
        add_cost[gap] = 2 * gap_counts[gap] + 1
        remove_cost[gap] = 1 - 2 * gap_counts[gap] if gap_counts[gap] else np.inf

    bin_ids, offsets, num_bins = [], [], 0
    for size in sizes.tolist():
        new_gap = int((remove_cost[size:] + add_cost[: capacity + 1 - size]).argmin())
        gap = new_gap + size
        if gap == capacity:
            bin_ids.append(num_bins)
            num_bins += 1
        else:
            bin_ids.append(bins_by_gap[gap].pop())
            update_gap_count(gap, -1)
        offsets.append(capacity - gap)
        if new_gap:
            bins_by_gap[new_gap].append(bin_ids[-1])
            update_gap_count(new_gap, 1)
    return bin_ids, offsets
