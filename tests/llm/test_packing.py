"""Test that sum-of-squares packing places every token exactly once and uses few sequences."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoptrail.llm import packing, queries
from shoptrail.llm.tables import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    prose,
    load_texts,
)
from tests.support import assert_same_rows, make_df, collect_rows


def tokenize_and_chunk(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            yield doc_id, start // capacity, start, len(chunk), chunk.tobytes()


def sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that it has no gaps or overlaps."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


def test_packs_sample_corpus_losslessly_with_high_utilisation(spark, sample_dir):
    plan_df = queries.packing_plan(spark, sample_dir)
    expected = tokenize_and_chunk(
        load_texts(sample_dir).items(), queries.PACKING_TOKENIZER, 2048
    )
    assert_same_rows(
        collect_rows(plan_df, "doc_id", "piece", "start", "length", "ids_crc32"),
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected],
    )
    lengths = sequence_lengths(plan_df)
    assert max(lengths) <= 2048 and len(lengths) <= 1.02 * sum(lengths) / 2048


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_packing(spark, name):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(0, 20_000), "a " * 63, "a " * 64]),
        (None, "b"),
        (4, "one"),
    ]
    packed_df = packing.pack_documents(
        make_documents_df(spark, rows), get_tokenizer_path(name), capacity=64
    )
    expected = list(tokenize_and_chunk(rows, name, 64))
    assert_same_rows(
        collect_rows(packed_df, "doc_id", "piece", "start", "length", "ids"), expected
    )
    assert max(sequence_lengths(packed_df)) == 64
    unpacked = [
        (doc_id, ids[4 * start : 4 * stop])
        for _, length, ids, doc_ids, starts in collect_rows(
            packing.assemble_sequences(packed_df)
        )
        for doc_id, start, stop in zip(doc_ids, starts, [*starts[1:], length])
    ]
    assert_same_rows(unpacked, [(chunk[0], chunk[-1]) for chunk in expected])


def test_hot_key_is_distributed_across_shards(spark):
    rows = [(0, 0, 3)] * 3000 + [
        (doc_id, 0, 1 + doc_id % 10) for doc_id in range(1, 300)
    ]
    chunks_df = make_df(spark, rows, "doc_id bigint, piece int, length bigint")
    packed_df = packing.pack_chunks(chunks_df, capacity=10, pieces_per_shard=100)
    assert sum(sequence_lengths(packed_df)) == sum(length for _, _, length in rows)
    assert (
        max(
            Counter(
                sequence_id >> 32
                for (sequence_id,) in collect_rows(packed_df, "sequence_id")
            ).values()
        )
        < 300
    )


def test_each_bin_assignment_minimises_sum_of_squares():
    capacity = 12
    sizes = random.Random(0).choices(range(1, 13), k=300)

    def compute_cost(gaps):
        return sum(
            count**2 for gap, count in Counter(gaps).items() if 0 < gap < capacity
        )

    gaps = [capacity]
    for size, bin_index, offset in zip(
        sizes, *packing.sum_of_squares_packing(np.array(sizes), capacity)
    ):
        candidates = [
            [*gaps[:i], gap - size, *gaps[i + 1 :]] for i, gap in enumerate(gaps)
        ]
        assert offset == capacity - gaps[bin_index] and size <= gaps[bin_index]
        assert compute_cost(candidates[bin_index]) == min(
            compute_cost(candidate) for candidate in candidates if min(candidate) >= 0
        )
        gaps = candidates[bin_index] + [capacity] * (bin_index == len(gaps) - 1)


def test_empty_input_returns_no_rows(spark):
    tokenizer_path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    assert packing.pack_documents(
        make_numbered_documents_df(spark, []), tokenizer_path
    ).isEmpty()
