"""Test the vectorised text helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import batches

texts = st.lists(st.text("ab \n\t\x00é🌿", max_size=40), min_size=1, max_size=8)
fast_settings = settings(max_examples=60, deadline=None, database=None)


@fast_settings
@given(texts, st.integers(1, 50))
def test_byte_windows_cover_every_byte_for_any_chunk_size(sample, chunk_size):
    actual = [[] for _ in sample]
    for windows, sizes in batches.byte_windows(
        batches.split_words(pa.array(sample)), chunk_size
    ):
        for row_index, window in zip(
            batches.run_ids(sizes), windows.tolist(), strict=True
        ):
            actual[row_index].append(window.to_bytes(8, "big"))
    streams = [b"\n" * 7 + b" ".join(text.encode().split()) + b"\n" for text in sample]
    assert actual == [
        [data[i : i + 8] for i in range(len(data) - 7)] for data in streams
    ]


@fast_settings
@given(texts)
def test_hashes_match_iff_words_match(sample):
    words = batches.split_words(pa.array(["skipped", *sample, *sample])[1:]).flatten()
    assert words.to_pylist() == [
        word.decode() for t in sample * 2 for word in t.encode().split()
    ]
    pairs = set(zip(words.to_pylist(), batches.hash_strings(words)))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@fast_settings
@given(texts, st.integers(1, 60))
def test_split_batches_preserves_rows_and_limits_size(sample, max_bytes):
    chunks = list(
        batches.split_batches(
            [pa.record_batch({"text": sample})], max_bytes, bytes_per_row=1
        )
    )
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == sample
    assert all(
        len("".join(chunk["text"].to_pylist()[:-1]).encode()) <= max_bytes
        for chunk in chunks
    )


def test_sum_runs_returns_zero_for_empty_runs():
    sums = batches.sum_runs(np.array([1, 2, 4]), np.array([0, 2, 0, 1, 0]))
    assert sums.tolist() == [0, 3, 0, 4, 0]
