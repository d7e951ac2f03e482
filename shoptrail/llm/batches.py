"""Vectorised handling of the texts in an Arrow batch, for use inside tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1024 * 1024

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_WINDOW_BYTES = 8
_END_MARKER = "\n"


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, bytes_per_row: int = 64
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that none holds more than ``max_bytes`` of ``text`` beyond its last row."""
    for batch in batches:
        release_memory()
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + bytes_per_row
        )
        first_rows = run_starts(run_offsets(sizes)[:-1] // max_bytes)
        for start, stop in zip(first_rows, [*first_rows[1:], len(batch)]):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system.

    A worker serves task after task, and Arrow's allocator and NumPy's would each keep their peak.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_ids(sizes: np.ndarray) -> np.ndarray:
    """The number of its run for each element of some consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_run(sizes: np.ndarray) -> np.ndarray:
    """The place within its run for each element of some consecutive runs."""
    bounds = run_offsets(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """The length of each list."""
    return lists.value_lengths().to_numpy().astype(np.int64)


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive runs of values as lists."""
    return pa.ListArray.from_arrays(pa.array(run_offsets(sizes), pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text: its runs of anything but ASCII white space."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    filled = pc.binary_length(parts.flatten()).to_numpy() > 0
    if filled.all():
        return parts
    sizes = np.bincount(run_ids(list_lengths(parts))[filled], minlength=len(texts))
    return to_list_array(parts.flatten().filter(filled), sizes)


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of all the bytes of each string. None may be empty."""
    data, bounds = string_buffers(strings)
    sizes = np.diff(bounds)
    chunks = -(-sizes // _WINDOW_BYTES)
    skipped = positions_in_run(chunks) * _WINDOW_BYTES
    padded = np.concatenate([data, np.zeros(_WINDOW_BYTES, np.uint8)])
    values = _sliding_windows(padded)[np.repeat(bounds[:-1], chunks) + skipped].astype(
        np.uint64
    )
    bounds = run_offsets(chunks)
    values[bounds[1:] - 1] >>= (8 * (-sizes % _WINDOW_BYTES)).astype(np.uint64)
    terms = mix64(values + skipped.view(np.uint64) * GOLDEN_GAMMA)
    return mix64(np.add.reduceat(terms, bounds[:-1]) + sizes.view(np.uint64))


def byte_windows(
    words: pa.ListArray, at_once: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of the texts with the seven before it, as integers whose lowest byte is the last.

    A text is read as its words with one space between them and a line feed at the end. Line feeds
    also stand for what lies before its start. Yields at most ``at_once`` windows at a time, however
    long a text is, together with how many of them each text owns.
    """
    lead = _WINDOW_BYTES - 1
    spelt = pc.binary_join_element_wise(
        _END_MARKER * lead, pc.binary_join(words, " "), _END_MARKER, ""
    )
    data, bounds = string_buffers(spelt)
    windows = _sliding_windows(data)
    for start in range(0, len(windows), at_once):
        part = windows[start : start + at_once].astype(np.uint64)
        edges = np.clip(bounds - start, 0, len(part))
        owned = np.clip(bounds[1:] - lead - start, 0, len(part)) - edges[:-1]
        stretches = np.column_stack([owned, np.diff(edges) - owned]).ravel()
        yield part[np.repeat(np.tile([True, False], len(owned)), stretches)], owned


def truncate_windows(windows: np.ndarray, count: int) -> np.ndarray:
    """Windows cut down to their last bytes."""
    return windows & np.uint64((1 << 8 * count) - 1)


def sum_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each of some consecutive runs, 0 for an empty one."""
    sums = np.zeros(len(sizes))
    sums[sizes > 0] = np.add.reduceat(
        values, run_offsets(sizes)[:-1][sizes > 0], dtype=np.float64
    )
    return sums


def string_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings, and the offsets of each into them."""
    _, offset_buffer, data = strings.buffers()
    bounds = np.frombuffer(
        offset_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    content = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return content, (bounds - bounds[0]).astype(np.int64)


def _sliding_windows(data: np.ndarray) -> np.ndarray:
    """A view of the eight bytes from each position on, as big-endian integers."""
    return np.ndarray(len(data) - _WINDOW_BYTES + 1, ">u8", data, strides=(1,))
