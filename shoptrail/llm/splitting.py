"""BPE pre-tokenization: split texts into the words within which byte pairs are merged."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from shoptrail.llm.batches import (
    MEGABYTE,
    to_list_array,
    split_batches,
    string_buffers,
    run_starts,
)

# Matches contractions; letter, digit or symbol runs with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_SPACE = 1
_CHAR_CLASSES = {_SPACE: r"\s", 2: r"\p{L}", 3: r"\p{N}"}


def make_splitter(pattern: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build an executor-side function that lists the matches of ``pattern`` in each text.

    ``SPLIT_PATTERN`` uses a vectorised implementation, which is several times faster than
    matching word by word.
    """
    runs = _compute_char_class_runs() if pattern == SPLIT_PATTERN else None

    def split(texts: pa.Array) -> pa.ListArray:
        split_fn = (
            partial(_split_by_char_class, np.repeat(*runs))
            if runs
            else partial(_split_by_regex, pattern)
        )
        batches = split_batches([pa.record_batch({"text": texts})], MEGABYTE // 4)
        return pa.concat_arrays([split_fn(batch["text"]) for batch in batches])

    return split


def _split_by_regex(pattern: str, texts: pa.Array) -> pa.ListArray:
    words = [
        [match[0] for match in regex.finditer(pattern, text)]
        for text in texts.to_pylist()
    ]
    return pa.array(words, pa.list_(pa.string()))


def _split_by_char_class(classes: np.ndarray, texts: pa.Array) -> pa.ListArray:
    data, text_offsets = string_buffers(texts.cast(pa.string()))
    code_points = _decode_code_points(data.tobytes())
    size = len(code_points)
    byte_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    text_starts = np.searchsorted(byte_offsets, text_offsets)
    is_text_start = np.zeros(size + 1, bool)
    is_text_start[text_starts] = True

    char_class = classes[code_points]
    is_word_start = is_text_start.copy()
    is_word_start[1:size] |= char_class[1:] != char_class[:-1]
    # Split off the last whitespace character before a word. If it is a space, attach it to the word.
    is_last_space = (
        (char_class[:-1] == _SPACE)
        & (char_class[1:] != _SPACE)
        & ~is_text_start[1:size]
    )
    is_word_start[: len(is_last_space)] |= is_last_space
    is_word_start[1:size] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    apostrophes = np.flatnonzero(is_word_start[:size] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == letter]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True

    word_starts = np.flatnonzero(is_word_start)
    buffers = [
        None,
        pa.py_buffer(byte_offsets[word_starts].astype(np.int32)),
        pa.py_buffer(data),
    ]
    words = pa.Array.from_buffers(pa.string(), len(word_starts) - 1, buffers)
    return to_list_array(words, np.diff(np.searchsorted(word_starts, text_starts)))


def _decode_code_points(utf8: bytes) -> np.ndarray:
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")


@cache
def _compute_char_class_runs() -> tuple[np.ndarray, np.ndarray]:
    """Return the character class of every code point, run-length encoded as (values, lengths).

    Unicode versions vary between libraries, so the classes are derived from tiktoken itself: an
    encoding whose pattern is a single class keeps only the characters in that class.
    """
    classes = np.zeros(0x110000, np.uint8)
    all_chars = (
        np.arange(len(classes), dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for class_id, pattern in _CHAR_CLASSES.items():
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[_decode_code_points(bytes(encoding.encode_ordinary(all_chars)))] = (
            class_id
        )
    starts = run_starts(classes)
    return classes[starts], np.diff(starts, append=len(classes))
