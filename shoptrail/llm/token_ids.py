"""Tokenize Arrow batches using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shoptrail.llm.batches import to_list_array, list_lengths, split_words, sum_runs
from shoptrail.llm.frequency import MAX_FREQUENT_WORD_BYTES

WORD_CACHE_SIZE = 1 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORD_BATCH_SIZE = 256
# Words never contain whitespace, so this is safe to register as a special token.
_SEPARATOR = "\n"
_SPACING_PROBE = " It's two\twords,\r\n\n1  more. "


def make_text_encoder(
    spark: SparkSession, path: str
) -> Callable[[pa.Array], pa.ListArray]:
    """Build an executor-side function that encodes full texts without adding special tokens.

    The file is read on the driver and broadcast. If the tokenizer discards whitespace, a text's
    token ids are the concatenated ids of its words. Each worker then encodes only the words missing
    from its LRU cache of ``WORD_CACHE_SIZE`` entries, which is many times faster.
    """
    # Workers reuse a broadcast value across tasks, so any state added to it persists too.
    state_bc = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        worker_state = state_bc.value
        if "tokenizer" not in worker_state:
            worker_state.update(_start(worker_state["definition"]))
        if not worker_state["by_word"]:
            return _encode_each(worker_state["tokenizer"], texts)
        words = split_words(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = _encode_with_cache(worker_state, dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return to_list_array(
            ids.flatten(),
            sum_runs(list_lengths(ids), list_lengths(words)).astype(np.int64),
        )

    return encode


def _start(definition: str) -> dict:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    full_text_ids, per_word_ids = (
        _encode_each(tokenizer, pa.array(parts)).flatten()
        for parts in ([_SPACING_PROBE], _SPACING_PROBE.split())
    )
    if by_word := full_text_ids == per_word_ids:
        tokenizer.add_special_tokens([_SEPARATOR])
    empty_cache = pa.array([], pa.string()), pa.array([], _TOKEN_IDS_TYPE)
    return {"tokenizer": tokenizer, "by_word": by_word, "remembered": empty_cache}


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32
    )


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    return pa.array(
        [_encode(tokenizer, text.as_py()) for text in texts], _TOKEN_IDS_TYPE
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> Iterator[pa.ListArray]:
    """Encode each batch of words as one text to reduce call overhead, then split the ids by word."""
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        batch = words.slice(start, _WORD_BATCH_SIZE).to_pylist()
        ids = _encode(tokenizer, _SEPARATOR.join([*batch, ""]))
        is_separator = ids == tokenizer.token_to_id(_SEPARATOR)
        yield to_list_array(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )


def _encode_with_cache(worker_state: dict, words: pa.Array) -> pa.ListArray:
    """Return token ids for distinct words and move them to the front of the worker's LRU cache."""
    cached_words, cached_ids = worker_state["remembered"]
    word_indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
    is_hit = word_indices >= 0
    take_indices = np.full(len(words), -1)
    take_indices[word_indices[is_hit]] = np.flatnonzero(is_hit)
    is_miss = take_indices < 0
    take_indices[is_miss] = len(cached_words) + np.arange(is_miss.sum())
    new_ids = _encode_words(worker_state["tokenizer"], words.filter(is_miss))
    ids = pa.concat_arrays([cached_ids, *new_ids]).take(take_indices)

    is_cacheable = pc.binary_length(words).to_numpy() <= MAX_FREQUENT_WORD_BYTES
    worker_state["remembered"] = tuple(
        pa.concat_arrays([recent.filter(is_cacheable), cached.filter(~is_hit)])[
            :WORD_CACHE_SIZE
        ]
        for recent, cached in ((words, cached_words), (ids, cached_ids))
    )
    return ids
