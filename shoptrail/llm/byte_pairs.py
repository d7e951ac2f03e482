"""Byte-level BPE encoding and decoding, with merges implemented as Spark higher-order functions.

Token IDs match tiktoken for any rank file produced by BPE training, where no token ranks before
its constituent parts. Special tokens are not recognised and are encoded as ordinary text.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.expressions import let, literal
from shoptrail.llm.batches import (
    MEGABYTE,
    to_list_array,
    split_batches,
    string_buffers,
    list_lengths,
    run_offsets,
)
from shoptrail.llm.documents import text_or_empty
from shoptrail.llm.frequency import MAX_FREQUENT_WORD_BYTES, find_frequency_threshold
from shoptrail.llm.merges import apply_bpe_merges
from shoptrail.llm.splitting import SPLIT_PATTERN, make_splitter
from shoptrail.sources import scratch

MAX_BROADCAST_WORDS = 1 << 19

_MAX_BATCH_BYTES = 5 * MEGABYTE

_PreTokenizer = Callable[[pa.Array], pa.ListArray]


class BytePairCodec:
    """BPE encoder and decoder built from a mapping of token bytes to ranks, which serve as token IDs."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
        self._ranks = ranks
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._split = make_splitter(pattern)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(
        self, docs: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> DataFrame:
        """Tokenize each row's full text, returning its ``doc_id`` and token ``ids``.

        Null or empty text yields no tokens. Rows with a null or duplicate ``doc_id`` are encoded
        normally, other columns are ignored, and empty input gives an empty result.

        The most frequent words in the corpus are encoded once and broadcast as a lookup table. The
        remaining words are encoded inline, which is cheaper than a join and avoids shuffling the
        texts. ``max_broadcast_words`` never affects the output.
        """
        texts = docs.select(
            F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
        )
        counts = scratch.save(
            texts.mapInArrow(
                partial(_count_words, self._split), "word string, count bigint"
            )
            .filter(F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        lexicon = (
            counts.filter(
                F.col("count")
                >= find_frequency_threshold(counts, "count", max_broadcast_words)
            )
            .repartition(docs.sparkSession.sparkContext.defaultParallelism)
            .select("word", self.encode_words(F.array("word"))[0].alias("ids"))
            .toArrow()
        )
        broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(
            [column.combine_chunks() for column in lexicon.columns]
        )
        partially_encoded = texts.mapInArrow(
            partial(
                _encode_known_words,
                self._split,
                np.array(self._byte_ids, np.int32),
                broadcast_lexicon,
            ),
            "doc_id bigint, runs array<array<int>>, rare array<array<int>>",
        )
        rare_ids = F.array_append(
            apply_bpe_merges(F.col("rare"), self._ranks), F.array().cast("array<int>")
        )
        interleaved = F.flatten(
            F.zip_with("runs", rare_ids, lambda run, ids: F.array(run, ids))
        )
        return partially_encoded.select("doc_id", F.flatten(interleaved).alias("ids"))

    def encode_words(self, words: Column) -> Column:
        """Encode each word in an array without splitting it further. Words must be non-empty."""

        def to_byte_ids(lookup: Column, word: Column) -> Column:
            characters = F.split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
            return F.transform(characters, lambda character: lookup[F.ascii(character)])

        byte_id_arrays = let(
            literal(self._byte_ids, "array<int>"),
            lambda lookup: F.transform(words, lambda word: to_byte_ids(lookup, word)),
        )
        return apply_bpe_merges(byte_id_arrays, self._ranks)

    def decode(self, ids: Column) -> Column:
        """Decode an array of token IDs to bytes. Null input returns null; unknown IDs are skipped."""
        base64_tokens = [""] * (max(self._ranks.values()) + 1)
        for token, rank in self._ranks.items():
            base64_tokens[rank] = base64.b64encode(token).decode()
        # array_join only accepts strings. Casting to string and back preserves the bytes.
        vocab = literal(base64_tokens, "array<binary>").cast("array<string>")
        tokens = let(
            vocab,
            lambda lookup: F.transform(ids, lambda token_id: F.get(lookup, token_id)),
        )
        return F.array_join(tokens, "").cast("binary")


def _count_words(
    split: _PreTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        counts = split(batch["text"]).flatten().value_counts()
        yield pa.record_batch(counts.flatten(), names=["word", "count"])


def _encode_known_words(
    split: _PreTokenizer,
    byte_ids: np.ndarray,
    lexicon: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield byte IDs for each text's lexicon misses (``rare``) and the encoded ``runs`` around them."""
    known_words, known_ids = lexicon.value
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        word_lists = split(batch["text"])
        words = word_lists.flatten()
        text_ends = np.cumsum(list_lengths(word_lists))
        matched_ids = known_ids.take(pc.index_in(words, known_words))
        miss_indices = np.flatnonzero(matched_ids.is_null())
        miss_counts = np.diff(np.searchsorted(miss_indices, text_ends), prepend=0)
        token_offsets = run_offsets(matched_ids.value_lengths().fill_null(0).to_numpy())
        run_ends = token_offsets[np.sort(np.concatenate([miss_indices, text_ends]))]
        runs = to_list_array(matched_ids.flatten(), np.diff(run_ends, prepend=0))
        data, byte_offsets = string_buffers(words.take(miss_indices))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "runs": to_list_array(runs, miss_counts + 1),
                "rare": to_list_array(
                    to_list_array(byte_ids[data], np.diff(byte_offsets)), miss_counts
                ),
            }
        )
