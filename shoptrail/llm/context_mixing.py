"""Language-model scoring with logistic context mixing, plus a unigram baseline.

A byte's probability depends only on the window ending at that byte. Spark therefore counts the
distinct windows in the corpus, the model is trained and evaluated on those, and each document sums
the costs of its windows. Counts are exact and stay distributed; they grow unbounded with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shoptrail.functions.events import all_not_null
from shoptrail.functions.numbers import sum_or_zero
from shoptrail.llm.batches import (
    MEGABYTE,
    to_list_array,
    split_batches,
    byte_windows,
    truncate_windows,
    list_lengths,
    mix64,
    run_ids,
    positions_in_run,
    run_starts,
    split_words,
    sum_runs,
)
from shoptrail.llm.documents import text_or_empty
from shoptrail.llm.frequency import MAX_FREQUENT_WORD_BYTES, find_frequency_threshold
from shoptrail.llm.mixer import BITS, WindowCounts, Mixer, build_mixer_inputs
from shoptrail.operators.relational import union_all
from shoptrail.operators.skew import salted_join
from shoptrail.sources import scratch

ORDER = 5
WINDOWS_PER_SHARD = 1 << 16
MAX_BROADCAST_WORDS = 1 << 19
MAX_BROADCAST_WINDOWS = 1 << 20

# Contexts of at least this many bytes are sharded by their trailing bytes. Shorter contexts are
# counted from windows of this length, of which there are at most 2 ** 24.
_SHARD_BYTES = 3
_PASSES = 2
_STEPS_PER_PASS = 256
_MAX_BATCH_BYTES = 4 * MEGABYTE
_WINDOWS_PER_BATCH = 1 << 18
_PARTIAL_SCORES_SCHEMA = """
    doc_id bigint, held_out boolean, words bigint, bytes bigint, known_words double,
    word_price double, window_price double, word array<string>, window array<bigint>"""


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = ORDER,
    windows_per_shard: int = WINDOWS_PER_SHARD,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score the full text of every row.

    Each text is tokenized into ASCII-lowercased words followed by one end token. ``score`` is the
    log10 probability of those bytes given contexts of up to ``order`` bytes, and ``bits_per_byte``
    is their mean code length. ``base_score`` is the log10 probability of the tokens under a unigram
    model with add-one smoothing. ``n_tokens`` counts the words and the end token, ``n_known`` counts
    those seen in training, and ``train_tokens`` is the total number of training tokens.

    Returns one row per input row, even for null or duplicate ids. Duplicate rows count once per
    occurrence in training. Null text is treated as empty and a null ``held_out`` as false. With no
    training data, each byte costs 8 bits and the base score is 0. Other columns are ignored.

    Scores for the most frequent words and windows are broadcast, up to the two broadcast limits,
    and the rest are joined. These limits never affect the results.
    """
    if not _SHARD_BYTES <= order < BITS - 1:
        raise ValueError(
            f"The order must be from {_SHARD_BYTES} to {BITS - 2}, not {order}."
        )
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    counts = scratch.save(
        texts.mapInArrow(
            partial(_count_words_and_windows, order),
            "word string, window long, seen long, learned long",
        )
        .groupBy("word", "window")
        .agg(F.sum("seen").alias("seen"), F.sum("learned").alias("learned"))
    )
    words = counts.where(all_not_null("word")).select(
        "word", "seen", "learned", F.log10(F.col("learned") + 1).alias("price")
    )
    windows = _compute_window_costs(
        counts.where(all_not_null("window")).drop("word"), order, windows_per_shard
    )

    is_short = F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES
    frequent_words, rare_words = _split(words, is_short, max_broadcast_words)
    frequent_windows, rare_windows = _split(windows, F.lit(True), max_broadcast_windows)
    partial_scores = scratch.save(
        texts.mapInArrow(
            partial(_score_frequent, order, frequent_words, frequent_windows),
            _PARTIAL_SCORES_SCHEMA,
        ).withColumn("row", F.monotonically_increasing_id())
    )

    def join_scores(join_key: str, scores: DataFrame) -> DataFrame:
        occurrences = partial_scores.select("row", F.explode(join_key).alias(join_key))
        return salted_join(
            occurrences, scores, [join_key], "inner", "seen", F.xxhash64("row")
        )

    contributions = union_all(
        partial_scores.drop("word", "window"),
        join_scores("word", rare_words).select(
            "row",
            F.col("price").alias("word_price"),
            F.sign("learned").alias("known_words"),
        ),
        join_scores("window", rare_windows).select(
            "row", F.col("price").alias("window_price")
        ),
        fill_missing=True,
    )
    totals = contributions.groupBy("row").agg(
        *(F.max(name).alias(name) for name in ("doc_id", "held_out", "words", "bytes")),
        *(
            F.sum(name).alias(name)
            for name in ("known_words", "word_price", "window_price")
        ),
    )

    end_tokens, train_tokens, vocab_size = (
        counts.where(F.isnull("window"))
        .agg(
            sum_or_zero(F.when(F.isnull("word"), F.col("learned"))),
            sum_or_zero("learned"),
            F.count_if(F.col("learned") > 0),
        )
        .first()
    )
    n_tokens = F.col("words") + 1
    base_score = (
        F.col("word_price")
        + math.log10(end_tokens + 1)
        - n_tokens * math.log10(train_tokens + vocab_size + 1)
    )
    return totals.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("known_words") + min(end_tokens, 1)).cast("bigint").alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        (-math.log10(2) * F.col("window_price")).alias("score"),
        (F.col("window_price") / F.col("bytes")).alias("bits_per_byte"),
    )


def _count_words_and_windows(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield word and window counts. Rows where both keys are null count the end tokens."""

    def build_count_batch(
        counts: np.ndarray, held_out: bool, **key_columns: object
    ) -> pa.RecordBatch:
        size = len(counts)
        null_keys = {
            "word": pa.nulls(size, pa.string()),
            "window": pa.nulls(size, pa.int64()),
        }
        return pa.record_batch(
            null_keys
            | key_columns
            | {"seen": counts, "learned": counts * (not held_out)}
        )

    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        for held_out in batch["held_out"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["held_out"], held_out))
            words = split_words(pc.ascii_lower(texts))
            yield build_count_batch(np.array([len(texts)]), held_out)
            distinct_words, word_counts = words.flatten().value_counts().flatten()
            yield build_count_batch(
                word_counts.to_numpy(), held_out, word=distinct_words
            )
            windows = np.concatenate(
                [chunk for chunk, _ in _context_windows(order, words)]
            )
            windows.sort()
            starts = run_starts(windows)
            yield build_count_batch(
                np.diff(starts, append=len(windows)), held_out, window=windows[starts]
            )


def _context_windows(
    order: int, words: pa.ListArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for windows, sizes in byte_windows(words, _WINDOWS_PER_BATCH):
        yield truncate_windows(windows, order + 1).view(np.int64), sizes


def _compute_window_costs(
    windows: DataFrame, order: int, windows_per_shard: int
) -> DataFrame:
    """Fit the mixer on all training windows and compute every window's cost in bits (``price``).

    In each pass, every shard trains online on its own windows. Each parameter is then averaged
    across shards, weighted by its usage in each shard.
    """
    train_windows = windows.where(F.col("learned") > 0)
    suffix = F.col("window").bitwiseAND((1 << BITS * _SHARD_BYTES) - 1)
    suffix_counts = train_windows.groupBy(suffix.alias("window")).agg(
        F.sum("learned").alias("learned")
    )
    suffix_counts = windows.sparkSession.sparkContext.broadcast(
        tuple(_to_window_counts(suffix_counts.toArrow()))
    )

    def group_by_shard(df: DataFrame) -> GroupedData:
        n_shards = max(1, math.ceil(df.count() / windows_per_shard))
        context = F.shiftright("window", BITS).bitwiseAND(
            (1 << BITS * _SHARD_BYTES) - 1
        )
        return df.withColumn(
            "shard", F.pmod(F.xxhash64(context), F.lit(n_shards))
        ).groupBy("shard")

    def get_counts_by_order(shard_counts: WindowCounts) -> list[WindowCounts]:
        return [WindowCounts(*suffix_counts.value)] * _SHARD_BYTES + [shard_counts] * (
            order + 1 - _SHARD_BYTES
        )

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_counts = _to_window_counts(shard)
        mixer = Mixer(order + 1, state)
        inputs = build_mixer_inputs(
            shard_counts.windows, get_counts_by_order(shard_counts), leave_one_out=True
        )
        # Split frequent windows into several samples so that no single window dominates a step.
        repeats = np.ceil(shard_counts.counts / shard_counts.counts.mean()).astype(
            np.int64
        )
        samples = run_ids(repeats)
        samples = samples[
            np.argsort(
                mix64(
                    mix64(shard_counts.windows[samples])
                    + positions_in_run(repeats).view(np.uint64)
                )
            )
        ]
        for minibatch in np.array_split(samples, min(_STEPS_PER_PASS, len(samples))):
            mixer.learn(
                inputs.take(minibatch),
                shard_counts.counts[minibatch] / repeats[minibatch],
            )
        used_cells = np.flatnonzero(mixer.usage)
        return pa.table(
            {
                "cell": used_cells,
                "value": mixer.state[used_cells],
                "usage": mixer.usage[used_cells],
            }
        )

    def score_shard(shard: pa.Table) -> pa.Table:
        shard_counts = _to_window_counts(shard)
        mixer = Mixer(order + 1, state)
        inputs = build_mixer_inputs(
            shard_counts.windows, get_counts_by_order(shard_counts), leave_one_out=False
        )
        minibatches = np.array_split(np.arange(len(shard)), _STEPS_PER_PASS)
        bits = np.concatenate(
            [mixer.bits(inputs.take(minibatch)) for minibatch in minibatches]
        )
        return shard.select(["window", "seen"]).append_column("price", [bits])

    state = Mixer(order + 1).state
    training_shards = group_by_shard(train_windows)
    for _ in range(_PASSES):
        shard_params = training_shards.applyInArrow(
            train_shard, "cell bigint, value double, usage double"
        )
        weighted_mean = F.sum(F.col("value") * F.col("usage")) / F.sum("usage")
        cells, values = (
            shard_params.groupBy("cell")
            .agg(F.round(weighted_mean, 6))
            .toArrow()
            .columns
        )
        state[cells.to_numpy()] = values.to_numpy()
    return scratch.save(
        group_by_shard(windows).applyInArrow(
            score_shard, "window long, seen long, price double"
        )
    )


def _to_window_counts(table: pa.Table) -> WindowCounts:
    return WindowCounts(
        table["window"].to_numpy().view(np.uint64), table["learned"].to_numpy()
    )


def _split(
    scores: DataFrame, eligible: Column, limit: int
) -> tuple[Broadcast, DataFrame]:
    """Split scores into a broadcast lookup of the most frequent keys and a DataFrame of the rest."""
    is_frequent = eligible & (
        F.col("seen") >= find_frequency_threshold(scores.where(eligible), "seen", limit)
    )
    frequent = scores.where(is_frequent).select(scores.columns[0], "price").toArrow()
    # The trailing zero is the default for lookup misses (index -1).
    lookup = frequent[0].combine_chunks(), np.append(frequent["price"].to_numpy(), 0.0)
    return scores.sparkSession.sparkContext.broadcast(lookup), scores.where(
        ~is_frequent
    )


def _score_frequent(
    order: int,
    word_prices: Broadcast,
    window_prices: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the scores of each text's frequent words and windows, and list the rest for a later join."""
    frequent_words, word_scores = word_prices.value
    frequent_windows, window_costs = window_prices.value
    window_index = pd.Index(frequent_windows.to_numpy())

    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        words = split_words(pc.ascii_lower(batch["text"]))
        word_counts = list_lengths(words)
        positions = (
            pc.index_in(words.flatten(), frequent_words).fill_null(-1).to_numpy()
        )
        token_scores = word_scores[positions]
        rare_words = words.flatten().filter(positions < 0)
        word_misses = sum_runs(positions < 0, word_counts).astype(np.int64)
        bits = 0
        byte_counts = 0
        window_misses = 0
        rare_windows = []
        for windows, sizes in _context_windows(order, words):
            positions = window_index.get_indexer(windows)
            bits = bits + sum_runs(window_costs[positions], sizes)
            byte_counts = byte_counts + sizes
            window_misses = window_misses + sum_runs(positions < 0, sizes).astype(
                np.int64
            )
            rare_windows.append(windows[positions < 0])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "words": word_counts,
                "bytes": byte_counts,
                "known_words": sum_runs(token_scores > 0, word_counts),
                "word_price": sum_runs(token_scores, word_counts),
                "window_price": bits,
                "word": to_list_array(rare_words, word_misses),
                "window": to_list_array(np.concatenate(rare_windows), window_misses),
            }
        )
