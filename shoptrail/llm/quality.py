"""A quality classifier on subword embeddings, after Joulin et al., "Bag of Tricks" (2016).

Words, pairs of words and n-grams of UTF-8 characters are hashed to rows of a table of learned
vectors. A document is the average of its vectors, and a softmax layer turns that into the chance
that it is good. Nothing but the text enters a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    GOLDEN_GAMMA,
    MEGABYTE,
    to_list_array,
    split_batches,
    byte_windows,
    hash_strings,
    truncate_windows,
    list_lengths,
    run_offsets,
    run_ids,
    split_words,
    sum_runs,
)
from shoptrail.llm.documents import text_or_empty

THRESHOLD = 0.3

_WINDOWS_PER_BATCH = 1 << 17
# A document's distinct feature rows, and the share of its features that each has.
_Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """The shape of the model and how it is fitted.

    ``max_examples`` bounds the labelled documents that are learned from. Beyond it a sample is
    drawn by the hash of the ids; one task holds the features of the sample's whole texts.
    """

    max_examples: int = 5000
    bucket_bits: int = 18
    dimensions: int = 8
    ngram_bytes: tuple[int, ...] = (2, 3, 5)
    steps: int = 12_000
    learning_rate: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """One vector per hash bucket, and the softmax layer with a column for bad and one for good."""

    embeddings: np.ndarray
    output: np.ndarray
    training: TrainingConfig


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Learn from the documents whose id has a ``quality`` of 0 or 1 in ``labels``.

    Other labels and null ids are ignored. An id counts once, with its lowest label and its greatest
    text. The model does not depend on the order of rows. Without any example it scores 0.5.
    """
    sample = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id", F.lit(training.seed)), "doc_id")
        .limit(training.max_examples)
    )
    vectors = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.max("text").alias("text"))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
        .mapInArrow(partial(_fit_partition, training), "weights array<float>")
        .toArrow()["weights"]
    )
    # An empty sample may start no task at all.
    embeddings, output = [row.values.to_numpy() for row in vectors] or _run_sgd(
        [], [], training
    )
    return QualityModel(
        embeddings.reshape(-1, training.dimensions), output.reshape(-1, 2), training
    )


def score_quality(
    docs: DataFrame, model: QualityModel, score: str = "score"
) -> DataFrame:
    """Add the chance that each row's whole text is good, in place of any column of that name.

    Every row gets a score from 0 to 1, repeated rows the same. A null text scores as an empty one.
    """
    return docs.withColumn(score, _quality_probability(docs, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """The rows that score ``threshold`` or more, with all their columns."""
    return docs.filter(_quality_probability(docs, model) >= threshold)


def _quality_probability(docs: DataFrame, model: QualityModel) -> Column:
    # Averaging and the output layer are linear, so each vector can be projected in advance.
    margins = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    shared = docs.sparkSession.sparkContext.broadcast(margins)
    training = model.training

    @F.arrow_udf("double")
    def chance(texts: pa.Array) -> pa.Array:
        means = [np.empty(0)]
        for batch in split_batches([pa.record_batch({"text": texts})], MEGABYTE):
            total, features = np.zeros((2, len(batch)))
            for buckets, sizes in _hash_features(batch["text"], training):
                total += sum_runs(shared.value[buckets], sizes)
                features += sizes
            means.append(total / features)
        return pa.array(0.5 + 0.5 * np.tanh(np.concatenate(means) / 2))

    return chance(text_or_empty())


def _hash_features(
    texts: pa.Array, training: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of feature buckets with the length of each text's run. Every text has an end mark."""

    def bucket(values: np.ndarray, kind: int) -> np.ndarray:
        marked = values ^ np.uint64(kind << 56)
        return ((marked * GOLDEN_GAMMA) >> (64 - training.bucket_bits)).view(np.int64)

    words = split_words(texts)
    sizes = list_lengths(words)
    hashes = hash_strings(words.flatten())
    yield bucket(hashes, 0), sizes
    # A pair is hashed by the difference of its words, so all stutters share one vector.
    previous = np.roll(hashes, 1)
    previous[run_offsets(sizes)[:-1][sizes > 0]] = 0
    yield bucket(hashes - previous, 255), sizes
    for windows, sizes in byte_windows(words, _WINDOWS_PER_BATCH):
        for length in training.ngram_bytes:
            yield bucket(truncate_windows(windows, length), length), sizes


def _build_examples(texts: pa.Array, training: TrainingConfig) -> list[_Example]:
    bits = training.bucket_bits
    runs = [
        (run_ids(sizes) << bits) | buckets
        for buckets, sizes in _hash_features(texts, training)
    ]
    keys, counts = np.unique(np.concatenate(runs), return_counts=True)
    cuts = np.searchsorted(keys, np.arange(1, len(texts)) << bits)
    rows = np.split((keys & ((1 << bits) - 1)).astype(np.int32), cuts)
    return list(
        zip(rows, ((n / n.sum()).astype(np.float32) for n in np.split(counts, cuts)))
    )


def _fit_partition(
    training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    examples, labels = [], []
    for batch in split_batches(batches, MEGABYTE // 4):
        examples += _build_examples(batch["text"], training)
        labels += batch["quality"].to_pylist()
    for weights in _run_sgd(examples, labels, training):
        yield pa.record_batch(
            {"weights": to_list_array(weights.ravel(), np.array([weights.size]))}
        )


def _run_sgd(
    examples: list[_Example], labels: list[int], training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Stochastic gradient descent on the cross entropy, at a rate that falls linearly to zero."""
    random = np.random.default_rng(training.seed)
    embeddings = np.zeros((1 << training.bucket_bits, training.dimensions), np.float32)
    output = random.normal(0, training.dimensions**-0.5, (training.dimensions, 2))
    if not examples:
        return embeddings, output.astype(np.float32)
    epochs = -(-training.steps // len(examples))
    order = np.concatenate([random.permutation(len(examples)) for _ in range(epochs)])
    for index, rate in zip(
        order, np.linspace(training.learning_rate, 0, training.steps)
    ):
        rows, shares = examples[index]
        vectors = embeddings.take(rows, axis=0)
        document = shares @ vectors
        logits = document @ output
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[index]] -= 1
        # Averaging shrinks the gradient of a long text. Dividing by the norm undoes that.
        step = (rate / (shares @ shares) * (output @ error)).astype(np.float32)
        embeddings[rows] = vectors - np.outer(shares, step)
        output -= rate / (1 + document @ document) / 100 * np.outer(document, error)
    return embeddings, output.astype(np.float32)
