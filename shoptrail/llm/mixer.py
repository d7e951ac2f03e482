"""Logistic context mixing, based on Mahoney, "Adaptive Weighing of Context Models
for Lossless Data Compression" (2005).

A window is an integer whose lowest byte is the prediction target and whose higher bytes are the
context. The target byte is coded as eight binary decisions, most significant bit first.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shoptrail.llm.batches import truncate_windows, mix64

BITS = 8

# Additive smoothing for both bit counts, so that no predictor outputs a probability of 0 or 1.
_PRIOR = 0.4
# Bucket boundaries for the count of the longest matching context. Each bucket has its own weights.
_COUNT_THRESHOLDS = (2, 4, 16, 64, 512)
# Mixed logits are clipped to this limit. The adaptive probability map (APM) has a knot per integer.
_LOGIT_LIMIT = 16
_KNOTS = 2 * _LOGIT_LIMIT + 2
_MIXER_LEARNING_RATE = 0.1
_APM_LEARNING_RATE = 0.02


class WindowCounts(NamedTuple):
    """Distinct windows and their occurrence counts in the training texts."""

    windows: np.ndarray
    counts: np.ndarray


class MixerInputs(NamedTuple):
    """Predictor outputs, gate index, partial byte and target bit for each window and bit position."""

    inputs: np.ndarray
    gate: np.ndarray
    partial_byte: np.ndarray
    bit: np.ndarray

    def take(self, indices: np.ndarray) -> MixerInputs:
        """Return the inputs for the selected windows."""
        return self._make(array[indices] for array in self)


def build_mixer_inputs(
    windows: np.ndarray, count_tables: list[WindowCounts], leave_one_out: bool
) -> MixerInputs:
    """Evaluate one predictor per context length, using ``count_tables[n]`` for length n.

    With ``leave_one_out``, each window's counts exclude one of its own occurrences. Weights trained
    this way rely on a long context only as far as it generalises to unseen text.
    """
    bit_index = np.arange(BITS)
    byte = (windows & np.uint64(0xFF)).astype(np.int64)[:, None]
    bit = (byte >> (BITS - 1 - bit_index)) & 1
    inputs = np.ones((len(windows), BITS, 2 * len(count_tables) + 1), np.float32)
    gate = np.zeros((len(windows), BITS), np.int64)
    for context_length, count_table in enumerate(count_tables):
        prefix_counts = (
            _bit_prefix_counts(windows, count_table, context_length) - leave_one_out
        )
        totals = prefix_counts[:, :-1]
        matches = prefix_counts[:, 1:]
        ones = np.where(bit, matches, totals - matches)
        zeros = totals - ones
        inputs[..., 2 * context_length] = np.log((ones + _PRIOR) / (zeros + _PRIOR))
        inputs[..., 2 * context_length + 1] = (ones - zeros) / (totals + 2 * _PRIOR)
        count_bucket = np.searchsorted(_COUNT_THRESHOLDS, totals, side="right")
        is_deterministic = (ones == 0) | (zeros == 0)
        gate_index = np.ravel_multi_index(
            (context_length + 1, count_bucket, is_deterministic),
            _gate_shape(len(count_tables)),
        )
        gate = np.where(totals > 0, gate_index, gate)
    return MixerInputs(inputs, gate, (byte + (1 << BITS)) >> (BITS - bit_index), bit)


class Mixer:
    """A gated linear mix of the predictors' logits, followed by an adaptive probability map (APM).

    The gate selects a weight vector by the longest matching context, its count, and whether it was
    always followed by the same bit. The APM then adds a learned correction based on the mixed logit
    and the preceding bits of the byte. The parameters of both stages are views of ``state``.
    """

    def __init__(self, num_predictors: int, state: np.ndarray | None = None):
        weights = _initial_weights(num_predictors)
        initial_state = np.concatenate([weights.ravel(), np.zeros(_KNOTS << BITS)])
        self.state = initial_state if state is None else state.copy()
        # Total sample weight each parameter has been trained on since this instance was created.
        self.usage = np.zeros(len(initial_state))
        self._weights = self.state[: weights.size].reshape(weights.shape)
        self._rates = np.where(
            np.arange(len(initial_state)) < weights.size,
            _MIXER_LEARNING_RATE,
            _APM_LEARNING_RATE,
        )
        self._squares = np.ones(len(initial_state))

    def bits(self, batch: MixerInputs) -> np.ndarray:
        """Return the code length, in bits, of each window's target byte."""
        _, refined_logits, _, _ = self._predict(batch)
        wrong_bit_logits = np.where(batch.bit, -refined_logits, refined_logits)
        return np.logaddexp(0, wrong_bit_logits).sum(axis=1) / np.log(2)

    def learn(self, batch: MixerInputs, occurrences: np.ndarray) -> None:
        """Predict a batch of windows, then take one AdaGrad step to reduce their code length."""
        mixed_logits, refined_logits, knot, fraction = self._predict(batch)
        sample_weight = occurrences[:, None, None]
        num_inputs = self._weights.shape[1]
        weight_indices = batch.gate[..., None] * num_inputs + np.arange(num_inputs)
        knots = np.stack([knot, knot + 1], -1)
        knot_weights = np.stack([1 - fraction, fraction], -1)
        gradient = np.zeros(len(self.state))
        for logits, indices, features in (
            (mixed_logits, weight_indices, batch.inputs),
            (refined_logits, knots, knot_weights),
        ):
            error = (1 / (1 + np.exp(-logits)) - batch.bit)[..., None]
            np.add.at(
                gradient, indices.ravel(), (sample_weight * error * features).ravel()
            )
            np.add.at(
                self.usage,
                indices.ravel(),
                np.broadcast_to(sample_weight, indices.shape).ravel(),
            )
        self._squares += gradient**2
        self.state -= self._rates * gradient / np.sqrt(self._squares)

    def _predict(self, batch: MixerInputs) -> tuple[np.ndarray, ...]:
        """Return mixed and refined logits of a 1 bit, the lower APM knot and the offset from it."""
        mixed_logits = (
            (self._weights[batch.gate] * batch.inputs)
            .sum(-1)
            .clip(-_LOGIT_LIMIT, _LOGIT_LIMIT)
        )
        fraction, logit_bin = np.modf(mixed_logits + _LOGIT_LIMIT)
        knot = (
            self._weights.size
            + batch.partial_byte * _KNOTS
            + logit_bin.astype(np.int64)
        )
        correction = (1 - fraction) * self.state[knot] + fraction * self.state[knot + 1]
        return mixed_logits, mixed_logits + correction, knot, fraction


def _gate_shape(num_predictors: int) -> tuple[int, int, int]:
    return num_predictors + 1, len(_COUNT_THRESHOLDS) + 1, 2


def _initial_weights(num_predictors: int) -> np.ndarray:
    """Return weights that favour the longest matching context and decay for shorter ones."""
    weights = np.zeros((*_gate_shape(num_predictors), 2 * num_predictors + 1))
    for longest in range(num_predictors):
        weights[longest + 1, ..., : 2 * longest + 1 : 2] = 0.7 * 0.3 ** np.arange(
            longest, -1, -1
        )
    return weights.reshape(-1, weights.shape[-1])


def _bit_prefix_counts(
    windows: np.ndarray, count_table: WindowCounts, context_length: int
) -> np.ndarray:
    """Count how often each window's context precedes the first 0 to 8 bits of its target byte."""

    def build_keys(values: np.ndarray) -> np.ndarray:
        return (
            mix64(truncate_windows(values >> BITS, context_length)) << BITS
        ) | truncate_windows(values, 1)

    table_keys = build_keys(count_table.windows)
    order = np.argsort(table_keys)
    table_keys = table_keys[order]
    cumulative_counts = np.concatenate([[0], np.cumsum(count_table.counts[order])])
    query_keys, inverse = np.unique(build_keys(windows), return_inverse=True)
    suffix_masks = (np.uint64(0xFF) >> np.arange(BITS + 1, dtype=np.uint64))[:, None]
    low = np.searchsorted(table_keys, query_keys & ~suffix_masks)
    high = np.searchsorted(table_keys, query_keys | suffix_masks, side="right")
    return (cumulative_counts[high] - cumulative_counts[low]).T[inverse]
