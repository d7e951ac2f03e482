"""Word shingle bags (multisets) and their signatures, based on Ertl, "BagMinHash" (2018).

The probability that two signatures match in a slot equals the weighted Jaccard similarity of
their bags: the sum of the minimum counts divided by the sum of the maximum counts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.batches import (
    GOLDEN_GAMMA,
    hash_strings,
    list_lengths,
    mix64,
    run_offsets,
    run_ids,
    positions_in_run,
    split_words,
)


class ShingleBags(NamedTuple):
    """Concatenated shingle hashes of several texts, sorted within each text, including duplicates."""

    shingles: np.ndarray
    sizes: np.ndarray

    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bag index, hash and count of each distinct shingle per bag."""
        is_new = np.concatenate([[True], self.shingles[1:] != self.shingles[:-1]])
        is_new[run_offsets(self.sizes)[:-1]] = True
        starts = np.flatnonzero(is_new)
        return (
            run_ids(self.sizes)[starts],
            self.shingles[starts],
            np.diff(starts, append=len(is_new)),
        )

    def as_sets(self) -> np.ndarray:
        """Return a distinct hash per occurrence, so set overlap equals multiset overlap."""
        return (
            self.shingles
            + positions_in_run(self.counted()[2]).view(np.uint64) * GOLDEN_GAMMA
        )


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Hash each n-gram of ``width`` lowercased words. A shorter or empty text yields one shingle."""
    words = split_words(pc.utf8_lower(texts))
    counts = list_lengths(words)
    padded_counts = np.maximum(counts, width)
    word_hashes = np.zeros(padded_counts.sum(), np.uint64)
    word_hashes[
        np.repeat(run_offsets(padded_counts)[:-1], counts) + positions_in_run(counts)
    ] = hash_strings(words.flatten())
    ngram_hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for shift in range(width):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += word_hashes[shift : shift + len(ngram_hashes)]
    sizes = padded_counts - width + 1
    shingles = mix64(
        ngram_hashes[
            np.repeat(run_offsets(padded_counts)[:-1], sizes) + positions_in_run(sizes)
        ]
    )
    offsets = run_offsets(sizes)
    for start, stop in zip(offsets, offsets[1:]):
        shingles[start:stop].sort()
    return ShingleBags(shingles, sizes)


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Compute each bag's BagMinHash signature: the earliest arrival time in each slot.

    Weights are integer counts. Each shingle has a unit-rate Poisson process for every weight level
    1, 2, 3, ..., and a bag accepts the points from levels up to the shingle's count. Levels are
    simulated hierarchically: the intervals (0, 1], (1, 2], (2, 4], (4, 8], ... each have one process
    at their combined rate, whose points are assigned to a level using one random bit per bisection.
    A count of one million therefore needs 21 processes. A process stops once it reaches the maximum
    of its bag's signature, so in a long text most stop at their first point.
    """
    bag_ids, shingles, counts = bags.counted()
    num_intervals = np.frexp(counts - 1)[1] + 1
    interval_ids = positions_in_run(num_intervals)
    lower_bounds = (1 << interval_ids) >> 1
    rates = np.maximum(lower_bounds, 1)
    level_limits = np.repeat(counts, num_intervals) - lower_bounds
    seeds = mix64(np.repeat(shingles, num_intervals) + interval_ids.view(np.uint64))
    bag_ids = np.repeat(bag_ids, num_intervals)

    signatures = np.full((len(bags.sizes), num_slots), np.inf)
    last_times = np.zeros(len(seeds))
    num_drawn = 0
    while len(seeds):
        # The batch size depends only on the number of points already drawn, so a process produces
        # identical arrival times in every bag.
        counters = (
            np.arange(num_drawn, num_drawn + 1 + num_drawn // 4, dtype=np.uint64)[
                :, None
            ]
            + 1
        )
        time_bits = mix64(seeds + counters * GOLDEN_GAMMA)
        level_slot_bits = mix64(time_bits).view(np.int64)
        gaps = -np.log(((time_bits >> 11).view(np.int64) + 0.5) / 2**53) / rates
        times = last_times + (np.cumsum(gaps, axis=0) if len(gaps) > 1 else gaps)
        is_accepted = ((level_slot_bits >> 32) & (rates - 1)) < level_limits
        flat_indices = bag_ids * num_slots + (
            ((level_slot_bits & 0xFFFFFFFF) * num_slots) >> 32
        )
        np.minimum.at(
            signatures.ravel(),
            flat_indices.ravel(),
            np.where(is_accepted, times, np.inf).ravel(),
        )
        num_drawn += len(counters)
        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag_ids])
        last_times = times[-1][active]
        seeds = seeds[active]
        bag_ids = bag_ids[active]
        rates = rates[active]
        level_limits = level_limits[active]
    # Cast to float32 to mask platform differences in the last digit of the logarithm.
    return signatures.astype(np.float32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH key per bag and band of adjacent slots. Different bands never share a key."""
    values = signatures.view(np.uint32).reshape(len(signatures), num_bands, -1)
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for slot in range(values.shape[2]):
        keys = mix64(keys + values[:, :, slot])
    return keys.view(np.int64)
