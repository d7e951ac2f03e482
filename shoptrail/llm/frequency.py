"""Separate the most frequent vocabulary entries from the long tail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longer words are never broadcast, so limiting the entry count also bounds the size in bytes.
MAX_FREQUENT_WORD_BYTES = 32


def find_frequency_threshold(entries: DataFrame, count_col: str, limit: int) -> int:
    """Return the lowest count threshold that at most ``limit`` entries meet or exceed.

    Only the histogram of counts is collected to the driver. N total occurrences produce fewer than
    sqrt(2N) distinct counts.
    """
    histogram = entries.groupBy(count_col).agg(F.count("*")).collect()
    remaining = limit
    for frequency, n_entries in sorted(histogram, reverse=True):
        remaining -= n_entries
        if remaining < 0:
            return frequency + 1
    return 0
