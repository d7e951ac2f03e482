"""Byte-pair encoding (BPE) merges using Spark higher-order functions and a literal merge table.

A token's rank is also its id. Merging works on an array that interleaves ids with merge keys. The
key between two ids is the rank of their merged token minus ``_MERGE_KEY_BASE``, which makes it
negative, or null if they do not form a token. The array minimum is therefore the next merge. Spark
interprets these expressions node by node, and this layout keeps each step to a few nodes regardless
of word length.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.expressions import let, literal, running_sums

_MERGE_KEY_BASE = 1 << 30
# Each merge step copies the whole array, so longer words are merged in windows of this size.
_WINDOW_BYTES = 128

_MergeLookup = Callable[[Column, Column], Column]


def apply_bpe_merges(byte_arrays: Column, ranks: Mapping[bytes, int]) -> Column:
    """Return the token ids of each word in an array, given each word as single-byte token ids."""
    size_by_id = {rank: len(token) for token, rank in ranks.items()}
    token_sizes = literal(
        [size_by_id.get(rank) for rank in range(max(size_by_id) + 1)], "array<int>"
    )
    merge_table = literal(_build_merge_table(ranks), "array<map<string,int>>").cast(
        "array<map<int,int>>"
    )

    def merge_words(table: Column) -> Column:
        def lookup(left: Column, right: Column) -> Column:
            return table[left.bitwiseXOR(right)][right]

        def merge_word(ids: Column) -> Column:
            spliced = let(
                token_sizes, lambda sizes: _merge_in_windows(ids, lookup, sizes)
            )
            long_word_ids = F.coalesce(spliced, _merge_by_rank(ids, lookup))
            return F.when(
                F.size(ids) <= _WINDOW_BYTES, _merge_pairs(ids, lookup)
            ).otherwise(long_word_ids)

        return F.transform(byte_arrays, merge_word)

    return let(merge_table, merge_words)


def _build_merge_table(ranks: Mapping[bytes, int]) -> list[dict[int, int]]:
    """Return the merge key of each mergeable id pair, indexed as ``result[left ^ right][right]``.

    Map lookups in Spark are linear scans, so the table is an array of many small maps.
    """
    buckets: list[dict[int, int]] = [
        {} for _ in range(1 << max(ranks.values()).bit_length())
    ]
    for token, rank in ranks.items():
        for split in range(1, len(token)):
            left = ranks.get(token[:split], rank)
            right = ranks.get(token[split:], rank)
            if max(left, right) < rank:
                buckets[left ^ right][right] = rank - _MERGE_KEY_BASE
    return buckets


def _merge_pairs(ids: Column, lookup: _MergeLookup) -> Column:
    """Merge the leftmost lowest-rank pair until none is left, updating only adjacent merge keys."""

    def merge_step(interleaved: Column, _: Column) -> Column:
        def merge_at(position: Column) -> Column:
            merged_id = F.element_at(interleaved, position) + _MERGE_KEY_BASE
            prev_id = interleaved[position - 4]
            next_id = F.get(interleaved, position + 2)
            replacement = F.array(
                lookup(prev_id, merged_id), merged_id, lookup(merged_id, next_id)
            )
            suffix = F.slice(interleaved, position + 3, 2 * _WINDOW_BYTES)
            return F.concat(F.slice(interleaved, 1, position - 3), replacement, suffix)

        min_key = F.array_min(interleaved)
        merged = let(F.array_position(interleaved, min_key).cast("int"), merge_at)
        return F.when(min_key < 0, merged).otherwise(interleaved)

    # Prepend a null sentinel so that every id has a predecessor.
    initial = F.zip_with(
        F.array_prepend(ids, F.lit(None)), ids, lambda a, b: F.array(a, lookup(a, b))
    )
    return F.aggregate(ids, F.flatten(initial), merge_step, F.array_compact)


def _merge_in_windows(ids: Column, lookup: _MergeLookup, token_sizes: Column) -> Column:
    """Compute ``_merge_pairs`` from half-overlapping windows, or null if they cannot be spliced.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is. Two
    windows can therefore be spliced safely wherever they have the same token at the same offset.
    """
    stride = _WINDOW_BYTES // 2

    def encode_window(start: Column) -> Column:
        last = F.least(start + _WINDOW_BYTES, F.size(ids)) - 1
        window = F.transform(F.sequence(start, last), lambda i: ids[i])

        def pack_with_offsets(tokens: Column) -> Column:
            ends = running_sums(F.transform(tokens, lambda token: token_sizes[token]))
            return F.zip_with(
                ends,
                tokens,
                lambda end, token: (start + end).cast("bigint") * _MERGE_KEY_BASE
                + token,
            )

        return let(
            let(window, lambda window_ids: _merge_pairs(window_ids, lookup)),
            pack_with_offsets,
        )

    def splice_windows(windows: Column) -> Column:
        def find_splice_point(window: Column, i: Column) -> Column:
            return F.array_max(
                F.array_intersect(window, F.coalesce(F.get(windows, i + 1), window))
            )

        def splice_at(splice_points: Column) -> Column:
            def trim_window(window: Column, i: Column) -> Column:
                lower_bound = F.coalesce(F.get(splice_points, i - 1), F.lit(0))
                return F.filter(
                    window,
                    lambda token: (token > lower_bound) & (token <= splice_points[i]),
                )

            packed_tokens = F.flatten(F.transform(windows, trim_window))
            token_ids = F.transform(
                packed_tokens, lambda token: (token % _MERGE_KEY_BASE).cast("int")
            )
            return F.when(F.forall(splice_points, F.isnotnull), token_ids)

        return let(F.transform(windows, find_splice_point), splice_at)

    starts = F.sequence(F.lit(0), F.size(ids) - stride - 1, F.lit(stride))
    return let(F.transform(starts, encode_window), splice_windows)


def _merge_by_rank(ids: Column, lookup: _MergeLookup) -> Column:
    """Compute ``_merge_pairs`` in one step per rank, which is fast for repetitive words."""

    def build_state(token_ids: Column) -> Column:
        return let(
            F.zip_with(token_ids, F.slice(token_ids, 2, F.size(token_ids)), lookup),
            lambda merge_keys: F.struct(
                token_ids.alias("ids"),
                merge_keys.alias("links"),
                F.array_min(merge_keys).alias("best"),
            ),
        )

    def merge_step(state: Column, _: Column) -> Column:
        min_key = state["best"]
        # Mark non-overlapping pairs from left to right: L for the left id, R for the id after it.
        markers = F.array_join(
            F.transform(state["links"], lambda key: F.when(key == min_key, "L")),
            "",
            "-",
        )
        for pair in ("LL", "L-"):
            markers = F.replace(markers, F.lit(pair), F.lit("LR"))
        merged = F.zip_with(
            state["ids"],
            F.split(markers, ""),
            lambda token, marker: F.when(marker == "-", token).when(
                marker == "L", min_key + _MERGE_KEY_BASE
            ),
        )
        return F.when(min_key.isNull(), state).otherwise(
            let(F.array_compact(merged), build_state)
        )

    return F.aggregate(ids, let(ids, build_state), merge_step)["ids"]
