"""Document fingerprinting with closed syncmers (Edgar, 2021), using only Spark SQL functions.

A k-mer is a sequence of k consecutive words. It is a closed syncmer if its smallest s-mer is the
first or last one. Selection is context-independent, so a passage yields the same anchors at any
position, and every k - s consecutive k-mers include at least one anchor.
A fingerprint holds the ``hashes`` and ``positions`` of a text's anchors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.expressions import indices, let

KMER_WORDS = 8
SMER_WORDS = 2

# Thai, Lao, Myanmar, Khmer, Chinese and Japanese, where each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\u9FFF\x{20000}-\x{3FFFF}"
)
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]++|\S"
_INT32_MIN = -(2**31)


def fingerprint(text: Column, k: int = KMER_WORDS, s: int = SMER_WORDS) -> Column:
    """Return the anchors of the full text, each at the zero-based index of its last word.

    The leading k-mers are padded with start sentinels that sort first, so even a single word has
    an anchor. Only null, empty or blank text has none. Whitespace differences are ignored.
    """
    if not 0 < s < k:
        raise ValueError(f"s must lie between 0 and k, but is {s} with k = {k}.")
    span = k - s

    def compute_anchors(words: Column) -> Column:
        def ngram_ending_at(end: Column, length: int) -> list[Column]:
            return [F.get(words, end - offset) for offset in range(length)]

        def find_syncmers(smers: Column) -> Column:
            def is_closed_syncmer(i: Column) -> Column:
                boundary_min = F.least(smers[i], smers[i + span])
                return boundary_min == F.least(
                    *(smers[i + offset] for offset in range(span + 1))
                )

            return F.filter(indices(F.size(words)), is_closed_syncmer)

        def build_fingerprint(positions: Column) -> Column:
            hashes = F.transform(
                positions, lambda i: F.xxhash64(*ngram_ending_at(i, k))
            )
            return F.struct(hashes.alias("hashes"), positions.alias("positions"))

        smers = F.transform(words, lambda _, i: F.hash(*ngram_ending_at(i, s)))
        return let(
            let(
                F.concat(F.array_repeat(F.lit(_INT32_MIN), span), smers), find_syncmers
            ),
            build_fingerprint,
        )

    matches = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0)
    return let(F.transform(matches, lambda word: F.xxhash64(word)), compute_anchors)


def fingerprint_documents(
    docs: DataFrame, k: int = KMER_WORDS, s: int = SMER_WORDS
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from each row's ``text``.

    Rows are processed independently, so null or duplicate ids, duplicate rows and empty input need
    no special handling.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), k, s))


def align_fingerprints(left: Column, right: Column) -> Column:
    """Return the best word offset (``shift``) and its number of aligned anchors (``coincide``).

    Candidate shifts come from the first, middle and last shared anchors. The one that aligns the
    most anchors is chosen, with ties broken by the largest shift. Null if no anchor is shared.
    """

    def positional_hashes(anchors: Column, shift: Column) -> Column:
        return F.zip_with(
            anchors["hashes"],
            anchors["positions"],
            lambda h, p: h.bitwiseXOR(p + shift),
        )

    def first_position(anchors: Column, anchor: Column) -> Column:
        return F.element_at(
            anchors["positions"],
            F.array_position(anchors["hashes"], anchor).cast("int"),
        )

    def score_shift(shift: Column) -> Column:
        matches = F.array_intersect(
            positional_hashes(left, shift), positional_hashes(right, F.lit(0))
        )
        return F.struct(F.size(matches).alias("coincide"), shift.alias("shift"))

    def find_best_shift(shared_hashes: Column) -> Column:
        last = F.size(shared_hashes) - 1
        probes = F.array(
            shared_hashes[0], shared_hashes[F.shiftright(last, 1)], shared_hashes[last]
        )
        shifts = F.transform(
            probes, lambda a: first_position(right, a) - first_position(left, a)
        )
        return F.when(
            last >= 0, F.array_max(F.transform(F.array_distinct(shifts), score_shift))
        )

    return let(F.array_intersect(left["hashes"], right["hashes"]), find_best_shift)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1. Two empty fingerprints score 1.

    The score is the mean of two Dice coefficients: one over distinct anchors and one over anchors
    aligned by ``align_fingerprints``. Moved passages therefore get half weight. Both inputs are
    evaluated many times, so pass precomputed columns.
    """
    n_distinct, n_total = (
        F.size(fn(left["hashes"])) + F.size(fn(right["hashes"]))
        for fn in (F.array_distinct, lambda hashes: hashes)
    )
    n_shared = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    n_aligned = F.coalesce(align_fingerprints(left, right)["coincide"], F.lit(0))
    return F.when(n_total == 0, 1.0).otherwise(
        n_shared / n_distinct + n_aligned / n_total
    )


def format_fingerprint(anchors: Column) -> Column:
    """Format a fingerprint for display as each anchor's position and the top 32 bits of its hash."""

    def format_anchor(position: Column, value: Column) -> Column:
        return F.concat(
            position.cast("string"), F.lit(":"), F.hex(F.shiftrightunsigned(value, 32))
        )

    return F.array_join(
        F.zip_with(anchors["positions"], anchors["hashes"], format_anchor), " "
    )
