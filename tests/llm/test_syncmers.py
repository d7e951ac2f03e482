"""Test syncmer selection against its definition, plus fingerprint similarity and alignment."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import syncmers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    get_physical_plan,
    prose,
)
from tests.support import make_df, collect_rows


def compare_fingerprints(spark, pairs):
    fingerprints_df = make_df(spark, pairs, "left string, right string").select(
        *(syncmers.fingerprint(F.col(side)).alias(side) for side in ("left", "right"))
    )
    left, right = F.col("left"), F.col("right")
    return collect_rows(
        fingerprints_df.select(
            syncmers.fingerprint_similarity(left, right),
            syncmers.align_fingerprints(left, right)["shift"],
        )
    )


@pytest.mark.parametrize("k, s", [(8, 2), (4, 3), (5, 1)])
def test_anchors_match_closed_syncmer_definition(spark, k, s):
    words = (prose(0, 300) + " la" * 12).split()
    padded_words = [None] * (s - 1) + words
    smers_df = make_df(
        spark,
        [(padded_words[i : i + s],) for i in range(len(words))],
        "smer array<string>",
    )
    word_cols = (F.col("smer")[index] for index in reversed(range(s)))
    hash_col = F.hash(
        *(F.when(word_col.isNotNull(), F.xxhash64(word_col)) for word_col in word_cols)
    )
    smer_hashes = [-(2**31)] * (k - s) + [
        value for (value,) in collect_rows(smers_df.select(hash_col))
    ]
    windows = (smer_hashes[i : i + k - s + 1] for i in range(len(words)))
    expected = [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]

    actual = syncmers.fingerprint_documents(
        make_numbered_documents_df(spark, [" ".join(words)]), k, s
    ).first()
    assert actual.fingerprint.positions == expected
    assert max(b - a for a, b in pairwise(expected)) <= k - s
    kmers = [tuple(words[max(i - k + 1, 0) : i + 1]) for i in expected]
    kmer_hashes = actual.fingerprint.hashes
    assert len(set(zip(kmers, kmer_hashes))) == len(set(kmers)) == len(set(kmer_hashes))


def test_fingerprint_similarity_and_alignment_shift(spark):
    a, b, c = (prose(seed, 1000) for seed in "abc")
    chinese_text = "".join(chr(0x4E00 + n * n % 997) for n in range(400))
    cases = {
        (a, a.replace(" ", "\n\t")): (1, 0),
        (a, f"{prose('d', 37)} {a}"): (0.96, 37),
        (f"{a} {b}", f"{a} {c}"): (0.5, 0),
        (f"{a} {b} {c}", f"{c} {a} {b}"): (0.83, 1000),
        (chinese_text, chinese_text[3:]): (0.94, -3),
        (a, b): (0, None),
        (None, " "): (1, None),
        (None, a): (0, None),
    }
    for (similarity, shift), expected in zip(
        compare_fingerprints(spark, cases), cases.values(), strict=True
    ):
        assert (pytest.approx(similarity, abs=0.04), shift) == expected


def test_fingerprints_edge_case_rows_in_jvm_without_shuffle(spark, capsys):
    texts = [*EDGE_CASE_TEXTS, prose(0, 200_000), "la " * 100_000, "x" * 1_000_000]
    assert [
        similarity for similarity, _ in compare_fingerprints(spark, zip(texts, texts))
    ] == [1] * len(texts)
    docs_df = make_documents_df(
        spark, [(None, "one"), (None, "one"), (1, None)]
    ).coalesce(1)
    result_df = syncmers.fingerprint_documents(
        docs_df.withColumn("fingerprint", F.lit(0))
    )
    assert not re.search(
        "Exchange|Python|Pandas|Arrow", get_physical_plan(result_df, capsys)
    )
    first, second, empty = collect_rows(
        result_df.select(syncmers.format_fingerprint(F.col("fingerprint")))
    )
    assert first == second and re.fullmatch("0:[0-9A-F]+", first[0]) and empty == ("",)
    assert syncmers.fingerprint_documents(
        make_numbered_documents_df(spark, [])
    ).isEmpty()
