"""Test BagMinHash statistically and near-duplicate clusters against all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from shoptrail.llm.bag_minhash import build_shingle_bags, compute_signatures
from shoptrail.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    prose,
)
from tests.support import assert_same_rows, collect_rows


def count_shingles(text, width=5):
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def weighted_jaccard(a, b):
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection / (a.total() + b.total() - intersection)


def brute_force_clusters(texts):
    bags, labels = [count_shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and weighted_jaccard(bags[a], bags[b]) >= 0.8:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, label, labels.count(label), doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "left, right",
    [
        ("a", "a a a"),
        ("a " * 5 + "b " * 3 + "c", "a " * 7 + "b c d"),
        ("a " * 70_000, "a " * 100_000 + "b"),
        (prose(0, 3000), prose(0, 2000) + " " + prose(1, 500)),
    ],
    ids=["one word", "small counts", "huge counts", "prose"],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    signature_size = 4096
    left_signature, right_signature = compute_signatures(
        build_shingle_bags(pa.array([left, right]), width=1), signature_size
    )
    similarity = weighted_jaccard(count_shingles(left, 1), count_shingles(right, 1))
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=4 * (0.25 / signature_size) ** 0.5
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [prose(n, 10**n) for n in range(4)] + [""]
    batch_signatures = compute_signatures(build_shingle_bags(pa.array(texts), 5), 64)
    for text, signature in zip(texts, batch_signatures):
        assert (
            compute_signatures(build_shingle_bags(pa.array([text]), 5), 64) == signature
        ).all()


@pytest.mark.parametrize("block_shingles", [5000, SimilarityConfig.block_shingles])
def test_clusters_match_brute_force(spark, block_shingles):
    edit_chain = [prose("drift", 150)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *(
            apply_random_edits(prose("crowd", 150), 1 + n % 5, 100 + n)
            for n in range(120)
        ),
        *(f"{prose('passage', 120)} {prose(n, 5 + n)}" for n in range(60)),
        *[prose("copied", 40)] * 60,
        # Vary the count of a single shingle to get similarities at and just below the threshold.
        *("la " * (4 + count) for count in (100, 80, 63)),
        "ONE",
    ]
    random.Random(0).shuffle(texts)
    clusters_df = find_near_duplicates(
        make_numbered_documents_df(spark, texts),
        SimilarityConfig(block_shingles=block_shingles),
    )
    columns = ("doc_id", "keep_id", "group_size", "kept")
    assert_same_rows(collect_rows(clusters_df, *columns), brute_force_clusters(texts))


def test_deduplicates_edge_case_rows(spark):
    long_text = prose(0, 150_000)
    short_text = prose(1, 100)
    canonical_rows = [
        (1, long_text),
        (3, long_text[: len(long_text) // 2]),
        (4, short_text),
        (4, "same id"),
        (None, "no id"),
    ]
    duplicate_rows = [
        (2, apply_random_edits(long_text, 500, 0)),
        (4, short_text),
        (4, short_text),
        (None, apply_random_edits(short_text, 1, 0)),
    ]
    docs_df = make_documents_df(spark, duplicate_rows + canonical_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(collect_rows(deduplicated_df, "doc_id", "text")) == Counter(
        canonical_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_numbered_documents_df(spark, [])).isEmpty()
