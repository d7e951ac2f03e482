"""Test language model scoring: unigram scores against brute force, and mixer properties."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import queries
from shoptrail.llm.context_mixing import score_documents
from shoptrail.llm.mixer import WindowCounts, Mixer, build_mixer_inputs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    prose,
    load_texts,
)
from tests.support import assert_same_rows, collect_rows

UNIGRAM_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def unigram_scores(rows, is_held_out):
    tokenized = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized
    ]


def count_windows(text):
    data = text.encode()
    counts = Counter(
        int.from_bytes(data[i : i + 4], "big") for i in range(len(data) - 3)
    )
    return WindowCounts(
        np.array(list(counts), np.uint64), np.array(list(counts.values()))
    )


def test_sample_corpus_base_scores_match_reference_and_mixer_generalises(
    spark, sample_dir
):
    scores_pdf = queries.language_model_scores(spark, sample_dir).toPandas()
    expected = unigram_scores(
        load_texts(sample_dir).items(),
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2,
    )
    assert_same_rows(
        scores_pdf[list(UNIGRAM_COLUMNS)].itertuples(index=False), expected
    )
    held_out_pdf = scores_pdf[scores_pdf["held_out"]]
    assert (
        held_out_pdf["bits_per_byte"].median() < 2.5 and (scores_pdf["score"] < 0).all()
    )
    assert held_out_pdf["score"].corr(held_out_pdf["base_score"]) > 0.95


def test_edge_cases_and_score_invariance(spark):
    train_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(0, 30_000)),
        (None, "no id"),
        *[(21, "twice")] * 2,
    ]
    text = prose(1, 300)
    held_out_rows = [
        (-1, text),
        (-2, text.upper().replace("É", "é").replace(" ", "\n ")),
        (-3, text[::-1]),
    ]
    held_out_rows += [(-4, "x" * 100), (-5, None)]

    def collect_scores(rows, **options):
        scores_df = score_documents(
            make_documents_df(spark, rows), F.col("doc_id") < 0, **options
        )
        return collect_rows(scores_df, *UNIGRAM_COLUMNS, "score")

    scored_rows = collect_scores(train_rows + held_out_rows, windows_per_shard=4000)
    expected = unigram_scores(
        train_rows + held_out_rows, lambda doc_id: (doc_id or 0) < 0
    )
    assert_same_rows([row[:-1] for row in scored_rows], expected)
    score_by_id = {row[0]: row[-1] for row in scored_rows}
    assert (
        score_by_id[-1] == pytest.approx(score_by_id[-2])
        and score_by_id[-3] < 2 * score_by_id[-1]
    )

    # Scores must not depend on the lookup strategy (broadcast or join) or on other held-out texts.
    extended_rows = [(-9, text * 50), *held_out_rows, *train_rows]
    joined_rows = collect_scores(
        extended_rows,
        windows_per_shard=4000,
        max_broadcast_words=5,
        max_broadcast_windows=0,
    )
    assert_same_rows([row for row in joined_rows if row[0] != -9], scored_rows)


def test_empty_training_set_scores_eight_bits_per_byte(spark):
    scores_df = score_documents(
        make_numbered_documents_df(spark, ["ab c", None]), F.lit(True)
    )
    expected = [(0, 0.0, 8.0)] * 2
    assert_same_rows(
        collect_rows(scores_df, "n_known", "base_score", "bits_per_byte"), expected
    )
    assert score_documents(
        make_numbered_documents_df(spark, []), F.lit(False)
    ).isEmpty()


def test_online_training_reduces_loss_and_probabilities_sum_to_one():
    train = count_windows(prose(2, 2000))
    held_out = count_windows(prose(3, 2000))
    mixer, sources = Mixer(4), [train] * 4
    held_out_inputs = build_mixer_inputs(held_out.windows, sources, leave_one_out=False)
    initial_loss = mixer.bits(held_out_inputs) @ held_out.counts
    train_inputs = build_mixer_inputs(train.windows, sources, leave_one_out=True)
    for batch_indices in np.array_split(
        np.random.default_rng(0).permutation(len(train.counts)), 100
    ):
        mixer.learn(train_inputs.take(batch_indices), train.counts[batch_indices])
    assert mixer.bits(held_out_inputs) @ held_out.counts < initial_loss
    for context in (b"an ", b"\xff\x00q"):
        candidate_windows = (int.from_bytes(context, "big") << 8) + np.arange(
            256, dtype=np.uint64
        )
        probabilities = 2 ** -mixer.bits(
            build_mixer_inputs(candidate_windows, sources, leave_one_out=False)
        )
        assert probabilities.sum() == pytest.approx(1)


def test_mixer_inputs_match_smoothed_log_odds_per_context():
    text = prose(4, 200).encode()
    window = text[40:44]
    query_windows = np.array([int.from_bytes(window, "big")], np.uint64)
    inputs = build_mixer_inputs(
        query_windows, [count_windows(text.decode())] * 4, leave_one_out=False
    ).inputs[0]
    for order in range(4):
        context = window[3 - order : 3]
        next_bytes = [
            f"{text[i]:08b}"
            for i in range(3, len(text))
            if text[i - order : i] == context
        ]
        for depth in range(8):
            bit_counts = Counter(
                b[depth] for b in next_bytes if b.startswith(f"{window[3]:08b}"[:depth])
            )
            odds = (bit_counts["1"] + 0.4) / (bit_counts["0"] + 0.4)
            assert inputs[depth, 2 * order] == pytest.approx(math.log(odds), abs=1e-5)
