"""Test the quality classifier on held-out labels."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from shoptrail.llm import quality, queries
from shoptrail.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    prose,
)
from tests.support import make_df, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
FAST_TRAINING = quality.TrainingConfig(max_examples=60, steps=600)


def junk(seed, words):
    return prose(seed, words).upper().replace(" ", "!! ")


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scores_pdf = queries.quality_scores(spark, sample_dir).toPandas()
    assert len(scores_pdf) == read_table(spark, sample_dir, "documents").count()
    assert list(scores_pdf["held_out"]) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores_pdf["doc_id"]
    ]
    assert (scores_pdf["predicted"] == (scores_pdf["score"] >= 0.3)).all()
    held_out_pdf = scores_pdf[scores_pdf["held_out"]].merge(
        read_table(spark, sample_dir, "labels").toPandas()
    )
    assert (held_out_pdf["predicted"] == held_out_pdf["quality"]).mean() >= 0.95


def test_handles_edge_cases_and_scores_long_text_without_truncation(spark):
    texts = [(prose if doc_id % 2 else junk)(doc_id, 50) for doc_id in range(100)]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(100)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
        (3, 7),
    ]
    docs_df = make_numbered_documents_df(spark, texts)
    labels_df = make_df(spark, label_rows, LABELS_SCHEMA)
    model = quality.fit_quality_model(docs_df, labels_df, FAST_TRAINING)
    reordered_df = docs_df.union(docs_df).repartition(5).orderBy(F.desc("doc_id"))
    assert np.array_equal(
        quality.fit_quality_model(reordered_df, labels_df, FAST_TRAINING).embeddings,
        model.embeddings,
    )

    clean_text = prose("new", 80)
    low_quality_text = f"{prose('a', 20_000)} {junk('b', 150_000)}"
    test_df = make_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, clean_text),
            (None, clean_text),
            (20, low_quality_text),
        ],
    )
    rows = collect_rows(quality.score_quality(test_df, model), "doc_id", "score")
    scores = dict(rows)
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3 == len(set(rows)) + 1
    assert all(0 <= score <= 1 for score in scores.values()) and scores[0] == scores[1]
    assert scores[None] > 0.9 > 0.1 > scores[20]

    filtered_df = quality.drop_low_quality(test_df, model)
    assert filtered_df.dtypes == test_df.dtypes
    assert collect_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, score in rows if score >= quality.THRESHOLD
    ]


def test_empty_training_set_gives_neutral_scores(spark):
    empty_df = make_numbered_documents_df(spark, [])
    model = quality.fit_quality_model(empty_df, make_df(spark, [], LABELS_SCHEMA))
    scores_df = quality.score_quality(
        make_numbered_documents_df(spark, ["a", None]), model
    )
    assert collect_rows(scores_df, "score") == [(0.5,)] * 2
    assert quality.drop_low_quality(empty_df, model).isEmpty()
