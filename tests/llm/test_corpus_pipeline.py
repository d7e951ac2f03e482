"""Test the corpus pipeline per stage and end to end. The password is a fake test value."""

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shoptrail.llm.queries import PACKING_TOKENIZER
from shoptrail.llm.secret_scan import MASK
from shoptrail.llm.tables import get_tokenizer_path
from shoptrail.sources import scratch
from tests.llm.corpus import make_documents_df, make_numbered_documents_df, prose
from tests.support import assert_same_rows, make_df, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    password = "q7Lm2Xv9Rt4Zp8"
    clean_rows = [(doc_id, prose(doc_id, 100)) for doc_id in range(40)] + [
        (None, prose("no id", 100)),
        (40, None),
    ]
    secret_rows = [(50, f"{prose('leak', 100)} password={password} end")]
    near_duplicates = [(60, clean_rows[0][1] + " more")]
    exact_duplicates = [
        (70, clean_rows[1][1].replace(" ", "\n")),
        clean_rows[2],
        (71, ""),
    ]
    low_quality_rows = [
        (doc_id, prose(doc_id, 100).upper().replace(" ", "!! "))
        for doc_id in range(100, 130)
    ]
    labels = [(doc_id, 1) for doc_id, _ in clean_rows + exact_duplicates] + [
        (doc_id, 0) for doc_id, _ in low_quality_rows[:20]
    ]
    make_df(spark, labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    docs_df = make_documents_df(
        spark,
        low_quality_rows
        + exact_duplicates
        + near_duplicates
        + secret_rows
        + clean_rows,
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("bigint"))
    redacted_rows = [
        (doc_id, text.replace(password, MASK)) for doc_id, text in secret_rows
    ]
    remaining_by_stage = [
        secret_rows + near_duplicates + exact_duplicates,
        secret_rows + near_duplicates,
        secret_rows,
        redacted_rows,
    ]
    for (name, stage), remaining_rows in zip(
        corpus_pipeline.STAGES, remaining_by_stage
    ):
        input_df = docs_df
        docs_df = scratch.save(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes, name
        expected = [
            (doc_id, text, None if text is None else len(text))
            for doc_id, text in clean_rows + remaining_rows
        ]
        assert_same_rows(collect_rows(docs_df, "doc_id", "text", "n_chars"), expected)

    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    chunks = collect_rows(
        corpus_pipeline.pack(spark, docs_df, str(tmp_path)), "doc_id", "ids"
    )
    assert {doc_id: np.frombuffer(ids, "<u4").tolist() for doc_id, ids in chunks} == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in clean_rows + redacted_rows
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    empty_df = make_numbered_documents_df(spark, []).withColumn("n_chars", F.lit(0))
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, [], LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
