"""Test block-based exact deduplication against full-text comparison."""

import random
import re
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from shoptrail.llm import queries, queries_sql
from shoptrail.llm.exact_duplicates import (
    assign_content_ids,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from shoptrail.session import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    prose,
)
from tests.support import assert_same_rows, collect_rows


def normalise_text(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_sample_corpus_duplicate_groups_match_duckdb(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries_sql.EXACT_DUPLICATES).fetchall()
    assert_same_rows(
        collect_rows(queries.exact_duplicates(spark, sample_dir)), expected
    )


def test_content_ids_map_one_to_one_to_texts_regardless_of_salting(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aé \n", k=rng.randrange(7))) for _ in range(600)]
    texts += ["aéaa"] * 400
    docs_df = make_numbered_documents_df(spark, texts)
    content_ids = dict(
        collect_rows(assign_content_ids(docs_df, block_bytes=3), "doc_id", "identity")
    )
    pairs = {
        (normalise_text(text), content_ids[doc_id]) for doc_id, text in enumerate(texts)
    }
    assert (
        len(pairs) == len({text for text, _ in pairs}) == len(set(content_ids.values()))
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        unsalted_df = assign_content_ids(
            docs_df.orderBy(F.desc("doc_id")), block_bytes=3
        )
        assert dict(collect_rows(unsalted_df, "doc_id", "identity")) == content_ids


def test_deduplicates_edge_case_rows(spark):
    long_text = prose(0, 200_000)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text + "a",
                long_text + "b",
                long_text.replace(" ", "\t ") + "a",
                "one ",
            ]
        )
    ]
    rows += [(None, "one"), (None, "no id"), (4, "same id"), *[(30, "thrice")] * 3]
    docs_df = make_documents_df(spark, rows)
    group_sizes = Counter(normalise_text(text) for _, text in rows)
    canonical_rows = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        canonical_rows.setdefault(normalise_text(text), (doc_id, text))

    groups_df = find_exact_duplicates(docs_df, block_bytes=400_000)
    assert_same_rows(
        collect_rows(groups_df, "doc_id", "keep_id", "group_size", "kept"),
        [
            (
                row[0],
                canonical_rows[text][0],
                group_sizes[text],
                canonical_rows[text] == row,
            )
            for row, text in ((row, normalise_text(row[1])) for row in set(rows))
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs_df, block_bytes=2_000_000)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(collect_rows(deduplicated_df, "doc_id", "text")) == Counter(
        canonical_rows.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_numbered_documents_df(spark, [])).isEmpty()
