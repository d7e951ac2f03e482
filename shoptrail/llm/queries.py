"""Queries that take ``(spark, data_dir)`` and run an operator over a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import quality
from shoptrail.llm.byte_pairs import BytePairCodec
from shoptrail.llm.context_mixing import score_documents
from shoptrail.llm.documents import DOCUMENT_KEY, select_keyed_text, is_held_out
from shoptrail.llm.exact_duplicates import find_exact_duplicates, normalise
from shoptrail.llm.html_text import extract_text
from shoptrail.llm.near_duplicates import find_near_duplicates
from shoptrail.llm.packing import chunk_documents, pack_chunks
from shoptrail.llm.secret_examples import starter_findings
from shoptrail.llm.secret_scan import find_secrets, fit_scanner
from shoptrail.llm.tables import read_repartitioned, read_table, get_tokenizer_path
from shoptrail.operators.relational import join_on_keys

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"

# Train/test splits as (number of folds, index of the held-out fold).
_LANGUAGE_FOLD = (7, 2)
_QUALITY_FOLD = (5, 0)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on six of seven folds."""
    return score_documents(
        read_repartitioned(spark, data_dir, "documents"), is_held_out(*_LANGUAGE_FOLD)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, with a text digest for auditing."""
    docs = read_table(spark, data_dir, "documents")
    digest = F.sha2(normalise(F.col("text")), 256)
    digests = (
        select_keyed_text(docs)
        .select(*DOCUMENT_KEY, digest.alias("text_sha256"))
        .distinct()
    )
    return join_on_keys(
        find_exact_duplicates(docs), digests, DOCUMENT_KEY, "inner"
    ).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by the retained document's id."""
    return find_near_duplicates(
        read_repartitioned(spark, data_dir, "documents")
    ).select(
        "doc_id",
        F.col("keep_id").alias("class_id"),
        F.col("group_size").alias("class_size"),
        "kept",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in the documents, reporting digests instead of raw values."""
    scanner = fit_scanner(starter_findings(spark))
    return find_secrets(
        read_repartitioned(spark, data_dir, "documents"), scanner
    ).select(
        "doc_id", "start", "end", "score", F.sha2("value", 256).alias("value_sha256")
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    docs = read_repartitioned(spark, data_dir, "documents")
    chunks = chunk_documents(docs, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    pages = extract_text(read_repartitioned(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "title", "text")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the quality classifier's training split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(*_QUALITY_FOLD))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    labels = training_labels(spark, data_dir)
    model = quality.fit_quality_model(read_table(spark, data_dir, "documents"), labels)
    return quality.score_quality(
        read_repartitioned(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        is_held_out(*_QUALITY_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    codec = BytePairCodec.from_file(get_tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir))
    return codec.encode(read_repartitioned(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )
