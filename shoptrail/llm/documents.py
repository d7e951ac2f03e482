"""Shared schema conventions and helpers for document tables.

A document table has an integer ``doc_id``, a ``text`` and any other columns. Null text is treated
as empty. Ids may be null or non-unique: when documents are compared, rows with the same id and text
are duplicate deliveries of one document, and rows that share only the id are different documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.ordering import first_row, nulls_last
from shoptrail.operators.skew import salted_join
from shoptrail.sources import scratch

DOCUMENT_KEY = ("doc_id", "text_hash")
# About 64 MB, as each row has only a few numeric columns.
MAX_BROADCAST_DOCUMENTS = 1_000_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def is_held_out(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``n_folds`` is ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select each row's text and the ``DOCUMENT_KEY`` columns that identify its document."""
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("text_hash"),
        text_or_empty().alias("text"),
    )


def select_representatives(members: DataFrame, group_col: str) -> DataFrame:
    """Select the document with the smallest id as each group's representative. Null ids sort last.

    ``members`` has one row per document, with its ``group_col`` and ``deliveries`` count. Adds
    ``keep_id``, ``kept`` and ``group_size``, which includes duplicate deliveries.
    """
    members = scratch.save(members)
    groups = scratch.save(
        members.groupBy(group_col)
        .agg(
            first_row(DOCUMENT_KEY, nulls_last(*DOCUMENT_KEY)).alias("keeper"),
            F.sum("deliveries").alias("group_size"),
            F.count("*").alias("documents"),
        )
        .filter(F.col("documents") > 1)
    )
    doc_key = F.struct(*DOCUMENT_KEY)
    representative = F.coalesce("keeper", doc_key)
    return salted_join(
        members, groups, [group_col], "left", "documents", F.xxhash64(doc_key)
    ).select(
        *members.columns,
        representative["doc_id"].alias("keep_id"),
        F.coalesce("group_size", "deliveries").alias("group_size"),
        representative.eqNullSafe(doc_key).alias("kept"),
    )


def filter_to_representatives(docs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each document kept by ``select_representatives``."""
    affected = scratch.save(
        assignments.filter(~F.col("kept") | (F.col("deliveries") > 1)).select(
            *DOCUMENT_KEY, "kept"
        )
    )
    unaffected = join_documents(docs, affected, "anti")
    duplicated = affected.filter("kept")
    if duplicated.isEmpty():
        return unaffected
    return unaffected.union(
        join_documents(docs, duplicated, "semi").dropDuplicates(["doc_id", "text"])
    )


def join_documents(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` on the document key to a materialized lookup table of numeric columns.

    The lookup table is counted first. If it is small enough, it is broadcast to avoid shuffling the
    text; otherwise both sides are shuffled.
    """
    join_condition = docs["doc_id"].eqNullSafe(lookup["doc_id"]) & (
        F.xxhash64(docs["text"]) == lookup["text_hash"]
    )
    can_broadcast = lookup.count() <= MAX_BROADCAST_DOCUMENTS
    return docs.join(
        F.broadcast(lookup) if can_broadcast else lookup, join_condition, how
    )
