"""Clean raw documents and pack them into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains the ``documents`` and ``labels`` tables, and ``TOKENIZER_DIR`` points to the
vocabulary directory. Each stage consumes the full output of the previous one. All stages except the
last preserve their input columns, and all of them accept empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.exact_duplicates import drop_exact_duplicates
from shoptrail.llm.near_duplicates import drop_near_duplicates
from shoptrail.llm.packing import pack_documents
from shoptrail.llm.quality import drop_low_quality, fit_quality_model
from shoptrail.llm.queries import PACKING_TOKENIZER, training_labels
from shoptrail.llm.secret_examples import starter_findings
from shoptrail.llm.secret_scan import fit_scanner, redact_secrets
from shoptrail.llm.tables import read_repartitioned, get_tokenizer_path
from shoptrail.session import build_session
from shoptrail.sources import scratch


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty.

    If there are no labelled documents, nothing is dropped.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, including null and empty, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each near-duplicate cluster, keeping one row with the smallest id."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. All rows are kept, even with null text."""
    redacted_df = redact_secrets(docs, fit_scanner(starter_findings(spark)))
    return redacted_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and position in a training sequence."""
    chunks_df = pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER))
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", keep_one_of_equal),
    ("minhash_near_dedup", keep_one_of_similar),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet.

    A stage's temporary files are deleted when it finishes, and its checkpoint is deleted when the
    next stage finishes.
    """
    docs = read_repartitioned(spark, sf_dir, "documents")
    checkpointer = scratch.IterationCheckpointer(spark)
    for _, stage in STAGES:
        with scratch.scope(spark):
            docs = checkpointer.save(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
