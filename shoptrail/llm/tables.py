"""Read corpus tables and locate tokenizer files for the built-in queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources import files
from shoptrail.sources.tables import table_path

# Spark's minimum file split size. Parquet row groups are never split.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning if too small for a split per core."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = files.size_in_bytes(spark, table_path(data_dir, name))
    return (
        df.repartition(parallelism)
        if size_bytes < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
