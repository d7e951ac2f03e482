"""Source tables: Parquet data from upstream systems, as one file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.schemas import SOURCE_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table."""
    return f"{data_dir}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table by name, with its declared schema."""
    if name not in SOURCE_TABLES:
        raise KeyError(
            f"Unknown source table {name!r}; declared are {sorted(SOURCE_TABLES)}."
        )
    return spark.read.schema(SOURCE_TABLES[name]).parquet(table_path(data_dir, name))
