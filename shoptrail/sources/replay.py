"""Read a source table as a stream, for backfills and incremental file ingestion."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.schemas import SOURCE_TABLES, TableSpec
from shoptrail.sources import files
from shoptrail.sources.stored import Table
from shoptrail.sources.tables import scan_table, table_path
from shoptrail.sources.topic import MAX_BATCH_BYTES, FolderTopic
from shoptrail.sources.warehouse import Warehouse

_MAX_ROWS_PER_FILE = 100_000
# File sizes vary, so let a batch exceed an even split by this factor to avoid a trailing batch.
_BATCH_SIZE_MARGIN = 1.1


def stream_table(
    warehouse: Warehouse,
    data_dir: str,
    name: str,
    target_batches: int = 3,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a source table, with its declared schema, in batches of at most ``max_batch_bytes``.

    A small table still takes about ``target_batches`` micro-batches. Micro-batches read whole
    files, so a table with an oversized file is first split into smaller files in a staging copy in
    the warehouse. Later calls append new source files to that copy. Any other directory is streamed
    in place.
    """
    spark = warehouse.spark
    path = table_path(data_dir, name)

    def get_batch_bytes(sizes: list[int]) -> int:
        return max(
            1,
            min(
                max_batch_bytes,
                math.ceil(_BATCH_SIZE_MARGIN * sum(sizes) / target_batches),
            ),
        )

    sizes = files.data_file_sizes(spark, path)
    staging_path = f"{warehouse.root}/_replays/{name}"
    # Checkpoints track files by path, so an existing stream must not switch to the staging copy.
    needs_split = max(sizes, default=0) > get_batch_bytes(
        sizes
    ) and not warehouse.has_checkpoint("*")
    if (
        needs_split
        or files.glob(spark, staging_path)
        or not files.is_folder(spark, path)
    ):
        num_splits = max(target_batches, math.ceil(2 * sum(sizes) / max_batch_bytes))
        staging = _copy_new_files(
            scan_table(spark, data_dir, name), staging_path, num_splits
        )
        versions = ",".join(str(load.version) for load in staging.loads())
        path = f"{staging_path}/version={{{versions}}}/*/*"
        sizes = [
            size
            for load in staging.loads()
            for size in files.data_file_sizes(spark, load.folder)
        ]
    if name == "topic_messages":
        return FolderTopic(path, get_batch_bytes(sizes)).read_stream(spark)
    reader = spark.readStream.schema(SOURCE_TABLES[name])
    return reader.option("maxBytesPerTrigger", get_batch_bytes(sizes)).parquet(path)


def _copy_new_files(source_df: DataFrame, path: str, num_splits: int) -> Table:
    spark = source_df.sparkSession
    columns = f"{source_df.schema.toDDL()}, source_file string"
    staging = Table(spark, path, TableSpec(columns))
    copied_files_df = staging.read().select("source_file").distinct()
    new_df = source_df.withColumn("source_file", F.col("_metadata.file_path")).join(
        copied_files_df, "source_file", "anti"
    )
    rows_per_split = math.ceil(new_df.count() / num_splits)
    if rows_per_split or not staging.loads():
        files_per_split = max(1, math.ceil(rows_per_split / _MAX_ROWS_PER_FILE))
        spec = TableSpec(
            columns, rows_per_file=math.ceil(rows_per_split / files_per_split)
        )
        Table(spark, path, spec).append(new_df)
    return staging
