"""Shared streaming utilities: checkpointing, state store configuration and exactly-once writes."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptrail.session import is_local, settings
from shoptrail.sources import files
from shoptrail.sources.stored import KeyedTable
from shoptrail.sources.warehouse import Warehouse

_STREAMING = "org.apache.spark.sql.execution.streaming"

# Without watermarks, state grows with the number of keys. RocksDB keeps it on disk and looks up
# only the keys in each batch. Changelog checkpointing keeps checkpoints proportional to batch size.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted file system, the default manager spawns several processes per checkpoint file.
MOUNTED_FS_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Prevents streams started from different threads from overwriting each other's session config.
_stream_start_lock = threading.Lock()


def start_stream(
    warehouse: Warehouse,
    table: str,
    stream: DataFrame,
    write: Callable[[DataFrame, str], object],
    interval: str | None,
    conf_overrides: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``write``.

    ``write`` also receives a load ID that is stable when a batch is replayed after a restart, and
    must write ``table`` last. Writes are idempotent per load ID, so a replay completes any missing
    writes without duplicating data.
    """
    target = warehouse.table(table)
    if target.has_load(f"{table}-0") and not warehouse.has_checkpoint(table):
        raise ValueError(f"A stream has written {table}, but its checkpoint is gone.")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load_id = f"{table}-{batch_id}"
        if target.has_load(load_id):
            # The batch is already written, but it must still be evaluated to commit its state.
            batch.write.format("noop").mode("append").save()
            return
        # Stateful queries disable adaptive execution, even for batch jobs that write their output.
        with settings(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            write(batch, load_id)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    # The query copies the session config at startup.
    spark = stream.sparkSession
    with _stream_start_lock, settings(
        spark, _default_stream_conf(warehouse) | dict(conf_overrides or {})
    ):
        return (
            stream.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", warehouse.checkpoint_of(table))
            .trigger(**trigger)
            .start()
        )


def start_upsert_stream(
    warehouse: Warehouse, table: str, changes: DataFrame, interval: str | None
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregation into the named keyed table."""
    return start_stream(
        warehouse,
        table,
        changes,
        get_exclusive_table(warehouse, table).upsert,
        interval,
    )


def get_exclusive_table(warehouse: Warehouse, name: str) -> KeyedTable:
    """Return the keyed table, raising ``ValueError`` if another job wrote its latest load.

    Aggregation state only covers the stream's own input, so the stream must be the sole writer.
    """
    table = warehouse.keyed_table(name)
    last_load = table.last_load_id()
    if last_load is not None and not last_load.startswith(f"{name}-"):
        raise ValueError(f"{name} holds rows that this stream has not seen.")
    return table


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Persist a micro-batch for reuse within the block and unpersist it on exit."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def _default_stream_conf(warehouse: Warehouse) -> dict[str, str]:
    """Return streaming defaults for the config keys not already set on the session."""
    spark, defaults = warehouse.spark, dict(STATE_STORE_CONF)
    if files.is_mounted(spark, warehouse.root):
        defaults |= MOUNTED_FS_CONF
    if is_local(spark):
        # Each partition commits a state store every batch; the default 200 is too many locally.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
