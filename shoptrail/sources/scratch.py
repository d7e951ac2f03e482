"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import is_local
from shoptrail.sources.files import TemporaryFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    return TemporaryFolder(spark, get_scratch_root(spark)).path


def save(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame in scratch space and read it back.

    This truncates the lineage like a checkpoint. Parquet also allows column pruning and gives Spark
    accurate size statistics, which later joins use to decide whether to broadcast.
    """
    return _write(
        df, _scope.get() or create_scratch_folder(df.sparkSession), partition_by
    )


class IterationCheckpointer:
    """Checkpoints the state of a loop, deleting each checkpoint once the next is written."""

    def __init__(self, spark: SparkSession):
        self._parent = _scope.get() or get_scratch_root(spark)
        self._held: TemporaryFolder | None = None

    def save(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``. The DataFrame returned by the previous call becomes unreadable."""
        temp_dir = TemporaryFolder(df.sparkSession, self._parent)
        saved_df = _write(df, temp_dir.path)
        self.release()
        self._held = temp_dir
        return saved_df

    def release(self) -> None:
        """Delete the latest checkpoint."""
        if self._held is not None:
            self._held.remove()
            self._held = None


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Open a scratch scope. Data that ``save`` writes inside it is deleted on exit."""
    temp_dir = TemporaryFolder(spark, get_scratch_root(spark))
    token = _scope.set(temp_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        temp_dir.remove()


def _write(df: DataFrame, parent: str, partition_by: str | None = None) -> DataFrame:
    path = f"{parent}/{uuid.uuid4().hex}"
    if partition_by is None:
        df.write.parquet(path)
    else:
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
