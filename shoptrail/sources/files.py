"""File system helpers for any Hadoop-compatible storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, or an empty list if the directory is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def data_file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Return the size of each non-hidden file at a file or directory path, without recursing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = (status for status in fs.listStatus(hadoop_path) if status.isFile())
    return [
        s.getLen() for s in statuses if not s.getPath().getName().startswith(("_", "."))
    ]


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on a locally mounted file system (the ``file`` scheme)."""
    fs, _ = _resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


class TemporaryFolder:
    """A randomly named directory under ``parent``, deleted on Spark shutdown at the latest."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/shoptrail-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
