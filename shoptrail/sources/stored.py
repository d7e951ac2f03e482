"""Versioned Parquet tables with exactly-once loads.

Plain Parquet has no transactions, yet every job must be safe to interrupt and rerun. Each write
therefore goes to a new partition directory, ``version=<n>/mode=<append|replace>/load=<id>``, and is
committed only once Spark writes its ``_SUCCESS`` marker. Nothing is overwritten or deleted: readers
are isolated from writes, a failed write leaves the table unchanged, and the load id makes retries
idempotent. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.clock import utc_now
from shoptrail.operators.relational import join_on_keys, make_key_filter
from shoptrail.schemas import TableSpec
from shoptrail.sources import files

APPEND = "append"
REPLACE = "replace"

# Check for compaction after this many appends, and run it once they reach this fraction of the last
# snapshot's size. This amortizes each rewrite over a proportional amount of new data.
COMPACTION_INTERVAL = 16
COMPACTION_THRESHOLD = 0.25

_COMPACTION_PREFIX = "compaction-"
_FOLDER_COLUMNS = "version int, mode string, load string"
_DELETED_COLUMN = "_deleted boolean"
_LOAD_ID = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


class Load(NamedTuple):
    """Metadata of a committed write."""

    version: int
    mode: str
    load_id: str
    folder: str


def new_load_id() -> str:
    """Generate a random id for a load that will not be retried."""
    return uuid.uuid4().hex


class Table:
    """A table that can be appended to or replaced. It reads as empty until the first write.

    A committed load is hidden from readers while ``is_held_back`` returns true for its id.
    ``on_write`` is called after every write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        is_held_back: Callable[[str], bool] = lambda load_id: False,
        on_write: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.schema = StructType.fromDDL(spec.columns)
        self.columns = self.schema.names
        self._is_held_back = is_held_back
        self._on_write = on_write
        self._known_loads: list[Load] = []

    def loads(self) -> list[Load]:
        """Return all committed loads, oldest first. Only the first call needs a full listing."""
        loads = self._known_loads
        if not loads:
            loads = list_committed_loads(self.spark, self.path)
        else:
            for version in self._versions_after(loads):
                loads = loads + list_committed_loads(
                    self.spark, self.path, str(version)
                )
        self._known_loads = loads
        return loads

    def superseded_loads(self) -> list[Load]:
        """Return the loads superseded by a later replace.

        Their data files can be deleted once no reader uses them. Keep their ``_SUCCESS`` markers,
        which the table uses to detect already committed loads.
        """
        current = self.current_loads()
        return [load for load in self.loads() if current and load < current[0]]

    def current_loads(self) -> list[Load]:
        """Return the loads visible to readers: the last replace and all later appends."""
        current = []
        for load in reversed(self.loads()):
            if not self._is_held_back(load.load_id):
                current.append(load)
                if load.mode == REPLACE:
                    break
        return current[::-1]

    def last_load_id(self) -> str | None:
        """Return the latest load id, ignoring compactions because they do not change the data."""
        ids = (load.load_id for load in reversed(self.loads()))
        return next(
            (load_id for load_id in ids if not load_id.startswith(_COMPACTION_PREFIX)),
            None,
        )

    def has_load(self, load_id: str) -> bool:
        """Return whether a load with this id has been committed."""
        return any(load.load_id == load_id for load in self.loads())

    def read(self) -> DataFrame:
        """Read the current rows. Later writes do not change the returned DataFrame."""
        return self._rows_of(self.current_loads())

    def as_sql(self) -> str:
        """Return session-independent SQL equivalent to ``read``. Requires at least one load."""
        return self._union_sql(self.current_loads())

    def read_with_load_ids(self) -> DataFrame:
        """Read all current loads, with each row's load id in the ``load`` column."""
        return self._scan(self.current_loads()).select(*self.columns, "load")

    def read_loads(self, *load_ids: str) -> DataFrame:
        """Read the rows written by the given loads."""
        return self._rows_of(
            [load for load in self.loads() if load.load_id in load_ids]
        )

    def append(self, df: DataFrame, load_id: str | None = None) -> str:
        """Append rows, creating the table if needed, and return the load id.

        If this load id is already committed, the write is skipped and ``df`` is not evaluated.
        """
        if self.spec.written_at is not None:
            df = df.withColumn(self.spec.written_at, utc_now())
        return self._write(df.select(*self.columns), APPEND, load_id)

    def adopt(self, df: DataFrame, load_id: str) -> str:
        """Append external rows, preserving their write timestamps. Missing columns become null."""
        return self._write(df.to(self.schema), APPEND, load_id)

    def replace(self, df: DataFrame, load_id: str | None = None) -> str:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        return self._write(df.select(*self.columns), REPLACE, load_id)

    def compact_if_due(
        self, reduce_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact the table into one load, applying ``reduce_fn``, once enough is appended."""
        loads = self.current_loads()
        num_appends = sum(load.mode == APPEND for load in loads)
        if num_appends == 0 or num_appends % COMPACTION_INTERVAL:
            return
        bytes_by_mode = dict.fromkeys((APPEND, REPLACE), 0)
        for load in loads:
            bytes_by_mode[load.mode] += files.size_in_bytes(self.spark, load.folder)
        if bytes_by_mode[APPEND] >= COMPACTION_THRESHOLD * bytes_by_mode[REPLACE]:
            df = reduce_fn(self.read()) if reduce_fn else self.read()
            self.replace(df, _COMPACTION_PREFIX + new_load_id())

    def _versions_after(self, loads: Sequence[Load]) -> Iterator[int]:
        """Return the versions, committed or not, started after the last of ``loads``."""
        candidates = count(_last_version(loads) + 1)
        return takewhile(
            lambda n: files.glob(self.spark, f"{self.path}/version={n}"), candidates
        )

    def _union_sql(
        self, loads: Sequence[Load], extra_sql: Callable[[Load], str] = lambda _: ""
    ) -> str:
        columns = ", ".join(map(quoted, self.columns))
        selects = (
            f"SELECT {columns}{extra_sql(load)} FROM parquet.{quoted(load.folder)}"
            for load in loads
        )
        return " UNION ALL ".join(selects)

    def _rows_of(self, loads: Sequence[Load]) -> DataFrame:
        if loads and not (self.spec.partition_by or self.spec.shelf):
            # Omit basePath so partition columns cannot shadow a data column such as ``version``.
            return self.spark.read.schema(self.schema).parquet(
                *(load.folder for load in loads)
            )
        return self._scan(loads).select(*self.columns)

    def _scan(self, loads: Sequence[Load], *extra_columns: str) -> DataFrame:
        hidden_columns = ["shelf bigint"] if self.spec.shelf else []
        schema = ", ".join(
            [self.spec.columns, *extra_columns, _FOLDER_COLUMNS, *hidden_columns]
        )
        if not loads:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(load.folder for load in loads))

    def _write(self, df: DataFrame, mode: str, load_id: str | None) -> str:
        load_id = new_load_id() if load_id is None else load_id
        if not _LOAD_ID.fullmatch(load_id):
            raise ValueError(
                f"A load id takes letters, digits, '.', '_' and '-', not {load_id!r}."
            )
        if self.has_load(load_id):
            return load_id
        # Skip past uncommitted versions too, so a retry never collides with their partial output.
        loads = self.loads()
        version = 1 + max([_last_version(loads), *self._versions_after(loads)])
        partition_by = self.spec.partition_by
        if self.spec.shelf:
            df = df.withColumn("shelf", F.expr(self.spec.shelf))
            partition_by = (*partition_by, "shelf")
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.partitionBy(*partition_by)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if self.spec.rows_per_file is not None:
            writer = writer.option("maxRecordsPerFile", self.spec.rows_per_file)
        writer.parquet(f"{self.path}/version={version}/mode={mode}/load={load_id}")
        self._on_write()
        return load_id


class KeyedTable(Table):
    """A merge-on-read table. Upserts write only changes; reads return the latest row per key."""

    def upsert(
        self, df: DataFrame, load_id: str, delete_if: Column | None = None
    ) -> None:
        """Upsert rows, deleting those that match ``delete_if``. Expects at most one row per key."""
        is_deleted = F.lit(False) if delete_if is None else delete_if
        # Rebalance to avoid small files: changes tend to be few and spread over many partitions.
        changes_df = df.select(*self.columns, is_deleted.alias("_deleted")).hint(
            "rebalance"
        )
        self._write(changes_df, APPEND, load_id)
        self.compact_if_due()

    def read(self) -> DataFrame:
        """Read the latest row for each key. Only the changes since the last snapshot are sorted."""
        return self._merged(self.current_loads())

    def as_sql(self) -> str:
        """Return session-independent SQL equivalent to ``read``. Requires at least one load."""
        loads = self.current_loads()
        appends = [load for load in loads if load.mode == APPEND]
        if not appends:
            return self._union_sql(loads)
        keys = [quoted(key) for key in self.spec.keys]
        changes_sql = self._union_sql(
            appends, lambda load: f", _deleted, {load.version} AS _version"
        )
        row_number_sql = (
            f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY _version DESC)"
        )
        latest_sql = f"""
            SELECT * EXCEPT (_deleted, _version, _age)
            FROM (SELECT *, {row_number_sql} AS _age FROM ({changes_sql}))
            WHERE _age = 1 AND _deleted IS NOT TRUE"""
        if loads == appends:
            return latest_sql
        join_condition = " AND ".join(f"base.{key} <=> changes.{key}" for key in keys)
        return f"""
            SELECT * FROM ({self._union_sql(loads[:1])}) AS base
            ANTI JOIN ({changes_sql}) AS changes ON {join_condition} UNION ALL {latest_sql}"""

    def read_matching(
        self, keys_df: DataFrame, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows that match ``keys_df``, which holds a subset of the key columns.

        If ``near`` is given, prune the scan to the hidden partitions that its rows map to, plus the
        null partition.
        """
        loads = self.current_loads()
        df = self._scan(loads, _DELETED_COLUMN)
        if loads and near is not None:
            partition_values = near.agg(F.collect_set(F.expr(self.spec.shelf))).first()[
                0
            ]
            df = df.filter(F.isnull("shelf") | F.col("shelf").isin(partition_values))
        return self._newest(make_key_filter(keys_df)(df) if loads else df)

    def read_after(self, load_id: str) -> DataFrame:
        """Read the table as of the given upsert, with each row's ``merge_action``.

        The action is 'inserted', 'updated' or 'unchanged'. Only the upsert's keys are compared.
        """
        loads, keys = self.loads(), self.spec.keys
        load_index = [load.load_id for load in loads].index(load_id)
        previous_df = self._merged(_loads_since_last_replace(loads[:load_index]))
        changes_df = self._scan([loads[load_index]], _DELETED_COLUMN)
        changed_keys_df = changes_df.select(*keys)
        updated_df = make_key_filter(changed_keys_df)(
            previous_df.select(*keys, F.lit("updated").alias("merge_action"))
        )
        upserted_df = join_on_keys(
            changes_df.filter(_is_not_deleted()), updated_df, keys, "left"
        ).select(
            *self.columns,
            F.coalesce("merge_action", F.lit("inserted")).alias("merge_action"),
        )
        unchanged_df = make_key_filter(changed_keys_df, matching=False)(previous_df)
        return upserted_df.unionByName(
            unchanged_df.withColumn("merge_action", F.lit("unchanged"))
        )

    def _merged(self, loads: Sequence[Load]) -> DataFrame:
        base_df = self._scan([load for load in loads if load.mode == REPLACE]).select(
            *self.columns
        )
        appends = [load for load in loads if load.mode == APPEND]
        if not appends:
            return base_df
        changes_df = self._scan(appends, _DELETED_COLUMN)
        unchanged_df = join_on_keys(
            base_df, changes_df.select(*self.spec.keys), self.spec.keys, "anti"
        )
        return unchanged_df.unionByName(self._newest(changes_df))

    def _newest(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_age", F.row_number().over(self._newest_first()))
            .filter((F.col("_age") == 1) & _is_not_deleted())
            .select(*self.columns)
        )

    def _newest_first(self) -> WindowSpec:
        """Return a per-key window, latest version first. Each load has at most one row per key."""
        return Window.partitionBy(*self.spec.keys).orderBy(F.desc("version"))


def list_committed_loads(
    spark: SparkSession, path: str, versions: str = "*"
) -> list[Load]:
    """List the committed loads of the table at ``path``, oldest first."""
    loads = []
    for marker in files.glob(
        spark, f"{path}/version={versions}/mode=*/load=*/_SUCCESS"
    ):
        folder = marker.removesuffix("/_SUCCESS")
        version, mode, load_id = (part.split("=")[1] for part in folder.split("/")[-3:])
        loads.append(Load(int(version), mode, load_id, folder))
    return sorted(loads)


def quoted(identifier: str) -> str:
    """Quote a name or path as a SQL identifier."""
    return "`" + identifier.replace("`", "``") + "`"


def _is_not_deleted() -> Column:
    return ~F.col("_deleted").eqNullSafe(True)


def _loads_since_last_replace(loads: list[Load]) -> list[Load]:
    start = max((i for i, load in enumerate(loads) if load.mode == REPLACE), default=0)
    return loads[start:]


def _last_version(loads: Sequence[Load]) -> int:
    return loads[-1].version if loads else 0
