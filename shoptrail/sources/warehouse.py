"""The warehouse: a directory of named tables, plus session-scoped views."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.schemas import WAREHOUSE_TABLES, TableSpec
from shoptrail.sources import files, scratch
from shoptrail.sources.stored import (
    KeyedTable,
    Load,
    Table,
    list_committed_loads,
    new_load_id,
    quoted,
)
from shoptrail.sources.tables import scan_table

Materialization = Literal["view", "table"]

IMPORT_LOAD = "import"

_JOINT_PREFIX = "joint-"


class Warehouse:
    """Shared storage for the jobs' tables and streaming checkpoints.

    If ``database`` is set, published tables are also registered under it in the Spark catalog,
    where other applications and dashboard tools can query them.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._views: dict[str, DataFrame] = {}
        self._specs = dict(WAREHOUSE_TABLES)
        self._published: dict[str, list[Load]] = {}
        self._tables: dict[tuple[str, TableSpec], Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse on shared storage, deleted when the application exits."""
        return cls(spark, scratch.create_scratch_folder(spark))

    def table(self, name: str) -> Table:
        """Return a declared or previously published table."""
        return self._open(name, self._specs.get(name) or self._published_spec(name))

    def keyed_table(self, name: str) -> KeyedTable:
        """Return a declared table that supports upserts."""
        table = self.table(name)
        if not isinstance(table, KeyedTable):
            raise TypeError(f"The table {name!r} is declared without keys.")
        return table

    def read(self, name: str) -> DataFrame:
        """Read a view or table by name."""
        return self._views[name] if name in self._views else self.table(name).read()

    def materialize(
        self, df: DataFrame, name: str, kind: Materialization = "view"
    ) -> DataFrame:
        """Create or replace a named view or table from ``df`` and return the published DataFrame.

        A view is recomputed on every read; a table is computed now and stored. Both can also be
        queried by name with SQL in this session.
        """
        if kind == "table":
            self._table_for(df, name).replace(df)
            return self.publish(name)
        if kind != "view":
            raise ValueError(f"Publish as 'view' or 'table', not {kind!r}.")
        self._published.pop(name, None)
        self.link(name, df).read(name).createOrReplaceTempView(name)
        return df

    @contextmanager
    def publishing_together(self) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
        """Yield a function that stages table replacements, committed atomically on exit.

        Readers see all the staged tables replaced or, if the block is interrupted, none.
        """
        load_id = _JOINT_PREFIX + new_load_id()
        staged_names = []

        def stage_table(df: DataFrame, name: str) -> DataFrame:
            staged_names.append(name)
            table = self._table_for(df, name)
            return table.read_loads(table.replace(df, load_id))

        yield stage_table
        files.create_marker_file(self.spark, self._release_marker(load_id))
        for name in staged_names:
            self.publish(name)

    def publish(self, name: str) -> DataFrame:
        """Register a stored table as a SQL view, refreshed on every write, and return its rows."""
        table = self.table(name)
        self._views.pop(name, None)
        df, loads = table.read(), table.current_loads()
        df.createOrReplaceTempView(name)
        if self.database is not None and loads and self._published.get(name) != loads:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self._catalog_name(name)} AS {table.as_sql()}"
            )
        self._published[name] = loads
        return df

    def superseded_folders(self, name: str) -> list[str]:
        """Return the load directories no longer referenced by a table or its catalog view."""
        catalog_df = (
            self.spark.table(self._catalog_name(name))
            if self._is_listed(name)
            else None
        )
        in_use = (
            {path.split("/")[-2] for path in catalog_df.inputFiles()}
            if catalog_df
            else set()
        )
        folders = (load.folder for load in self.table(name).superseded_loads())
        return [folder for folder in folders if folder.split("/")[-1] not in in_use]

    def link(self, name: str, df: DataFrame) -> Warehouse:
        """Register a DataFrame as a view in this warehouse only, without copying its data."""
        self._views[name] = df
        return self

    def link_sources(self, data_dir: str, *names: str) -> Warehouse:
        """Register source tables as warehouse views, without copying them."""
        self._views.update(
            {name: scan_table(self.spark, data_dir, name) for name in names}
        )
        return self

    def import_sources(self, data_dir: str, *names: str) -> Warehouse:
        """Idempotently copy source tables into the warehouse so that jobs can append to them."""
        for name in names:
            self.table(name).adopt(scan_table(self.spark, data_dir, name), IMPORT_LOAD)
        return self

    def checkpoint_of(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored alongside its output tables."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def has_checkpoint(self, stream_name: str) -> bool:
        """Return whether this warehouse has a checkpoint for the named stream."""
        return bool(files.glob(self.spark, self.checkpoint_of(stream_name)))

    def _table_for(self, df: DataFrame, name: str) -> Table:
        self._specs[name] = WAREHOUSE_TABLES.get(name) or _spec_from_schema(df.schema)
        return self.table(name)

    def _open(self, name: str, spec: TableSpec) -> Table:
        if (name, spec) not in self._tables:
            table_class = KeyedTable if spec.keys else Table
            hooks = self._is_held_back, partial(self._republish, name)
            self._tables[name, spec] = table_class(
                self.spark, f"{self.root}/{name}", spec, *hooks
            )
        return self._tables[name, spec]

    def _is_held_back(self, load_id: str) -> bool:
        is_multi_table = load_id.startswith(_JOINT_PREFIX)
        return is_multi_table and not files.glob(
            self.spark, self._release_marker(load_id)
        )

    def _release_marker(self, load_id: str) -> str:
        return f"{self.root}/_released/{load_id}"

    def _republish(self, name: str) -> None:
        if name in self._published or self._is_listed(name):
            self.publish(name)

    def _is_listed(self, name: str) -> bool:
        return bool(self.database) and self.spark.catalog.tableExists(
            self._catalog_name(name)
        )

    def _catalog_name(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"

    def _published_spec(self, name: str) -> TableSpec:
        loads = list_committed_loads(self.spark, f"{self.root}/{name}")
        if not loads:
            raise KeyError(f"The warehouse at {self.root} has no table {name!r}.")
        return _spec_from_schema(self.spark.read.parquet(loads[-1].folder).schema)


def _spec_from_schema(schema: StructType) -> TableSpec:
    return TableSpec(schema.toNullable().toDDL())
