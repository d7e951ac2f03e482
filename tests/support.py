"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.schemas import EVENTS, MESSAGES, RAW_EVENTS, SOURCE_TABLES

START = datetime(2025, 3, 3, 12)

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from START (noon on a Monday)."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


class Event(NamedTuple):
    """A typed event with defaults, so tests only need to set the relevant fields."""

    event_id: str | None = "e"
    user_id: str | None = "u"
    session_id: str | None = "s"
    event_type: str | None = "view"
    product_id: str | None = "p"
    product_name: str | None = "Lamp"
    price: float | None = 10.0
    event_timestamp: datetime | None = START
    loaded_at: datetime = at(days=60)


def arrow_table(rows: Iterable[Sequence], schema_ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema_ddl), schema_ddl)


def make_events_df(spark: SparkSession, events: Iterable[Event]) -> DataFrame:
    return make_df(spark, events, EVENTS)


def make_raw_df(spark: SparkSession, documents: Iterable[str]) -> DataFrame:
    """Build raw event rows loaded one second apart, so loaded_at reflects the input order."""
    return make_df(
        spark, [(text, at(i)) for i, text in enumerate(documents)], RAW_EVENTS
    )


def make_messages_df(
    spark: SparkSession, payloads: Iterable[bytes | None]
) -> DataFrame:
    return make_df(
        spark, [(0, i, payload, at(i)) for i, payload in enumerate(payloads)], MESSAGES
    )


def write_sources(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all source tables as Parquet files; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema_ddl in SOURCE_TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema_ddl), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in data_dir."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(name)
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that two multisets of rows match, tolerating float error from summation order."""
    actual, expected = list(actual), list(expected)
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = all(
            _same_value(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"got {tuple(actual_row)}, expected {tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame, data_dir: str, query: str, ordered=False
) -> None:
    """Assert that column names, types and rows match a DuckDB query over the same tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types)), (
            result.dtypes,
            types,
        )
        assert_same_rows(collect_rows(result), expected.fetchall(), ordered)


def _sort_key(row: Sequence) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    doubles = [
        (i, f"{round(v, 6) + 0.0:.6f}")
        for i, v in enumerate(row)
        if isinstance(v, float)
    ]
    return exact, doubles


def _same_value(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
