"""Fault injection helpers that simulate a job crash at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter


class SimulatedInterruption(Exception):
    """The job was stopped on purpose."""


@contextmanager
def stopped_after_writing(table: str, times: int = 1) -> Iterator[None]:
    """Interrupt the enclosed job immediately after `times` completed Parquet writes to `table`."""
    original_parquet = DataFrameWriter.parquet
    written_paths = []

    def write_then_fail(writer, path, **options):
        original_parquet(writer, path, **options)
        if f"/{table}/" in path:
            written_paths.append(path)
            if len(written_paths) == times:
                raise SimulatedInterruption("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_then_fail)
        with pytest.raises(
            (SimulatedInterruption, StreamingQueryException), match="stopped on purpose"
        ):
            yield
