"""Event history: typed events partitioned by event date and loaded incrementally from raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.staging import stg_events
from shoptrail.sources.warehouse import IMPORT_LOAD, Warehouse
from shoptrail.streaming.runner import start_stream


def initialize_history(warehouse: Warehouse, events: DataFrame) -> None:
    """Run the one-time initial load of ``event_history`` from already staged events."""
    warehouse.table("event_history").append(_with_event_date(events), IMPORT_LOAD)


def append_staged_events(
    warehouse: Warehouse, raw_events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Stage a raw event stream and append each event to its date partition, even if it is late.

    The checkpoint tracks processed raw files, so each file is read once and detecting new data
    does not depend on load timestamps.
    """
    events = _with_event_date(stg_events(raw_events))
    history = warehouse.table("event_history")
    return start_stream(warehouse, "event_history", events, history.append, interval)


def history_by_date(warehouse: Warehouse) -> DataFrame:
    """Return the initial, appended and total row counts and the latest load time per event date."""
    history = warehouse.table("event_history").read_with_load_ids()
    is_initial_load = F.col("load") == IMPORT_LOAD
    return history.groupBy("event_date").agg(
        F.count_if(is_initial_load).alias("rows_before"),
        F.count_if(~is_initial_load).alias("rows_added"),
        F.count("*").alias("rows_after"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", F.col("event_timestamp").cast("date"))
