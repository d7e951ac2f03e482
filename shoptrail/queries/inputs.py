"""Input helpers shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.sessions import fct_sessions
from shoptrail.plans.models import build_model
from shoptrail.sources.tables import scan_table
from shoptrail.sources.warehouse import Materialization, Warehouse


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed event history."""
    return scan_table(spark, data_dir, "shop_events")


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session mart from the event history without materializing it."""
    return fct_sessions(read_events(spark, data_dir))


def read_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the intent log."""
    return scan_table(spark, data_dir, "session_intent")


def create_temp_warehouse(
    spark: SparkSession, data_dir: str, **marts: Materialization
) -> Warehouse:
    """Create a temporary warehouse with the event history as ``stg_events`` and the given marts."""
    warehouse = Warehouse.temporary(spark).link(
        "stg_events", read_events(spark, data_dir)
    )
    for name, kind in marts.items():
        build_model(warehouse, name, kind)
    return warehouse
