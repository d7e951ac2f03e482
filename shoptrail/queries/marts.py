"""Session and user mart queries: full builds, individual components and incremental upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import sessions, staging, users
from shoptrail.plans import incremental, models
from shoptrail.queries.inputs import read_events, read_sessions, create_temp_warehouse
from shoptrail.sources import scratch
from shoptrail.sources.tables import scan_table
from shoptrail.sources.warehouse import Warehouse

_LANDED_LOAD_ID = "landed"


def fct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session mart and publish it as the view ``fct_sessions``."""
    return create_temp_warehouse(spark, data_dir, fct_sessions="view").read(
        "fct_sessions"
    )


def stored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session mart, materialize it as a table and read it back."""
    return create_temp_warehouse(spark, data_dir, fct_sessions="table").read(
        "fct_sessions"
    )


def session_funnel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the funnel stages each session reached."""
    return sessions.session_funnel_flags(read_events(spark, data_dir))


def session_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one viewed and one purchased product per session."""
    return sessions.session_products(read_events(spark, data_dir))


def session_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum purchase revenue per session."""
    return sessions.session_revenue(read_events(spark, data_dir))


def session_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end, duration and event count of each session."""
    return sessions.session_timing(read_events(spark, data_dir))


def fct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user mart and publish it as the view ``fct_users``."""
    return create_temp_warehouse(
        spark, data_dir, fct_sessions="view", fct_users="view"
    ).read("fct_users")


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's sessions, overall and per funnel stage, and sum their revenue."""
    return users.user_totals(read_sessions(spark, data_dir))


def user_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each user's sessions that include a purchase."""
    return users.user_purchase_rate(read_sessions(spark, data_dir))


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start times of each user's first and last sessions."""
    return users.user_activity_span(read_sessions(spark, data_dir))


def user_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views by user and product name, and rank each user's products by view count."""
    return users.user_product_views(read_events(spark, data_dir))


def most_viewed_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most viewed product."""
    return users.most_viewed_product(users.view_counts(read_events(spark, data_dir)))


def attach_most_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each user's totals to their most viewed product, keeping users without views."""
    totals = user_totals(spark, data_dir)
    return users.join_most_viewed(totals, most_viewed_product(spark, data_dir))


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three models from the raw table and return their control totals."""
    warehouse = Warehouse.temporary(spark).link_sources(data_dir, "raw_events")
    models.build_models(warehouse)
    return models.control_totals(warehouse)


def upsert_fct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the session mart, upsert landed events and return each row with its merge action."""
    warehouse = Warehouse.temporary(spark)
    incremental.init_sessions(warehouse, read_events(spark, data_dir))
    incremental.merge_sessions(
        warehouse, _stage_landed_events(spark, data_dir), _LANDED_LOAD_ID
    )
    return warehouse.keyed_table("fct_sessions").read_after(_LANDED_LOAD_ID)


def upsert_fct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the user mart, upsert landed events and return each row with its merge action."""
    warehouse = Warehouse.temporary(spark)
    incremental.start_users(warehouse, read_events(spark, data_dir))
    incremental.merge_users(
        warehouse, _stage_landed_events(spark, data_dir), _LANDED_LOAD_ID
    )
    return warehouse.keyed_table("fct_users").read_after(_LANDED_LOAD_ID)


def _stage_landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and materialize the raw events, since a merge reads them more than once."""
    return scratch.save(staging.stg_events(scan_table(spark, data_dir, "raw_events")))
