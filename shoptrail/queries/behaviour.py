"""Shopping behaviour queries: funnels, carts, cohorts and product navigation paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import browsing, customers, journeys, products
from shoptrail.queries.inputs import read_events, read_sessions
from shoptrail.sources.warehouse import Warehouse


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs and trailing 7-day revenue."""
    return customers.daily_kpis(read_sessions(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for user cohorts defined by first active week."""
    return customers.retention_cohorts(read_events(spark, data_dir))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.customer_value_scores(read_events(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that reach each funnel stage in order, with the median time between stages."""
    return journeys.ordered_funnel(read_events(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive event types within sessions."""
    return journeys.event_transitions(read_events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List abandoned cart items, with the recovery time for those purchased within a week."""
    return journeys.abandoned_carts(read_events(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's last view of the product in the preceding week."""
    return journeys.purchase_attribution(read_events(spark, data_dir))


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session-level view-to-purchase conversion for each product."""
    return products.product_funnel(read_events(spark, data_dir))


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize product name and price versions as the SCD Type 2 table ``product_history``."""
    versions = products.product_history(read_events(spark, data_dir))
    return Warehouse.temporary(spark).materialize(versions, "product_history", "table")


def co_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five co-viewed products for each product."""
    return products.co_viewed_products(read_events(spark, data_dir))


def product_cart_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product page's probability of leading to an add-to-cart, directly or later."""
    return browsing.product_cart_chance(read_events(spark, data_dir))
