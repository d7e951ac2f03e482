"""The dashboard refresh job, which writes small tables that any BI tool can read directly."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators import reports
from shoptrail.operators.relational import union_all
from shoptrail.sources.warehouse import Warehouse

# Chart panels are summarized by their (label, count) columns; list panels hold detail rows.
_CHART_PANELS = {
    "conversion_funnel": ("stage", "sessions"),
    "intent_breakdown": ("intent", "sessions"),
    "anomaly_summary": ("anomaly_type", "flags"),
}
_LIST_PANELS = ("recent_sessions", "top_users", "recent_intents", "anomaly_feed")


def refresh_dashboard(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Compute the eight panels and store each under its name, replacing the previous refresh.

    The marts and logs are each opened once, so all panels use the same snapshot despite concurrent
    writes, and the panels are published atomically. A log that does not exist yet is read as empty.
    Returns the stored panels by name.
    """
    sessions, users, intents, anomalies = map(
        warehouse.read,
        ("fct_sessions", "fct_users", "session_intent", "session_anomalies"),
    )
    with warehouse.publishing_together() as write_panel:
        summary = write_panel(reports.kpi_summary(sessions), "kpi_summary")
        panels = {
            "conversion_funnel": reports.funnel_from_summary(summary),
            "intent_breakdown": reports.intent_breakdown(intents, sessions),
            "anomaly_summary": reports.anomaly_summary(anomalies),
            "recent_sessions": reports.recent_sessions(sessions),
            "top_users": reports.top_users(users),
            "recent_intents": reports.recent_intents(intents, sessions),
            "anomaly_feed": reports.anomaly_feed(anomalies),
        }
        # No single panel saturates the cluster for long, so submit them concurrently.
        inherit_job_group = inheritable_thread_target(warehouse.spark)
        with ThreadPoolExecutor(len(panels)) as pool:
            futures = {
                name: pool.submit(inherit_job_group(write_panel), df, name)
                for name, df in panels.items()
            }
        return {
            "kpi_summary": summary,
            **{name: future.result() for name, future in futures.items()},
        }


def read_for_display(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a table and apply its panel sort order, if any, since storage does not preserve it."""
    df = warehouse.read(name)
    sort_keys = reports.panel_sort_keys(name)
    return df.orderBy(*sort_keys) if sort_keys else df


def panel_figures(panels: dict[str, DataFrame]) -> DataFrame:
    """Summarize a refresh as (panel, item, figure) rows. List panels report their row count."""

    def select_metrics(
        panel_name: str, df: DataFrame, label: Column, value: Column
    ) -> DataFrame:
        return df.select(
            F.lit(panel_name).alias("panel"),
            label.alias("item"),
            value.cast("double").alias("figure"),
        )

    kpis = panels["kpi_summary"].unpivot([], None, "item", "figure")
    return union_all(
        select_metrics("kpi_summary", kpis, F.col("item"), F.col("figure")),
        *(
            select_metrics(name, panels[name], *map(F.col, columns))
            for name, columns in _CHART_PANELS.items()
        ),
        *(
            select_metrics(name, panels[name], F.lit("rows"), F.count("*"))
            for name in _LIST_PANELS
        ),
    )
