"""Full rebuild of the three models and their data test definitions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import revenue
from shoptrail.functions.numbers import money_sum
from shoptrail.operators.checks import ColumnTests
from shoptrail.operators.relational import union_all
from shoptrail.operators.sessions import fct_sessions
from shoptrail.operators.staging import stg_events
from shoptrail.operators.users import fct_users
from shoptrail.sources.warehouse import Materialization, Warehouse

# Maps each model to its operator and input tables, in dependency order.
MODELS = {
    "stg_events": (stg_events, ["raw_events"]),
    "fct_sessions": (fct_sessions, ["stg_events"]),
    "fct_users": (fct_users, ["fct_sessions", "stg_events"]),
}

MODEL_TESTS = (
    ColumnTests("stg_events", "event_id"),
    ColumnTests("fct_sessions", "session_id"),
    ColumnTests("fct_users", "user_id"),
)


def build_models(
    warehouse: Warehouse,
    kind: Materialization | Mapping[str, Materialization] = "table",
) -> None:
    """Rebuild and materialize every model from the raw table, replacing the previous build.

    ``kind`` is 'table' or 'view', given as one value for all models or as a mapping by model name.
    Tables are the default because views re-parse the JSON on every read.
    """
    for name in MODELS:
        build_model(warehouse, name, kind if isinstance(kind, str) else kind[name])


def build_model(warehouse: Warehouse, name: str, kind: Materialization) -> DataFrame:
    """Build one model from its input tables, materialize it and return the result."""
    operator, input_tables = MODELS[name]
    return warehouse.materialize(
        operator(*map(warehouse.read, input_tables)), name, kind
    )


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct user count and revenue of each materialized model.

    User counts and revenue must reconcile across models.
    """
    revenue_exprs = {
        "stg_events": revenue(),
        "fct_sessions": money_sum("session_revenue"),
        "fct_users": money_sum("lifetime_revenue"),
    }
    totals = [
        warehouse.read(name).agg(
            F.lit(name).alias("model"),
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("users"),
            revenue_expr.alias("revenue"),
        )
        for name, revenue_expr in revenue_exprs.items()
    ]
    return union_all(*totals)
