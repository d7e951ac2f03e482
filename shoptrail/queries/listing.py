"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.queries import (
    anomalies,
    behaviour,
    dashboard,
    estimates,
    ingestion,
    intents,
    live,
    marts,
    predictions,
    quality,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    marts,
    dashboard,
    intents,
    anomalies,
    quality,
    behaviour,
    estimates,
    predictions,
    live,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
