"""Helpers for array expressions, including large literals and let bindings."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal(value: object, data_type: str) -> Column:
    """Build an array, map or struct literal without the per-element JVM calls of ``F.lit``."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of literals that can be read without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal(rows, f"array<struct<{schema}>>"))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside higher-order function lambdas, and
    re-evaluates every expression they reference for each element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1. Unlike ``F.sequence``, it never descends."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def running_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in ceil(log2(n)) passes."""

    def add_shifted(acc: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - offset), F.lit(0))
        )

    def prefix_scan(values: Column) -> Column:
        return F.aggregate(
            indices(F.ceil(F.log2(F.size(values))).cast("int")), values, add_shifted
        )

    return let(numbers, prefix_scan)
