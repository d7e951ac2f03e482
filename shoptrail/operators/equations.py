"""Solve the sparse linear system of an absorbing Markov chain with joins and aggregations."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shoptrail.operators.relational import lookup_join, union_all
from shoptrail.sources import scratch

# Jacobi sweeps per checkpointed iteration, and iterations retained for Anderson acceleration.
_SWEEPS = 3
_HISTORY_SIZE = 12


def solve(constants: DataFrame, terms: DataFrame, tolerance: float) -> DataFrame:
    """Solve for the ``value`` of each ``unknown``, equal to its constant plus the sum of its terms.

    ``constants`` has ``unknown``, ``constant`` and ``importance``, a weight proportional to how
    often the chain visits that state. A term is a ``factor`` times the value of an ``other``
    unknown.

    Uses Jacobi iteration with Anderson acceleration (Anderson, 1965): each estimate is the
    combination of recent results that minimizes the combined residual. The residual never increases
    in the importance-weighted norm. Only the residuals' inner products are collected to the driver,
    not the vectors. Iteration continues until no residual exceeds ``tolerance``, and each
    checkpoint replaces the previous one.
    """
    equations = _contract_chains(
        union_all(
            constants.withColumnRenamed("constant", "factor").drop("importance"),
            terms,
            fill_missing=True,
        )
    )
    checkpointer = scratch.IterationCheckpointer(constants.sparkSession)
    empty_array = F.array().cast("array<double>")
    state = checkpointer.save(
        constants.withColumns({"results": empty_array, "residuals": empty_array})
    )
    estimate, gram_matrix = F.col("constant"), np.zeros((0, 0))
    for iteration in count(1):
        state = state.withColumn("guess", estimate)
        values = state.select("unknown", F.col("guess").alias("value"))
        for _ in range(_SWEEPS):
            values = _substitute(equations, values)
        history_len, residuals = min(iteration, _HISTORY_SIZE), F.col("residuals")
        latest = {
            "results": F.col("value"),
            "residuals": F.col("value") - F.col("guess"),
        }
        state = state.join(values, "unknown").withColumns(
            {
                name: F.slice(F.array_prepend(name, value), 1, history_len)
                for name, value in latest.items()
            }
        )
        observation = Observation()
        inner_products = (
            F.sum(F.col("importance") * residuals[0] * residuals[i])
            for i in range(history_len)
        )
        state = checkpointer.save(
            state.drop("value").observe(
                observation,
                F.max(F.abs(residuals[0])).alias("worst"),
                F.array(*inner_products).alias("inner"),
            )
        )
        if (observation.get.get("worst") or 0) <= tolerance:
            return state.select("unknown", F.col("results")[0].alias("value"))
        gram_matrix = np.pad(gram_matrix, (1, 0))[:history_len, :history_len]
        gram_matrix[0] = gram_matrix[:, 0] = observation.get["inner"]
        estimate = sum(
            F.col("results")[i] * weight
            for i, weight in enumerate(_solve_mixing_weights(gram_matrix))
        )


def _substitute(equations: DataFrame, values: DataFrame) -> DataFrame:
    """Evaluate the right-hand sides at ``values``. A term with a null ``other`` is the constant."""
    joined = lookup_join(equations, values.toDF("other", "value"), ["other"])
    term = F.col("factor") * F.coalesce("value", F.lit(1.0))
    return joined.groupBy("unknown").agg(F.sum(term).alias("value"))


def _solve_mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return the weights, summing to 1, that minimize the norm of the combined residual."""
    norms = np.sqrt(gram_matrix.diagonal())
    regularized = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(regularized, 1 / norms) / norms
    return (weights / weights.sum()).tolist()


def _contract_chains(equations: DataFrame) -> DataFrame:
    """Replace every reference to an unknown that has a single dependency with its right-hand side.

    Plain iteration would propagate along a chain of such unknowns one link at a time. Each pass
    here halves the chain without adding terms. Resulting self-loops are eliminated algebraically.
    """
    checkpointer = scratch.IterationCheckpointer(equations.sparkSession)
    pending_count = None
    while True:
        equations = checkpointer.save(equations)
        substitutions = equations.groupBy("unknown").agg(
            F.count("other").alias("terms"),
            F.max("other").alias("next"),
            F.max(F.when(F.isnotnull("other"), F.col("factor"))).alias("slope"),
            F.max(F.when(F.isnull("other"), F.col("factor"))).alias("offset"),
        )
        substitutions = substitutions.filter(F.col("terms") == 1).withColumnRenamed(
            "unknown", "other"
        )
        joined = lookup_join(equations, substitutions, ["other"])
        previous_count = pending_count
        pending_count = joined.filter(F.isnotnull("next")).count()
        if pending_count in (0, previous_count):
            return equations
        factor = F.col("factor")
        substituted_terms = F.stack(
            F.lit(2),
            *(F.coalesce("next", "other"), factor * F.coalesce("slope", F.lit(1.0))),
            *(F.lit(None), factor * F.col("offset")),
        )
        expanded = (
            joined.select("unknown", substituted_terms.alias("other", "factor"))
            .groupBy("unknown", "other")
            .agg(F.sum(factor).alias("factor"))
        )
        is_self_loop = F.col("unknown").eqNullSafe(F.col("other"))
        self_loops = expanded.filter(is_self_loop).select(
            "unknown", factor.alias("loop")
        )
        equations = lookup_join(
            expanded.filter(~is_self_loop), self_loops, ["unknown"]
        ).select(
            "unknown",
            "other",
            (factor / (1 - F.coalesce("loop", F.lit(0.0)))).alias("factor"),
        )
