"""Exact order statistics without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SKETCH_ACCURACY = 10_000
# Search margin on each side of a quantile, as a fraction of the rows. It is well above
# the sketch's relative error, which is at most 1 / accuracy.
_QUANTILE_MARGIN = 4 / _SKETCH_ACCURACY


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, fractions: Sequence[Fraction]
) -> DataFrame:
    """Compute exact quantiles for a small number of groups, for each fraction q with 0 < q < 1.

    Returns the group, its ``size`` N, ``cut`` (the index into ``fractions``), and the values
    ``lower`` and ``upper`` at the sorted positions ceil(qN) and floor(qN) + 1. The two are the same
    row unless qN is an integer; for q = 1/2 their mean is the median. Values must not be null.

    An approximate percentile sketch first bounds each quantile. Clamping all values to those bounds
    preserves the ranks within them and leaves few enough distinct values for a cumulative count.
    ``df`` is read twice, and one pair of bounds per group and fraction is broadcast.
    """
    percentiles = [
        min(1.0, max(0.0, float(q) + sign * _QUANTILE_MARGIN))
        for q in fractions
        for sign in (-1, 1)
    ]
    sketches = df.groupBy(group_col).agg(
        F.count("*").alias("size"),
        F.percentile_approx(value_col, percentiles, _SKETCH_ACCURACY).alias("edges"),
    )
    group_size = F.col("size")
    # Skip clamping for small groups, where the margin can be less than one row.
    bounds = F.when(group_size >= _SKETCH_ACCURACY, F.col("edges"))
    quantile_specs = [
        F.struct(
            F.lit(index).alias("cut"),
            (group_size * q.numerator).alias("target"),
            F.lit(q.denominator).alias("scale"),
            bounds[2 * index].alias("floor"),
            bounds[2 * index + 1].alias("ceiling"),
        )
        for index, q in enumerate(fractions)
    ]
    quantile_bounds = sketches.select(
        group_col, "size", F.inline(F.array(*quantile_specs))
    )
    clamped = F.least(F.greatest(value_col, "floor"), "ceiling").alias(value_col)
    value_counts = (
        df.join(F.broadcast(quantile_bounds), group_col)
        .groupBy(group_col, "size", "cut", "target", "scale", clamped)
        .count()
    )
    rank = F.sum("count").over(Window.partitionBy(group_col, "cut").orderBy(value_col))
    return (
        value_counts.withColumn("surplus", rank * F.col("scale") - F.col("target"))
        .groupBy(group_col, "size", "cut")
        .agg(
            F.min(F.when(F.col("surplus") >= 0, F.col(value_col))).alias("lower"),
            F.min(F.when(F.col("surplus") > 0, F.col(value_col))).alias("upper"),
        )
    )
