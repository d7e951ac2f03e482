"""Sums, ratios and outlier thresholds, using integer arithmetic where rounding errors matter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN doubles with null."""
    return F.when(F.abs(value) < float("inf"), value)


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Aggregate: sum monetary amounts, or return 0 if there are none.

    Amounts are summed as whole cents, which is exact for doubles, so the result is independent of
    row order and batching. The rare amounts with fractional cents are summed without rounding.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    cents = F.rint(amount * 100)
    is_whole_cents = cents / 100 == amount
    return sum_or_zero(F.when(is_whole_cents, cents)) / 100 + sum_or_zero(
        F.when(~is_whole_cents, amount)
    )


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two counts and round half up. Return null if the denominator is 0.

    Integer division keeps ties exact: 29 / 200 gives 0.15, although as a double it is below 0.145.
    """
    scale = 10**places
    divisor = F.when(denominator != 0, 2 * denominator)
    return F.call_function("div", 2 * scale * numerator + denominator, divisor) / scale


def square(count: Column) -> Column:
    """Square a count, casting to decimal to avoid overflow."""
    decimal_count = count.cast("decimal(19,0)")
    return decimal_count * decimal_count


def upper_sigma_threshold(
    n: Column, total: Column, sum_squares: Column, sigmas: float
) -> Column:
    """Return the mean of counts plus ``sigmas`` sample standard deviations, or null if ``n`` < 2.

    The inputs are the sample size, sum and sum of squares. These are exact, so the result is
    independent of partitioning, and identical counts never exceed their own mean.
    """
    n = F.when(n > 1, n)
    variance_numerator = (n * sum_squares - square(total)).cast("double")
    return total / n + sigmas * F.sqrt(
        variance_numerator / (n.cast("double") * (n - 1))
    )
