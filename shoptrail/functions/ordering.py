"""Total orderings for selecting one row per group with an aggregate instead of a window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last(*columns: str) -> list[Column]:
    """Return sort keys for ``first_row`` in column order, ascending with nulls last."""
    return [
        sort_key for column in columns for sort_key in (F.isnull(column), F.col(column))
    ]


def first_row(columns: Sequence[str], sort_keys: Sequence[Column]) -> Column:
    """Aggregate: return a struct of ``columns`` from the first row by ascending ``sort_keys``.

    Partial aggregation runs before the shuffle, so a skewed group costs no more than any other.
    """
    return F.min_by(F.struct(*columns), F.struct(*sort_keys))


def asc_nulls_last_keys(*columns: str) -> list[Column]:
    """Return sort keys for ``orderBy``, ascending with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]
