"""Joins, unions and rankings that tolerate heavy skew, such as a third of the rows on one key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import all_not_null
from shoptrail.functions.numbers import sum_or_zero

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def union_all(*dfs: DataFrame, fill_missing: bool = False) -> DataFrame:
    """Union by column name, keeping duplicates. ``fill_missing`` sets missing columns to null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on ``keys``.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of a join have their
    own shuffle. A side that was just grouped by the join keys normally has none. Null-safe equality
    forces one, so skew join optimization applies where it would not for a plain equi-join.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with one row per key. Null keys never match."""
    return join_on_keys(df, lookup.filter(all_not_null(*keys)), keys, how)


def make_key_filter(
    keys_df: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    matching: bool = True,
) -> Callable[[DataFrame], DataFrame]:
    """Return a filter that applies a null-safe semi join on all columns of ``keys_df``.

    Use this to find a small batch's rows in a large table. The size of the keys is measured
    eagerly. If they fit in ``max_broadcast_bytes``, they are broadcast and the table is filtered as
    it is scanned; otherwise both sides are shuffled. ``matching=False`` uses an anti join instead.
    """
    distinct_keys = keys_df.distinct()
    size_bytes = distinct_keys.agg(
        sum_or_zero(F.octet_length(F.to_json(F.struct("*"))))
    ).first()[0]
    if size_bytes <= max_broadcast_bytes:
        distinct_keys = F.broadcast(distinct_keys)
    return lambda df: join_on_keys(
        df, distinct_keys, keys_df.columns, "semi" if matching else "anti"
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    sort_keys: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_keys))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def top_overall(
    df: DataFrame, sort_keys: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in ``rank_col``.

    The limit is applied first, so only those rows reach the single-partition window.
    """
    top_rows = df.orderBy(*sort_keys).limit(n)
    return top_rows.withColumn(
        rank_col, F.row_number().over(Window.orderBy(*sort_keys))
    )


def share_of_group_total(count_col: str, group_col: str) -> Column:
    """Return ``count_col`` divided by its total per ``group_col``, for aggregated reports."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(group_col))
