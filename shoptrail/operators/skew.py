"""Key salting to distribute the rows of a hot key across several tasks.

Adaptive query execution only splits joins and detects skew by byte size, so it misses large numbers
of near-identical rows that compress well. This module detects hot keys by exact row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.expressions import create_literal_df
from shoptrail.operators.relational import join_on_keys
from shoptrail.session import get_shuffle_partitions

SALT_COLUMN = "_salt"
# Below this row count, a separate salt bucket is not worth the overhead.
MIN_ROWS_PER_SALT = 32


class HotKeys:
    """Detect and salt keys whose row count exceeds half the average rows per shuffle partition.

    ``counts`` has one row per key, with its number of rows in ``row_count``. By definition there
    are fewer hot keys than twice the number of shuffle partitions, which bounds the broadcast size.
    """

    def __init__(
        self,
        counts: DataFrame,
        keys: Sequence[str],
        row_count: str = "count",
        min_rows_per_salt: int = MIN_ROWS_PER_SALT,
    ):
        spark = counts.sparkSession
        total_rows = counts.agg(F.sum(row_count)).scalar()
        rows_per_salt = F.greatest(
            total_rows / (2 * get_shuffle_partitions(spark)), F.lit(min_rows_per_salt)
        )
        self._keys = list(keys)
        salt_counts = counts.select(
            F.xxhash64(*keys), F.ceil(F.col(row_count) / rows_per_salt).alias("salts")
        )
        hot_keys = dict(sorted(salt_counts.filter(F.col("salts") > 1).collect()))
        rows = [
            {"_hot_key": key_hash, "_salts": num_salts}
            for key_hash, num_salts in hot_keys.items()
        ]
        self._salts = (
            create_literal_df(spark, rows, "_hot_key bigint, _salts int")
            if hot_keys
            else None
        )

    def __bool__(self) -> bool:
        return self._salts is not None

    def salt(self, df: DataFrame, salt_by: Column | None = None) -> DataFrame:
        """Add ``SALT_COLUMN``: 0 for a regular key, and a 1-based salt for a hot key.

        The numeric expression ``salt_by`` determines the salt. It defaults to the partition id, so
        even identical rows are distributed and a retried task assigns the same salts.
        """
        salt_source = F.spark_partition_id() if salt_by is None else salt_by
        salt = F.coalesce(1 + F.pmod(salt_source, F.col("_salts")), F.lit(0))
        return self._add_salt(df, salt.cast("int"))

    def join(
        self, df: DataFrame, lookup: DataFrame, how: str, salt_by: Column | None = None
    ) -> DataFrame:
        """Run ``join_on_keys`` with ``df`` salted and hot ``lookup`` rows replicated per salt."""
        if not self:
            return join_on_keys(df, lookup, self._keys, how)
        salts = F.coalesce(F.sequence(F.lit(1), "_salts"), F.array(F.lit(0)))
        replicated = self._add_salt(lookup, F.explode(salts))
        return join_on_keys(
            self.salt(df, salt_by), replicated, [*self._keys, SALT_COLUMN], how
        ).drop(SALT_COLUMN)

    def _add_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        if not self:
            return df.withColumn(SALT_COLUMN, F.lit(0))
        is_hot = F.xxhash64(*self._keys) == F.col("_hot_key")
        joined = df.join(F.broadcast(self._salts), is_hot, "left")
        return joined.withColumn(SALT_COLUMN, salt).drop(*self._salts.columns)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    row_count: str | None = None,
    salt_by: Column | None = None,
) -> DataFrame:
    """Run ``join_on_keys`` on unaggregated rows and a one-row-per-key lookup, salting hot keys.

    ``row_count`` names the column of ``lookup`` that holds each key's row count. If it is given,
    ``lookup`` is read more than once, so materialize it first. Otherwise, an extra pass over ``df``
    computes the counts.
    """
    counts = lookup if row_count else df.groupBy(*keys).count()
    return HotKeys(counts, keys, row_count or "count").join(df, lookup, how, salt_by)
