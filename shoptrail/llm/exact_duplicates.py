"""Exact deduplication by deterministic block naming, based on Karp, Miller and Rosenberg (1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer id
(its ``name``). Adjacent ids are then paired and the pairs assigned ids the same way, until one id
remains per document. Ids come from comparing full values, so two documents get the same content id
if and only if their texts are equal. Hashes only route values to the shard where they are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import all_not_null
from shoptrail.functions.expressions import indices, let
from shoptrail.llm.documents import (
    DOCUMENT_KEY,
    select_representatives,
    select_keyed_text,
    filter_to_representatives,
)
from shoptrail.operators.relational import union_all
from shoptrail.operators.skew import SALT_COLUMN, HotKeys
from shoptrail.sources import scratch

BLOCK_BYTES = 1024

# A shard holds about a millionth of the distinct values.
_SHARDS = 1 << 20
_MAX_LEVELS = 32
# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def normalise(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, without trimming the text."""
    return F.regexp_replace(text, _IRREGULAR_SPACE, " ")


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one row per document with ``keep_id``, ``group_size`` and ``kept`` for its duplicate group.

    Texts are compared after ``normalise``; null and empty texts are equal. The smallest id is kept,
    with null ids sorting last. Duplicate rows produce one output row but all count towards
    ``group_size``. Other columns are ignored, and empty input gives an empty result.
    """
    return select_representatives(assign_content_ids(docs, block_bytes), "identity")


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one full row for each document kept by ``find_exact_duplicates``."""
    return filter_to_representatives(docs, find_exact_duplicates(docs, block_bytes))


def assign_content_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each document's integer content id (``identity``) and row count (``deliveries``).

    Content ids depend only on the set of texts, not on row order or partitioning. The texts are
    shuffled once. Each later level holds at most half as many ids as the previous one.
    """
    level = _assign_value_ids(
        select_keyed_text(docs).select(
            *DOCUMENT_KEY,
            F.lit(1).alias("deliveries"),
            F.inline(
                _split_into_blocks(normalise(F.col("text")).cast("binary"), block_bytes)
            ),
        )
    )
    max_width = level.agg(F.max("width")).first()[0] or 1
    roots = []
    for height in range((max_width - 1).bit_length() + 1):
        if height:
            level = _assign_value_ids(
                _pair_adjacent_ids(level.filter(F.col("width") > 1))
            )
        content_id = F.col("name") * _MAX_LEVELS + height
        roots.append(
            level.filter(F.col("width") == 1).withColumn("identity", content_id)
        )
    return (
        union_all(*roots)
        .groupBy(*DOCUMENT_KEY, "identity")
        .agg(F.sum("deliveries").alias("deliveries"))
    )


def _split_into_blocks(content: Column, block_bytes: int) -> Column:
    """Split binary content into one or more blocks, each with its position and the block count."""

    def build_blocks(data: Column) -> Column:
        n_blocks = F.greatest(F.ceil(F.length(data) / block_bytes), F.lit(1)).cast(
            "int"
        )
        return F.transform(
            indices(n_blocks),
            lambda i: F.struct(
                n_blocks.alias("width"),
                i.alias("position"),
                F.substring(data, i * block_bytes + 1, block_bytes).alias("value"),
            ),
        )

    return let(content, build_blocks)


def _pair_adjacent_ids(level: DataFrame) -> DataFrame:
    """Pair each id at an even position with the next id, if there is one."""
    is_left = F.col("position") % 2 == 0
    left, right = (F.max(F.when(side, F.col("name"))) for side in (is_left, ~is_left))
    return level.groupBy(
        *DOCUMENT_KEY,
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("position", 1).alias("position"),
    ).agg(
        F.sum(F.when(is_left, F.col("deliveries"))).alias("deliveries"),
        F.struct(left.alias("left"), right.alias("right")).alias("value"),
    )


def _assign_value_ids(df: DataFrame) -> DataFrame:
    """Replace each ``value`` with an id (``name``) encoding its shard and its rank in that shard.

    Shards skewed by a hot value are sorted in salted partitions. Only the distinct values of each
    partition are then combined and ranked across the whole shard.
    """
    sharded = df.withColumn("shard", F.pmod(F.xxhash64("value"), F.lit(_SHARDS)))
    hot_shards = HotKeys(sharded.groupBy("shard").count(), ["shard"])
    salted_window = Window.partitionBy("shard", SALT_COLUMN).orderBy("value")
    is_salted = F.col(SALT_COLUMN) > 0
    is_first = F.rank().over(salted_window) == F.row_number().over(salted_window)
    ranked = scratch.save(
        hot_shards.salt(
            sharded, F.xxhash64("doc_id", "position", F.spark_partition_id())
        )
        .withColumns({"rank": F.dense_rank().over(salted_window), "is_first": is_first})
        .withColumn("value", F.when(is_salted & F.col("is_first"), F.col("value")))
    )
    if hot_shards:
        join_keys = ("shard", SALT_COLUMN, "rank")
        shard_rank = F.dense_rank().over(Window.partitionBy("shard").orderBy("value"))
        rank_lookup = ranked.filter(all_not_null("value")).select(
            *join_keys, shard_rank.alias("shard_rank")
        )
        merged = ranked.filter(is_salted).join(rank_lookup, list(join_keys))
        merged = merged.withColumn("rank", F.col("shard_rank")).drop("shard_rank")
        ranked = ranked.filter(~is_salted).unionByName(merged)
    value_id = F.col("rank").cast("bigint") * _SHARDS + F.col("shard")
    return ranked.select(*df.drop("value").columns, value_id.alias("name"))
