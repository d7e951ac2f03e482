"""Per-product conversion funnels, version history and co-viewed products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import (
    CART,
    PURCHASE,
    VIEW,
    is_event_type,
    all_not_null,
    has_event_flag,
)
from shoptrail.functions.numbers import finite_or_null
from shoptrail.functions.ordering import first_row
from shoptrail.operators.bitmaps import (
    find_top_cooccurrences,
    count_shared_sessions,
    build_session_bitmaps,
)
from shoptrail.operators.relational import join_on_keys, top_per_group, union_all
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources import scratch

_PAIR_KEY = ("product_id", "other_product_id")


def product_funnel(events: DataFrame) -> DataFrame:
    """Count view, cart, purchase and converted (both viewed and purchased) sessions per product."""
    session_flags = (
        events.filter(all_not_null("product_id", "session_id"))
        .groupBy("product_id", *SESSION_KEY)
        .agg(
            has_event_flag(VIEW).alias("viewed"),
            has_event_flag(CART).alias("carted"),
            has_event_flag(PURCHASE).alias("bought"),
        )
    )
    converted_count = F.sum(F.col("viewed") * F.col("bought"))
    return session_flags.groupBy("product_id").agg(
        F.sum("viewed").alias("view_sessions"),
        F.sum("carted").alias("cart_sessions"),
        F.sum("bought").alias("purchase_sessions"),
        converted_count.alias("converted_sessions"),
        F.try_divide(converted_count, F.sum("viewed")).alias("conversion_rate"),
    )


def product_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's name and price.

    A product's daily state is its most frequent (name, price) pair, with ties going to the
    smallest. A new version starts when the state changes, and the current version has a null
    ``valid_to``. Events are first aggregated to one row per product and date, so the number of
    dates bounds the size of each window partition.
    """
    name = F.col("product_name")
    price = F.col("price")
    row_count = F.col("count")
    daily_states = (
        events.filter(
            all_not_null("product_id", "product_name", "event_timestamp")
            & (finite_or_null(price) > 0)
        )
        .groupBy(
            "product_id",
            F.col("event_timestamp").cast("date").alias("date"),
            name,
            price,
        )
        .count()
        .groupBy("product_id", "date")
        .agg(
            first_row(["product_name", "price"], [-row_count, name, price]).alias(
                "state"
            ),
            F.sum(row_count).alias("event_rows"),
        )
    )
    product_window = Window.partitionBy("product_id")
    date_window = product_window.orderBy("date")
    return (
        daily_states.withColumn(
            "changes", ~F.col("state").eqNullSafe(F.lag("state").over(date_window))
        )
        .withColumn("version", F.count_if("changes").over(date_window).cast("int"))
        .groupBy("product_id", "version", "state")
        .agg(F.min("date").alias("valid_from"), F.sum("event_rows").alias("event_rows"))
        .withColumn(
            "valid_to", F.lead("valid_from").over(product_window.orderBy("version"))
        )
        .select(
            "product_id", "version", "state.*", "valid_from", "valid_to", "event_rows"
        )
    )


def co_viewed_products(
    events: DataFrame,
    n: int = 5,
    min_shared: int = 2,
    long_session: int = 64,
    products_per_block: int = 512,
) -> DataFrame:
    """Return each product's top ``n`` co-viewed products sharing at least ``min_shared`` sessions.

    The result is exact and includes every session, but avoids a quadratic pair explosion for
    crawler sessions. Sessions with at most ``long_session`` products are counted directly, at a
    bounded cost per view. Those counts give each product a threshold that candidates must reach.
    Longer sessions are stored as bitmaps and checked only where they could bring a candidate up to
    that threshold.
    """
    views = scratch.save(_views_with_session_size(events))
    is_long = F.col("session_size") > long_session
    short_counts = _count_pairs_in_short_sessions(views.filter(~is_long))

    def select_top_pairs(pair_counts: DataFrame) -> DataFrame:
        frequent_pairs = pair_counts.filter(F.col("shared_sessions") >= min_shared)
        sort_keys = [F.desc("shared_sessions"), "other_product_id"]
        return top_per_group(frequent_pairs, ["product_id"], sort_keys, n, "pair_rank")

    nth_pairs = select_top_pairs(short_counts).filter(F.col("pair_rank") == n)
    product_stats = scratch.save(
        views.groupBy("product_id")
        .agg(F.count("*").alias("sessions"), F.count_if(is_long).alias("long_sessions"))
        .join(nth_pairs.select("product_id", "shared_sessions"), "product_id", "left")
        .withColumn("bar", F.coalesce("shared_sessions", F.lit(min_shared)))
        .drop("shared_sessions")
    )
    candidates = (
        short_counts.join(product_stats, "product_id")
        .filter(F.col("shared_sessions") + F.col("long_sessions") >= F.col("bar"))
        .select(*short_counts.columns)
    )
    bitmaps = scratch.save(build_session_bitmaps(views.filter(is_long)))
    # For most products, long sessions alone are too few to bring a new pair up to the threshold.
    products_to_search = product_stats.filter(
        F.col("long_sessions") >= F.col("bar")
    ).select("product_id")
    candidate_totals = (
        union_all(
            candidates, count_shared_sessions(candidates.select(*_PAIR_KEY), bitmaps)
        )
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("shared_sessions").alias("shared_sessions"))
    )
    pair_counts = (
        union_all(
            candidate_totals,
            find_top_cooccurrences(products_to_search, bitmaps, n, products_per_block),
        )
        .groupBy(*_PAIR_KEY)
        .agg(F.max("shared_sessions").alias("shared_sessions"))
    )
    confidence = F.col("shared_sessions") / F.col("sessions")
    return (
        select_top_pairs(pair_counts)
        .join(product_stats, "product_id")
        .select(
            *_PAIR_KEY, "pair_rank", "shared_sessions", confidence.alias("confidence")
        )
    )


def _views_with_session_size(events: DataFrame) -> DataFrame:
    """Return each session's distinct viewed products, with their count as ``session_size``."""
    views = (
        events.filter(is_event_type(VIEW) & all_not_null("session_id", "product_id"))
        .select(*SESSION_KEY, "product_id")
        .distinct()
    )
    session_sizes = views.groupBy(*SESSION_KEY).agg(F.count("*").alias("session_size"))
    return join_on_keys(views, session_sizes, SESSION_KEY, "inner")


def _count_pairs_in_short_sessions(views: DataFrame) -> DataFrame:
    """Count shared sessions per ordered product pair. The caller must exclude long sessions."""
    pair_counts = (
        views.filter(F.col("session_size") > 1)
        .groupBy(*SESSION_KEY)
        .agg(F.sort_array(F.collect_list("product_id")).alias("basket"))
        .select(F.posexplode("basket").alias("place", "high"), "basket")
        .select(F.explode(F.slice("basket", 1, F.col("place"))).alias("low"), "high")
        .groupBy("low", "high")
        .agg(F.count("*").alias("shared_sessions"))
    )
    symmetric_pairs = F.stack(F.lit(2), "low", "high", "high", "low")
    return scratch.save(pair_counts).select(
        symmetric_pairs.alias(*_PAIR_KEY), "shared_sessions"
    )
