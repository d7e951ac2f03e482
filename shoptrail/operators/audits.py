"""Audit reports for investigating failed checks: start time, affected keys and revenue impact."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.documents import (
    json_variant,
    has_value,
    is_json_object,
    json_string,
    json_type,
)
from shoptrail.functions.events import (
    CART,
    PURCHASE,
    VIEW,
    first_event_time,
    is_event_type,
    all_not_null,
    has_event_flag,
)
from shoptrail.functions.numbers import money_sum
from shoptrail.functions.text import FAIL, check_status, map_lookup
from shoptrail.operators import staging
from shoptrail.operators.checks import CRITICAL_KEYS, lacks_critical_key
from shoptrail.operators.messages import decode_events
from shoptrail.operators.relational import lookup_join, union_all
from shoptrail.operators.timeline import asof_join_forward
from shoptrail.schemas import EVENT_TEXT_FIELDS, SESSION_KEY

# Expected JSON type for each key in a message.
EXPECTED_TYPES = {
    **dict.fromkeys(EVENT_TEXT_FIELDS, "string"),
    "price": "number",
    "timestamp": "string",
}


def daily_raw_quality(raw: DataFrame) -> DataFrame:
    """Count rows, rows with a missing or null critical field, and redeliveries per load date.

    A day's redeliveries are its rows with an event id, minus the ids first seen that day. Grouping
    sets on day and id compute both from a single parse, without ranking each id's deliveries.
    """
    has_event_type, has_session_id = (has_value(key) for key in CRITICAL_KEYS)
    parsed = staging.parse_raw(raw, ["event_id", *CRITICAL_KEYS]).select(
        F.col("loaded_at").cast("date").alias("day"),
        json_string("event_id").alias("event_id"),
        lacks_critical_key().alias("missing"),
        (~(has_event_type & has_session_id)).alias("unusable"),
    )
    grouped = parsed.groupingSets([["day"], ["event_id"]], "day", "event_id").agg(
        F.min("day").alias("load_date"),
        F.count("*").alias("rows"),
        F.count("event_id").alias("identified"),
        F.count_if("missing").alias("missing"),
        F.count_if("unusable").alias("unusable"),
    )

    def sum_daily(count_col: str) -> Column:
        return F.sum(F.when(all_not_null("day"), F.col(count_col)))

    daily_counts = grouped.groupBy("load_date").agg(
        sum_daily("rows").alias("raw_rows"),
        sum_daily("missing").alias("missing_critical"),
        (sum_daily("unusable") - sum_daily("missing")).alias("null_critical"),
        (sum_daily("identified") - F.count("event_id")).alias("redelivered"),
    )
    max_violations = F.greatest("missing_critical", "null_critical", "redelivered")
    return daily_counts.withColumn("status", check_status(max_violations > 0))


def raw_schema_drift(raw: DataFrame) -> DataFrame:
    """Report each observed top-level JSON key and type, with its first and last load times."""
    objects = staging.parse_raw(raw, keys=[]).filter(is_json_object())
    documents = objects.select("loaded_at", json_variant().alias("document"))
    fields = documents.lateralJoin(
        raw.sparkSession.tvf.variant_explode(F.col("document").outer())
    )
    expected_type = map_lookup(F.col("json_key"), EXPECTED_TYPES)
    return (
        fields.groupBy(
            F.col("key").alias("json_key"), json_type(F.col("value")).alias("json_type")
        )
        .agg(
            F.count("*").alias("raw_rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .withColumn("expected", expected_type.eqNullSafe(F.col("json_type")))
    )


def staging_cast_failures(raw: DataFrame) -> DataFrame:
    """List prices and timestamps that staging casts to null, with the text of any string values."""
    failures = [
        F.when(
            failed,
            F.struct(F.lit(key).alias("field"), json_string(key).alias("bad_text")),
        )
        for key, failed in staging.conversion_failures().items()
    ]
    event_id = staging.event_fields()["event_id"]
    return (
        staging.parse_raw(raw)
        .filter(staging.is_event())
        .select("*", F.inline(F.array(*failures)))
        .filter(all_not_null("field"))
        .select(event_id.alias("event_id"), "loaded_at", "field", "bad_text")
    )


def reconcile_event_ids(
    history: DataFrame, raw: DataFrame, messages: DataFrame
) -> DataFrame:
    """Count event ids by the layers that contain them, to show what a replay would duplicate."""
    event_id = json_string("event_id").alias("event_id")
    layers = {
        "in_history": history.select("event_id"),
        "in_raw": staging.parse_raw(raw, ["event_id"]).select(event_id),
        "in_topic": decode_events(messages, ["event_id"]).select(event_id),
    }
    tagged_ids = union_all(
        *(ids.withColumn("layer", F.lit(name)) for name, ids in layers.items())
    )
    return (
        tagged_ids.filter(all_not_null("event_id"))
        .groupBy("event_id")
        .agg(
            *(F.bool_or(F.col("layer") == name).alias(name) for name in layers),
            F.count("*").alias("deliveries"),
        )
        .groupBy(*layers)
        .agg(F.count("*").alias("event_ids"), F.sum("deliveries").alias("deliveries"))
    )


def invalid_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session and violated validation rule."""
    event_time = F.col("event_timestamp")
    rules = {
        "cart_without_view": has_event_flag(CART) > has_event_flag(VIEW),
        "purchase_without_cart": has_event_flag(PURCHASE) > has_event_flag(CART),
        "purchase_before_cart": first_event_time(PURCHASE) < first_event_time(CART),
        "over_one_day": F.max(event_time) - F.min(event_time)
        > F.lit(timedelta(days=1)),
        "event_after_load": F.bool_or(event_time > F.col("loaded_at")),
        "no_timestamp": F.min(event_time).isNull(),
    }
    sessions = (
        events.filter(all_not_null("session_id"))
        .groupBy(*SESSION_KEY)
        .agg(
            F.count("*").alias("total_events"),
            *(condition.alias(name) for name, condition in rules.items()),
        )
    )
    shared_ids = (
        sessions.groupBy("session_id")
        .agg((F.count("*") > 1).alias("shared_id"))
        .filter("shared_id")
    )
    violations = F.array(*(F.when(F.col(name), name) for name in ("shared_id", *rules)))
    return (
        lookup_join(sessions, shared_ids, ["session_id"])
        .select(*SESSION_KEY, F.explode(violations).alias("problem"), "total_events")
        .filter(all_not_null("problem"))
    )


def catalog_mismatches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find products missing from the catalog, or whose events have a wrong name or invalid price.

    Events are pre-aggregated by product, name and price so that popular products do not skew the
    join.
    """
    product_events = events.filter(all_not_null("product_id"))
    event_counts = product_events.groupBy("product_id", "product_name", "price").count()
    catalog_lookup = catalog.select(
        "product_id",
        F.col("product_name").alias("list_name"),
        F.col("price").alias("list_price"),
    )

    def count_mismatches(is_mismatch: Column) -> Column:
        return F.sum(
            F.when(
                all_not_null("list_price"),
                F.when(is_mismatch, F.col("count")).otherwise(0),
            )
        )

    price = F.col("price")
    return (
        event_counts.join(catalog_lookup, "product_id", "left")
        .groupBy("product_id")
        .agg(
            F.bool_or(all_not_null("list_price")).alias("listed"),
            F.sum("count").alias("event_rows"),
            count_mismatches(F.col("product_name") != F.col("list_name")).alias(
                "wrong_names"
            ),
            count_mismatches((price <= 0) | (price > F.col("list_price"))).alias(
                "wrong_prices"
            ),
        )
        .filter(~F.col("listed") | (F.greatest("wrong_names", "wrong_prices") > 0))
    )


def revenue_restatement(events: DataFrame) -> DataFrame:
    """Compute reported, same-day, late-arriving and deduplicated revenue per event date."""
    price = F.col("price")
    event_date = F.col("event_timestamp").cast("date")
    is_late = F.col("loaded_at").cast("date") > event_date

    def aggregate_daily_purchases(df: DataFrame, *metrics: Column) -> DataFrame:
        purchases = df.filter(is_event_type(PURCHASE) & all_not_null("event_timestamp"))
        return purchases.groupBy(event_date.alias("event_date")).agg(*metrics)

    reported = aggregate_daily_purchases(
        events,
        F.count("*").alias("purchases"),
        money_sum(price).alias("reported_revenue"),
        money_sum(F.when(~is_late, price)).alias("on_time_revenue"),
        money_sum(F.when(is_late, price)).alias("late_revenue"),
    )
    deduplicated = aggregate_daily_purchases(
        staging.dedup_events(events), money_sum(price).alias("deduplicated_revenue")
    )
    return reported.join(deduplicated, "event_date", "left").withColumn(
        "deduplicated_revenue", F.coalesce("deduplicated_revenue", F.lit(0.0))
    )


def quality_incidents(quality_log: DataFrame) -> DataFrame:
    """Group consecutive failed runs of a check into incidents, keyed by the next passing run."""
    runs = quality_log.groupBy("check_name", "checked_at").agg(
        F.bool_or(F.col("status") == FAIL).alias("failed")
    )
    passing_runs = runs.filter(~F.col("failed")).select(
        "check_name", F.col("checked_at").alias("resolved_at")
    )
    return (
        asof_join_forward(
            runs.filter("failed"),
            passing_runs,
            ["check_name"],
            "checked_at",
            "resolved_at",
        )
        .groupBy("check_name", "resolved_at")
        .agg(
            F.min("checked_at").alias("started_at"),
            F.max("checked_at").alias("last_failed_at"),
            F.count("*").alias("failed_runs"),
        )
        .select(
            "check_name", "started_at", "last_failed_at", "failed_runs", "resolved_at"
        )
    )
