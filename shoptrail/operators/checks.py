"""Standard data-quality checks and declarative column tests."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import second_boundaries_between
from shoptrail.functions.documents import has_key, json_exact_text, json_string
from shoptrail.functions.events import all_not_null
from shoptrail.functions.numbers import sum_or_zero
from shoptrail.functions.text import check_status
from shoptrail.operators.intents import UNCLASSIFIED
from shoptrail.operators.relational import union_all
from shoptrail.operators.staging import event_fields, is_event, parse_raw
from shoptrail.schemas import SESSION_KEY

CRITICAL_KEYS = ("event_type", "session_id")


@dataclass(frozen=True)
class Check:
    """A check that fails when violations exceed ``tolerance``. Messages may use %d for the count."""

    name: str
    failing: str
    passing: str
    tolerance: int = 0

    def outcome(self, violations: Column) -> Column:
        """Return a struct of check_name, status, violations and details."""
        failed = violations > self.tolerance
        details = F.printf(
            F.when(failed, self.failing).otherwise(self.passing), violations
        )
        return F.struct(
            F.lit(self.name).alias("check_name"),
            check_status(failed).alias("status"),
            violations.alias("violations"),
            details.alias("details"),
        )


# The four checks, with their names and messages as stored in the quality log.
NULL_CRITICAL_FIELDS = Check(
    "Null critical fields",
    failing="%d raw events missing event_type or session_id",
    passing="No missing critical fields found",
)
DUPLICATE_EVENTS = Check(
    "Duplicate events",
    failing="%d duplicate event_id(s) found",
    passing="No duplicate events found",
)
NEGATIVE_DURATION = Check(
    "Negative session duration",
    failing="%d sessions with negative duration",
    passing="All session durations are valid",
)
UNCLASSIFIED_INTENTS = Check(
    "AI classification failures",
    failing="%d sessions the AI could not classify",
    passing="%d unclassified sessions (within normal range)",
    tolerance=3,
)


def lacks_critical_key() -> Column:
    """Whether a parsed document lacks event_type or session_id. A JSON null counts as present."""
    has_event_type, has_session_id = (has_key(key) for key in CRITICAL_KEYS)
    return ~(has_event_type & has_session_id)


def check_null_critical_fields(raw: DataFrame) -> DataFrame:
    """Count the raw rows that lack a critical key."""
    documents = parse_raw(raw, CRITICAL_KEYS)
    return _evaluate_checks(
        documents, {NULL_CRITICAL_FIELDS: F.count_if(lacks_critical_key())}
    )


def check_duplicate_events(raw: DataFrame) -> DataFrame:
    """Count duplicated raw event ids. Missing ids form one group and JSON nulls another."""
    return _evaluate_checks(
        _count_by_event_id(raw), {DUPLICATE_EVENTS: F.count_if(F.col("deliveries") > 1)}
    )


def check_negative_duration(sessions: DataFrame) -> DataFrame:
    """Count the sessions with a negative duration."""
    is_negative = F.col("session_duration_seconds") < 0
    return _evaluate_checks(sessions, {NEGATIVE_DURATION: F.count_if(is_negative)})


def check_unclassified_intents(
    intents: DataFrame, tolerance: int = UNCLASSIFIED_INTENTS.tolerance
) -> DataFrame:
    """Count the logged model responses that could not be parsed. A few are expected."""
    check = replace(UNCLASSIFIED_INTENTS, tolerance=tolerance)
    return _evaluate_checks(
        intents, {check: F.count_if(F.col("intent") == UNCLASSIFIED)}
    )


def run_checks(
    raw: DataFrame, sessions: DataFrame | None, intents: DataFrame
) -> DataFrame:
    """Run all four checks with a single scan of the raw table, returning one row per check.

    If ``sessions`` is None, session durations are derived from the raw events.
    """
    raw_checks = {
        NULL_CRITICAL_FIELDS: sum_or_zero("lacking"),
        DUPLICATE_EVENTS: F.count_if(F.col("deliveries") > 1),
    }
    if sessions is None:
        raw_checks[NEGATIVE_DURATION] = F.count_if(F.col("duration") < 0)
        results = [
            _evaluate_checks(_aggregate_by_event_id_and_session(raw), raw_checks)
        ]
    else:
        results = [
            _evaluate_checks(_count_by_event_id(raw), raw_checks),
            check_negative_duration(sessions),
        ]
    return union_all(*results, check_unclassified_intents(intents))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicated non-null values with their counts. An empty result means a pass."""
    return _value_counts(df.filter(all_not_null(column)), column).filter(
        F.col("n_records") > 1
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null. An empty result means a pass."""
    return df.filter(F.isnull(column))


@dataclass(frozen=True)
class ColumnTests:
    """Specifies which tests ('unique', 'not_null') a model's column should pass."""

    model: str
    column: str
    tests: tuple[str, ...] = ("unique", "not_null")


def run_column_tests(
    specs: Sequence[ColumnTests], read_model: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one row per declared test with its failure count. Failures do not stop other tests."""
    return union_all(
        *(_run_tests_for_column(read_model(spec.model), spec) for spec in specs)
    )


def _run_tests_for_column(df: DataFrame, spec: ColumnTests) -> DataFrame:
    is_null = F.isnull(spec.column)
    record_count = F.col("n_records")
    failures = {
        "unique": F.count_if(~is_null & (record_count > 1)),
        "not_null": sum_or_zero(F.when(is_null, record_count)),
    }
    if unknown := set(spec.tests) - set(failures):
        raise ValueError(
            f"Unknown column tests {sorted(unknown)}; known are {sorted(failures)}."
        )
    if "unique" not in spec.tests:
        df = check_not_null(df, spec.column)
    results = [
        F.struct(F.lit(test).alias("test_name"), failures[test].alias("failures"))
        for test in spec.tests
    ]
    return (
        _value_counts(df, spec.column)
        .agg(F.array(*results).alias("results"))
        .select(
            F.lit(spec.model).alias("model"),
            F.lit(spec.column).alias("column_name"),
            F.inline("results"),
        )
        .withColumn("status", check_status(F.col("failures") > 0))
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("n_records"))


def _count_by_event_id(raw: DataFrame) -> DataFrame:
    """Count raw rows, and those lacking a critical key, per JSON value of event_id."""
    return (
        parse_raw(raw, ["event_id", *CRITICAL_KEYS])
        .groupBy(*_event_id_group_keys())
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(lacks_critical_key()).alias("lacking"),
        )
    )


def _aggregate_by_event_id_and_session(raw: DataFrame) -> DataFrame:
    """Return the ``_count_by_event_id`` counts, plus one row per session with its ``duration``."""
    session_key = F.when(is_event(), F.array(*map(json_exact_text, SESSION_KEY)))
    documents = parse_raw(
        raw, ["event_id", "event_type", *SESSION_KEY, "timestamp"]
    ).select(
        F.struct(*_event_id_group_keys()).alias("id"),
        lacks_critical_key().alias("lacks"),
        session_key.alias("session"),
        event_fields()["event_timestamp"].alias("time"),
    )
    null = F.lit(None)
    stacked = F.stack(
        F.lit(2), "id", "lacks", null, null, null, null, "session", "time"
    )
    return (
        documents.select(stacked.alias(*documents.columns))
        .groupBy("id", "session")
        .agg(
            F.count("id").alias("deliveries"),
            F.count_if("lacks").alias("lacking"),
            second_boundaries_between(F.min("time"), F.max("time")).alias("duration"),
        )
    )


def _event_id_group_keys() -> list[Column]:
    return [
        json_exact_text("event_id"),
        has_key("event_id"),
        json_string("event_id").isNull(),
    ]


def _evaluate_checks(df: DataFrame, violations: dict[Check, Column]) -> DataFrame:
    """Aggregate each check's violation count over ``df`` and return one row per check."""
    outcomes = F.array(*(check.outcome(count) for check, count in violations.items()))
    return df.agg(outcomes.alias("outcomes")).select(F.inline("outcomes"))
