"""Arithmetic on ``timestamp_ntz`` that is independent of the session time zone.

``date_trunc``, ``timestampdiff``, ``unix_seconds`` and ``date_format`` first cast an NTZ timestamp
to the session time zone, which shifts it around DST transitions. Subtracting two NTZ timestamps
does not, so these helpers are built on subtraction.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
WEEK = timedelta(weeks=1)

# Matches an ISO-8601 date with an optional time of day (group 1), followed by an optional time zone
# abbreviation or region id, UTC offset and bracketed annotations.
_ISO_TIMESTAMP = (
    r"\A(\d{4}-\d\d-\d\d(?:[T ]\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?)?)"
    r"(?: ?(?:[Zz]|[A-Z]{3,5}|[A-Z][a-z]+(?:/[\w-]+)+))?"
    r"(?: ?[+-]\d\d?(?::?\d\d){0,2})?(?:\[[^\]]+\])*\z"
)


def _origin() -> Column:
    """Return the start of year 0, so that offsets are non-negative and truncation rounds down."""
    return F.expr("TIMESTAMP_NTZ '0000-01-01 00:00:00'")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _seconds_since_origin(timestamp: Column) -> Column:
    return (timestamp - _origin()).cast("bigint")


def second_boundaries_between(start: Column, end: Column) -> Column:
    """Count the second boundaries crossed between two timestamps, e.g. 3 from 00.9 to 03.1."""
    return _seconds_since_origin(end) - _seconds_since_origin(start)


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact difference in microseconds, negative if ``end`` is before ``start``."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return micros_between(_epoch(), timestamp)


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of a timestamp's clock-aligned bucket. ``width`` must be whole seconds."""
    return F.floor(_seconds_since_origin(timestamp) / int(width.total_seconds()))


def time_bucket_start(timestamp: Column, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its bucket, e.g. to the hour."""
    return _origin() + F.lit(width) * time_bucket(timestamp, width)


def week_start(timestamp: Column) -> Column:
    """Return the Monday of a timestamp's week."""
    day = timestamp.cast("date")
    return F.date_sub(day, F.weekday(day))


def descending_time_key(timestamp: Column) -> Column:
    """Return a sort key that puts the latest timestamp first in an ascending sort."""
    return _origin() - timestamp


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return _epoch() + F.lit(MICROSECOND) * F.unix_micros(timestamp)


def utc_now() -> Column:
    """Return the query start time as ``timestamp_ntz`` in UTC."""
    return to_utc_ntz(F.current_timestamp())


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 date or timestamp, ignoring its time zone. Return null if invalid."""
    local_text = F.regexp_extract(text, _ISO_TIMESTAMP, 1)
    return F.replace(local_text, F.lit(","), F.lit(".")).try_cast("timestamp_ntz")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO-8601 with six fractional digits, omitted for whole seconds."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    dot_position = F.instr(text, ".")
    return F.when(dot_position > 0, F.rpad(text, dot_position + 6, "0")).otherwise(text)
