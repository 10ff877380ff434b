"""UTC time arithmetic on epoch values, and timestamp parsing and formatting."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d(?:\.\d++)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
ISO_UTC = f"{_DATE}T{_TIME}Z"


def to_micros(value: timedelta | datetime) -> int:
    """Convert a duration to microseconds, or a timezone-aware datetime to epoch microseconds."""
    duration = value - EPOCH if isinstance(value, datetime) else value
    return duration // timedelta(microseconds=1)


def to_millis(value: timedelta | datetime) -> int:
    """Like :func:`to_micros`, but return whole milliseconds."""
    return to_micros(value) // 1000


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), timezone.utc)


def instant(value: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    return expr(f"timestamp_micros({to_micros(value)})")


def on_utc_date(column: str, day: date) -> Column:
    """Check whether a timestamp falls on a UTC date, using a range to allow Parquet pushdown."""
    day_start = utc_midnight(day)
    return (col(column) >= instant(day_start)) & (
        col(column) < instant(day_start + DAY)
    )


def _floored_micros(column: str, length: timedelta) -> str:
    return f"(unix_micros({column}) - pmod(unix_micros({column}), {to_micros(length)}))"


def time_bucket_start(column: str, length: timedelta) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket of the given length."""
    return expr(f"timestamp_micros({_floored_micros(column, length)})")


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int({_floored_micros(column, DAY)} div {to_micros(DAY)}))"
    )


def utc_hour_of_day(column: str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return expr(
        f"int(pmod(unix_micros({column}), {to_micros(DAY)}) div {to_micros(HOUR)})"
    )


def parse_iso_sql(text: str) -> str:
    """Return SQL that parses a full ISO timestamp (UTC if it has no offset); null otherwise.

    A plain cast would also accept date-only, time-only and whitespace-padded strings.
    """
    return (
        rf"CASE WHEN {text} RLIKE r'^{_DATE}T{_TIME}{_ZONE}\z' THEN try_cast({text} AS timestamp)"
        rf" WHEN {text} RLIKE r'^{_DATE}T{_TIME}\z' THEN try_cast({text} || 'Z' AS timestamp) END"
    )


def parse_utc_timestamp(column: str) -> Column:
    """Parse the format produced by :func:`format_utc_timestamp`; null otherwise."""
    return expr(
        rf"CASE WHEN {column} RLIKE r'^{_DATE} {_TIME}\z'"
        f" THEN try_cast({column} || 'Z' AS timestamp) END"
    )


def _utc_string_sql(column: str) -> str:
    return f"string(timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01'))"


def format_utc_timestamp(column: str) -> Column:
    """A timestamp like ``2024-03-01 12:00:00.250000``, without fraction on whole seconds."""
    text = _utc_string_sql(column)
    return expr(f"if(contains({text}, '.'), rpad({text}, 26, '0'), {text})")


def format_utc_minute(column: str) -> Column:
    """Format a timestamp like ``2024-02-20 12:07 UTC``."""
    return expr(f"substring_index({_utc_string_sql(column)}, ':', 2) || ' UTC'")
