"""Event filtering and enrichment shared by most reports and jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame

from footfall.functions.times import to_millis

# Windows past this limit could not be serialized with a four-digit year.
_EVENT_TIME_LIMIT_MS = to_millis(datetime(9999, 1, 1, tzinfo=timezone.utc))


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, allows predicate pushdown."""
    return rows.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def filter_traffic_events(events: DataFrame) -> DataFrame:
    """Keep events that count as traffic: those with an endpoint and a status code."""
    return filter_not_null(events, "endpoint", "status_code")


def attributed(events: DataFrame) -> DataFrame:
    """Keep events with the client IP, endpoint and event time needed to build a client history."""
    return filter_not_null(events, "client_ip", "endpoint", "event_time")


def filter_valid_counters(counters: DataFrame) -> DataFrame:
    """Keep counter events valid for windowing: those with an endpoint, dated 1970 through 9998."""
    return filter_not_null(counters, "endpoint").filter(
        f"event_ms >= 0 AND event_ms < {_EVENT_TIME_LIMIT_MS}"
    )


def with_category(rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the ``category`` of each row's endpoint, or null if the dimension table has no match.

    The join hint is omitted on purpose: Spark broadcasts the dimension if its stored size allows,
    and otherwise uses a shuffle join that splits skewed endpoints.
    """
    joined = rows.join(categories.select("endpoint", "category"), "endpoint", "left")
    return joined.select(*rows.columns, "category")
