"""Sliding-window traffic trends, computed from stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.aggregates import Measure
from footfall.functions.times import to_millis
from footfall.operators.events import filter_valid_counters, filter_not_null
from footfall.operators.ranking import top_n_per_group
from footfall.operators.windows import (
    COUNT,
    DEFAULT_WINDOWS,
    SlidingWindows,
    expand_spans,
    sliding_aggregate,
    spans,
)


def count_endpoints_per_window(
    events: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Count events per endpoint and window as ``cnt``."""
    timed = filter_not_null(events, "endpoint", "event_time")
    return sliding_aggregate(timed, ["endpoint"], [COUNT], windows)


def counter_sums(
    counters: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Sum the hit counts of counter events per endpoint and window as ``total``."""
    timed = filter_valid_counters(counters).selectExpr(
        "*", "timestamp_millis(event_ms) AS event_time"
    )
    total = Measure("total", "sum(coalesce(hit_count, 0))")
    return sliding_aggregate(timed, ["endpoint"], [total], windows)


def rank_top_endpoints(
    events: DataFrame, n: int = 5, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Return each window's top ``n`` endpoints by count, with their ``share`` of its events."""
    window_cols = ["window_start", "window_end"]
    top_endpoints = top_n_per_group(
        count_endpoints_per_window(events, windows),
        window_cols,
        "cnt DESC, endpoint",
        n,
    )
    timed = filter_not_null(events, "endpoint", "event_time")
    totals = sliding_aggregate(timed, [], [Measure("total", "count(*)")], windows)
    return top_endpoints.join(totals, window_cols).selectExpr(
        *window_cols, "place", "endpoint", "cnt", "cnt / total AS share"
    )


def detect_traffic_spikes(
    events: DataFrame,
    factor: float = 3,
    min_count: int = 10,
    windows: SlidingWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Find windows where an endpoint's count is at least ``factor`` times the previous window's.

    Each span is also emitted one window length later as ``previous_cnt``, which avoids a self-join.
    """
    size_ms = to_millis(windows.size)
    if size_ms % to_millis(windows.slide):
        raise ValueError("windows adjoin only if their size is a multiple of the slide")
    current_and_shifted = (
        f"stack(2, first_end, last_end, cnt, 0L, first_end + {size_ms}, last_end + {size_ms}, 0L, cnt)"
        " AS (first_end, last_end, cnt, previous_cnt)"
    )
    span_counts = spans(
        filter_not_null(events, "endpoint", "event_time"),
        windows,
        ["endpoint"],
        [COUNT],
    )
    measures = [COUNT, Measure("previous_cnt", COUNT.aggregate)]
    stacked = span_counts.selectExpr("endpoint", current_and_shifted)
    return (
        expand_spans(
            stacked,
            windows,
            ["endpoint"],
            measures,
            at_least={"cnt": max(min_count, 1)},
        )
        .filter(f"cnt >= {factor} * previous_cnt")
        .selectExpr("*", "try_divide(cnt, previous_cnt) AS growth")
    )
