"""Sliding window aggregation that emits each window once, when the event clock closes it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least

from footfall.functions.aggregates import (
    Measure,
    partial_aggregates,
    merge_aggregates,
    aliased_columns,
)
from footfall.functions.times import to_millis
from footfall.operators.lateness import first_open_window_end_sql, late_by_window
from footfall.operators.windows import SlidingWindows, expand_spans
from footfall.streaming.batches import MicroBatch

WINDOW_SCHEMA = "window_start timestamp, window_end timestamp"


def validate_window_config(batch: MicroBatch, windows: SlidingWindows) -> None:
    """Save the window size, slide and delay, raising if they differ from the checkpointed ones."""
    config = [
        to_millis(duration) for duration in (windows.size, windows.slide, windows.delay)
    ]
    if batch.recall("windows") not in (None, config):
        raise ValueError(
            "the checkpoint holds the state of other windows; start with a new one"
        )
    batch.remember("windows", config)


def close_windows(
    batch: MicroBatch,
    events_with_clock: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    measures: Sequence[Measure],
    at_least: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add a batch's events to their open windows and return the newly closed windows.

    ``events_with_clock`` comes from :meth:`MicroBatch.stamped_for`, with the clock based on
    ``event_ms``. State holds one row per key and span that overlaps an open window, regardless of
    the key's event volume.
    """
    validate_window_config(batch, windows)
    span_bounds = aliased_columns(
        first_end=first_open_window_end_sql(windows),
        last_end=windows.last_end("event_ms"),
    )
    on_time_events = events_with_clock.filter(f"NOT {late_by_window(windows)}")
    new_spans = on_time_events.groupBy(*keys, *span_bounds).agg(
        *partial_aggregates(measures)
    )
    spans = batch.cache(new_spans).unionByName(batch.carried(new_spans))

    first_open_end = expr(windows.first_open_end(batch.clock))
    open_spans = spans.filter(col("last_end") >= first_open_end).withColumn(
        "first_end", greatest("first_end", first_open_end)
    )
    batch.carry(
        open_spans.groupBy(*keys, "first_end", "last_end").agg(
            *merge_aggregates(measures)
        )
    )
    closed_spans = spans.withColumn(
        "last_end", least("last_end", first_open_end - to_millis(windows.slide))
    )
    return expand_spans(closed_spans, windows, keys, measures, at_least)
