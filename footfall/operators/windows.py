"""Sliding event-time window aggregation.

Each event belongs to ten windows by default, so exploding events directly would multiply the
work. Instead, events are pre-aggregated into *spans*: one row per key and range of consecutive
windows, identified by the ``first_end`` and ``last_end`` of that range in epoch milliseconds.
Only spans are exploded, and only after their final shuffle. This is pane sharing (Li et al.,
"No Pane, No Gain", 2005), extended to late events that arrive after some of their windows close.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.aggregates import (
    Measure,
    partial_aggregates,
    merge_aggregates,
    aliased_columns,
)
from footfall.functions.times import to_millis
from footfall.session import get_shuffle_partitions

COUNT = Measure("cnt", "count(*)")


@dataclass(frozen=True)
class SlidingWindows:
    """Half-open windows that start at every multiple of ``slide`` since the epoch.

    A window closes when the watermark (maximum event time minus ``delay``) reaches its end. The
    methods accept and return SQL expressions in epoch milliseconds.
    """

    size: timedelta = timedelta(minutes=10)
    slide: timedelta = timedelta(minutes=1)
    delay: timedelta = timedelta(seconds=30)

    def __post_init__(self) -> None:
        if not 0 < to_millis(self.slide) <= to_millis(self.size):
            raise ValueError("the slide must be positive and no longer than the window")
        if self.delay < timedelta(0):
            raise ValueError("the delay must not be negative")

    def first_end(self, event_ms: str) -> str:
        """Return the end of the earliest window containing ``event_ms``."""
        size_ms = to_millis(self.size)
        slide_ms = to_millis(self.slide)
        return f"({event_ms} - pmod({event_ms} - {size_ms}, {slide_ms}) + {slide_ms})"

    def last_end(self, event_ms: str) -> str:
        """Return the end of the latest window containing ``event_ms``."""
        return f"({event_ms} - pmod({event_ms}, {to_millis(self.slide)}) + {to_millis(self.size)})"

    def first_open_end(self, max_event_ms: str) -> str:
        """Return the end of the earliest open window, given the maximum event time seen."""
        return self.first_end(f"({max_event_ms} - {to_millis(self.delay)})")


DEFAULT_WINDOWS = SlidingWindows()


def spans(
    events: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    measures: Sequence[Measure],
) -> DataFrame:
    """Pre-aggregate events by key and by the range of windows containing their ``event_time``."""
    event_ms = "unix_millis(event_time)"
    ends = aliased_columns(
        first_end=windows.first_end(event_ms), last_end=windows.last_end(event_ms)
    )
    return events.groupBy(*keys, *ends).agg(*partial_aggregates(measures))


def expand_spans(
    rows: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    measures: Sequence[Measure],
    at_least: Mapping[str, int] | None = None,
) -> DataFrame:
    """Merge spans into one row per window and key, dropping spans with ``first_end > last_end``.

    Spans are repartitioned by key and time block; the few that cross a block boundary are
    replicated to both blocks. Each task can then aggregate its windows without another shuffle,
    and hot keys are spread across blocks to reduce skew.

    ``at_least`` maps count columns to the minimum values a window must reach to be returned.
    Blocks whose totals are below a minimum are pruned before their spans are exploded.
    """
    size_ms = to_millis(windows.size)
    slide_ms = to_millis(windows.slide)
    block_ms = 6 * size_ms
    partition_cols = ["_block", *keys]
    block_starts = (
        f"sequence(first_end - pmod(first_end, {block_ms}), last_end, {block_ms}L)"
    )
    partitioned = (
        rows.filter("first_end <= last_end")
        .selectExpr("*", f"explode({block_starts}) AS _block")
        .repartition(get_shuffle_partitions(rows), *partition_cols)
    )
    threshold_filter = "true"
    for name, min_count in (at_least or {}).items():
        block_total = F.sum(name).over(Window.partitionBy(*partition_cols))
        partitioned = partitioned.withColumn("_total", block_total).filter(
            f"_total >= {min_count}"
        )
        threshold_filter += f" AND {name} >= {min_count}"
    return (
        partitioned.selectExpr(
            "*", f"explode(sequence(first_end, last_end, {slide_ms}L)) AS _end"
        )
        .filter(f"_end >= _block AND _end < _block + {block_ms}")
        .groupBy(*partition_cols, "_end")
        .agg(*merge_aggregates(measures))
        .filter(threshold_filter)
        .selectExpr(
            f"timestamp_millis(_end - {size_ms}) AS window_start",
            "timestamp_millis(_end) AS window_end",
            *keys,
            *(measure.name for measure in measures),
        )
    )


def sliding_aggregate(
    events: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure] = (COUNT,),
    windows: SlidingWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Aggregate a batch of events by window and key, regardless of arrival time."""
    return expand_spans(spans(events, windows, keys, measures), windows, keys, measures)
