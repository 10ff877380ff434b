"""Streaming jobs for counter events, which have a hit count and a time in epoch milliseconds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.aggregates import Measure
from footfall.operators.decode import counter_payload
from footfall.operators.events import filter_valid_counters
from footfall.operators.lateness import late_by_watermark
from footfall.operators.windows import DEFAULT_WINDOWS, SlidingWindows
from footfall.sources.tables import ARRIVAL_ORDER
from footfall.sources.topics import Topic, to_topic_records
from footfall.streaming.batches import MicroBatch, start_stateful_query
from footfall.streaming.trends import to_result_records
from footfall.streaming.windows import close_windows

ROUTES = ("main", "late", "rejected")

_HIT_COUNT = Measure("cnt", "sum(coalesce(hit_count, 0) * copies)")


def start_counter_sums(
    counters: DataFrame,
    results: Topic,
    checkpoint: str,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Sum ``hit_count`` per endpoint and window, and publish each closed window once."""

    def process_batch(batch: MicroBatch) -> None:
        with_clock = batch.stamped_for(windows, ARRIVAL_ORDER)
        closed_windows = close_windows(
            batch, with_clock, windows, ["endpoint"], [_HIT_COUNT]
        )
        batch.publish(to_result_records(closed_windows, batch.id), results)

    return start_stateful_query(
        filter_valid_counters(counters), "event_ms", process_batch, checkpoint, every
    )


def start_late_split(
    counters: DataFrame,
    output: str,
    checkpoint: str,
    delay: timedelta = DEFAULT_WINDOWS.delay,
    results: Topic | None = None,
    arrival: Sequence[str] = ARRIVAL_ORDER,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Route every row unchanged to one of the ``ROUTES`` folders under ``output``.

    Rows with a null event time are rejected, and rows behind the watermark are late. If
    ``results`` is set, the main rows are published to that topic as JSON instead.
    """
    route_expr = (
        "CASE WHEN event_ms IS NULL THEN 'rejected'"
        f" WHEN {late_by_watermark(delay)} THEN 'late' ELSE 'main' END AS route"
    )

    def process_batch(batch: MicroBatch) -> None:
        routed = batch.cache(
            batch.stamped(arrival).selectExpr(*counters.columns, route_expr)
        )
        for route in ROUTES:
            rows = routed.filter(f"route = '{route}'")
            if route == "main" and results:
                records = to_topic_records(
                    rows, counter_payload(), col("arrived_at"), batch.id
                )
                batch.publish(records, results)
            else:
                batch.append(rows, f"{output}/{route}")

    return start_stateful_query(counters, "event_ms", process_batch, checkpoint, every)
