"""Trend jobs that count events from the raw event topic per endpoint over sliding windows."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.aggregates import Measure
from footfall.functions.times import (
    DAY,
    to_micros,
    utc_midnight,
    to_millis,
    time_bucket_start,
)
from footfall.operators import decode
from footfall.operators.lateness import EVENT_MS, late_by_window, with_interleaved_clock
from footfall.operators.windows import DEFAULT_WINDOWS, SlidingWindows
from footfall.sources.tables import TOPIC_ORDER
from footfall.sources.topics import Topic, to_topic_records
from footfall.streaming.batches import (
    MicroBatch,
    start_foreach_batch_with_state_commit,
    start_stateful_query,
)
from footfall.streaming.windows import WINDOW_SCHEMA, close_windows

TREND_SCHEMA = f"{WINDOW_SCHEMA}, endpoint string, cnt bigint"
EVENT_COUNT = Measure("cnt", "sum(copies)")

_IS_VALID = "event_ms IS NOT NULL"


def to_result_records(closed_windows: DataFrame, batch_id: int) -> DataFrame:
    """Serialize ``TREND_SCHEMA`` rows as JSON records, timestamped by window end for ordering."""
    return to_topic_records(
        closed_windows, decode.result_payload(), col("window_end"), batch_id
    )


def start_trend_job(
    records: DataFrame,
    results: Topic,
    late_events: Topic,
    checkpoint: str,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    idle_after: timedelta | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Count topic events that pass strict validation, and publish each closed window once.

    An event whose windows have all closed is routed to ``late_events`` with its source position.
    If ``idle_after`` is set, event time advances with the wall clock once the latest record is
    that old, so the final windows of an idle topic also close.
    """

    def process_batch(batch: MicroBatch) -> None:
        if idle_after is not None:
            _advance_clock_when_idle(batch, windows, idle_after)
        _publish_closed_windows(
            batch,
            batch.stamped_for(windows, TOPIC_ORDER),
            windows,
            results,
            late_events,
        )

    if idle_after is None:
        events = _events(records).filter(_IS_VALID)
    else:
        events = _events(_with_heartbeat(records)).filter("arrived_at IS NOT NULL")
    return start_stateful_query(
        events, "event_ms", process_batch, checkpoint, every, cache_input=True
    )


def start_log_trend_job(
    records: DataFrame,
    results: Topic,
    late_events: Topic,
    checkpoint: str,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    before: date | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start the trend job on a topic of whole log files shipped from multiple servers.

    If files were processed sequentially, the first server's daily log would close the windows for
    all other servers. Files rotated on the same UTC date are therefore buffered until that date is
    complete, then interleaved. Dates earlier than ``before`` are considered complete; by default,
    all dates except the latest seen.
    """

    def process_batch(batch: MicroBatch) -> None:
        latest_day_df = batch.rows.agg(
            F.max(unix_micros(time_bucket_start("arrived_at", DAY)))
        )
        cutoff_us = (
            to_micros(utc_midnight(before)) if before else latest_day_df.first()[0]
        )
        batch.hold_back("unix_micros(arrived_at)", cutoff_us)
        events_with_clock = with_interleaved_clock(
            batch.rows, batch.row_count, batch.store
        )
        _publish_closed_windows(
            batch,
            batch.cache(batch.resumed(events_with_clock)),
            windows,
            results,
            late_events,
        )

    events = _events(_with_heartbeat(records)).filter(_IS_VALID)
    return start_stateful_query(
        events, "event_ms", process_batch, checkpoint, every, cache_input=True
    )


def _events(records: DataFrame) -> DataFrame:
    """Decode records into events. Rejected records have a null ``event_ms``."""
    decoded_df = decode.decode_strict(records)
    return decoded_df.selectExpr(EVENT_MS, "* EXCEPT (payload, event_time, reason)")


def _publish_closed_windows(
    batch: MicroBatch,
    events_with_clock: DataFrame,
    windows: SlidingWindows,
    results: Topic,
    late_events: Topic,
) -> None:
    valid_events = events_with_clock.filter(_IS_VALID)
    payload = decode.late_event_payload().cast("binary").alias("payload")
    batch.publish(
        valid_events.filter(late_by_window(windows)).select(*TOPIC_ORDER, payload),
        late_events,
    )
    closed_windows = close_windows(
        batch, valid_events, windows, ["endpoint"], [EVENT_COUNT]
    )
    batch.publish(to_result_records(closed_windows, batch.id), results)


def _with_heartbeat(records: DataFrame) -> DataFrame:
    """Add one all-null record per trigger, because Spark does not run a batch without input."""
    heartbeat_reader = records.sparkSession.readStream.format(
        "rate-micro-batch"
    ).option("rowsPerBatch", 1)
    return records.unionByName(
        heartbeat_reader.load().select(), allowMissingColumns=True
    )


def _advance_clock_when_idle(
    batch: MicroBatch, windows: SlidingWindows, idle_after: timedelta
) -> None:
    """Advance the event clock by the time since the last arrival, once it reaches ``idle_after``.

    A batch consumes all pending records and is never idle if it contains any, valid or not, so
    processing a backlog cannot close windows early. Idle time advances the clock only far enough
    to close the windows of the latest event.
    """
    state = batch.recall("activity") or {"arrival_ms": None, "event_ms": None}
    arrival_ms, event_ms = batch.rows.selectExpr(
        "max(unix_millis(arrived_at))", "max(event_ms)"
    ).first()
    is_idle = arrival_ms is None and state["event_ms"] is not None
    activity = {
        "arrival_ms": state["arrival_ms"] if arrival_ms is None else arrival_ms,
        "event_ms": max({event_ms, state["event_ms"]} - {None}, default=None),
        "silence_ms": (
            to_millis(datetime.now(timezone.utc)) - state["arrival_ms"]
            if is_idle
            else 0
        ),
    }
    state = batch.remember("activity", activity)
    if is_idle and state["silence_ms"] >= to_millis(idle_after):
        max_advance_ms = to_millis(windows.size + windows.delay)
        batch.advance_clock(
            state["event_ms"] + min(state["silence_ms"], max_advance_ms)
        )


def start_watermark_trend_job(
    records: DataFrame,
    results: Topic,
    checkpoint: str,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start the trend job using Spark's native watermark and state store.

    This variant needs no arrival order and reads each batch once. The trade-off is that the
    watermark only advances between batches, so batch boundaries determine how many late events
    are counted, and the rest are silently dropped.
    """
    size, slide, delay = (
        f"{to_millis(duration)} milliseconds"
        for duration in (windows.size, windows.slide, windows.delay)
    )
    closed_windows = (
        decode.valid_events(records)
        .withWatermark("event_time", delay)
        .groupBy(window("event_time", size, slide), "endpoint")
        .count()
        .select("window.start", "window.end", "endpoint", "count")
        .toDF("window_start", "window_end", "endpoint", "cnt")
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        results.publish(to_result_records(batch_df, batch_id), batch_id)

    return start_foreach_batch_with_state_commit(
        closed_windows, publish_batch, checkpoint, every
    )
