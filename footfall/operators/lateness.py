"""Event-time clocks and late event detection.

An event's clock is the maximum event time among all events that arrived before it. It advances
with every row, unlike Spark's own watermark, which advances between micro-batches and so makes
results depend on how the input is batched. There are two lateness rules:

* *late by watermark*: the event is more than the delay plus one millisecond behind the clock;
* *late by window*: the clock has already closed all the windows that contain the event.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    expr,
    greatest,
    inline,
    lit,
    struct,
    timestamp_millis,
)

from footfall.functions.aggregates import Measure, aliased_columns
from footfall.functions.times import to_millis, time_bucket_start, utc_date
from footfall.operators import ordering
from footfall.operators.events import filter_not_null
from footfall.operators.joins import join_lookup
from footfall.operators.ordering import SkewAwareOrdering
from footfall.operators.windows import DEFAULT_WINDOWS, SlidingWindows, expand_spans
from footfall.session import get_shuffle_partitions
from footfall.sources.folders import Materializer, materialize
from footfall.sources.tables import ARRIVAL_ORDER

EVENT_MS = "unix_millis(event_time) AS event_ms"
CANDIDATE_DELAYS_S = (0, 10, 30, 60, 300, 1800)

# WindowClock uses a lookup join if event and arrival times each span at most MAX_SLIDES slides, and
# at most MAX_CLOSINGS_AT_ONCE windows close per slide of arrival time. Otherwise it sorts events.
MAX_SLIDES = 65_536
MAX_CLOSINGS_AT_ONCE = 128
# Arrival periods are hash partitioned, so the load is balanced only if each partition gets several.
PERIODS_PER_PARTITION = 8


def with_clock(
    events: DataFrame,
    arrival_cols: Sequence[str],
    time_col: str,
    row_count: int | None = None,
    store: Materializer = materialize,
    group: Sequence[str] = (),
    sizes: tuple[float, float] | None = None,
) -> DataFrame:
    """Add ``clock``, the maximum ``time_col`` among earlier arrivals, and the weight ``copies``.

    The clock is computed per ``group``. See :meth:`SkewAwareOrdering.of` for ``sizes``.
    """
    order = SkewAwareOrdering.of(events, group, arrival_cols, row_count, store, sizes)
    return order.preceding(order.fold_copies(events), "max", time_col, "clock")


def with_interleaved_clock(
    events: DataFrame, row_count: int | None = None, store: Materializer = materialize
) -> DataFrame:
    """Like :func:`with_clock`, but for shipped log files that are interleaved on replay.

    Files rotated on the same UTC date are interleaved by their running maximum ``event_ms``. No
    file then gets ahead of another, so a line's clock comes from its own file or from an earlier
    date, and can be computed without merging the files.
    """
    dated = events.withColumn("_date", utc_date("arrived_at"))
    file_order = SkewAwareOrdering.of(
        dated, ["_date", "topic_partition"], ["topic_offset"], row_count, store
    )
    prior_max = "max(newest) OVER (ORDER BY _date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    daily_max = dated.groupBy("_date").agg(F.max("event_ms").alias("newest"))
    return join_lookup(
        file_order.preceding(dated, "max", "event_ms", "_own"),
        store(daily_max.selectExpr("_date", f"{prior_max} AS _earlier")),
        ["_date"],
    ).selectExpr(*events.columns, "1L AS copies", "greatest(_own, _earlier) AS clock")


class EventClock:
    """Computes the clock of :func:`with_clock`, partitioned by short periods of arrival time.

    One pass aggregates events by arrival minute, which also gives ``row_count`` and the latest
    event time, ``newest``. This determines the clock at the start of each minute, so events only
    need sorting within periods of whole minutes. Only events in skewed minutes are materialized
    and range partitioned.
    """

    def __init__(
        self,
        events: DataFrame,
        arrival_cols: Sequence[str],
        time_col: str,
        keep: Materializer = materialize,
    ) -> None:
        self._events = events
        self._arrival = arrival_cols
        self._time = time_col
        self._minute = time_bucket_start(arrival_cols[0], timedelta(minutes=1)).alias(
            "_minute"
        )
        minute_stats = events.groupBy(self._minute).agg(
            *aliased_columns(events="count(*)", newest=f"max({time_col})")
        )
        self._minutes = keep(minute_stats).coalesce(1)
        self._minute_count, self._peak, self.row_count, self.newest = (
            self._minutes.selectExpr(
                "count(*)", "nvl(max(events), 0)", "nvl(sum(events), 0)", "max(newest)"
            ).first()
        )

    def stamped(self, store: Materializer = materialize) -> DataFrame:
        """Return the events with ``clock`` and ``copies`` added, as in :func:`with_clock`."""
        arrival_cols = self._arrival
        time_col = self._time
        max_rows = ordering.MAX_SMALL_GROUP
        partition_rows = self.row_count // get_shuffle_partitions(self._events)
        # A period may exceed its size by one non-skewed minute without becoming a large group.
        period_size = partition_rows // PERIODS_PER_PARTITION + 1
        skew_threshold = max(partition_rows, max_rows) // 4
        skewed_count = self._events_in_minutes_above(skew_threshold)
        # Periods don't help if the events fit in one task, the per-minute stats do not, or most
        # events are in skewed minutes.
        if (
            self.row_count <= max_rows
            or self._minute_count > max_rows
            or 2 * skewed_count > self.row_count
        ):
            return with_clock(
                self._events, arrival_cols, time_col, self.row_count, store
            )

        over_preceding = (
            "OVER (ORDER BY _minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        minute_lookup = self._minutes.selectExpr(
            "_minute",
            f"max(newest) {over_preceding} AS _earlier",
            f"nvl(sum(events) {over_preceding}, 0) div {period_size} AS _period",
            f"events > {skew_threshold} AS _is_busy",
        )
        joined = join_lookup(
            self._events.select("*", self._minute), store(minute_lookup), ["_minute"]
        )
        non_skewed = joined.filter("NOT _is_busy")
        sizes = (period_size + skew_threshold, skew_threshold)
        result = with_clock(
            non_skewed,
            arrival_cols,
            time_col,
            self.row_count,
            store,
            ["_period"],
            sizes,
        )
        if skewed_count:
            skewed = with_clock(
                store(joined.filter("_is_busy")),
                arrival_cols,
                time_col,
                skewed_count,
                store,
            )
            # Materialize first: as the smaller side of a union, these range partitions would be
            # coalesced into too few tasks.
            result = result.unionByName(store(skewed))
        clock = "greatest(clock, _earlier) AS clock"
        return result.selectExpr(*self._events.columns, "copies", clock)

    def _events_in_minutes_above(self, threshold: int) -> int:
        if self._peak <= threshold:
            return 0
        return (
            self._minutes.filter(f"events > {threshold}")
            .selectExpr("sum(events)")
            .first()[0]
        )


class WindowClock:
    """An event-time clock that advances only when it closes a window.

    That happens at most once per slide of event time, regardless of traffic volume. One pass finds
    the few arrivals that close a window, along with ``row_count`` and the latest event time,
    ``newest``. Each event is then joined to the most recent such arrival, with no shuffle or sort.
    """

    def __init__(
        self,
        events: DataFrame,
        arrival_cols: Sequence[str],
        time_col: str,
        windows: SlidingWindows,
        keep: Materializer = materialize,
    ) -> None:
        self._events = events
        self._arrival = arrival_cols
        self._time = time_col
        self._windows = windows
        self._position = f"struct({', '.join(arrival_cols)}, {time_col} AS time)"
        slide_aggs = aliased_columns(
            since=f"min({self._position})",
            events="count(*)",
            newest=f"max({time_col})",
            last_cell=f"max({self._cell(self._position)})",
        )
        next_closing = (
            "lag(if(closes, since, NULL)) IGNORE NULLS OVER (ORDER BY since DESC)"
        )
        self._slides = keep(
            events.groupBy(*aliased_columns(slide=windows.first_open_end(time_col)))
            .agg(*slide_aggs)
            .orderBy("since")
            .limit(MAX_SLIDES + 1)
            .selectExpr(
                "*", "since.time = max(since.time) OVER (ORDER BY since) AS closes"
            )
            .selectExpr("*", f"{next_closing} AS until")
        )
        bucket = self._cell("since")
        closing_counts = self._slides.selectExpr(
            "*", f"count_if(closes) OVER (PARTITION BY {bucket}) AS n"
        )
        (
            slide_count,
            max_closings,
            bucket_span,
            self._last_cell,
            self.row_count,
            self.newest,
        ) = closing_counts.selectExpr(
            "count(*)",
            "nvl(max(n), 0)",
            f"nvl(max(last_cell) - min({bucket}), 0)",
            "nvl(max(last_cell), 0)",
            "nvl(sum(events), 0)",
            "max(newest)",
        ).first()
        self._is_compact = (
            max(slide_count, bucket_span) <= MAX_SLIDES
            and max_closings <= MAX_CLOSINGS_AT_ONCE
        )
        if slide_count > MAX_SLIDES:
            self.row_count, self.newest = events.selectExpr(
                "count(*)", f"max({time_col})"
            ).first()

    def stamped(self, store: Materializer = materialize) -> DataFrame:
        """Return the events with ``clock`` and ``copies`` added, as in :func:`with_clock`."""
        if not self._is_compact:
            return with_clock(
                self._events, self._arrival, self._time, self.row_count, store
            )
        buckets = f"sequence({self._cell('since')}, nvl({self._cell('until')}, {self._last_cell}L))"
        clock_intervals = self._slides.filter("closes").selectExpr(
            "since AS _since", "until AS _until", f"explode({buckets}) AS _cell"
        )
        # An event that advances the clock joins to its own time, which closes none of its windows.
        join_condition = expr(
            f"{self._cell(self._position)} = _cell AND {self._position} >= _since"
            f" AND (_until IS NULL OR {self._position} < _until)"
        )
        # Safe to broadcast: a compact clock has at most 2 * MAX_SLIDES rows of times and positions,
        # regardless of traffic. Without the hint, each output of a job may shuffle all its events.
        joined = self._events.join(broadcast(clock_intervals), join_condition, "left")
        return joined.selectExpr(
            *self._events.columns, "1L AS copies", "_since.time AS clock"
        )

    def _cell(self, position: str) -> str:
        """Return SQL for the index of a position's arrival-time bucket, which is one slide wide."""
        return f"(unix_millis({position}.{self._arrival[0]}) div {to_millis(self._windows.slide)})"


def late_by_watermark(delay: timedelta) -> str:
    """Return a SQL predicate over ``event_ms`` and ``clock`` for the watermark rule."""
    return f"coalesce(event_ms < try_subtract(clock, {to_millis(delay) + 1}), false)"


def first_open_window_end_sql(windows: SlidingWindows) -> str:
    """Return SQL over ``event_ms`` and ``clock`` for the end of an event's first open window."""
    return (
        f"greatest({windows.first_end('event_ms')}, {windows.first_open_end('clock')})"
    )


def late_by_window(windows: SlidingWindows) -> str:
    """Return a SQL predicate over ``event_ms`` and ``clock`` for the window rule."""
    return f"({first_open_window_end_sql(windows)} > {windows.last_end('event_ms')})"


def _window_count_sql(first_end: str, windows: SlidingWindows) -> str:
    """Return SQL for the number of an event's windows that end at or after ``first_end``."""
    distance = f"({windows.last_end('event_ms')} - {first_end})"
    return f"greatest({distance} div {to_millis(windows.slide)} + 1, 0)"


def _loss_aggregates(windows: SlidingWindows) -> dict[str, str]:
    """Return SQL aggregates for late data loss, over events with ``clock`` and ``copies``."""
    total_windows = _window_count_sql(windows.first_end("event_ms"), windows)
    open_windows = _window_count_sql(first_open_window_end_sql(windows), windows)
    return {
        "events": "sum(copies)",
        "late_by_watermark": f"sum(if({late_by_watermark(windows.delay)}, copies, 0))",
        "late_by_window": f"sum(if({late_by_window(windows)}, copies, 0))",
        "missed_counts": f"sum(({total_windows} - {open_windows}) * copies)",
    }


def _select_timed_events(events: DataFrame, *columns: str) -> DataFrame:
    return filter_not_null(events, "endpoint", "event_time").selectExpr(
        *ARRIVAL_ORDER, EVENT_MS, *columns
    )


def classify_lateness(
    events: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Return each record's lag behind the clock and whether it is late under each rule."""
    timed = _select_timed_events(events)
    order = SkewAwareOrdering.of(timed, [], ARRIVAL_ORDER)
    events_with_clock = order.preceding(
        order.fold_copies(timed), "max", "event_ms", "clock", "record_id"
    )
    return events_with_clock.selectExpr(
        "record_id",
        "greatest(clock - event_ms, 0) AS behind_ms",
        f"{late_by_watermark(windows.delay)} AS late_by_watermark",
        f"int({_window_count_sql(first_open_window_end_sql(windows), windows)}) AS open_windows",
        f"{late_by_window(windows)} AS late_by_window",
    )


def find_undercounted_windows(
    events: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Return streamed and full counts for windows that closed before all their events arrived."""
    window_ends = aliased_columns(
        own_first=windows.first_end("event_ms"),
        counted_first=first_open_window_end_sql(windows),
        own_last=windows.last_end("event_ms"),
    )
    last_missed_end = f"least(counted_first - {to_millis(windows.slide)}, own_last)"
    counted_and_missed = (
        f"stack(2, counted_first, own_last, events, 0L, own_first, {last_missed_end}, 0L, events)"
        " AS (first_end, last_end, streamed_cnt, missed)"
    )
    spans = (
        WindowClock(
            _select_timed_events(events, "endpoint"), ARRIVAL_ORDER, "event_ms", windows
        )
        .stamped()
        .groupBy("endpoint", *window_ends)
        .agg(F.sum("copies").alias("events"))
        .selectExpr("endpoint", counted_and_missed)
    )
    measures = [Measure(name, f"sum({name})") for name in ("streamed_cnt", "missed")]
    undercounted = expand_spans(
        spans, windows, ["endpoint"], measures, at_least={"missed": 1}
    )
    return undercounted.selectExpr(
        "* EXCEPT (missed)", "streamed_cnt + missed AS full_cnt", "missed"
    )


def compute_losses_by_delay(
    events: DataFrame,
    delays_s: Sequence[int] = CANDIDATE_DELAYS_S,
    windows: SlidingWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Compute the late data loss for every candidate delay in one pass over the events."""

    def build_loss_struct(delay_s: int) -> Column:
        candidate = replace(windows, delay=timedelta(seconds=delay_s))
        return struct(
            lit(delay_s).alias("delay_s"),
            *aliased_columns(**_loss_aggregates(candidate)),
        )

    return (
        with_clock(_select_timed_events(events), ARRIVAL_ORDER, "event_ms")
        .agg(array(*map(build_loss_struct, delays_s)).alias("losses"))
        .select(inline("losses"))
        .fillna(0)
    )


def detect_clock_overruns(
    events: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Find periods when a bad timestamp put the clock more than the delay ahead of arrival time.

    An overrun starts with the future-dated event. While it lasts, even on-time events miss their
    windows. No delay shorter than the error helps, so these losses indicate clock skew on a server.
    """
    arrival_range = aliased_columns(
        first_arrival="min(arrived_at)", last_arrival="max(arrived_at)"
    )
    return (
        with_clock(_select_timed_events(events), ARRIVAL_ORDER, "event_ms")
        .withColumn("clock", greatest("clock", "event_ms"))
        .filter(f"clock - unix_millis(arrived_at) > {to_millis(windows.delay)}")
        .groupBy(timestamp_millis("clock").alias("clock_at"))
        .agg(*arrival_range, *aliased_columns(**_loss_aggregates(windows)))
    )
