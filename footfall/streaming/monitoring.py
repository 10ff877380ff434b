"""Windowed monitoring of typed access events: endpoint error alerts and active client counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.aggregates import Measure
from footfall.functions.http import SERVER_ERROR
from footfall.operators.events import filter_traffic_events, attributed, filter_not_null
from footfall.operators.insights import MEAN_LATENCY
from footfall.operators.lateness import EVENT_MS
from footfall.operators.sketches import CLIENT_SKETCH, ESTIMATED_CLIENTS
from footfall.operators.windows import DEFAULT_WINDOWS, SlidingWindows
from footfall.sources.tables import ARRIVAL_ORDER
from footfall.streaming.batches import MicroBatch, start_stateful_query
from footfall.streaming.windows import WINDOW_SCHEMA, close_windows

ALERT_SCHEMA = f"{WINDOW_SCHEMA}, endpoint string, requests bigint, errors_5xx bigint, avg_latency_ms double"
AUDIENCE_SCHEMA = f"{WINDOW_SCHEMA}, requests bigint, clients bigint"

_REQUESTS = Measure("requests", "sum(copies)")
_HEALTH_MEASURES = (
    _REQUESTS,
    Measure("errors_5xx", f"sum(if({SERVER_ERROR}, copies, 0))"),
    Measure("latency_sum", "sum(latency_ms * copies)"),
    Measure("latency_samples", "sum(if(latency_ms IS NULL, 0, copies))"),
)


def _select_timestamped_events(events: DataFrame, *columns: str) -> DataFrame:
    return filter_not_null(events, "event_time").selectExpr(
        *ARRIVAL_ORDER, EVENT_MS, *columns
    )


def start_error_alerts(
    events: DataFrame,
    output: str,
    checkpoint: str,
    min_errors: int = 3,
    min_percent: int = 20,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append an alert per endpoint and closed window meeting the 5xx count and rate thresholds."""

    def process_batch(batch: MicroBatch) -> None:
        with_clock = batch.stamped_for(windows, ARRIVAL_ORDER)
        thresholds = {"errors_5xx": min_errors}
        alerts = (
            close_windows(
                batch,
                with_clock,
                windows,
                ["endpoint"],
                _HEALTH_MEASURES,
                at_least=thresholds,
            )
            .filter(f"errors_5xx * 100 >= requests * {min_percent}")
            .selectExpr("*", f"{MEAN_LATENCY} AS avg_latency_ms")
            .drop("latency_sum", "latency_samples")
        )
        batch.append(alerts, output)

    timestamped = _select_timestamped_events(
        filter_traffic_events(events), "endpoint", "status_code", "latency_ms"
    )
    return start_stateful_query(
        timestamped, "event_ms", process_batch, checkpoint, every
    )


def start_window_audience(
    events: DataFrame,
    output: str,
    checkpoint: str,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append the site-wide request count and estimated distinct clients for each closed window."""

    def process_batch(batch: MicroBatch) -> None:
        with_clock = batch.stamped_for(windows, ARRIVAL_ORDER)
        closed_windows = close_windows(
            batch, with_clock, windows, [], [_REQUESTS, CLIENT_SKETCH]
        )
        audience = closed_windows.selectExpr(
            "* EXCEPT (client_sketch)", f"{ESTIMATED_CLIENTS} AS clients"
        )
        batch.append(audience, output)

    timestamped = _select_timestamped_events(attributed(events), "client_ip")
    return start_stateful_query(
        timestamped, "event_ms", process_batch, checkpoint, every
    )
