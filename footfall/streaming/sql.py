"""Expose the event topic as a SQL view and stream query results into catalog tables."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import to_millis
from footfall.operators import decode
from footfall.operators.lateness import EVENT_MS
from footfall.operators.windows import DEFAULT_WINDOWS, SlidingWindows
from footfall.sinks.catalog import register_external_table
from footfall.sources.folders import append_batch
from footfall.sources.tables import TOPIC_ORDER
from footfall.streaming.batches import (
    MicroBatch,
    start_foreach_batch_with_state_commit,
    start_stateful_query,
)
from footfall.streaming.trends import TREND_SCHEMA
from footfall.streaming.windows import validate_window_config

EVENT_VIEW_NAME = "event_stream"

_TREND_INPUT_SQL = f"""
SELECT {", ".join(TOPIC_ORDER)}, {EVENT_MS}, endpoint, fatal, if(fatal, payload, NULL) AS payload
FROM IDENTIFIER(:view)
"""
# Pre-aggregate events per pane before expanding into hopping windows. Each event counts only
# toward the windows that were open when it arrived.
_HOPPING_COUNTS_SQL = """
WITH panes AS (
    SELECT endpoint, timestamp_millis(event_ms - pmod(event_ms, {pane_ms})) AS pane, first_open_ms,
           sum(copies) AS events
    FROM {events}
    WHERE NOT fatal
    GROUP BY ALL
), hops AS (
    SELECT hop.start AS window_start, hop.end AS window_end, endpoint, events AS cnt
    FROM (SELECT *, window(pane, {size}, {slide}) AS hop FROM panes)
    WHERE first_open_ms IS NULL OR unix_millis(hop.end) >= first_open_ms
)
SELECT window_start, window_end, endpoint, sum(cnt) AS cnt
FROM (SELECT * FROM hops UNION ALL SELECT * FROM {still_open})
GROUP BY window_start, window_end, endpoint
"""


def register_event_stream_view(
    records: DataFrame,
    view_name: str = EVENT_VIEW_NAME,
    fail_fast: bool = True,
    delay: timedelta = DEFAULT_WINDOWS.delay,
) -> None:
    """Register a topic stream as a temp view of typed events, watermarked on ``event_time``.

    A record that cannot be decoded under the fail-fast rules fails any query on the view. With
    ``fail_fast`` disabled, it stays in the view with ``fatal`` set so it can be quarantined.
    """
    events = (
        decode.decode_fail_fast(records)
        if fail_fast
        else decode.screen_fail_fast(records)
    )
    watermarked_df = events.withWatermark(
        "event_time", f"{to_millis(delay)} milliseconds"
    )
    watermarked_df.createOrReplaceTempView(view_name)


def start_insert(
    spark: SparkSession,
    statement: str,
    table: str,
    folder: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append the results of a ``SELECT`` on a streaming view to a table stored in ``folder``.

    Windows in the statement are closed by Spark's native watermark, which advances between batches.
    """
    result_df = spark.sql(statement)
    register_external_table(spark, table, folder, result_df.schema)

    def insert_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, folder, batch_id)
        spark.catalog.refreshTable(table)

    return start_foreach_batch_with_state_commit(
        result_df, insert_batch, checkpoint, every
    )


def _update_window_counts(
    batch: MicroBatch, events: DataFrame, windows: SlidingWindows
) -> DataFrame:
    """Add clock-stamped events to the open window counts and return the newly closed windows."""
    validate_window_config(batch, windows)
    spark = events.sparkSession
    size_ms = to_millis(windows.size)
    slide_ms = to_millis(windows.slide)
    counts = spark.sql(
        _HOPPING_COUNTS_SQL,
        events=events.selectExpr(
            "*", f"{windows.first_open_end('clock')} AS first_open_ms"
        ),
        still_open=batch.carried(
            spark.createDataFrame([], TREND_SCHEMA), "open-windows"
        ),
        pane_ms=math.gcd(size_ms, slide_ms),
        size=f"{size_ms} milliseconds",
        slide=f"{slide_ms} milliseconds",
    )
    is_open = f"unix_millis(window_end) >= {windows.first_open_end(batch.clock)}"
    batch.carry(batch.cache(counts).filter(is_open), "open-windows")
    return counts.filter(f"NOT {is_open}")


def start_sql_trend_job(
    records: DataFrame,
    table: str,
    folder: str,
    checkpoint: str,
    quarantine: str | None = None,
    view: str = EVENT_VIEW_NAME,
    echo: bool = False,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Register a topic stream as a view and append its closed windows to a catalog table.

    Window closure is evaluated per row, as in the trend job. Events with a null endpoint form their
    own group. Malformed records go to the ``quarantine`` folder, or fail the job if none is set.
    With ``echo``, the first rows of each batch's output are also printed.
    """
    spark = records.sparkSession
    register_event_stream_view(
        records, view, fail_fast=quarantine is None, delay=windows.delay
    )
    register_external_table(spark, table, folder, TREND_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        closed_windows = _update_window_counts(
            batch, batch.stamped_for(windows, TOPIC_ORDER), windows
        )
        if quarantine is not None:
            batch.append(
                batch.rows.filter("fatal").select(*TOPIC_ORDER, "payload"), quarantine
            )
        batch.append(closed_windows, folder)
        batch.commit()
        spark.catalog.refreshTable(table)
        if echo:
            closed_windows.show(truncate=False)

    stream = spark.sql(_TREND_INPUT_SQL, {"view": view})
    return start_stateful_query(
        stream, "event_ms", process_batch, checkpoint, every, cache_input=True
    )
