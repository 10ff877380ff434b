"""Streaming sessionization and basket outcomes. Each result is emitted once, when it is final.

Both jobs drop events more than ``delay`` behind the event clock. This watermark guarantees that no
event accepted later can change an emitted result.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.aggregates import Measure, partial_aggregates, merge_aggregates
from footfall.functions.http import SERVER_ERROR, SUCCESS
from footfall.functions.times import to_micros, time_bucket_start
from footfall.operators.clients import PURCHASE_STEPS, SESSION_GAP, with_session_start
from footfall.operators.events import attributed
from footfall.operators.sequences import forward_asof_join
from footfall.operators.windows import DEFAULT_WINDOWS
from footfall.sources.folders import Materializer
from footfall.sources.tables import ARRIVAL_ORDER
from footfall.streaming.batches import MicroBatch, start_stateful_query

SESSION_SCHEMA = "client_ip string, started_at timestamp, ended_at timestamp, requests bigint, errors_5xx bigint"
BASKET_SCHEMA = "record_id bigint, client_ip string, added_at timestamp, paid_at timestamp, abandoned boolean"

_EVENT_US = "unix_micros(event_time)"
_SESSION_MEASURES = (
    Measure("started_at", "min(event_time)", merge="min"),
    Measure("ended_at", "max(event_time)", merge="max"),
    Measure("requests", "sum(copies)"),
    Measure("errors_5xx", f"sum(if({SERVER_ERROR}, copies, 0))"),
)


def _drop_late_events(batch: MicroBatch, delay: timedelta) -> tuple[DataFrame, str]:
    """Return the on-time events and a SQL expression for the watermark in microseconds."""
    is_on_time = f"clock IS NULL OR {_EVENT_US} >= clock - {to_micros(delay)}"
    return (
        batch.stamped(ARRIVAL_ORDER).filter(is_on_time),
        f"({batch.clock} - {to_micros(delay)})",
    )


def start_sessions(
    events: DataFrame,
    output: str,
    checkpoint: str,
    gap: timedelta = SESSION_GAP,
    delay: timedelta = DEFAULT_WINDOWS.delay,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each client session once it closes. Only open sessions are kept in state."""

    def process_batch(batch: MicroBatch) -> None:
        on_time_events, watermark_sql = _drop_late_events(batch, delay)
        time_bucket = time_bucket_start("event_time", gap).alias("slot")
        partial_sessions = (
            on_time_events.groupBy("client_ip", time_bucket)
            .agg(*partial_aggregates(_SESSION_MEASURES))
            .drop("slot")
        )
        sessions = batch.cache(
            with_session_start(
                partial_sessions.unionByName(batch.carried(partial_sessions)), gap
            )
            .groupBy("client_ip", "session_start")
            .agg(*merge_aggregates(_SESSION_MEASURES))
            .drop("session_start")
        )
        is_closed = expr(f"unix_micros(ended_at) + {to_micros(gap)} < {watermark_sql}")
        batch.append(sessions.filter(is_closed), output)
        batch.carry(sessions.filter(~is_closed))

    input_df = attributed(events).select(
        *ARRIVAL_ORDER, "event_time", "client_ip", "status_code"
    )
    return start_stateful_query(input_df, _EVENT_US, process_batch, checkpoint, every)


def _match_basket_payments(
    actions: DataFrame, patience: timedelta, materializer: Materializer
) -> DataFrame:
    """Match each basket addition to the client's next payment within the ``patience`` timeout."""
    join_input = actions.withColumnRenamed("is_payment", "is_answer")
    matched_df = forward_asof_join(join_input, ["client_ip"], store=materializer)
    is_within_timeout = (
        f"unix_micros(answer.event_time) - {_EVENT_US} <= {to_micros(patience)}"
    )
    return matched_df.selectExpr(
        "record_id",
        "client_ip",
        "event_time AS added_at",
        f"if({is_within_timeout}, answer.event_time, NULL) AS paid_at",
        "paid_at IS NULL AS abandoned",
    )


def start_basket_outcomes(
    events: DataFrame,
    output: str,
    checkpoint: str,
    addition: str = PURCHASE_STEPS[0],
    payment: str = PURCHASE_STEPS[-1],
    patience: timedelta = timedelta(minutes=30),
    delay: timedelta = DEFAULT_WINDOWS.delay,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each basket addition as paid or abandoned once its payment timeout expires."""

    def process_batch(batch: MicroBatch) -> None:
        on_time_events, watermark_sql = _drop_late_events(batch, delay)
        new_actions = on_time_events.filter("is_payment IS NOT NULL").select(
            "record_id", "client_ip", "event_time", "is_payment"
        )
        actions = batch.cache(new_actions.unionByName(batch.carried(new_actions)))
        expiry_cutoff = expr(
            f"timestamp_micros({watermark_sql} - {to_micros(patience)})"
        )
        outcomes = _match_basket_payments(actions, patience, batch.store)
        batch.append(outcomes.filter(col("added_at") < expiry_cutoff), output)
        batch.carry(actions.filter(col("event_time") >= expiry_cutoff).distinct())

    # Events other than successful additions and payments only advance the event clock.
    is_basket_action = expr(SUCCESS) & col("endpoint").isin(addition, payment)
    input_df = attributed(events).select(
        *ARRIVAL_ORDER,
        "event_time",
        when(is_basket_action, col("client_ip")).alias("client_ip"),
        when(is_basket_action, col("endpoint") == payment).alias("is_payment"),
    )
    return start_stateful_query(input_df, _EVENT_US, process_batch, checkpoint, every)
