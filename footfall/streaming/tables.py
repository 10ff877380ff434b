"""Streaming upserts into keyed tables. Windows never close, so late events are never dropped.

Each micro-batch is aggregated independently and merged into the table, which is the only state. A
streaming aggregation without a watermark would also keep every key on the executors indefinitely.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.aggregates import merge_expressions, aliased_columns
from footfall.operators.decode import decode_results
from footfall.operators.events import filter_not_null, with_category
from footfall.operators.insights import (
    TRAFFIC_MEASURES,
    TOTALS_SCHEMA,
    insights_from_totals,
    traffic_totals,
)
from footfall.operators.windows import (
    DEFAULT_WINDOWS,
    SlidingWindows,
    sliding_aggregate,
)
from footfall.sinks.keyed_table import KeyedTable
from footfall.sources.tables import TOPIC_ORDER
from footfall.streaming.batches import start
from footfall.streaming.windows import WINDOW_SCHEMA

_RESULT_KEY = ("window_start", "window_end", "endpoint")


def start_aggregate_upsert(
    stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Aggregate each micro-batch and upsert the result into a table exactly once."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(aggregate(batch_df), version=batch_id)

    return start(stream.writeStream.foreachBatch(upsert_batch), checkpoint, every)


def _open_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = f"endpoint string, category string, {TOTALS_SCHEMA}"
    return KeyedTable(
        spark, path, schema, ["endpoint"], merge=merge_expressions(TRAFFIC_MEASURES)
    )


def read_running_insights(spark: SparkSession, path: str) -> DataFrame:
    """Read current endpoint insights from the table written by :func:`start_running_insights`."""
    return insights_from_totals(_open_totals_table(spark, path).read())


def start_running_insights(
    events: DataFrame,
    categories: DataFrame,
    output: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain totals and category per endpoint, upserting only the endpoints in each batch."""
    return start_aggregate_upsert(
        events.select("endpoint", "event_time", "status_code", "latency_ms"),
        lambda df: with_category(traffic_totals(df, "endpoint"), categories),
        _open_totals_table(events.sparkSession, output),
        checkpoint,
        every,
    )


def open_category_trends_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table maintained by :func:`start_category_trends`."""
    schema = f"{WINDOW_SCHEMA}, category string, cnt bigint"
    key_cols = ["window_start", "window_end", "category"]
    return KeyedTable(spark, path, schema, key_cols, merge={"cnt": "sum(cnt)"})


def start_category_trends(
    events: DataFrame,
    categories: DataFrame,
    output: str,
    checkpoint: str,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain sliding window counts per category. Late events update the windows they fall in."""
    enriched_df = with_category(
        filter_not_null(events, "endpoint", "event_time"), categories
    )
    return start_aggregate_upsert(
        enriched_df.select("category", "event_time"),
        lambda df: sliding_aggregate(df, ["category"], windows=windows),
        open_category_trends_table(events.sparkSession, output),
        checkpoint,
        every,
    )


def open_results_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table maintained by :func:`start_result_upsert`."""
    schema = f"{WINDOW_SCHEMA}, endpoint string, cnt bigint, versions bigint"
    return KeyedTable(
        spark, path, schema, _RESULT_KEY, merge={"versions": "sum(versions)"}
    )


def start_result_upsert(
    records: DataFrame, output: str, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert the latest count and the number of ``versions`` received per window and endpoint."""
    agg_exprs = aliased_columns(
        cnt=f"max_by(cnt, struct({', '.join(TOPIC_ORDER)}))", versions="count(*)"
    )
    return start_aggregate_upsert(
        filter_not_null(decode_results(records), *_RESULT_KEY, "cnt").drop("payload"),
        lambda df: df.groupBy(*_RESULT_KEY).agg(*agg_exprs),
        open_results_table(records.sparkSession, output),
        checkpoint,
        every,
    )
