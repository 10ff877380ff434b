"""End-to-end streaming pipelines: logs to trends, and raw counter events to totals."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.aggregates import aliased_columns
from footfall.operators.decode import decode_counters
from footfall.operators.windows import DEFAULT_WINDOWS, SlidingWindows
from footfall.sources.folders import create_folder, read_folder
from footfall.sources.tables import TOPIC_ORDER
from footfall.sources.topics import FolderTopic, Topic
from footfall.streaming.counters import start_late_split
from footfall.streaming.shipping import start_shipper
from footfall.streaming.trends import start_log_trend_job


def start_logs_to_trends(
    lines: DataFrame,
    topic: FolderTopic,
    results: Topic,
    late_events: Topic,
    checkpoint: str,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    before: date | None = None,
) -> StreamingQuery:
    """Ship new log lines from a stream, then start the trend job to catch up on the topic.

    See ``start_log_trend_job`` for ``before``. Both steps resume from the checkpoint.
    """
    start_shipper(lines, topic, f"{checkpoint}/shipper").awaitTermination()
    records = topic.stream(lines.sparkSession)
    return start_log_trend_job(
        records, results, late_events, f"{checkpoint}/trends", windows, before
    )


def start_counter_routing(
    records: DataFrame,
    results: Topic,
    output: str,
    checkpoint: str,
    delay: timedelta = DEFAULT_WINDOWS.delay,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Publish on-time counter events from a raw topic and write late events under ``output``."""
    counters = decode_counters(records).drop("payload")
    return start_late_split(
        counters, output, checkpoint, delay, results, TOPIC_ORDER, every
    )


def read_routed_totals(spark: SparkSession, results: Topic, output: str) -> DataFrame:
    """Return record counts and hit totals per endpoint for the on-time and late outputs."""
    create_folder(spark, f"{output}/late")
    late = read_folder(spark, f"{output}/late", "endpoint string, hit_count bigint")
    on_time = decode_counters(results.read(spark)).select(*late.columns)
    aggregates = aliased_columns(
        records="count_if(NOT is_late)",
        total="sum(if(is_late, 0, hit_count))",
        late_records="count_if(is_late)",
        late_total="sum(if(is_late, hit_count, 0))",
    )
    all_events = on_time.selectExpr("*", "false AS is_late").union(
        late.selectExpr("*", "true")
    )
    return all_events.groupBy("endpoint").agg(*aggregates)
