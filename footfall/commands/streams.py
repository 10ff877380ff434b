"""Streaming commands. Each processes available data and stops, unless ``--every`` is set."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from datetime import date
from functools import wraps
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.commands.arguments import (
    CATEGORIES_ARG,
    CHECKPOINT_ARG,
    EVENTS_ARG,
    TRIGGER_INTERVAL_ARG,
    LOG_FILE_ARGS,
    OUTPUT_ARGS,
    WINDOW_ARGS,
    Argument,
    Command,
    argument,
    categories_from_args,
    command,
    duration,
    flag,
    log_stream_from_args,
    positive,
    topic,
    windows_from_args,
)
from footfall.jobs.serving import ServingView
from footfall.jobs.trends import (
    read_routed_totals,
    start_counter_routing,
    start_logs_to_trends,
)
from footfall.operators import decode as decoders
from footfall.operators.windows import DEFAULT_WINDOWS
from footfall.sources.folders import stream_folder
from footfall.sources.tables import SCHEMAS
from footfall.sources.topics import FolderTopic
from footfall.streaming import (
    arrivals,
    counters,
    monitoring,
    shipping,
    sql,
    tables,
    visits,
)
from footfall.streaming import trends as trend_jobs
from footfall.streaming.replay import is_batched_replay_checkpoint, start_batched_replay

_MAX_ROWS = argument(
    "--max-rows",
    "work off a backlog in ordered batches of at most this many rows",
    type=positive,
)
_DELAY = argument(
    "--delay", "watermark delay", type=duration, default=DEFAULT_WINDOWS.delay
)
_LATE = topic("late", "where events go whose windows have all closed")
_OUTPUT = argument("output", "folder to write to")
_RESULTS = topic("results", "where closed windows go")
_TABLE = (
    argument("table", "catalog table to append to, as database.name"),
    argument("folder", "where that table's files lie"),
)

_RULES = {
    "permissive": decoders.decode_permissive,
    "strict": decoders.valid_events,
    "fail-fast": decoders.decode_fail_fast,
    "counters": decoders.decode_counters,
}


class _Source(NamedTuple):
    """The CLI arguments for a job's source, and the function that opens it as a stream."""

    arguments: tuple[Argument, ...]
    open: Callable[[SparkSession, Namespace], DataFrame]


_TOPIC = _Source(
    (
        topic("topic", "records to read"),
        flag("--from-latest", "at the first start, skip what the topic already holds"),
    ),
    lambda spark, args: shipping.subscribe(
        spark, args.topic, args.checkpoint, args.from_latest
    ),
)
_EVENTS = _Source(
    (EVENTS_ARG,),
    lambda spark, args: stream_folder(spark, args.events, SCHEMAS["access_events"]),
)
_COUNTERS = _Source(
    (argument("counters", "Parquet folder of typed counter events"),),
    lambda spark, args: stream_folder(spark, args.counters, SCHEMAS["counter_events"]),
)


def _streaming_command(
    source: _Source, *arguments: Argument, **replay_options: int
) -> Callable[[Callable], Command]:
    """Decorate a streaming job as a CLI command whose batch size ``--max-rows`` can limit.

    Jobs using Spark's native watermark need one batch per run, or late-row filtering lags a batch.
    """

    def decorator(
        start_job: Callable[[DataFrame, Namespace], StreamingQuery],
    ) -> Command:
        @wraps(start_job)
        def action(spark: SparkSession, args: Namespace) -> StreamingQuery:
            def start_available_now(
                batch: DataFrame, checkpoint: str
            ) -> StreamingQuery:
                job_args = {**vars(args), "checkpoint": checkpoint, "every": None}
                return start_job(batch, Namespace(**job_args))

            stream = source.open(spark, args)
            if args.max_rows or is_batched_replay_checkpoint(spark, args.checkpoint):
                return start_batched_replay(
                    stream,
                    start_available_now,
                    args.checkpoint,
                    args.max_rows,
                    args.every,
                    **replay_options,
                )
            return start_job(stream, args)

        return Command(
            action,
            (
                *source.arguments,
                *arguments,
                CHECKPOINT_ARG,
                TRIGGER_INTERVAL_ARG,
                _MAX_ROWS,
            ),
        )

    return decorator


def _get_provided_options(args: Namespace, *names: str) -> dict[str, object]:
    """Return only the options that were set, so the job's defaults apply to the rest."""
    return {
        name: vars(args)[name]
        for name in (*names, "every")
        if vars(args)[name] is not None
    }


@command(
    *LOG_FILE_ARGS,
    topic("topic", "where the lines go"),
    CHECKPOINT_ARG,
    TRIGGER_INTERVAL_ARG,
)
def ship(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish every line of new log files to a topic, unparsed."""
    lines = log_stream_from_args(spark, args)
    return shipping.start_shipper(lines, args.topic, args.checkpoint, args.every)


@_streaming_command(_TOPIC, argument("--output", "folder to copy to; default: print"))
def consume(records: DataFrame, args: Namespace) -> StreamingQuery:
    """Copy or print the records of a topic."""
    if args.output is None:
        return shipping.start_console_sink(records, args.checkpoint, args.every)
    return shipping.start_copy(records, args.output, args.checkpoint, args.every)


@_streaming_command(
    _TOPIC,
    _OUTPUT,
    argument(
        "--rules", "how to read the records", choices=_RULES, default="permissive"
    ),
)
def decode(records: DataFrame, args: Namespace) -> StreamingQuery:
    """Decode a topic into a directory of typed events for downstream jobs."""
    events = decoders.to_event_rows(_RULES[args.rules](records))
    return shipping.start_copy(events, args.output, args.checkpoint, args.every)


@_streaming_command(
    _TOPIC,
    _RESULTS,
    _LATE,
    argument(
        "--idle-after", "let windows close once the topic is this quiet", type=duration
    ),
    *WINDOW_ARGS,
)
def trends(records: DataFrame, args: Namespace) -> StreamingQuery:
    """Count events per endpoint in sliding windows, and publish each closed window once."""
    if args.idle_after and args.max_rows:
        raise ValueError(
            "--idle-after needs batches without input, which --max-rows never runs"
        )
    options = _get_provided_options(args, "idle_after")
    return trend_jobs.start_trend_job(
        records,
        args.results,
        args.late,
        args.checkpoint,
        windows_from_args(args),
        **options,
    )


@command(
    *LOG_FILE_ARGS,
    argument("topic", "folder of the topic for the lines", type=FolderTopic),
    _RESULTS,
    _LATE,
    argument(
        "--before",
        "all files rotated before this UTC date are there (default: the newest file's date)",
        type=date.fromisoformat,
    ),
    *WINDOW_ARGS,
    CHECKPOINT_ARG,
)
def logs_to_trends(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Ship new logs from multiple servers and compute sliding window counts for complete days."""
    lines = log_stream_from_args(spark, args)
    topics = (args.topic, args.results, args.late)
    return start_logs_to_trends(
        lines, *topics, args.checkpoint, windows_from_args(args), args.before
    )


@_streaming_command(_TOPIC, _RESULTS, *WINDOW_ARGS, batches_per_run=1)
def watermark_trends(records: DataFrame, args: Namespace) -> StreamingQuery:
    """Run trends on Spark's native watermark, which advances per batch and reports no late events."""
    return trend_jobs.start_watermark_trend_job(
        records, args.results, args.checkpoint, windows_from_args(args), args.every
    )


@_streaming_command(
    _TOPIC,
    *_TABLE,
    argument(
        "--quarantine", "folder for unreadable records; default: fail on the first"
    ),
    flag("--echo", "also print some of each batch's windows"),
    *WINDOW_ARGS,
)
def sql_trends(records: DataFrame, args: Namespace) -> StreamingQuery:
    """Register a topic as a SQL view and append its closed windows to a catalog table."""
    options = {
        "windows": windows_from_args(args),
        **_get_provided_options(args, "quarantine", "echo"),
    }
    return sql.start_sql_trend_job(
        records, args.table, args.folder, args.checkpoint, **options
    )


@_streaming_command(
    _TOPIC,
    *_TABLE,
    argument("statement", f"a streaming SELECT on the view {sql.EVENT_VIEW_NAME}"),
    _DELAY,
    flag(
        "--keep-fatal",
        "leave unreadable records in the view, marked fatal, instead of failing",
    ),
    batches_per_run=1,
)
def sql_insert(records: DataFrame, args: Namespace) -> StreamingQuery:
    """Register a topic as a SQL view and append a custom query's results to a catalog table."""
    sql.register_event_stream_view(
        records, fail_fast=not args.keep_fatal, delay=args.delay
    )
    insert_args = (args.statement, args.table, args.folder)
    return sql.start_insert(
        records.sparkSession, *insert_args, args.checkpoint, args.every
    )


@_streaming_command(_COUNTERS, _RESULTS, *WINDOW_ARGS)
def counter_sums(stream: DataFrame, args: Namespace) -> StreamingQuery:
    """Sum counter events per endpoint in sliding windows, and publish each closed window once."""
    windows = windows_from_args(args)
    return counters.start_counter_sums(
        stream, args.results, args.checkpoint, windows, args.every
    )


@_streaming_command(
    _COUNTERS,
    _OUTPUT,
    _DELAY,
    topic("--results", "publish the main output here instead"),
)
def counter_split(stream: DataFrame, args: Namespace) -> StreamingQuery:
    """Split counter events into main, late and rejected outputs."""
    options = _get_provided_options(args, "delay", "results")
    return counters.start_late_split(stream, args.output, args.checkpoint, **options)


@command(
    *_TOPIC.arguments,
    topic("results", "where punctual counter events go"),
    argument("side_output", "folder for the late ones"),
    _DELAY,
    CHECKPOINT_ARG,
    *OUTPUT_ARGS,
)
def counters_to_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Route a raw topic's new counter events to on-time and late outputs, and total both."""
    outputs = (args.results, args.side_output)
    routing_query = start_counter_routing(
        _TOPIC.open(spark, args), *outputs, args.checkpoint, args.delay
    )
    routing_query.awaitTermination()
    return read_routed_totals(spark, *outputs)


@_streaming_command(_TOPIC, _OUTPUT)
def result_table(records: DataFrame, args: Namespace) -> StreamingQuery:
    """Upsert the latest count per window and endpoint from a result topic into a table."""
    return tables.start_result_upsert(records, args.output, args.checkpoint, args.every)


@_streaming_command(_EVENTS, _OUTPUT, CATEGORIES_ARG)
def running_insights(events: DataFrame, args: Namespace) -> StreamingQuery:
    """Incrementally update the insights for each endpoint."""
    return tables.start_running_insights(
        events,
        categories_from_args(events.sparkSession, args),
        args.output,
        args.checkpoint,
        args.every,
    )


@_streaming_command(_EVENTS, _OUTPUT, CATEGORIES_ARG, *WINDOW_ARGS)
def category_trends(events: DataFrame, args: Namespace) -> StreamingQuery:
    """Maintain sliding window counts per category, updating them when late events arrive."""
    categories = categories_from_args(events.sparkSession, args)
    return tables.start_category_trends(
        events,
        categories,
        args.output,
        args.checkpoint,
        windows_from_args(args),
        args.every,
    )


@command(
    EVENTS_ARG, argument("views", "folder of the serving view"), TRIGGER_INTERVAL_ARG
)
def speed_view(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain the serving view's speed layer: events that arrived since the batch cutoff."""
    return ServingView(spark, args.views).start_speed_view(
        _EVENTS.open(spark, args), args.every
    )


@_streaming_command(
    _EVENTS,
    _OUTPUT,
    argument("--min-errors", "least number of server errors", type=positive),
    argument("--min-percent", "least percentage of server errors", type=int),
    *WINDOW_ARGS,
)
def error_alerts(events: DataFrame, args: Namespace) -> StreamingQuery:
    """Emit an alert when an endpoint reaches the server error thresholds in a closed window."""
    options = {
        "windows": windows_from_args(args),
        **_get_provided_options(args, "min_errors", "min_percent"),
    }
    return monitoring.start_error_alerts(
        events, args.output, args.checkpoint, **options
    )


@_streaming_command(_EVENTS, _OUTPUT, *WINDOW_ARGS)
def audience(events: DataFrame, args: Namespace) -> StreamingQuery:
    """Estimate the site's distinct clients in each closed window."""
    return monitoring.start_window_audience(
        events, args.output, args.checkpoint, windows_from_args(args), args.every
    )


@_streaming_command(
    _EVENTS, _OUTPUT, argument("--gap", "longest pause in a visit", type=duration)
)
def sessions(events: DataFrame, args: Namespace) -> StreamingQuery:
    """Sessionize events by client and append each session once it closes."""
    options = _get_provided_options(args, "gap")
    return visits.start_sessions(events, args.output, args.checkpoint, **options)


@_streaming_command(
    _EVENTS,
    _OUTPUT,
    argument("--addition", "endpoint that adds to the basket"),
    argument("--payment", "endpoint that confirms a payment"),
    argument("--patience", "time allowed for paying", type=duration),
)
def baskets(events: DataFrame, args: Namespace) -> StreamingQuery:
    """Classify each add-to-basket event as paid or abandoned and append the outcome."""
    options = _get_provided_options(args, "addition", "payment", "patience")
    return visits.start_basket_outcomes(events, args.output, args.checkpoint, **options)


@_streaming_command(
    _EVENTS, _OUTPUT, argument("--memory", "how long an event is known", type=duration)
)
def deduplicate(events: DataFrame, args: Namespace) -> StreamingQuery:
    """Drop duplicate events redelivered by a log shipper."""
    options = _get_provided_options(args, "memory")
    return arrivals.start_deduplication(events, args.output, args.checkpoint, **options)


@_streaming_command(
    _EVENTS,
    _OUTPUT,
    argument("--limit", "requests allowed per period", type=positive),
    argument("--period", "length of the rolling period", type=duration),
)
def rate_limit(events: DataFrame, args: Namespace) -> StreamingQuery:
    """Flag requests that exceed the per-client rate limit."""
    options = _get_provided_options(args, "limit", "period")
    return arrivals.start_rate_limit(events, args.output, args.checkpoint, **options)
