"""Batch commands, run manually or on a schedule."""

from __future__ import annotations

from argparse import Namespace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from footfall.commands.arguments import (
    CATEGORIES_ARG,
    CHECKPOINT_ARG,
    EVENTS_ARG,
    LOG_FILE_ARGS,
    OUTPUT_ARGS,
    argument,
    categories_from_args,
    command,
    flag,
    log_stream_from_args,
    positive,
    topic,
)
from footfall.functions.times import DAY
from footfall.jobs import validation
from footfall.jobs.cell_store import cell_store, load_versions
from footfall.jobs.daily import DailyInsights
from footfall.jobs.insights import summarize_categories, run_from_logs, run_insights
from footfall.jobs.serving import ServingView
from footfall.operators import cells
from footfall.operators import dashboard as summaries
from footfall.plans import all_plans
from footfall.sinks.archive import archive_records, manifest, read_archive
from footfall.sinks.hbase import HBaseTable
from footfall.sinks.insight_stores import InsightStores, open_cell_table
from footfall.sources.folders import read_folder
from footfall.sources.result_csv import (
    parse_result_lines,
    read_csv_with_header,
    read_csv_lines,
)
from footfall.sources.tables import SCHEMAS
from footfall.sources.topics import FolderTopic
from footfall.streaming import tables

_STORES = (
    argument("--folder", "Parquet folder to replace", required=True),
    argument("--table", "catalog table to replace, as database.name", required=True),
    argument("--keyed", "folder of the keyed table to upsert", required=True),
    argument("--hbase", "also put the cells to host[:port]/table", type=HBaseTable.at),
    CATEGORIES_ARG,
    *OUTPUT_ARGS,
)
_KEPT_TABLES = {
    "summaries": lambda spark, path: cells.cells_to_summaries(
        open_cell_table(spark, path).read()
    ),
    "cell-store": lambda spark, path: cell_store(spark, path).read(),
    "daily-insights": lambda spark, path: DailyInsights(spark, path).read(),
    "serving-view": lambda spark, path: ServingView(spark, path).read(),
    "running-insights": tables.read_running_insights,
    "category-trends": lambda spark, path: tables.open_category_trends_table(
        spark, path
    ).read(),
    "result-table": lambda spark, path: tables.open_results_table(spark, path).read(),
}


def _utc_today() -> date:
    return datetime.now(timezone.utc).date()


def _read_published_insights(stores: InsightStores, args: Namespace) -> DataFrame:
    if args.hbase:
        args.hbase.upsert(cells.insights_to_cells(stores.read_folder()))
    return stores.read_folder().orderBy("requests", ascending=False)


@command(
    topic("topic", "raw events"),
    flag("--verify", "check that the stores agree"),
    *_STORES,
)
def insights(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish per-endpoint traffic, latency and error metrics from a topic to three stores."""
    stores = InsightStores(spark, args.folder, args.table, args.keyed)
    run_insights(
        args.topic.read(spark), categories_from_args(spark, args), stores, args.verify
    )
    return _read_published_insights(stores, args)


@command(*LOG_FILE_ARGS, topic("topic", "raw events"), CHECKPOINT_ARG, *_STORES)
def logs_to_insights(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ship new log files, publish insights for the whole topic, and verify store consistency."""
    stores = InsightStores(spark, args.folder, args.table, args.keyed)
    lines = log_stream_from_args(spark, args)
    run_from_logs(
        lines, args.topic, args.checkpoint, categories_from_args(spark, args), stores
    )
    return _read_published_insights(stores, args)


@command(argument("table", "catalog table of insights, as database.name"), *OUTPUT_ARGS)
def categories(spark: SparkSession, args: Namespace) -> DataFrame:
    """Summarize the published catalog table by business category."""
    return summarize_categories(spark, args.table).orderBy("requests", ascending=False)


@command(
    argument("keyed", "folder of the keyed table"),
    argument("key", "an endpoint"),
    flag("--from-table", "the key names a Parquet table with one column of endpoints"),
    *OUTPUT_ARGS,
)
def lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up the stored cells for one endpoint or a table of endpoints."""
    table = open_cell_table(spark, args.keyed)
    if args.from_table:
        return cells.lookup(table.read(), spark.read.parquet(args.key))
    return table.lookup(args.key)


@command(argument("keyed", "folder of the keyed table"))
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the keyed insights table and print the directories that can now be deleted."""
    table = open_cell_table(spark, args.keyed)
    table.compact()
    print(*table.superseded(), sep="\n")


@command(
    argument("versions", "Parquet table of cell versions"),
    argument("store", "folder of the cell store"),
    argument(
        "--through",
        "last complete UTC date (default: yesterday)",
        type=date.fromisoformat,
    ),
)
def load_cells(spark: SparkSession, args: Namespace) -> None:
    """Load new days of cell versions, compact the store, and print the superseded directories."""
    versions = read_folder(spark, args.versions, SCHEMAS["insight_cells"])
    store = load_versions(versions, args.store, args.through or _utc_today() - DAY)
    print(*store.superseded(), sep="\n")


@command(
    argument("kind", "what the table holds", choices=_KEPT_TABLES),
    argument("path", "folder of the table"),
    *OUTPUT_ARGS,
)
def scan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a table maintained by one of the jobs."""
    return _KEPT_TABLES[args.kind](spark, args.path)


@command(
    topic("topic", "raw events"),
    argument("folder", "new folder for the records"),
    *OUTPUT_ARGS,
)
def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Strictly validate a topic, quarantine invalid records, and count by outcome and reason."""
    validated = validation.validate_records(args.topic.read(spark), args.folder)
    return validated.groupBy("outcome", "reason").count()


@command(
    argument("folder", "what validate has written"),
    argument("retries", "folder of the retry topic", type=FolderTopic),
    *OUTPUT_ARGS,
)
def redrive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Republish repairable quarantined events and count them by dropped keys."""
    validation.redrive(validation.read_quarantine(spark, args.folder), args.retries)
    return (
        validation.read_retry_records(spark, args.retries)
        .groupBy("dropped_keys")
        .count()
    )


@command(
    topic("topic", "records to keep"),
    argument("folder", "the archive"),
    argument(
        "--date", "replace only this UTC date of arrival", type=date.fromisoformat
    ),
    *OUTPUT_ARGS,
)
def archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add a topic's new records to a date-partitioned archive and return its manifest."""
    archive_records(args.topic.read(spark), args.folder, args.date)
    manifest_df = manifest(read_archive(spark, args.folder))
    return (
        manifest_df.filter(manifest_df.arrival_date == args.date)
        if args.date
        else manifest_df
    )


@command(
    EVENTS_ARG,
    argument("table", "folder of the daily table"),
    argument(
        "--through",
        "last complete UTC date (default: yesterday)",
        type=date.fromisoformat,
    ),
)
def daily_insights(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new arrival dates into the daily per-endpoint insights table."""
    events = read_folder(spark, args.events, SCHEMAS["access_events"])
    for day in DailyInsights(spark, args.table).catch_up(
        events, args.through or _utc_today() - DAY
    ):
        print(f"loaded {day}")


@command(
    EVENTS_ARG,
    argument("views", "folder of the serving view"),
    argument(
        "--cutoff",
        "UTC date before which it ends (default: today)",
        type=date.fromisoformat,
    ),
)
def batch_view(spark: SparkSession, args: Namespace) -> None:
    """Publish the nightly batch layer of the serving view."""
    events = read_folder(spark, args.events, SCHEMAS["access_events"])
    ServingView(spark, args.views).publish_batch_view(
        events, args.cutoff or _utc_today()
    )


@command(
    topic("topic", "window results"),
    argument(
        "--last",
        "results to summarise",
        type=positive,
        default=summaries.RECENT_RESULTS,
    ),
)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Print key metrics, the endpoint ranking and a table of the latest published results."""
    recent_results = summaries.get_recent_results(args.topic.read(spark), args.last)
    for panel in (
        summaries.key_figures,
        summaries.endpoint_ranking,
        summaries.newest_first,
    ):
        panel(recent_results).show(args.last, truncate=False)


@command(
    argument("path", "CSV file of saved results, or a folder of them"),
    flag(
        "--by-header", "the files have another layout; find endpoint and count by name"
    ),
    *OUTPUT_ARGS,
)
def csv_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sum the counts per endpoint in saved CSV result files."""
    if args.by_header:
        results = read_csv_with_header(spark, args.path)
    else:
        results = parse_result_lines(read_csv_lines(spark, args.path))
    return summaries.endpoint_totals(results).orderBy("total", ascending=False)


@command(
    argument(
        "name", "one of: %(choices)s", choices=sorted(all_plans()), metavar="name"
    ),
    argument("data_dir", "folder of the stored tables"),
    *OUTPUT_ARGS,
)
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined report on the stored tables."""
    return all_plans()[args.name](spark, args.data_dir)
