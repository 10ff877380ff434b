"""Schemas and readers for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_FIELDS = (
    "event_time",
    "http_method",
    "endpoint",
    "status_code",
    "latency_ms",
    "client_ip",
)

# Sort keys for arrival order. Access events with the same record_id are exact duplicates.
ARRIVAL_ORDER = ("arrived_at", "record_id")
TOPIC_ORDER = ("arrived_at", "topic_partition", "topic_offset")
LOG_ORDER = ("closed_at", "log_file", "line_no")

TOPIC_SCHEMA = (
    "topic_partition bigint, topic_offset bigint, arrived_at timestamp, payload binary"
)

SCHEMAS = {
    "access_events": (
        "record_id bigint, arrived_at timestamp, event_time timestamp, http_method string,"
        " endpoint string, status_code int, latency_ms int, client_ip string"
    ),
    "app_log_lines": "log_file string, line_no bigint, closed_at timestamp, line_text string",
    "counter_events": (
        "record_id bigint, arrived_at timestamp, endpoint string, event_ms bigint, hit_count bigint"
    ),
    "endpoint_categories": "endpoint string, category string",
    "event_topic": TOPIC_SCHEMA,
    "insight_cells": (
        "row_key string, col_family string, qualifier string, written_at timestamp,"
        " cell_value string"
    ),
    "result_csv_lines": "csv_file string, line_no bigint, line_text string",
    "result_topic": TOPIC_SCHEMA,
}

# Business category of each standard shop endpoint, for sites without their own dimension table.
DEFAULT_CATEGORIES = {
    "/login": "autenticacao",
    "/produtos": "catalogo",
    "/carrinho": "carrinho",
    "/checkout": "vendas",
    "/usuarios": "conta",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but return a stream whose first batch is the entire table."""
    # A streaming source cannot point to a single file, but it accepts a glob that matches one.
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        f"{data_dir}/{name}[.]parquet"
    )


def read_payloads(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read a stored topic with enough partitions to parse it in parallel.

    Parsing a record costs far more than shuffling it, so a topic with too few input splits to use
    half the cores is repartitioned across all of them.
    """
    records = read_table(spark, data_dir, topic)
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * records.rdd.getNumPartitions() >= parallelism:
        return records
    return records.repartition(parallelism, "topic_partition", "topic_offset")


def default_categories(spark: SparkSession) -> DataFrame:
    """Return the built-in endpoint dimension as an inline table, so Spark knows its size."""
    rows = ", ".join(
        f"('{path}', '{category}')" for path, category in DEFAULT_CATEGORIES.items()
    )
    return spark.sql(f"VALUES {rows} AS categories(endpoint, category)")
