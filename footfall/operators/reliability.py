"""Incidents, error budgets, outages and retries.

Window functions partitioned by category or endpoint run over time buckets rather than events, so
partition size depends on the time range and not on traffic volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, unix_date

from footfall.functions.aggregates import aliased_columns
from footfall.functions.http import SERVER_ERROR, SUCCESS
from footfall.functions.times import to_micros, time_bucket_start, utc_date
from footfall.operators.events import (
    filter_traffic_events,
    filter_not_null,
    with_category,
)
from footfall.operators.joins import join_lookup
from footfall.operators.sequences import forward_asof_join

_REQUEST_ERROR_AGGS = {
    "requests": "count(*)",
    "errors_5xx": f"count_if({SERVER_ERROR})",
}


def _categorise_events(events: DataFrame, categories: DataFrame) -> DataFrame:
    return with_category(
        filter_not_null(filter_traffic_events(events), "event_time"), categories
    )


def detect_incidents(
    events: DataFrame,
    categories: DataFrame,
    bucket_size: timedelta = timedelta(minutes=5),
    min_errors: int = 2,
    min_percent: int = 20,
) -> DataFrame:
    """Merge each category's consecutive time buckets with high server error rates into incidents."""
    bucketed = _categorise_events(events, categories).withColumn(
        "slot", time_bucket_start("event_time", bucket_size)
    )
    # Gaps and islands: bucket start minus row number times bucket size is constant within a run.
    row_number = "row_number() OVER (PARTITION BY category ORDER BY slot)"
    over_run = "OVER (PARTITION BY category, run)"
    incident_buckets = (
        bucketed.groupBy("category", "slot")
        .agg(*aliased_columns(**_REQUEST_ERROR_AGGS))
        .filter(f"errors_5xx >= {max(min_errors, 1)}")
        .filter(f"errors_5xx * 100 >= requests * {min_percent}")
        .selectExpr(
            "*", f"unix_micros(slot) - {row_number} * {to_micros(bucket_size)}L AS run"
        )
        .selectExpr(
            "category",
            "slot",
            f"min(slot) {over_run} AS started_at",
            f"timestamp_micros(max(unix_micros(slot)) {over_run} + {to_micros(bucket_size)}) AS ended_at",
            f"sum(requests) {over_run} AS requests",
        )
    )
    errors = bucketed.filter(SERVER_ERROR).select("category", "slot", "endpoint")
    return (
        join_lookup(
            errors.groupBy(*errors.columns).count(),
            incident_buckets,
            ["category", "slot"],
        )
        .groupBy("category", "started_at", "ended_at", "requests")
        .agg(
            *aliased_columns(
                errors_5xx="sum(count)", failing_endpoints="count(DISTINCT endpoint)"
            )
        )
    )


def compute_error_budget(
    events: DataFrame,
    categories: DataFrame,
    allowed_error_rate: float = 0.01,
    days: int = 7,
) -> DataFrame:
    """Compute each category's daily availability and error budget usage over trailing ``days``."""
    trailing_window = Window.partitionBy("category").orderBy(unix_date("event_date"))
    trailing_window = trailing_window.rangeBetween(1 - days, 0)
    budget = F.sum("requests").over(trailing_window) * allowed_error_rate
    return (
        _categorise_events(events, categories)
        .groupBy("category", utc_date("event_time").alias("event_date"))
        .agg(*aliased_columns(**_REQUEST_ERROR_AGGS))
        .selectExpr("*", "(requests - errors_5xx) / requests AS availability")
        .withColumn("budget_used", F.sum("errors_5xx").over(trailing_window) / budget)
    )


def find_traffic_gaps(
    events: DataFrame,
    categories: DataFrame,
    threshold: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Find gaps longer than ``threshold`` between requests to each endpoint in ``categories``.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last
    timestamps are needed.
    """
    endpoint_window = Window.partitionBy("endpoint").orderBy("silent_to")
    gap_us = "(unix_micros(silent_to) - unix_micros(silent_from))"
    return (
        filter_not_null(events, "event_time")
        .join(categories, "endpoint")
        .groupBy("endpoint", "category", time_bucket_start("event_time", threshold))
        .agg(
            *aliased_columns(
                silent_to="min(event_time)", last_request="max(event_time)"
            )
        )
        .withColumn("silent_from", lag("last_request").over(endpoint_window))
        .filter(f"{gap_us} > {to_micros(threshold)}")
        .selectExpr(
            "endpoint",
            "category",
            "silent_from",
            "silent_to",
            f"{gap_us} div 1000000 AS silent_s",
        )
    )


def retries(
    events: DataFrame, max_wait: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Compute retry and recovery metrics for each endpoint's server errors.

    A retry is the same request repeated within ``max_wait``. Any request can be the retry of an
    earlier failure, so failures appear on both sides of the as-of join.
    """
    request_key = ["client_ip", "http_method", "endpoint"]
    columns = (*request_key, "event_time", "status_code")
    join_sides = (
        f"explode(if({SERVER_ERROR}, array(true, false), array(true))) AS is_answer"
    )
    requests = filter_not_null(events, *columns).selectExpr(
        "record_id", *columns, join_sides
    )
    is_retried = f"wait_us <= {to_micros(max_wait)}"
    metrics = aliased_columns(
        failures="count(*)",
        retried=f"count_if({is_retried})",
        recovered=f"count_if({is_retried} AND {SUCCESS})",
        avg_wait_s=f"avg(wait_us) FILTER (WHERE {is_retried}) / 1e6",
    )
    wait_us = "unix_micros(answer.event_time) - unix_micros(event_time) AS wait_us"
    return (
        forward_asof_join(requests, request_key, ["status_code"])
        .selectExpr("endpoint", "answer.status_code", wait_us)
        .groupBy("endpoint")
        .agg(*metrics)
    )
