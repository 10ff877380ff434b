"""Traffic, latency and error metrics per endpoint and at other grains.

Events are always aggregated before the dimension table is joined, so a high-traffic endpoint
contributes only one row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from footfall.functions.aggregates import (
    Measure,
    partial_aggregates,
    merge_aggregates,
    aliased_columns,
)
from footfall.functions.http import (
    ANY_ERROR,
    SERVER_ERROR,
    client_network,
    route_template,
)
from footfall.functions.times import DAY, HOUR, to_micros, time_bucket_start
from footfall.operators.events import (
    filter_traffic_events,
    filter_not_null,
    with_category,
)

TRAFFIC_MEASURES = (
    Measure("requests", "count(*)"),
    Measure("latency_sum", "sum(latency_ms)"),
    Measure("latency_samples", "count(latency_ms)"),
    Measure("errors_5xx", f"count_if({SERVER_ERROR})"),
    Measure("errors_4xx_5xx", f"count_if({ANY_ERROR})"),
    Measure("last_seen", "max(event_time)", merge="max"),
)
TOTALS_SCHEMA = (
    "requests bigint, latency_sum bigint, latency_samples bigint, errors_5xx bigint,"
    " errors_4xx_5xx bigint, last_seen timestamp"
)
INSIGHTS_SCHEMA = (
    "endpoint string, category string, requests bigint, avg_latency_ms double, errors_5xx bigint,"
    " errors_4xx_5xx bigint, last_seen timestamp, error_rate_pct double"
)

MEAN_LATENCY = "try_divide(latency_sum, latency_samples)"
# Dividing first affects rounding: 23 / 160 * 100 rounds to 14.37, but 2300 / 160 to 14.38.
ERROR_RATE = "errors_4xx_5xx / requests * 100"

_STATUS_CLASSES = (
    Measure("status_2xx", "count_if(status_code BETWEEN 200 AND 299)"),
    Measure("status_3xx", "count_if(status_code BETWEEN 300 AND 399)"),
    Measure("status_4xx", "count_if(status_code BETWEEN 400 AND 499)"),
    Measure("status_other", "count_if(status_code < 200)"),
)


def traffic_totals(events: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate traffic events by ``keys`` into the mergeable ``TRAFFIC_MEASURES``."""
    return (
        filter_traffic_events(events)
        .groupBy(*keys)
        .agg(*partial_aggregates(TRAFFIC_MEASURES))
    )


def insights_from_totals(totals: DataFrame) -> DataFrame:
    """Convert each endpoint's totals and category to a row of ``INSIGHTS_SCHEMA``."""
    return totals.selectExpr(
        "endpoint",
        "category",
        "requests",
        f"round({MEAN_LATENCY}, 2) AS avg_latency_ms",
        "errors_5xx",
        "errors_4xx_5xx",
        "last_seen",
        f"round({ERROR_RATE}, 2) AS error_rate_pct",
    )


def endpoint_insights(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each endpoint's category, request count, mean latency, errors and last seen time."""
    return insights_from_totals(
        with_category(traffic_totals(events, "endpoint"), categories)
    )


def traffic_by_grain(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Roll up requests by status class at the method, endpoint, category and site grains."""
    measures = (*TRAFFIC_MEASURES, *_STATUS_CLASSES)
    method_totals = (
        filter_traffic_events(events)
        .groupBy("endpoint", "http_method")
        .agg(*partial_aggregates(measures))
    )
    grain_expr = (
        "elt(bit_count(grouping_id()) + 1, 'method', 'endpoint', 'category', 'site')"
    )
    return (
        with_category(method_totals, categories)
        .rollup("category", "endpoint", "http_method")
        .agg(*aliased_columns(grain=grain_expr), *merge_aggregates(measures))
        .selectExpr(
            "grain",
            "category",
            "endpoint",
            "http_method",
            "requests",
            "status_2xx",
            "status_3xx",
            "status_4xx",
            "errors_5xx",
            "status_other",
            f"{MEAN_LATENCY} AS avg_latency_ms",
        )
    )


def hourly_insights(events: DataFrame) -> DataFrame:
    """Compute hourly metrics per endpoint, alongside those for the same hour the day before."""
    hour_start = time_bucket_start("event_time", HOUR).alias("hour_start")
    hourly_metrics = traffic_totals(
        filter_not_null(events, "event_time"), "endpoint", hour_start
    ).selectExpr(
        "endpoint",
        "hour_start",
        "requests",
        f"{MEAN_LATENCY} AS avg_latency_ms",
        f"{ERROR_RATE} AS error_rate_pct",
    )
    prior_day_window = (
        Window.partitionBy("endpoint")
        .orderBy(unix_micros("hour_start"))
        .rangeBetween(-to_micros(DAY), -to_micros(DAY))
    )
    metric_names = ("requests", "avg_latency_ms", "error_rate_pct")
    prior_columns = {
        f"prior_{name}": F.max(name).over(prior_day_window) for name in metric_names
    }
    return hourly_metrics.withColumns(prior_columns).fillna({"prior_requests": 0})


def route_insights(events: DataFrame) -> DataFrame:
    """Compute metrics per route. Each distinct path is normalized once, not once per request."""
    return (
        traffic_totals(events, "endpoint")
        .groupBy(route_template("endpoint").alias("route"))
        .agg(
            *aliased_columns(endpoints="count(*)"), *merge_aggregates(TRAFFIC_MEASURES)
        )
        .selectExpr(
            "route",
            "endpoints",
            "requests",
            "errors_5xx",
            f"{MEAN_LATENCY} AS avg_latency_ms",
        )
    )


def network_insights(events: DataFrame) -> DataFrame:
    """Compute metrics per /24 client subnet."""
    return (
        traffic_totals(events, "client_ip")
        .groupBy(client_network("client_ip").alias("network"))
        .agg(
            *aliased_columns(clients="count(client_ip)"),
            *merge_aggregates(TRAFFIC_MEASURES),
        )
        .selectExpr(
            "network",
            "clients",
            "requests",
            "errors_4xx_5xx",
            f"{MEAN_LATENCY} AS avg_latency_ms",
        )
    )


def audit_endpoint_dimension(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Find endpoints missing from the dimension (``unlisted``) or with no traffic (``unused``)."""
    return (
        traffic_totals(events, "endpoint")
        .join(
            categories.selectExpr("endpoint", "category", "true AS listed"),
            "endpoint",
            "full",
        )
        .filter("requests IS NULL OR listed IS NULL")
        .selectExpr(
            "endpoint",
            "if(listed, 'unused', 'unlisted') AS finding",
            "category",
            "coalesce(requests, 0) AS requests",
            "last_seen",
        )
    )
