"""Latency analysis: percentiles, slow hours, slowest requests and peak concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, median, timestamp_micros

from footfall.functions.aggregates import aliased_columns
from footfall.functions.times import HOUR, time_bucket_start
from footfall.operators.events import filter_traffic_events, filter_not_null
from footfall.operators.quantiles import (
    compute_cumulative_counts,
    median_expr,
    percentile_expr,
)
from footfall.operators.ranking import top_n_per_group
from footfall.operators.sequences import count_open_intervals


def endpoint_percentiles(events: DataFrame) -> DataFrame:
    """Compute the exact p50, p95, p99 and maximum latency per endpoint."""
    aggregates = aliased_columns(
        samples="sum(occurrences)",
        **{
            f"p{percent}_ms": percentile_expr("latency_ms", percent)
            for percent in (50, 95, 99)
        },
        max_ms="max(latency_ms)",
    )
    latency_events = filter_not_null(filter_traffic_events(events), "latency_ms")
    return (
        compute_cumulative_counts(latency_events, ["endpoint"], "latency_ms")
        .groupBy("endpoint")
        .agg(*aggregates)
    )


def detect_slow_hours(events: DataFrame, mad_threshold: float = 5) -> DataFrame:
    """Find hours whose median latency is over ``mad_threshold`` MADs above the endpoint's baseline.

    The baseline is the median of the endpoint's hourly medians, and the MAD is their median
    absolute deviation. Both are robust to the outliers being detected.
    """
    latency_events = filter_not_null(
        events, "endpoint", "event_time", "latency_ms"
    ).withColumn("hour_start", time_bucket_start("event_time", HOUR))
    group_keys = ["endpoint", "hour_start"]
    endpoint_window = Window.partitionBy("endpoint")
    return (
        compute_cumulative_counts(latency_events, group_keys, "latency_ms")
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                samples="sum(occurrences)", median_ms=median_expr("latency_ms")
            )
        )
        .withColumn("normal_ms", median("median_ms").over(endpoint_window))
        .withColumn(
            "spread_ms",
            median(expr("abs(median_ms - normal_ms)")).over(endpoint_window),
        )
        .filter(
            f"spread_ms > 0 AND median_ms > normal_ms + {mad_threshold} * spread_ms"
        )
    )


def slowest_per_endpoint(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` slowest requests per endpoint, breaking ties by lowest ``record_id``.

    Only the top rows of each input partition are deduplicated, which avoids shuffling the whole
    table. This is safe because a row in the global top N is also in its partition's top N.
    """
    detail_columns = (
        "record_id",
        "latency_ms",
        "event_time",
        "status_code",
        "client_ip",
    )
    order_by = "latency_ms DESC, record_id"
    partition_rank = (
        f"dense_rank() OVER (PARTITION BY endpoint, part ORDER BY {order_by})"
    )
    candidates = (
        filter_not_null(events, "endpoint", "latency_ms")
        .selectExpr("endpoint", *detail_columns, "spark_partition_id() AS part")
        .selectExpr("*", f"{partition_rank} AS place")
        .filter(f"place <= {top_n}")
        .select("endpoint", *detail_columns)
    )
    ranked = top_n_per_group(candidates.distinct(), ["endpoint"], order_by, top_n)
    return ranked.select("endpoint", "place", *detail_columns)


def hourly_peak_concurrency(events: DataFrame) -> DataFrame:
    """Find each hour's peak concurrency, measured at request starts, and when it first occurred."""
    request_intervals = (
        filter_not_null(events, "event_time")
        .filter("latency_ms > 0")
        .selectExpr(
            "record_id",
            "unix_micros(event_time) AS start_us",
            "unix_micros(event_time) + latency_ms * 1000L AS end_us",
        )
    )
    aggregates = aliased_columns(
        started="count(*)",
        peak_in_flight="max(in_flight)",
        peak_at="max_by(started_at, struct(in_flight, -start_us))",
    )
    return (
        count_open_intervals(request_intervals, [], "in_flight")
        .withColumn("started_at", timestamp_micros("start_us"))
        .groupBy(time_bucket_start("started_at", HOUR).alias("hour_start"))
        .agg(*aggregates)
    )
