"""Approximate reports that trade some accuracy for bounded memory or storage.

The reference query after each plan computes the exact values that the tests use to measure the
approximation error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import sketches
from footfall.plans import plain_sql as sql
from footfall.sources.folders import materialize, read_folder
from footfall.sources.tables import read_table
from footfall.streaming import monitoring
from footfall.streaming.replay import replay_to_scratch


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall distinct clients per endpoint from materialized daily sketches."""
    daily_sketches = sketches.build_daily_client_sketches(
        read_table(spark, data_dir, "access_events")
    )
    return sketches.estimate_distinct_clients(
        materialize(daily_sketches, "client-sketches")
    )


EXACT_ENDPOINT_CLIENTS_SQL = f"""
WITH {sql.ACCESS_CTES}
SELECT if(grouping(event_date) = 1, 'all', 'day') AS grain, endpoint, event_date,
       count(*) AS requests, count(DISTINCT client_ip) AS clients
FROM (SELECT *, event_time::DATE AS event_date FROM attributed)
GROUP BY endpoint, ROLLUP (event_date)
"""


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per category and day."""
    events = read_table(spark, data_dir, "access_events")
    categories = read_table(spark, data_dir, "endpoint_categories")
    return sketches.estimate_daily_latency_quantiles(events, categories)


SORTED_DAILY_LATENCIES_SQL = f"""
WITH {sql.ACCESS_CTES}
SELECT category, event_time::DATE AS event_date, list(latency_ms ORDER BY latency_ms) AS sorted_ms
FROM timed LEFT JOIN endpoint_categories USING (endpoint) WHERE latency_ms IS NOT NULL GROUP BY ALL
"""


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (client, endpoint) pairs that dominate traffic without counting every pair."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "access_events"))


APPROX_HEAVY_HITTERS_SQL = """
SELECT client_ip, endpoint, count(*) AS requests, (sum(requests) OVER ())::BIGINT AS total_requests
FROM access_events WHERE client_ip IS NOT NULL AND endpoint IS NOT NULL
GROUP BY client_ip, endpoint QUALIFY requests * 500 > total_requests
"""


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of clients shared by each pair of business categories."""
    events = read_table(spark, data_dir, "access_events")
    return sketches.estimate_audience_overlap(
        events, read_table(spark, data_dir, "endpoint_categories")
    )


CATEGORY_AUDIENCES_SQL = """
SELECT category, list(DISTINCT client_ip) AS clients
FROM access_events JOIN endpoint_categories USING (endpoint)
WHERE client_ip IS NOT NULL GROUP BY category
"""


def stream_approx_window_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site-wide requests and estimate distinct clients for each closed streaming window."""
    events = read_table(spark, data_dir, "access_events")
    projected = events.drop("http_method", "status_code", "latency_ms")
    output_path = replay_to_scratch(
        projected, "window-audience", monitoring.start_window_audience
    )
    return read_folder(spark, output_path, monitoring.AUDIENCE_SCHEMA)


EXACT_WINDOW_CLIENTS_SQL = f"""
WITH {sql.ACCESS_CTES}, {sql.counted("attributed", sql.epoch_millis("event_time"))}
SELECT end_ms, count(*) AS requests, count(DISTINCT client_ip) AS clients
FROM counted GROUP BY end_ms
"""


def weighted_log_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all server errors and a weighted, deterministic 5% sample of the other events."""
    return sketches.weighted_sample(
        read_table(spark, data_dir, "access_events").drop("arrived_at")
    )


DELIVERIES_BY_PART_SQL = f"""
WITH {sql.ACCESS_CTES}
SELECT coalesce(status_code >= 500, false) AS failed, list(DISTINCT record_id) AS deliveries
FROM access GROUP BY failed, GROUPING SETS ((), endpoint, arrived_at::DATE)
"""
