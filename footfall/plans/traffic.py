"""Traffic reports by endpoint, category, route, hour and network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import insights
from footfall.operators.events import filter_traffic_events, with_category
from footfall.plans import plain_sql as sql
from footfall.sources.tables import read_table


def enrich_events_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the business category to events with an endpoint and status code (null if unmatched)."""
    events = filter_traffic_events(read_table(spark, data_dir, "access_events")).drop(
        "arrived_at"
    )
    return with_category(events, read_table(spark, data_dir, "endpoint_categories"))


ENRICH_EVENTS_WITH_CATEGORY_SQL = f"""
WITH {sql.ACCESS_CTES}
SELECT * EXCLUDE (arrived_at) FROM answered LEFT JOIN endpoint_categories USING (endpoint)
"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests by status class at the site, category, endpoint and method grains."""
    events = read_table(spark, data_dir, "access_events")
    return insights.traffic_by_grain(
        events, read_table(spark, data_dir, "endpoint_categories")
    )


TRAFFIC_ROLLUP_SQL = f"""
WITH {sql.ACCESS_CTES}
SELECT CASE grouping(category, endpoint, http_method)
           WHEN 0 THEN 'method' WHEN 1 THEN 'endpoint' WHEN 3 THEN 'category' ELSE 'site'
       END AS grain,
       category, endpoint, http_method, count(*) AS requests,
       count(*) FILTER (status_code BETWEEN 200 AND 299) AS status_2xx,
       count(*) FILTER (status_code BETWEEN 300 AND 399) AS status_3xx,
       count(*) FILTER (status_code BETWEEN 400 AND 499) AS status_4xx,
       count(*) FILTER (status_code >= 500) AS errors_5xx,
       count(*) FILTER (status_code < 200) AS status_other, avg(latency_ms) AS avg_latency_ms
FROM answered LEFT JOIN endpoint_categories USING (endpoint)
GROUP BY ROLLUP (category, endpoint, http_method) HAVING requests > 0
"""


def hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly endpoint insights with the same hour of the previous day."""
    return insights.hourly_insights(read_table(spark, data_dir, "access_events"))


HOURLY_HEALTH_SQL = f"""
WITH {sql.ACCESS_CTES},
hourly AS (
    SELECT endpoint, date_trunc('hour', event_time) AS hour_start, count(*) AS requests,
           avg(latency_ms) AS avg_latency_ms, avg((status_code >= 400)::INT) * 100 AS error_rate_pct
    FROM answered WHERE event_time IS NOT NULL GROUP BY ALL)
SELECT later.*, coalesce(earlier.requests, 0) AS prior_requests,
       earlier.avg_latency_ms AS prior_avg_latency_ms,
       earlier.error_rate_pct AS prior_error_rate_pct
FROM hourly later LEFT JOIN hourly earlier ON earlier.endpoint = later.endpoint
    AND earlier.hour_start = later.hour_start - INTERVAL 24 HOUR
"""


def route_template_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute insights per route template, normalising IDs, query strings, case and slashes."""
    return insights.route_insights(read_table(spark, data_dir, "access_events"))


ROUTE_TEMPLATE_INSIGHTS_SQL = f"""
WITH {sql.ACCESS_CTES},
paths AS (
    SELECT *, translate(trim(regexp_extract(endpoint, '^[^?#]*'), ' '),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS path
    FROM answered)
SELECT '/' || coalesce(array_to_string(
           [CASE WHEN regexp_full_match(part, '[0-9]+') THEN '{{id}}' ELSE part END
            FOR part IN string_split(path, '/') IF part <> ''], '/'), '') AS route,
       count(DISTINCT endpoint) AS endpoints, count(*) AS requests,
       count(*) FILTER (status_code >= 500) AS errors_5xx, avg(latency_ms) AS avg_latency_ms
FROM paths GROUP BY route
"""


def dimension_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find endpoints missing from the category dimension, and dimension rows with no traffic."""
    events = read_table(spark, data_dir, "access_events")
    return insights.audit_endpoint_dimension(
        events, read_table(spark, data_dir, "endpoint_categories")
    )


DIMENSION_COVERAGE_SQL = f"""
WITH {sql.ACCESS_CTES}
SELECT endpoint, 'unlisted' AS finding, NULL AS category, count(*) AS requests,
       max(event_time) AS last_seen
FROM answered ANTI JOIN endpoint_categories USING (endpoint) GROUP BY endpoint
UNION ALL
SELECT endpoint, 'unused', category, 0, NULL
FROM endpoint_categories ANTI JOIN answered USING (endpoint)
"""


def subnet_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and errors by client subnet."""
    return insights.network_insights(read_table(spark, data_dir, "access_events"))


SUBNET_TRAFFIC_SQL = f"""
WITH {sql.ACCESS_CTES}
SELECT CASE WHEN len(octets) = 4 AND list_has_all([n::VARCHAR FOR n IN range(256)], octets)
            THEN array_to_string(octets[1:3], '.') || '.0/24' ELSE 'other' END AS network,
       count(DISTINCT client_ip) AS clients, count(*) AS requests,
       count(*) FILTER (status_code >= 400) AS errors_4xx_5xx, avg(latency_ms) AS avg_latency_ms
FROM (SELECT *, string_split(client_ip, '.') AS octets FROM answered) GROUP BY network
"""
