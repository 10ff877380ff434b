"""Service health reports: latency, load, incidents and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import latency, reliability
from footfall.plans import plain_sql as sql
from footfall.sources.tables import read_table


def endpoint_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail latency per endpoint, which the mean does not capture."""
    return latency.endpoint_percentiles(read_table(spark, data_dir, "access_events"))


ENDPOINT_LATENCY_PERCENTILES_SQL = f"""
WITH {sql.ACCESS_CTES}
SELECT endpoint, len(sorted_ms) AS samples, sorted_ms[(samples * 50 + 99) // 100] AS p50_ms,
       sorted_ms[(samples * 95 + 99) // 100] AS p95_ms,
       sorted_ms[(samples * 99 + 99) // 100] AS p99_ms, sorted_ms[samples] AS max_ms
FROM (SELECT endpoint, list(latency_ms ORDER BY latency_ms) AS sorted_ms
      FROM answered WHERE latency_ms IS NOT NULL GROUP BY endpoint)
"""


def latency_anomaly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which an endpoint's latency was unusually high relative to its baseline."""
    return latency.detect_slow_hours(read_table(spark, data_dir, "access_events"))


LATENCY_ANOMALY_HOURS_SQL = f"""
WITH {sql.ACCESS_CTES},
hourly AS (
    SELECT endpoint, date_trunc('hour', event_time) AS hour_start, count(*) AS samples,
           median(latency_ms::DOUBLE) AS median_ms
    FROM timed WHERE latency_ms IS NOT NULL GROUP BY ALL),
normals AS (SELECT *, median(median_ms) OVER (PARTITION BY endpoint) AS normal_ms FROM hourly)
SELECT *, median(abs(median_ms - normal_ms)) OVER (PARTITION BY endpoint) AS spread_ms
FROM normals QUALIFY spread_ms > 0 AND median_ms > normal_ms + 5 * spread_ms
"""


def slowest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest requests per endpoint."""
    return latency.slowest_per_endpoint(read_table(spark, data_dir, "access_events"))


SLOWEST_REQUESTS_SQL = f"""
WITH {sql.ACCESS_CTES}
SELECT endpoint,
       (row_number() OVER (PARTITION BY endpoint ORDER BY latency_ms DESC, record_id))::INT
           AS place,
       record_id, latency_ms, event_time, status_code, client_ip
FROM (SELECT DISTINCT * FROM access WHERE endpoint IS NOT NULL AND latency_ms IS NOT NULL)
QUALIFY place <= 10
"""


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent requests per hour."""
    return latency.hourly_peak_concurrency(read_table(spark, data_dir, "access_events"))


PEAK_CONCURRENCY_SQL = f"""
WITH {sql.ACCESS_CTES},
flights AS (
    SELECT DISTINCT record_id, event_time AS began,
           event_time + to_milliseconds(latency_ms) AS ended
    FROM access WHERE event_time IS NOT NULL AND latency_ms > 0),
loads AS (
    SELECT moment AS began, (sum(change) OVER (ORDER BY moment))::BIGINT AS in_flight
    FROM (SELECT began AS moment, 1 AS change FROM flights UNION ALL SELECT ended, -1 FROM flights)
    QUALIFY change = 1)
SELECT date_trunc('hour', began) AS hour_start, count(*) AS started,
       max(in_flight) AS peak_in_flight, first(began ORDER BY in_flight DESC, began) AS peak_at
FROM loads GROUP BY hour_start
"""


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of elevated server errors per category, with their start, end and size."""
    events = read_table(spark, data_dir, "access_events")
    return reliability.detect_incidents(
        events, read_table(spark, data_dir, "endpoint_categories")
    )


ERROR_INCIDENTS_SQL = f"""
WITH {sql.ACCESS_CTES},
bad AS (
    SELECT category, time_bucket(INTERVAL 5 MINUTE, event_time) AS slot, count(*) AS events,
           list(endpoint) FILTER (status_code >= 500) AS failed
    FROM answered LEFT JOIN endpoint_categories USING (endpoint) WHERE event_time IS NOT NULL
    GROUP BY ALL HAVING len(failed) >= 2 AND 5 * len(failed) >= events),
marked AS (
    SELECT *, lag(slot) OVER (PARTITION BY category ORDER BY slot)
              IS DISTINCT FROM slot - INTERVAL 5 MINUTE AS opens
    FROM bad)
SELECT category, min(slot) AS started_at, max(slot) + INTERVAL 5 MINUTE AS ended_at,
       sum(events)::BIGINT AS requests, sum(len(failed))::BIGINT AS errors_5xx,
       len(list_distinct(flatten(list(failed)))) AS failing_endpoints
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY category ORDER BY slot) AS incident FROM marked)
GROUP BY category, incident
"""


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily availability and rolling seven-day usage of a 1% error budget per category."""
    events = read_table(spark, data_dir, "access_events")
    return reliability.compute_error_budget(
        events, read_table(spark, data_dir, "endpoint_categories")
    )


ERROR_BUDGET_BURN_SQL = f"""
WITH {sql.ACCESS_CTES}
SELECT *, (requests - errors_5xx) / requests AS availability,
       sum(errors_5xx) OVER recent / (sum(requests) OVER recent / 100) AS budget_used
FROM (SELECT category, event_time::DATE AS event_date, count(*) AS requests,
             count(*) FILTER (status_code >= 500) AS errors_5xx
      FROM answered LEFT JOIN endpoint_categories USING (endpoint)
      WHERE event_time IS NOT NULL GROUP BY ALL)
WINDOW recent AS (PARTITION BY category ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING)
"""


def endpoint_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long traffic gaps for categorized endpoints, which windowed counts cannot show."""
    events = read_table(spark, data_dir, "access_events")
    return reliability.find_traffic_gaps(
        events, read_table(spark, data_dir, "endpoint_categories")
    )


ENDPOINT_SILENCES_SQL = f"""
WITH {sql.ACCESS_CTES}
SELECT endpoint, category,
       lag(event_time) OVER (PARTITION BY endpoint ORDER BY event_time) AS silent_from,
       event_time AS silent_to, (epoch_us(silent_to) - epoch_us(silent_from)) // 1000000 AS silent_s
FROM timed JOIN endpoint_categories USING (endpoint)
QUALIFY silent_to > silent_from + INTERVAL 15 MINUTE
"""


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count server errors, client retries and successful retries per endpoint."""
    return reliability.retries(read_table(spark, data_dir, "access_events"))


RETRY_OUTCOMES_SQL = f"""
WITH {sql.ACCESS_CTES},
calls AS (
    SELECT DISTINCT * FROM attributed WHERE http_method IS NOT NULL AND status_code IS NOT NULL),
outcomes AS (
    SELECT failure.endpoint, retry.status_code,
           (epoch_us(retry.event_time) - epoch_us(failure.event_time)) / 1e6 AS wait_s
    FROM calls failure LEFT JOIN calls retry
        ON retry.client_ip = failure.client_ip AND retry.http_method = failure.http_method
        AND retry.endpoint = failure.endpoint AND retry.event_time > failure.event_time
        AND retry.event_time <= failure.event_time + INTERVAL 60 SECOND
    WHERE failure.status_code >= 500
    QUALIFY row_number() OVER (PARTITION BY failure.record_id
                               ORDER BY retry.event_time, retry.record_id) = 1)
SELECT endpoint, count(*) AS failures, count(wait_s) AS retried,
       count(*) FILTER (status_code BETWEEN 200 AND 399) AS recovered, avg(wait_s) AS avg_wait_s
FROM outcomes GROUP BY endpoint
"""
