"""Abuse reports: duplicate events, rate limit breaches, brute-force sign-ins and path scanning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import abuse
from footfall.plans import plain_sql as sql
from footfall.sources.folders import read_folder
from footfall.sources.tables import ARRIVAL_ORDER, SCHEMAS, read_table
from footfall.streaming import arrivals
from footfall.streaming.replay import replay_to_scratch


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, dropping events resent within ten minutes."""
    events = read_table(spark, data_dir, "access_events")
    output_path = replay_to_scratch(
        events, "deduplicated", arrivals.start_deduplication
    )
    return read_folder(spark, output_path, SCHEMAS["access_events"])


STREAM_DEDUP_EVENTS_SQL = f"""
WITH {sql.ACCESS_CTES}
FROM (SELECT DISTINCT * FROM access)
QUALIFY coalesce(arrived_at > INTERVAL 10 MINUTE + lag(arrived_at) OVER (
    PARTITION BY event_time, http_method, endpoint, status_code, latency_ms, client_ip
    ORDER BY arrived_at, record_id), true)
"""


def stream_rate_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed requests that exceed the per-client limit of 30 per rolling minute."""
    events = read_table(spark, data_dir, "access_events").select(
        *ARRIVAL_ORDER, "client_ip"
    )
    output_path = replay_to_scratch(events, "rate-limit", arrivals.start_rate_limit)
    return read_folder(spark, output_path, arrivals.BREACH_SCHEMA)


STREAM_RATE_LIMIT_BREACHES_SQL = f"""
WITH {sql.ACCESS_CTES}
SELECT record_id, client_ip, arrived_at,
       row_number() OVER (PARTITION BY client_ip ORDER BY arrived_at, record_id)
       - count(*) OVER (PARTITION BY client_ip ORDER BY arrived_at
                        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 60 SECOND PRECEDING)
           AS recent_requests
FROM (SELECT DISTINCT * FROM access WHERE client_ip IS NOT NULL)
QUALIFY recent_requests > 30
"""


def failed_sign_in_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clients brute-forcing passwords and report whether a later sign-in succeeded."""
    return abuse.detect_brute_force_clients(
        read_table(spark, data_dir, "access_events")
    )


FAILED_SIGN_IN_BURSTS_SQL = f"""
WITH {sql.ACCESS_CTES},
attempts AS (SELECT DISTINCT * FROM attributed WHERE endpoint = '/id/sign-in'),
flagged AS (
    SELECT client_ip, min(event_time) FILTER (burst >= 10) AS flagged_at,
           max(burst) AS peak_failures, count(*) AS failures
    FROM (SELECT *, count(*) OVER (PARTITION BY client_ip ORDER BY event_time
                                   RANGE INTERVAL 5 MINUTE PRECEDING) AS burst
          FROM attempts WHERE status_code = 401)
    GROUP BY client_ip HAVING peak_failures >= 10)
SELECT *, (SELECT min(event_time) FROM attempts
           WHERE attempts.client_ip = flagged.client_ip AND status_code BETWEEN 200 AND 299
               AND event_time > flagged_at) AS success_at
FROM flagged
"""


def scanner_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups of clients that probe the same non-existent paths."""
    events = read_table(spark, data_dir, "access_events")
    return abuse.detect_scanner_groups(
        events, read_table(spark, data_dir, "endpoint_categories")
    )


SCANNER_RINGS_SQL = """
WITH RECURSIVE probes AS (
    SELECT DISTINCT client_ip, endpoint
    FROM access_events ANTI JOIN endpoint_categories USING (endpoint)
    WHERE status_code = 404 AND client_ip IS NOT NULL AND endpoint IS NOT NULL),
links AS (
    SELECT DISTINCT one.client_ip AS src, other.client_ip AS dst
    FROM probes one JOIN probes other USING (endpoint)),
connected (client_ip, peer) AS (
    FROM links UNION SELECT client_ip, dst FROM connected JOIN links ON src = peer),
members AS (SELECT client_ip, min(peer) AS ring FROM connected GROUP BY client_ip),
rings AS (
    SELECT ring, count(DISTINCT client_ip) AS ring_clients, count(DISTINCT endpoint) AS ring_paths
    FROM members JOIN probes USING (client_ip) GROUP BY ring)
FROM members JOIN rings USING (ring) WHERE ring_clients >= 2
"""
