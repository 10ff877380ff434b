"""Client session, purchase and navigation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import clients, navigation
from footfall.plans import plain_sql as sql
from footfall.sources.folders import read_folder
from footfall.sources.tables import read_table
from footfall.streaming import visits
from footfall.streaming.replay import replay_to_scratch

_ON_TIME_CTES = f"""{sql.ACCESS_CTES}, {sql.stamped("attributed", "event_time")},
on_time AS (
    SELECT *, (SELECT max(t) FROM stamped) - INTERVAL 1830 SECOND AS settled_before
    FROM stamped WHERE clock IS NULL OR t >= clock - INTERVAL 30 SECOND)"""


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's sessions with entry and exit endpoints, length and error count."""
    return clients.sessions(read_table(spark, data_dir, "access_events"))


CLIENT_SESSIONS_SQL = f"""
WITH {sql.ACCESS_CTES}, {sql.sessions("attributed")}
SELECT client_ip, min(event_time) AS started_at, max(event_time) AS ended_at,
       first(endpoint ORDER BY event_time, record_id) AS entry_endpoint,
       last(endpoint ORDER BY event_time, record_id) AS exit_endpoint, count(*) AS requests,
       count(DISTINCT endpoint) AS endpoints, count(*) FILTER (status_code >= 500) AS errors_5xx
FROM visits GROUP BY client_ip, visit
"""


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream and return the closed sessions."""
    events = read_table(spark, data_dir, "access_events").drop(
        "http_method", "latency_ms"
    )
    output_path = replay_to_scratch(events, "sessions", visits.start_sessions)
    return read_folder(spark, output_path, visits.SESSION_SCHEMA)


STREAM_CLIENT_SESSIONS_SQL = f"""
WITH {_ON_TIME_CTES}, {sql.sessions("on_time")}
SELECT client_ip, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS requests,
       count(*) FILTER (status_code >= 500) AS errors_5xx
FROM visits GROUP BY client_ip, visit, settled_before HAVING ended_at < settled_before
"""


def stream_abandoned_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each streamed basket addition to a payment, or mark it abandoned after 30 minutes."""
    events = read_table(spark, data_dir, "access_events").drop(
        "http_method", "latency_ms"
    )
    output_path = replay_to_scratch(events, "baskets", visits.start_basket_outcomes)
    return read_folder(spark, output_path, visits.BASKET_SCHEMA)


STREAM_ABANDONED_BASKETS_SQL = f"""
WITH {_ON_TIME_CTES}, successful AS (FROM on_time WHERE status_code BETWEEN 200 AND 399)
SELECT addition.record_id, addition.client_ip, addition.t AS added_at, min(payment.t) AS paid_at,
       paid_at IS NULL AS abandoned
FROM (FROM successful WHERE endpoint = '/basket/add' AND t < settled_before) addition
LEFT JOIN (FROM successful WHERE endpoint = '/pay/confirm') payment
    ON payment.client_ip = addition.client_ip AND payment.t > addition.t
    AND payment.t <= addition.t + INTERVAL 30 MINUTE
GROUP BY addition.record_id, addition.client_ip, addition.t
"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily clients at each funnel step, from basket addition to confirmed payment."""
    return clients.compute_funnel(read_table(spark, data_dir, "access_events"))


PURCHASE_FUNNEL_SQL = f"""
WITH RECURSIVE {sql.ACCESS_CTES},
steps AS (
    SELECT client_ip, event_time::DATE AS event_date, event_time,
           list_position({list(clients.PURCHASE_STEPS)}, endpoint) AS step_no
    FROM attributed WHERE status_code BETWEEN 200 AND 399),
reached AS (
    SELECT client_ip, event_date, step_no, min(event_time) AS reached_at
    FROM steps WHERE step_no = 1 GROUP BY ALL
    UNION ALL
    SELECT client_ip, event_date, steps.step_no, min(event_time)
    FROM reached JOIN steps USING (client_ip, event_date)
    WHERE steps.step_no = reached.step_no + 1 AND event_time > reached_at GROUP BY ALL)
SELECT event_date, step_no, {list(clients.PURCHASE_STEPS)}[step_no] AS endpoint,
       count(client_ip) AS clients,
       clients / max(clients) OVER (PARTITION BY event_date) AS conversion
FROM (SELECT DISTINCT event_date, unnest([1, 2, 3, 4]) AS step_no FROM reached)
LEFT JOIN reached USING (event_date, step_no) GROUP BY event_date, step_no
"""


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 clients per day by request count."""
    return clients.top_clients_per_day(read_table(spark, data_dir, "access_events"))


TOP_CLIENTS_SQL = f"""
WITH {sql.ACCESS_CTES}
SELECT event_date,
       (row_number() OVER (PARTITION BY event_date ORDER BY requests DESC, client_ip))::INT
           AS place,
       * EXCLUDE (event_date), requests / sum(requests) OVER (PARTITION BY event_date) AS share
FROM (SELECT event_time::DATE AS event_date, client_ip, count(*) AS requests,
             count(DISTINCT endpoint) AS endpoints,
             count(*) FILTER (status_code >= 400) AS errors_4xx_5xx
      FROM attributed GROUP BY ALL)
QUALIFY place <= 20
"""


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts of clients grouped by first-seen date."""
    return clients.compute_retention(read_table(spark, data_dir, "access_events"))


CLIENT_RETENTION_SQL = f"""
WITH {sql.ACCESS_CTES},
cohorts AS (
    SELECT client_ip, min(event_time)::DATE AS cohort_date,
           count(*) OVER (PARTITION BY cohort_date) AS members
    FROM attributed GROUP BY client_ip)
SELECT cohort_date, (event_time::DATE - cohort_date)::INT AS days_later,
       count(DISTINCT client_ip) AS clients, clients / members AS retention
FROM attributed JOIN cohorts USING (client_ip) GROUP BY cohort_date, days_later, members
"""


def endpoint_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the navigation graph by counting direct transitions between endpoints."""
    return navigation.count_transitions(read_table(spark, data_dir, "access_events"))


ENDPOINT_TRANSITIONS_SQL = f"""
WITH {sql.ACCESS_CTES}, {sql.successions("attributed")}
SELECT src AS from_endpoint, dst AS to_endpoint, count(*) AS moves,
       count(DISTINCT client_ip) AS clients,
       count(*) / sum(count(*)) OVER (PARTITION BY src) AS share
FROM moves GROUP BY src, dst
"""


def endpoint_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each endpoint's PageRank in the navigation graph, as a proxy for outage impact."""
    return navigation.compute_centrality(read_table(spark, data_dir, "access_events"))


NAVIGATED_ENDPOINTS_SQL = (
    f"WITH {sql.ACCESS_CTES} SELECT DISTINCT endpoint FROM attributed"
)


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of successful transitions from the home page to each endpoint."""
    return navigation.compute_click_depth(read_table(spark, data_dir, "access_events"))


CLICK_DEPTH_SQL = f"""
WITH RECURSIVE {sql.ACCESS_CTES},
successful AS (FROM attributed WHERE status_code BETWEEN 200 AND 399),
{sql.successions("successful")},
reached (endpoint, hops) USING KEY (endpoint) AS (
    SELECT '/home', 0
    UNION ALL
    SELECT DISTINCT dst, hops + 1 FROM reached JOIN moves ON src = endpoint
    WHERE dst NOT IN (SELECT endpoint FROM recurring.reached))
SELECT DISTINCT endpoint, hops FROM successful LEFT JOIN reached USING (endpoint)
"""


def conversion_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each endpoint's probability of leading to a confirmed payment within 20 requests."""
    return navigation.compute_hitting_probability(
        read_table(spark, data_dir, "access_events")
    )


CONVERSION_PROBABILITY_SQL = f"""
WITH RECURSIVE {sql.ACCESS_CTES},
followed AS (
    SELECT endpoint, CASE WHEN lead(event_time) OVER visit <= event_time + INTERVAL 30 MINUTE
                          THEN lead(endpoint) OVER visit END AS successor
    FROM (SELECT DISTINCT * FROM attributed)
    WINDOW visit AS (PARTITION BY client_ip ORDER BY event_time, record_id)),
chances (k, node, p) AS (
    SELECT DISTINCT 0, endpoint, (endpoint = '/pay/confirm')::DOUBLE FROM followed
    UNION ALL
    SELECT k + 1, endpoint,
           avg(CASE WHEN endpoint = '/pay/confirm' THEN 1 WHEN successor IS NULL THEN 0 ELSE p END)
    FROM followed JOIN chances ON node = coalesce(successor, endpoint) WHERE k < 20 GROUP BY ALL)
SELECT node AS endpoint, p AS probability FROM chances WHERE k = 20
"""


def frequent_endpoint_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of endpoints requested by the same client on the same day."""
    return navigation.find_frequent_itemsets(
        read_table(spark, data_dir, "access_events")
    )


FREQUENT_ENDPOINT_SETS_SQL = f"""
WITH RECURSIVE {sql.ACCESS_CTES},
uses AS (
    SELECT *, max(visit) OVER () AS all_visits
    FROM (SELECT DISTINCT dense_rank() OVER (ORDER BY client_ip, event_time::DATE) AS visit,
                 endpoint
          FROM attributed)),
common AS (
    FROM uses QUALIFY count(*) OVER (PARTITION BY endpoint) * 50 >= greatest(all_visits, 500)),
contained AS (
    SELECT visit, all_visits, [endpoint] AS endpoints FROM common
    UNION ALL
    SELECT visit, all_visits, list_append(endpoints, endpoint) AS larger
    FROM contained JOIN common USING (visit, all_visits) WHERE endpoint > endpoints[-1]
    QUALIFY count(*) OVER (PARTITION BY larger) * 50 >= greatest(all_visits, 500))
SELECT endpoints, count(*) AS visits, visits / all_visits AS support
FROM contained WHERE len(endpoints) >= 2 GROUP BY endpoints, all_visits
"""
