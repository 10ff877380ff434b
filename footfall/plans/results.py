"""Reports on published results: the dashboard, the result history and saved totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import dashboard
from footfall.plans import plain_sql as sql
from footfall.sources.result_csv import parse_result_lines
from footfall.sources.tables import read_payloads, read_table
from footfall.streaming.replay import replay_to_scratch
from footfall.streaming.tables import open_results_table, start_result_upsert

_LATEST_FIRST_ORDER = "arrived_at DESC, topic_partition DESC, topic_offset DESC"
_RECENT_RESULTS_CTES = f"{sql.RESULTS_CTES}, recent AS (FROM results ORDER BY {_LATEST_FIRST_ORDER} LIMIT 20)"


def _read_recent_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.get_recent_results(read_table(spark, data_dir, "result_topic"))


def dashboard_recent_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 20 published results, latest window first."""
    return dashboard.newest_first(_read_recent_results(spark, data_dir))


DASHBOARD_RECENT_RESULTS_SQL = f"""
WITH {_RECENT_RESULTS_CTES}
SELECT * EXCLUDE (arrived_at), (rank() OVER (ORDER BY window_end DESC NULLS LAST))::INT AS place
FROM recent
"""


def dashboard_endpoint_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank endpoints by total count over the last 20 published results."""
    return dashboard.endpoint_ranking(_read_recent_results(spark, data_dir))


DASHBOARD_ENDPOINT_RANKING_SQL = f"""
WITH {_RECENT_RESULTS_CTES}
SELECT endpoint, coalesce(sum(cnt), 0)::BIGINT AS total,
       (rank() OVER (ORDER BY total DESC))::INT AS place
FROM recent WHERE endpoint IS NOT NULL GROUP BY endpoint
"""


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoint count, total count and latest window of the last 20 published results."""
    return dashboard.key_figures(_read_recent_results(spark, data_dir))


DASHBOARD_KPIS_SQL = f"""
WITH {_RECENT_RESULTS_CTES}
SELECT count(DISTINCT endpoint) AS endpoints,
       coalesce(sum(cnt) FILTER (endpoint IS NOT NULL), 0)::BIGINT AS total,
       strftime(max(window_end), '%Y-%m-%d %H:%M UTC') AS latest_window
FROM recent HAVING count(*) > 0
"""


def result_history_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank endpoints over all published results and report each endpoint's peak window."""
    return dashboard.rank_endpoint_history(
        read_payloads(spark, data_dir, "result_topic")
    )


RESULT_HISTORY_RANKING_SQL = f"""
WITH {sql.RESULTS_CTES}
SELECT endpoint, count(*) AS results, sum(cnt)::BIGINT AS total, max(cnt) AS peak_cnt,
       first(window_end ORDER BY cnt DESC, window_end) AS peak_window_end,
       max(window_end) AS latest_window_end, rank() OVER (ORDER BY total DESC) AS place
FROM results WHERE endpoint IS NOT NULL AND window_end IS NOT NULL AND cnt IS NOT NULL
GROUP BY endpoint
"""


def result_topic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the result stream into a table, keeping the latest count per window and endpoint."""
    records = read_table(spark, data_dir, "result_topic")
    output_path = replay_to_scratch(records, "result-table", start_result_upsert)
    return open_results_table(spark, output_path).read()


RESULT_TOPIC_UPSERT_SQL = f"""
WITH {sql.RESULTS_CTES}
SELECT window_start, window_end, endpoint, first(cnt ORDER BY {_LATEST_FIRST_ORDER}) AS cnt,
       count(*) AS versions
FROM results
WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND endpoint IS NOT NULL
    AND results.cnt IS NOT NULL
GROUP BY window_start, window_end, endpoint
"""


def csv_endpoint_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the counts per endpoint in the saved result CSV files."""
    results = parse_result_lines(read_table(spark, data_dir, "result_csv_lines"))
    return dashboard.endpoint_totals(results).drop("records")


_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
CSV_ENDPOINT_TOTALS_SQL = f"""
WITH parts AS (
    SELECT [CASE WHEN part LIKE '"%' THEN replace(part[2:-2], '""', '"') ELSE part END
            FOR part IN [regexp_extract(line_text, shape, 3), regexp_extract(line_text, shape, 4)]]
           AS part
    FROM (SELECT line_text, '^{",".join([_CSV_FIELD_PATTERN] * 4)}$' AS shape FROM result_csv_lines))
SELECT part[1] AS endpoint, coalesce(sum(try_cast(part[2] AS BIGINT)), 0)::BIGINT AS total
FROM parts
WHERE part[1] <> '' AND (part[2] = ''
    OR regexp_full_match(part[2], '[+-]?[0-9]+') AND try_cast(part[2] AS BIGINT) IS NOT NULL)
GROUP BY endpoint
"""


def counter_endpoint_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of counter events and the total hit count per endpoint."""
    return dashboard.endpoint_totals(
        read_table(spark, data_dir, "counter_events"), "hit_count"
    )


COUNTER_ENDPOINT_TOTALS_SQL = """
SELECT endpoint, count(*) AS records, coalesce(sum(hit_count), 0)::BIGINT AS total
FROM counter_events WHERE endpoint IS NOT NULL GROUP BY endpoint
"""


def traffic_history_from_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild hourly requests per endpoint from window results for weeks whose events expired."""
    csv_results = parse_result_lines(read_table(spark, data_dir, "result_csv_lines"))
    return dashboard.hourly_history(
        csv_results, read_payloads(spark, data_dir, "result_topic")
    )


TRAFFIC_HISTORY_FROM_RESULTS_SQL = f"""
WITH {sql.RESULTS_CTES},
parts AS (
    SELECT csv_file, line_no,
           [CASE WHEN part LIKE '"%' THEN replace(part[2:-2], '""', '"') ELSE part END
            FOR part IN [found.a, found.b, found.c, found.d]] AS part
    FROM (SELECT *, regexp_extract(line_text, '^{",".join([_CSV_FIELD_PATTERN] * 4)}$',
                                   ['a', 'b', 'c', 'd']) AS found FROM result_csv_lines)),
saved AS (
    SELECT csv_file, line_no, {sql.json_time("since")} AS window_start,
           {sql.json_time("until")} AS window_end, part[3] AS endpoint,
           try_cast(regexp_extract(part[4], '^[+-]?[0-9]+$') AS BIGINT) AS cnt
    FROM (SELECT *, json_object('since', part[1], 'until', part[2]) AS doc FROM parts)),
latest AS (
    FROM (FROM saved UNION ALL BY NAME FROM results)
    WHERE endpoint <> '' AND cnt IS NOT NULL AND epoch_us(window_start) % 600000000 = 0
        AND window_end = window_start + INTERVAL 10 MINUTE
    QUALIFY row_number() OVER (PARTITION BY endpoint, window_start
                               ORDER BY {_LATEST_FIRST_ORDER}, csv_file DESC, line_no DESC) = 1)
SELECT endpoint, date_trunc('hour', window_start) AS hour_start, count(*)::INT AS windows,
       sum(cnt)::BIGINT AS requests
FROM latest GROUP BY ALL
"""
