"""Endpoint insight plans: publishing, incremental updates and keyed store operations."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.functions.http import SERVER_ERROR
from footfall.functions.times import EPOCH, instant, utc_date
from footfall.jobs.cell_store import load_versions
from footfall.jobs.daily import DailyInsights
from footfall.jobs.insights import summarize_categories, run_from_logs, run_insights
from footfall.jobs.serving import ServingView
from footfall.operators import cells
from footfall.operators.insights import endpoint_insights
from footfall.plans import plain_sql as sql
from footfall.sinks.catalog import replace_table, create_scratch_database
from footfall.sinks.insight_stores import InsightStores, open_cell_table
from footfall.sources.folders import new_scratch_path
from footfall.sources.tables import read_payloads, read_table, stream_table
from footfall.sources.topics import FolderTopic
from footfall.streaming.replay import replay_to_scratch
from footfall.streaming.tables import read_running_insights, start_running_insights

EXPIRED_BEFORE = datetime(2024, 2, 29, tzinfo=timezone.utc)

_CURRENT_CELLS_CTE = f"""current_cells AS (
    SELECT * REPLACE ({sql.to_utc("written_at")} AS written_at) FROM insight_cells
    QUALIFY row_number() OVER (PARTITION BY row_key, col_family, qualifier
                               ORDER BY insight_cells.written_at DESC) = 1)"""


def endpoint_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, latency and error metrics per endpoint from the stored events."""
    events = read_table(spark, data_dir, "access_events")
    return endpoint_insights(events, read_table(spark, data_dir, "endpoint_categories"))


ENDPOINT_OVERVIEW_SQL = (
    f"WITH {sql.ACCESS_CTES}, {sql.insights('access')} FROM insights"
)


def endpoint_insights_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the event topic, publish its insights to three stores, and read the table back."""
    stores = InsightStores.below(spark, new_scratch_path(spark, "insights"))
    categories = read_table(spark, data_dir, "endpoint_categories")
    run_insights(read_payloads(spark, data_dir, "event_topic"), categories, stores)
    return stores.read_table()


ENDPOINT_INSIGHTS_ETL_SQL = (
    f"WITH {sql.access_records_cte()}, {sql.insights('records')} FROM insights"
)


def logs_to_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest logs into a topic, publish its insights, and compare the three stores."""
    work_dir = new_scratch_path(spark, "logs-to-insights")
    topic = FolderTopic(f"{work_dir}/topic")
    stores = InsightStores.below(spark, work_dir)
    lines = stream_table(spark, data_dir, "app_log_lines")
    categories = read_table(spark, data_dir, "endpoint_categories")
    run_from_logs(lines, topic, f"{work_dir}/checkpoint", categories, stores)
    return stores.side_by_side()


_LINES_AS_TOPIC = """(
    SELECT closed_at AS arrived_at, encode(line_text) AS payload FROM app_log_lines)"""
LOGS_TO_INSIGHTS_SQL = f"""
WITH {sql.access_records_cte(_LINES_AS_TOPIC)}, {sql.insights("records")}
SELECT endpoint, category, errors_5xx, requests AS folder_requests, requests AS table_requests,
       requests AS keyed_requests
FROM insights
"""


def insights_republish_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish insights for expired events, republish for retained ones, and compare the stores."""
    stores = InsightStores.below(spark, new_scratch_path(spark, "republish"))
    events = read_table(spark, data_dir, "access_events")
    categories = read_table(spark, data_dir, "endpoint_categories")
    is_expired = col("arrived_at") < instant(EXPIRED_BEFORE)
    stores.publish(endpoint_insights(events.filter(is_expired), categories))
    stores.publish(endpoint_insights(events.filter(~is_expired), categories))
    return stores.side_by_side().drop("errors_5xx")


INSIGHTS_REPUBLISH_STORES_SQL = f"""
WITH {sql.ACCESS_CTES}
SELECT endpoint, category,
       nullif(count(*) FILTER (arrived_at >= '2024-02-29'), 0) AS folder_requests,
       folder_requests AS table_requests, coalesce(folder_requests, count(*)) AS keyed_requests
FROM answered LEFT JOIN endpoint_categories USING (endpoint) GROUP BY endpoint, category
"""


def insights_catalog_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish insights as a catalog table and aggregate it by category in SQL."""
    table_name = f"{create_scratch_database(spark, new_scratch_path(spark, 'warehouse'))}.insights"
    replace_table(endpoint_overview(spark, data_dir), table_name)
    return summarize_categories(spark, table_name)


INSIGHTS_CATALOG_SQL_SQL = f"""
WITH {sql.ACCESS_CTES}, {sql.insights("access")}
SELECT category, count(*) AS endpoints, sum(i.requests)::BIGINT AS requests,
       sum(errors_5xx)::BIGINT AS errors_5xx,
       sum(errors_4xx_5xx) / sum(i.requests) * 100 AS error_rate_pct,
       first(endpoint ORDER BY i.requests DESC, endpoint) AS busiest_endpoint
FROM insights i GROUP BY category
"""


def insight_cells_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the existing cells into a keyed table, upsert new summaries, and read it back."""
    table = open_cell_table(spark, new_scratch_path(spark, "cells"))
    table.upsert(
        cells.get_latest_versions(read_table(spark, data_dir, "insight_cells"))
    )
    table.upsert(cells.insights_to_cells(endpoint_overview(spark, data_dir)))
    return table.read()


INSIGHT_CELLS_UPSERT_SQL = f"""
WITH {sql.ACCESS_CTES}, {sql.insights("access")}, {_CURRENT_CELLS_CTE},
fresh AS (
    SELECT endpoint AS row_key, 'cf' AS col_family,
           unnest({list(cells.QUALIFIERS.values())}) AS qualifier,
           unnest([category, requests::VARCHAR, avg_latency_ms::VARCHAR, errors_5xx::VARCHAR,
                   error_rate_pct::VARCHAR,
                   replace(strftime(last_seen, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')]) AS content
    FROM insights)
SELECT row_key, col_family, qualifier, coalesce(content, 'None') AS cell_value FROM fresh
UNION ALL
SELECT row_key, col_family, qualifier, cell_value
FROM current_cells ANTI JOIN fresh USING (row_key, col_family, qualifier)
"""


def keyed_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cell versions into a keyed store in daily batches, compact it, and read it back."""
    versions = read_table(spark, data_dir, "insight_cells")
    return load_versions(versions, new_scratch_path(spark, "cell-store")).read()


KEYED_STORE_COMPACTION_SQL = f"""
SELECT row_key, col_family, qualifier, {sql.to_utc("max(c.written_at)")} AS written_at,
       arg_max(cell_value, c.written_at) AS cell_value, count(*) - 1 AS superseded
FROM insight_cells c GROUP BY row_key, col_family, qualifier
"""


def insight_cells_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cell versions for each endpoint that had a server error."""
    failing_endpoints = (
        read_table(spark, data_dir, "access_events")
        .filter(SERVER_ERROR)
        .select("endpoint")
    )
    versions = read_table(spark, data_dir, "insight_cells")
    return cells.get_latest_versions(cells.lookup(versions, failing_endpoints))


INSIGHT_CELLS_LOOKUP_SQL = f"""
WITH {_CURRENT_CELLS_CTE}
FROM current_cells WHERE row_key IN (SELECT endpoint FROM access_events WHERE status_code >= 500)
"""


def insight_cells_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the keyed store's latest cells into one typed summary row per endpoint."""
    versions = read_table(spark, data_dir, "insight_cells")
    return cells.cells_to_summaries(cells.get_latest_versions(versions))


def _parse_cell_sql(qualifier: str, pattern: str, sql_type: str) -> str:
    predicate = (
        f"qualifier = '{qualifier}' AND regexp_full_match(cell_value, '{pattern}')"
    )
    return (
        f"try_cast(nullif(max(cell_value) FILTER ({predicate}), 'None') AS {sql_type})"
    )


_INTEGER = r"[+-]?\d+"
_DECIMAL = r"[+-]?\d+(\.\d+)?"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?"
INSIGHT_CELLS_SCAN_SQL = f"""
WITH {_CURRENT_CELLS_CTE}
SELECT row_key AS endpoint, {_parse_cell_sql("categoria", "(?s).*", "VARCHAR")} AS category,
       {_parse_cell_sql("total_requisicoes", _INTEGER, "BIGINT")} AS requests,
       {_parse_cell_sql("tempo_resposta_medio_ms", _DECIMAL, "DOUBLE")} AS avg_latency_ms,
       {_parse_cell_sql("erros_5xx", _INTEGER, "BIGINT")} AS errors_5xx,
       {_parse_cell_sql("taxa_erro_pct", _DECIMAL, "DOUBLE")} AS error_rate_pct,
       {_parse_cell_sql("ultimo_evento", _TIMESTAMP_PATTERN, "TIMESTAMP")} AS last_seen
FROM current_cells WHERE col_family = 'cf' GROUP BY row_key
"""


def insight_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect latency and error rate regressions before an upsert overwrites the baseline."""
    stored_cells = cells.get_latest_versions(
        read_table(spark, data_dir, "insight_cells")
    )
    return cells.detect_regressions(stored_cells, endpoint_overview(spark, data_dir))


INSIGHT_REGRESSIONS_SQL = f"""
SELECT endpoint, fresh.category, fresh.requests, fresh.avg_latency_ms, fresh.error_rate_pct,
       kept.avg_latency_ms AS stored_latency_ms, kept.error_rate_pct AS stored_error_rate_pct
FROM ({ENDPOINT_OVERVIEW_SQL}) fresh JOIN ({INSIGHT_CELLS_SCAN_SQL}) kept USING (endpoint)
WHERE fresh.requests >= 10 AND (fresh.error_rate_pct >= stored_error_rate_pct + 5
    OR stored_latency_ms > 0 AND fresh.avg_latency_ms >= 2 * stored_latency_ms)
"""


def insight_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, stale and partially written rows in the keyed store, which never deletes."""
    versions = read_table(spark, data_dir, "insight_cells")
    return cells.audit_cell_store(
        versions, read_table(spark, data_dir, "access_events")
    )


INSIGHT_STORE_AUDIT_SQL = f"""
WITH {sql.ACCESS_CTES}, {_CURRENT_CELLS_CTE},
stored_keys AS (
    SELECT row_key AS endpoint, max(written_at) AS last_written, count(*) FILTER (summary) AS cells,
           count(DISTINCT written_at) FILTER (summary) AS writes
    FROM (SELECT *, col_family = 'cf' AND qualifier IN {tuple(cells.QUALIFIERS.values())} AS summary
          FROM current_cells)
    GROUP BY row_key)
SELECT endpoint,
       CASE WHEN cells IS NULL THEN 'missing' WHEN active IS NULL THEN 'stale'
            WHEN cells < 6 THEN 'incomplete' WHEN writes > 1 THEN 'torn' END AS finding,
       last_written
FROM stored_keys FULL JOIN (SELECT DISTINCT endpoint, true AS active FROM answered) USING (endpoint)
WHERE finding IS NOT NULL
"""


def daily_insights_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily endpoint insights incrementally, with one run per arrival date."""
    daily_insights = DailyInsights(spark, new_scratch_path(spark, "daily-insights"))
    daily_insights.catch_up(read_table(spark, data_dir, "access_events"))
    return daily_insights.read()


DAILY_INSIGHTS_INCREMENTAL_SQL = f"""
WITH {sql.ACCESS_CTES}
SELECT event_time::DATE AS event_date, endpoint, count(*) AS requests,
       avg(latency_ms) AS avg_latency_ms, count(*) FILTER (status_code >= 500) AS errors_5xx,
       count(*) FILTER (status_code >= 400) AS errors_4xx_5xx, max(event_time) AS last_seen
FROM answered GROUP BY ALL
"""


def batch_speed_serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge endpoint metrics from the batch and speed views, split at the last midnight."""
    events = read_table(spark, data_dir, "access_events")
    cutoff = events.agg(F.max(utc_date("arrived_at"))).first()[0] or EPOCH.date()
    view = ServingView(spark, new_scratch_path(spark, "serving-view"))
    view.publish_batch_view(events, cutoff)
    view.start_speed_view(
        stream_table(spark, data_dir, "access_events")
    ).awaitTermination()
    return view.read()


BATCH_SPEED_SERVING_VIEW_SQL = f"""
WITH {sql.ACCESS_CTES}
SELECT endpoint, count(*) FILTER (NOT recent) AS batch_requests,
       count(*) FILTER (recent) AS speed_requests, avg(latency_ms) AS avg_latency_ms,
       count(*) FILTER (status_code >= 500) AS errors_5xx, max(event_time) AS last_seen
FROM (SELECT *, arrived_at >= (SELECT max(arrived_at)::DATE FROM access) AS recent FROM answered)
GROUP BY endpoint
"""


def stream_running_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update endpoint insights incrementally from the event stream and read the output table."""
    events = read_table(spark, data_dir, "access_events")
    output_path = replay_to_scratch(
        events.drop("record_id", "http_method", "client_ip"),
        "running-insights",
        start_running_insights,
        categories=read_table(spark, data_dir, "endpoint_categories"),
    )
    return read_running_insights(spark, output_path)


STREAM_RUNNING_INSIGHTS_SQL = ENDPOINT_OVERVIEW_SQL
