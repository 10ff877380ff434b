"""Streaming and batch sliding-window queries, and analysis of the impact of late data."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.jobs.trends import (
    read_routed_totals,
    start_counter_routing,
    start_logs_to_trends,
)
from footfall.operators import lateness, trends
from footfall.operators.decode import decode_results, result_payload
from footfall.plans import plain_sql as sql
from footfall.sinks.catalog import create_scratch_database
from footfall.sources.folders import read_folder, new_scratch_path, stream_folder
from footfall.sources.tables import SCHEMAS, read_table, stream_table
from footfall.sources.topics import FolderTopic
from footfall.streaming import counters, monitoring, tables
from footfall.streaming.replay import replay, replay_to_scratch
from footfall.streaming.sql import start_sql_trend_job
from footfall.streaming.trends import start_trend_job, start_watermark_trend_job

IDLE_TIMEOUT = timedelta(minutes=1)

_EVENT_MS = sql.epoch_millis("event_time")
_TOPIC_ORDER = "arrived_at, topic_partition, topic_offset"
_VALID_EVENTS = "(FROM records WHERE reason IS NULL)"
_READABLE_EVENTS = "(FROM records WHERE NOT fatal)"


def _read_published_windows(spark: SparkSession, topic_path: str) -> DataFrame:
    results = decode_results(FolderTopic(topic_path).read(spark))
    return results.select("window_start", "window_end", "endpoint", "cnt")


def _start_trends(
    work: str, records: DataFrame, idle_after: timedelta | None = None
) -> StreamingQuery:
    results_topic = FolderTopic(f"{work}/results")
    late_topic = FolderTopic(f"{work}/late")
    return start_trend_job(
        records, results_topic, late_topic, f"{work}/checkpoint", idle_after=idle_after
    )


def trend_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event topic through the trend job and return the published windows."""
    work = new_scratch_path(spark, "trends")
    records = read_table(spark, data_dir, "event_topic")
    replay(records, f"{work}/events", partial(_start_trends, work))
    return _read_published_windows(spark, f"{work}/results")


TREND_STREAM_JOB_SQL = f"""
WITH {sql.access_records_cte()}, {sql.counted(_VALID_EVENTS, _EVENT_MS, _TOPIC_ORDER)}
SELECT window_start, window_end, endpoint, count(*) AS cnt FROM counted GROUP BY ALL
"""


def trend_stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event topic through the trend job and return the late events."""
    work = new_scratch_path(spark, "late-events")
    records = read_table(spark, data_dir, "event_topic")
    replay(records, f"{work}/events", partial(_start_trends, work))
    late_events = FolderTopic(f"{work}/late").read(spark)
    return late_events.selectExpr(
        "topic_partition", "topic_offset", "string(payload) AS payload"
    )


TREND_STREAM_LATE_EVENTS_SQL = f"""
WITH {sql.access_records_cte()}, {sql.stamped(_VALID_EVENTS, _EVENT_MS, _TOPIC_ORDER)}
SELECT topic_partition, topic_offset,
       json_object('timestamp', time_text, 'endpoint', endpoint, 'metodo', http_method,
                   'status', coalesce(any_status, 0), 'tempo_resposta_ms', coalesce(any_latency, 0),
                   'ip_origem', client_ip)::VARCHAR AS payload
FROM stamped WHERE {sql.floor_to("t", 60000)} <= clock - 630000
"""


def stream_idle_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trend job, then flush the remaining windows with a trigger on the idle topic."""
    work = new_scratch_path(spark, "idle-flush")
    records = read_table(spark, data_dir, "event_topic")
    topic = FolderTopic(f"{work}/events")
    # Disable the idle timeout during replay: arrival times may be old while records are pending.
    replay(records, topic.path, partial(_start_trends, work, idle_after=timedelta.max))
    _start_trends(work, topic.stream(spark), IDLE_TIMEOUT).awaitTermination()
    return _read_published_windows(spark, f"{work}/results")


STREAM_IDLE_FLUSH_SQL = f"""
WITH {sql.access_records_cte()}, {sql.counted(_VALID_EVENTS, _EVENT_MS, _TOPIC_ORDER)}
SELECT window_start, window_end, endpoint, count(*) AS cnt
FROM windowed WHERE clock IS NULL OR end_ms > clock - 30000 GROUP BY ALL
"""


def logs_to_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest server logs into a topic, run the trend job, and return the published windows."""
    work = new_scratch_path(spark, "logs-to-trends")
    lines = read_table(spark, data_dir, "app_log_lines")
    logs_dir = f"{work}/logs"
    topics = [FolderTopic(f"{work}/{name}") for name in ("events", "results", "late")]

    def start_pipeline(stream: DataFrame, before: date | None = None) -> StreamingQuery:
        return start_logs_to_trends(
            stream, *topics, f"{work}/checkpoint", before=before
        )

    replay(lines, logs_dir, start_pipeline)
    start_pipeline(
        stream_folder(spark, logs_dir, lines.schema), date.max
    ).awaitTermination()
    return _read_published_windows(spark, f"{work}/results")


_LOG_LINES = "(SELECT *, closed_at AS arrived_at, encode(line_text) AS payload FROM app_log_lines)"
_LOGGED_EVENTS = """(
    SELECT *, max(event_time) OVER (PARTITION BY log_file ORDER BY line_no) AS reached
    FROM records WHERE reason IS NULL)"""
LOGS_TO_TRENDS_SQL = f"""
WITH {sql.access_records_cte(_LOG_LINES)},
{sql.counted(_LOGGED_EVENTS, _EVENT_MS, "arrived_at::DATE, reached, log_file, line_no")}
SELECT window_start, window_end, endpoint, count(*) AS cnt FROM counted GROUP BY ALL
"""


def trend_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the whole topic as one backlog using Spark's built-in watermark and state store.

    The watermark only advances after a batch, so finalized windows include their late events.
    """
    work = new_scratch_path(spark, "trend-catch-up")
    results_topic = FolderTopic(f"{work}/results")
    records = stream_table(spark, data_dir, "event_topic")
    start_watermark_trend_job(
        records, results_topic, f"{work}/checkpoint"
    ).awaitTermination()
    return _read_published_windows(spark, results_topic.path)


TREND_CATCH_UP_SQL = f"""
WITH {sql.access_records_cte()}, {sql.counted(_VALID_EVENTS, _EVENT_MS, _TOPIC_ORDER)}
SELECT window_start, window_end, endpoint, count(*) AS cnt
FROM windowed WHERE end_ms BETWEEN 1 AND (SELECT max(t) FROM stamped) - 30000 GROUP BY ALL
"""


def trend_sql_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event topic through the SQL trend job and return its result table."""
    work = new_scratch_path(spark, "sql-trends")
    table = f"{create_scratch_database(spark, f'{work}/warehouse')}.trends"
    replay(
        read_table(spark, data_dir, "event_topic"),
        f"{work}/events",
        lambda records: start_sql_trend_job(
            records,
            table,
            f"{work}/out",
            f"{work}/checkpoint",
            quarantine=f"{work}/quarantine",
        ),
    )
    return spark.table(table)


TREND_SQL_STREAM_JOB_SQL = f"""
WITH {sql.access_records_cte()}, {sql.counted(_READABLE_EVENTS, _EVENT_MS, _TOPIC_ORDER)}
SELECT window_start, window_end, endpoint, count(*) AS cnt FROM counted GROUP BY ALL
"""


def counter_stream_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the counter stream per endpoint and window, and return the published windows."""
    work = new_scratch_path(spark, "counter-sums")
    results_topic = FolderTopic(f"{work}/results")
    replay(
        read_table(spark, data_dir, "counter_events"),
        f"{work}/events",
        lambda events: counters.start_counter_sums(
            events, results_topic, f"{work}/checkpoint"
        ),
    )
    return _read_published_windows(spark, results_topic.path).withColumnRenamed(
        "cnt", "total"
    )


_VALID_COUNTERS = """(FROM counter_events WHERE endpoint IS NOT NULL
    AND event_ms >= 0 AND event_ms < epoch_ms(TIMESTAMP '9999-01-01'))"""
COUNTER_STREAM_WINDOW_SUMS_SQL = f"""
WITH {sql.counted(_VALID_COUNTERS, "event_ms")}
SELECT window_start, window_end, endpoint, coalesce(sum(hit_count), 0)::BIGINT AS total
FROM counted GROUP BY ALL
"""


def counter_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all counter window sums, including late events, to correct the streaming output."""
    return trends.counter_sums(read_table(spark, data_dir, "counter_events"))


COUNTER_WINDOW_BACKFILL_SQL = f"""
WITH {sql.windowed(_VALID_COUNTERS, "event_ms")}
SELECT window_start, window_end, endpoint, coalesce(sum(hit_count), 0)::BIGINT AS total
FROM windowed GROUP BY ALL
"""


def counter_stream_late_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the counter stream to main, late and rejected outputs, and return all three."""
    events = read_table(spark, data_dir, "counter_events")
    output_dir = replay_to_scratch(events, "counter-split", counters.start_late_split)
    routed_events = read_folder(
        spark, output_dir, f"{SCHEMAS['counter_events']}, route string"
    )
    return routed_events.drop("arrived_at")


COUNTER_STREAM_LATE_SPLIT_SQL = f"""
WITH {sql.stamped("counter_events", "event_ms")}
SELECT record_id, endpoint, event_ms, hit_count,
       CASE WHEN t IS NULL THEN 'rejected' WHEN t < clock::HUGEINT - 30001 THEN 'late'
            ELSE 'main' END AS route
FROM stamped
"""


def counters_to_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the raw topic's counter events by lateness, and sum both outputs per endpoint."""
    results_topic = FolderTopic(new_scratch_path(spark, "counter-results"))
    records = read_table(spark, data_dir, "event_topic")
    output_dir = replay_to_scratch(
        records, "counter-routing", start_counter_routing, results=results_topic
    )
    return read_routed_totals(spark, results_topic, output_dir)


_TOPIC_COUNTERS = f"""(
    SELECT *, doc ->> 'endpoint' AS endpoint, {sql.json_integer("count", "BIGINT")} AS hit_count,
           {sql.json_integer("timestamp", "BIGINT")} AS event_ms
    FROM objects WHERE endpoint IS NOT NULL AND event_ms IS NOT NULL AND hit_count IS NOT NULL)"""
COUNTERS_TO_TOTALS_SQL = f"""
WITH {sql.json_objects_cte("event_topic")}, {sql.stamped(_TOPIC_COUNTERS, "event_ms", _TOPIC_ORDER)}
SELECT endpoint, count(*) FILTER (NOT late) AS records,
       sum(if(late, 0, hit_count))::BIGINT AS total,
       count(*) FILTER (late) AS late_records, sum(if(late, hit_count, 0))::BIGINT AS late_total
FROM (SELECT *, coalesce(t < clock::HUGEINT - 30001, false) AS late FROM stamped) GROUP BY endpoint
"""


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming alerts for endpoints with a high error rate in a finalized window."""
    events = read_table(spark, data_dir, "access_events").drop(
        "http_method", "client_ip"
    )
    output_dir = replay_to_scratch(
        events, "error-alerts", monitoring.start_error_alerts
    )
    return read_folder(spark, output_dir, monitoring.ALERT_SCHEMA)


STREAM_ERROR_ALERTS_SQL = f"""
WITH {sql.ACCESS_CTES}, {sql.counted("(FROM timed WHERE status_code IS NOT NULL)", _EVENT_MS)}
SELECT window_start, window_end, endpoint, count(*) AS requests,
       count(*) FILTER (status_code >= 500) AS errors_5xx, avg(latency_ms) AS avg_latency_ms
FROM counted GROUP BY ALL HAVING errors_5xx >= 3 AND 5 * errors_5xx >= requests
"""


def stream_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sliding-window counts per category, including late events, and return the table."""
    events = read_table(spark, data_dir, "access_events")
    output_dir = replay_to_scratch(
        events.select("arrived_at", "event_time", "endpoint"),
        "category-trends",
        tables.start_category_trends,
        categories=read_table(spark, data_dir, "endpoint_categories"),
    )
    return tables.open_category_trends_table(spark, output_dir).read()


STREAM_CATEGORY_TRENDS_SQL = f"""
WITH {sql.ACCESS_CTES}, {sql.windowed("timed", _EVENT_MS)}
SELECT window_start, window_end, category, count(*) AS cnt
FROM windowed LEFT JOIN endpoint_categories USING (endpoint) GROUP BY ALL
"""

_WINDOW_COUNTS_CTES = f"""{sql.ACCESS_CTES}, {sql.windowed("timed", _EVENT_MS)},
counts AS (SELECT window_start, window_end, endpoint, count(*) AS cnt FROM windowed GROUP BY ALL)"""


def sliding_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all window counts, including late events, and add the serialized result payload."""
    counts = trends.count_endpoints_per_window(
        read_table(spark, data_dir, "access_events")
    )
    return counts.withColumn("payload", result_payload())


SLIDING_COUNTS_BACKFILL_SQL = f"""
WITH {_WINDOW_COUNTS_CTES}
SELECT *, json_object('window_start', strftime(window_start, '%Y-%m-%dT%H:%M:%SZ'),
                      'window_end', strftime(window_end, '%Y-%m-%dT%H:%M:%SZ'),
                      'endpoint', endpoint, 'count', cnt)::VARCHAR AS payload
FROM counts
"""


def top_endpoints_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five endpoints by request count in each sliding window."""
    return trends.rank_top_endpoints(read_table(spark, data_dir, "access_events"))


TOP_ENDPOINTS_PER_WINDOW_SQL = f"""
WITH {_WINDOW_COUNTS_CTES}
SELECT window_start, window_end,
       (row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, endpoint))::INT AS place,
       endpoint, cnt, cnt / sum(cnt) OVER (PARTITION BY window_end) AS share
FROM counts QUALIFY place <= 5
"""


def rising_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows where an endpoint's traffic is at least 3x that of the prior ten minutes."""
    return trends.detect_traffic_spikes(read_table(spark, data_dir, "access_events"))


RISING_ENDPOINTS_SQL = f"""
WITH {_WINDOW_COUNTS_CTES}
SELECT later.*, coalesce(earlier.cnt, 0) AS previous_cnt, later.cnt / earlier.cnt AS growth
FROM counts later LEFT JOIN counts earlier
    ON earlier.endpoint = later.endpoint AND earlier.window_end = later.window_start
WHERE later.cnt >= 10 AND later.cnt >= 3 * previous_cnt
"""


def late_event_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored event's lateness under both the watermark and window rules."""
    return lateness.classify_lateness(read_table(spark, data_dir, "access_events"))


LATE_EVENT_CLASSIFICATION_SQL = f"""
WITH {sql.ACCESS_CTES}, {sql.counted("(SELECT DISTINCT * FROM timed)", _EVENT_MS)}
SELECT record_id, greatest(clock - t, 0) AS behind_ms,
       coalesce(t < clock - 30001, false) AS late_by_watermark,
       (count(*) FILTER (clock IS NULL OR end_ms > clock - 30000))::INT AS open_windows,
       open_windows = 0 AS late_by_window
FROM windowed GROUP BY record_id, t, clock
"""


def trend_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows undercounted or unpublished due to late events, with their full counts."""
    return lateness.find_undercounted_windows(
        read_table(spark, data_dir, "access_events")
    )


TREND_BATCH_RECONCILIATION_SQL = f"""
WITH {sql.ACCESS_CTES}, {sql.counted("timed", _EVENT_MS)}
SELECT window_start, window_end, endpoint,
       count(*) FILTER (clock IS NULL OR end_ms > clock - 30000) AS streamed_cnt,
       count(*) AS full_cnt, full_cnt - streamed_cnt AS missed
FROM windowed GROUP BY window_start, window_end, endpoint HAVING missed > 0
"""


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data loss each candidate watermark delay would cause on the stored events."""
    return lateness.compute_losses_by_delay(
        read_table(spark, data_dir, "access_events")
    )


WATERMARK_DELAY_SWEEP_SQL = f"""
WITH {sql.ACCESS_CTES}, {sql.stamped("timed", _EVENT_MS)},
delays AS (SELECT unnest({list(lateness.CANDIDATE_DELAYS_S)}) AS delay_s),
tried AS (
    SELECT *, len([i FOR i IN range(1, 11)
                   IF {sql.floor_to("t", 60000)} + i * 60000 <= clock - delay_s * 1000]) AS closed
    FROM (SELECT t, clock, unnest({list(lateness.CANDIDATE_DELAYS_S)}) AS delay_s FROM stamped))
SELECT delay_s, count(t) AS events,
       count(*) FILTER (t < clock - delay_s * 1000 - 1) AS late_by_watermark,
       count(*) FILTER (closed = 10) AS late_by_window,
       coalesce(sum(closed), 0)::BIGINT AS missed_counts
FROM delays LEFT JOIN tried USING (delay_s) GROUP BY delay_s
"""


def clock_ahead_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods when server clock skew closed windows early, with the counts lost in each."""
    return lateness.detect_clock_overruns(read_table(spark, data_dir, "access_events"))


CLOCK_AHEAD_EPISODES_SQL = f"""
WITH {sql.ACCESS_CTES}, {sql.counted("timed", _EVENT_MS)}
SELECT make_timestamp(clock * 1000) AS clock_at, min(arrived_at) AS first_arrival,
       max(arrived_at) AS last_arrival, count(*) // 10 AS events,
       count(*) FILTER (t < clock - 30001) // 10 AS late_by_watermark,
       count(*) FILTER ({sql.floor_to("t", 60000)} <= clock - 630000) // 10 AS late_by_window,
       count(*) FILTER (end_ms <= clock - 30000) AS missed_counts
FROM (SELECT * REPLACE (greatest(clock, t) AS clock) FROM windowed)
WHERE clock - {sql.epoch_millis("arrived_at")} > 30000 GROUP BY clock
"""
