"""Ingestion plans: ship logs, consume and archive the event topic, and decode its records."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.jobs.validation import (
    read_quarantine,
    read_retry_records,
    redrive,
    validate_records,
)
from footfall.operators import decode
from footfall.plans import plain_sql as sql
from footfall.sinks import archive
from footfall.sources.folders import read_folder, new_scratch_path
from footfall.sources.tables import (
    EVENT_FIELDS,
    TOPIC_SCHEMA,
    read_payloads,
    read_table,
    stream_table,
)
from footfall.sources.topics import FolderTopic
from footfall.streaming import shipping
from footfall.streaming.replay import replay

SUBSCRIBED_AT = datetime(2024, 2, 28, tzinfo=timezone.utc)
BATCH_LIMIT = 10_000

_POSITION = ("topic_partition", "topic_offset")
_CUT_TIME = f"make_timestamp({sql.epoch_millis('event_time')} * 1000)"


def ship_logs_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship log lines to a topic as their files arrive, then read the topic back."""
    work_dir = new_scratch_path(spark, "ship-logs")
    topic = FolderTopic(f"{work_dir}/topic")
    replay(
        read_table(spark, data_dir, "app_log_lines"),
        f"{work_dir}/logs",
        lambda lines: shipping.start_shipper(lines, topic, f"{work_dir}/checkpoint"),
    )
    return shipping.read_shipped_lines(spark, topic)


SHIP_LOGS_TO_TOPIC_SQL = (
    "SELECT log_file, line_no, line_text AS payload FROM app_log_lines"
)


def stream_start_at_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the event topic starting from the latest offsets as of the subscription time."""
    work_dir = new_scratch_path(spark, "start-at-latest")
    records = read_table(spark, data_dir, "event_topic")
    skip_backlog = partial(
        shipping.from_latest,
        stored=records,
        checkpoint=f"{work_dir}/checkpoint",
        as_of=SUBSCRIBED_AT,
    )

    def start_consumer(stream: DataFrame) -> StreamingQuery:
        return shipping.start_copy(
            skip_backlog(stream), f"{work_dir}/consumed", f"{work_dir}/checkpoint"
        )

    replay(skip_backlog(records), f"{work_dir}/topic", start_consumer)
    consumed = FolderTopic(f"{work_dir}/consumed").read(spark)
    return consumed.selectExpr(
        *_POSITION, "bigint(octet_length(payload)) AS payload_bytes"
    )


STREAM_START_AT_LATEST_SQL = f"""
SELECT topic_partition, topic_offset, octet_length(payload) AS payload_bytes
FROM event_topic
QUALIFY coalesce(topic_offset > max(topic_offset)
    FILTER ({sql.to_utc("arrived_at")} < '2024-02-28') OVER (PARTITION BY topic_partition), true)
"""


def stream_bounded_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the event topic backlog in bounded batches and report each record's batch number."""
    work_dir = new_scratch_path(spark, "bounded-intake")
    records = stream_table(spark, data_dir, "event_topic")
    output_path = f"{work_dir}/output"
    shipping.start_bounded_copy(
        records,
        output_path,
        f"{work_dir}/checkpoint",
        BATCH_LIMIT,
        per="topic_partition",
    ).awaitTermination()
    return read_folder(
        spark, output_path, f"{TOPIC_SCHEMA}, batch_no bigint"
    ).selectExpr(
        *_POSITION,
        "arrived_at",
        "bigint(octet_length(payload)) AS payload_bytes",
        "batch_no",
    )


def raw_history_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the event topic by date, refresh the latest partition and return the manifest."""
    archive_path = new_scratch_path(spark, "archive")
    records = read_table(spark, data_dir, "event_topic")
    archive.archive_records(records, archive_path)
    if dates := archive.list_archived_dates(spark, archive_path):
        archive.archive_records(records, archive_path, dates[-1])
    return archive.manifest(archive.read_archive(spark, archive_path))


RAW_HISTORY_ARCHIVE_SQL = f"""
SELECT {sql.to_utc("arrived_at")}::DATE AS arrival_date, topic_partition, count(*) AS records,
       min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM event_topic GROUP BY ALL
"""


def decode_events_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the event topic into typed events using the batch job's permissive rules."""
    events = decode.decode_permissive(read_payloads(spark, data_dir, "event_topic"))
    return events.select(*_POSITION, *EVENT_FIELDS)


DECODE_EVENTS_PERMISSIVE_SQL = f"""
WITH {sql.access_records_cte()}
SELECT topic_partition, topic_offset, event_time, http_method, endpoint, status_code, latency_ms,
       client_ip
FROM records WHERE endpoint IS NOT NULL AND status_code IS NOT NULL
"""


def decode_events_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record with strict validation, returning a typed event or a quarantine reason."""
    records = read_payloads(spark, data_dir, "event_topic")
    validated = validate_records(records, new_scratch_path(spark, "validated"))
    return validated.select(*_POSITION, "reason", *EVENT_FIELDS)


DECODE_EVENTS_STRICT_SQL = f"""
WITH {sql.access_records_cte()}
SELECT topic_partition, topic_offset, reason, {_CUT_TIME} AS event_time, http_method, endpoint,
       coalesce(any_status, 0) AS status_code, coalesce(any_latency, 0) AS latency_ms, client_ip
FROM records WHERE reason IS NULL
UNION ALL BY NAME
SELECT topic_partition, topic_offset, reason FROM records WHERE reason IS NOT NULL
"""


def rejected_events_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive events quarantined only for unknown keys or a timestamp without the ``Z`` suffix."""
    work_dir = new_scratch_path(spark, "redrive")
    retry_topic = FolderTopic(f"{work_dir}/retries")
    validate_records(
        read_payloads(spark, data_dir, "event_topic"), f"{work_dir}/validated"
    )
    redrive(read_quarantine(spark, f"{work_dir}/validated"), retry_topic)
    redriven = decode.decode_strict(read_retry_records(spark, retry_topic))
    return redriven.select(*_POSITION, "dropped_keys", *EVENT_FIELDS)


REJECTED_EVENTS_REDRIVE_SQL = f"""
WITH {sql.access_records_cte()}
SELECT topic_partition, topic_offset,
       list_sort(list_distinct([key FOR key IN json_keys(doc)
                                IF key NOT IN {tuple(decode.ACCESS_LAYOUT.keys)}])) AS dropped_keys,
       {_CUT_TIME} AS event_time, http_method, endpoint, coalesce(any_status, 0) AS status_code,
       coalesce(any_latency, 0) AS latency_ms, client_ip
FROM records
WHERE reason IS NOT NULL AND NOT fatal AND endpoint IS NOT NULL
    AND NOT list_has_any(json_type(doc, {decode.ACCESS_LAYOUT.keys}), ['OBJECT', 'ARRAY'])
"""


def decode_events_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode records into typed events, flagging those that would abort a fail-fast job."""
    screened = decode.screen_fail_fast(read_payloads(spark, data_dir, "event_topic"))
    return screened.select(*_POSITION, "fatal", *EVENT_FIELDS)


DECODE_EVENTS_FAIL_FAST_SQL = f"""
WITH {sql.access_records_cte()}
SELECT topic_partition, topic_offset, fatal, {_CUT_TIME} AS event_time, http_method, endpoint,
       any_status AS status_code, any_latency AS latency_ms, client_ip
FROM records WHERE NOT fatal
UNION ALL BY NAME
SELECT topic_partition, topic_offset, fatal FROM records WHERE fatal AND payload IS NOT NULL
"""


def decode_counter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the counter events published to the same topic as access events."""
    counters = decode.decode_counters(read_table(spark, data_dir, "event_topic"))
    return counters.select(*_POSITION, "endpoint", "event_ms", "hit_count")


DECODE_COUNTER_EVENTS_SQL = f"""
WITH {sql.json_objects_cte("event_topic")}
SELECT topic_partition, topic_offset, doc ->> 'endpoint' AS endpoint,
       {sql.json_integer("timestamp", "BIGINT")} AS event_ms,
       {sql.json_integer("count", "BIGINT")} AS hit_count
FROM objects WHERE endpoint IS NOT NULL AND event_ms IS NOT NULL AND hit_count IS NOT NULL
"""
