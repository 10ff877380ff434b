"""Decode raw topic records into typed events, and serialize job output as JSON.

Access events have three decoding modes, which differ only on malformed input:

===================  ================  =============  ============
Payload              permissive        strict         fail-fast
===================  ================  =============  ============
not a JSON object    dropped           rejected       fatal
no endpoint          dropped           rejected       kept, null
no status            dropped           kept, 0        kept, null
unknown key          kept              rejected       kept
``"status": "200"``  dropped           kept, 200      kept, 200
bad or missing time  kept, null time   rejected       fatal
===================  ================  =============  ============

Every decoder preserves its input columns and supports both batch and streaming DataFrames.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, to_json

from footfall.functions.json_fields import JsonLayout, prefilter_by_key
from footfall.operators.events import filter_not_null

# JSON schema of each record type, with keys in the order that producers write them.
ACCESS_LAYOUT = JsonLayout(
    {
        "timestamp": datetime,
        "metodo": str,
        "endpoint": str,
        "status": int,
        "tempo_resposta_ms": int,
        "ip_origem": str,
    }
)
COUNTER_LAYOUT = JsonLayout({"endpoint": str, "timestamp": int, "count": int})
RESULT_LAYOUT = JsonLayout(
    {"window_start": datetime, "window_end": datetime, "endpoint": str, "count": int}
)

# Validation rules for each mode, as SQL over the output columns of inspect_access_records.
PERMISSIVE_FILTER = "(endpoint IS NOT NULL AND status_code IS NOT NULL)"
_BAD_NUMBER = (
    "(has_status AND lenient_status IS NULL OR has_latency AND lenient_latency IS NULL)"
)
STRICT_REJECTION_REASON = f"""CASE
    WHEN NOT is_object THEN 'not_object'
    WHEN unknown_key THEN 'unknown_key'
    WHEN nested_value OR {_BAD_NUMBER} THEN 'bad_value'
    WHEN endpoint IS NULL THEN 'no_endpoint'
    WHEN event_time IS NULL OR NOT endswith(time_text, 'Z') THEN 'bad_time'
END"""
_FATAL = f"(event_time IS NULL OR {_BAD_NUMBER})"

_WHOLE_MILLISECONDS = "timestamp_millis(unix_millis(event_time))"

_PERMISSIVE_EVENT = {
    "event_time": ACCESS_LAYOUT.instant("timestamp"),
    "http_method": ACCESS_LAYOUT.text("metodo"),
    "endpoint": ACCESS_LAYOUT.text("endpoint"),
    "status_code": ACCESS_LAYOUT.integer("status", "int"),
    "latency_ms": ACCESS_LAYOUT.integer("tempo_resposta_ms", "int"),
    "client_ip": ACCESS_LAYOUT.text("ip_origem"),
}


def inspect_access_records(records: DataFrame) -> DataFrame:
    """Add the six permissively parsed event fields and the other modes' validation columns."""
    return ACCESS_LAYOUT.read(
        records,
        **_PERMISSIVE_EVENT,
        is_object=ACCESS_LAYOUT.is_object(),
        unknown_key=ACCESS_LAYOUT.has_other_keys(),
        nested_value=ACCESS_LAYOUT.has_nested_value(),
        time_text=ACCESS_LAYOUT.text("timestamp"),
        has_status=ACCESS_LAYOUT.present("status"),
        lenient_status=ACCESS_LAYOUT.lenient_int("status"),
        has_latency=ACCESS_LAYOUT.present("tempo_resposta_ms"),
        lenient_latency=ACCESS_LAYOUT.lenient_int("tempo_resposta_ms"),
    )


def _null_unless(condition: str, **columns: str) -> list[str]:
    return [f"if({condition}, {sql}, NULL) AS {name}" for name, sql in columns.items()]


def decode_permissive(records: DataFrame) -> DataFrame:
    """Decode events with an endpoint and an integer status. Other invalid fields become null."""
    return ACCESS_LAYOUT.read(
        prefilter_by_key(records, "status"), **_PERMISSIVE_EVENT
    ).filter(PERMISSIVE_FILTER)


def decode_strict(records: DataFrame) -> DataFrame:
    """Decode valid records and tag invalid ones with a rejection ``reason``.

    Timestamps are truncated to milliseconds and missing numbers default to 0. ``time_text`` holds
    the original timestamp string.
    """
    event_columns = _null_unless(
        "reason IS NULL",
        event_time=_WHOLE_MILLISECONDS,
        http_method="http_method",
        endpoint="endpoint",
        status_code="coalesce(lenient_status, 0)",
        latency_ms="coalesce(lenient_latency, 0)",
        client_ip="client_ip",
        time_text="time_text",
    )
    validated = inspect_access_records(records).selectExpr(
        "*", f"{STRICT_REJECTION_REASON} AS reason"
    )
    return validated.selectExpr(*records.columns, "reason", *event_columns)


def valid_events(records: DataFrame) -> DataFrame:
    """Return the events that :func:`decode_strict` accepts."""
    return decode_strict(records).filter("reason IS NULL").drop("reason")


def screen_fail_fast(records: DataFrame) -> DataFrame:
    """Flag records that would fail :func:`decode_fail_fast` as ``fatal``, and decode the rest.

    Records with a null payload contain no event and are skipped.
    """
    event_columns = _null_unless(
        f"NOT {_FATAL}",
        event_time=_WHOLE_MILLISECONDS,
        http_method="http_method",
        endpoint="endpoint",
        status_code="lenient_status",
        latency_ms="lenient_latency",
        client_ip="client_ip",
    )
    inspected = inspect_access_records(filter_not_null(records, "payload"))
    return inspected.selectExpr(*records.columns, f"{_FATAL} AS fatal", *event_columns)


def decode_fail_fast(records: DataFrame) -> DataFrame:
    """Decode records, failing with the partition and offset on an invalid timestamp or number."""
    error_expr = (
        "raise_error(format_string("
        "'unreadable record in partition %d at offset %d', topic_partition, topic_offset))"
    )
    return screen_fail_fast(records).filter(f"if(fatal, boolean({error_expr}), true)")


def decode_counters(records: DataFrame) -> DataFrame:
    """Decode counter events, which require an endpoint, epoch milliseconds and a count."""
    counters = COUNTER_LAYOUT.read(
        prefilter_by_key(records, "count"),
        endpoint=COUNTER_LAYOUT.text("endpoint"),
        event_ms=COUNTER_LAYOUT.integer("timestamp", "bigint"),
        hit_count=COUNTER_LAYOUT.integer("count", "bigint"),
    )
    return filter_not_null(counters, "endpoint", "event_ms", "hit_count")


def decode_results(records: DataFrame) -> DataFrame:
    """Decode window results. Any JSON object is accepted; unparseable fields become null."""
    results = RESULT_LAYOUT.read(
        records,
        is_object=RESULT_LAYOUT.is_object(),
        window_start=RESULT_LAYOUT.instant("window_start"),
        window_end=RESULT_LAYOUT.instant("window_end"),
        endpoint=RESULT_LAYOUT.text("endpoint"),
        cnt=RESULT_LAYOUT.integer("count", "bigint"),
    )
    return results.filter("is_object").drop("is_object")


def to_event_rows(decoded: DataFrame) -> DataFrame:
    """Convert decoded records to event table rows keyed by ``record_id``.

    The ID is a hash of the topic partition plus the offset, which preserves the order of records
    that arrive at the same time in the same partition.
    """
    record_id_expr = (
        "shiftright(xxhash64(topic_partition), 1) + topic_offset AS record_id"
    )
    return decoded.selectExpr(
        record_id_expr, "* EXCEPT (topic_partition, topic_offset, payload)"
    )


def result_payload() -> Column:
    """Serialize a window result to the JSON format read by :func:`decode_results`."""
    record = expr("struct(window_start, window_end, endpoint, cnt AS count)")
    return to_json(
        record, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX", "timeZone": "UTC"}
    )


def late_event_payload() -> Column:
    """Serialize a strictly decoded event to JSON, keeping its raw timestamp and null fields."""
    record = expr(
        "struct(time_text AS timestamp, endpoint, http_method AS metodo, status_code AS status,"
        " latency_ms AS tempo_resposta_ms, client_ip AS ip_origem)"
    )
    return to_json(record, {"ignoreNullFields": "false"})


def counter_payload() -> Column:
    """Serialize a counter event to the JSON format read by :func:`decode_counters`."""
    record = expr("struct(endpoint, event_ms AS timestamp, hit_count AS count)")
    return to_json(record, {"ignoreNullFields": "false"})


def repair_records(rejected: DataFrame) -> DataFrame:
    """Drop unknown keys, normalize timestamps to UTC and keep records that then pass strict mode.

    ``payload`` holds the repaired JSON, and ``dropped_keys`` lists the removed keys.
    """
    with_dropped_keys = ACCESS_LAYOUT.read(
        rejected, dropped_keys=ACCESS_LAYOUT.other_keys()
    )
    record = expr(
        "struct(event_time AS timestamp, http_method AS metodo, endpoint, lenient_status AS status,"
        " lenient_latency AS tempo_resposta_ms, client_ip AS ip_origem)"
    )
    json_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    repaired = (
        inspect_access_records(with_dropped_keys)
        .filter(f"is_object AND NOT nested_value AND NOT {_BAD_NUMBER}")
        .withColumn("payload", to_json(record, json_options).cast("binary"))
    )
    return valid_events(repaired.select(*with_dropped_keys.columns)).select(
        *with_dropped_keys.columns
    )
