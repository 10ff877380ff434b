"""Small input tables covering each report's boundary cases, with hand-computed expected results.

Each example function is named after its report and returns the input tables and expected rows. All
requests and payloads are synthetic, and some are intentionally malformed.
"""

from __future__ import annotations

import json
from datetime import date

from footfall.functions.times import to_millis
from footfall.operators.cells import QUALIFIERS
from tests.building import (
    ABSENT,
    NOON,
    make_access_json,
    at,
    make_event_rows,
    format_iso,
    make_record_rows,
)

EXAMPLES = {}
_DAY = NOON.date()
_ENDPOINT_CATEGORIES = [("/home", "shop"), ("/cart", "shop")]


def _example(function):
    EXAMPLES[function.__name__] = function
    return function


def _make_traffic_tables(*events):
    return {
        "access_events": make_event_rows(*events),
        "endpoint_categories": _ENDPOINT_CATEGORIES,
    }


def _make_visit_events(client_ip, *steps):
    """Build one client's access events from (endpoint, minutes after noon) pairs."""
    return [
        {"client_ip": client_ip, "endpoint": endpoint, "event_time": at(minute)}
        for endpoint, minute in steps
    ]


def _make_response_events(event_time, *statuses, **overrides):
    return [
        {"event_time": event_time, "status_code": status, **overrides}
        for status in statuses
    ]


def _result(end, endpoint="/a", count=1, size=10):
    bounds = {
        "window_start": format_iso(at(end - size)),
        "window_end": format_iso(at(end)),
    }
    return json.dumps({**bounds, "endpoint": endpoint, "count": count})


def _make_counter_events(*events):
    """Build counter events from (endpoint, milliseconds after noon, count) tuples in arrival order."""
    rows = [
        (record_id, NOON, endpoint, None if ms is None else to_millis(NOON) + ms, count)
        for record_id, (endpoint, ms, count) in enumerate(events)
    ]
    return {"counter_events": rows}


def _make_summary_cells(row_key, **overrides):
    return [
        (row_key, "cf", qualifier, NOON, overrides.get(name, "1"))
        for name, qualifier in QUALIFIERS.items()
    ]


@_example
def topic_quality_report():
    dropped = [None, b"\xff", "", "[]", make_access_json(endpoint=None, status="x")]
    invalid_status = [
        make_access_json(status=status) for status in ("200", 200.0, 2**31)
    ]
    accepted = [
        make_access_json(extra=1),
        make_access_json(timestamp="2024-02-30T00:00:00Z", tempo_resposta_ms=1.5),
    ]
    records = make_record_rows(*dropped, *invalid_status, *accepted)
    return {"event_topic": records}, [(at(60), 10, 1, 1, 2, 1, 3, 2, 1, 1)]


@_example
def decoder_disagreement():
    batch_only = [
        make_access_json(extra=1),
        make_access_json(timestamp="2024-01-01T12:00:00"),
    ]
    stream_only = [make_access_json(status=status) for status in ("200", None, ABSENT)]
    rejected_by_both = make_access_json(endpoint="/neither", status="OK")
    records = make_record_rows(
        make_access_json(), *batch_only, *stream_only, rejected_by_both
    )
    return {"event_topic": records}, [("/home", 1, 2, 3)]


@_example
def topic_schema_drift():
    first_payload = (
        r'{"a": 1, "a": 200.0, "": [], "status": "7", "n": 123456789012345678901234}'
    )
    second_payload = '{"a": 1e2, "A": {"status": 1}, "n": null, "t": false , "z": -0 }'
    records = make_record_rows(first_payload, second_payload, "{}", "{}", "[1]", "{")
    first_arrival = at(60)
    second_arrival = at(60, 1)
    return {"event_topic": records}, [
        ("", "array", False, 1, 0.25, first_arrival, first_arrival),
        ("A", "object", False, 1, 0.25, second_arrival, second_arrival),
        ("a", "number", False, 2, 0.5, first_arrival, second_arrival),
        ("n", "integer", False, 1, 0.25, first_arrival, first_arrival),
        ("n", "null", False, 1, 0.25, second_arrival, second_arrival),
        ("status", "string", True, 1, 0.25, first_arrival, first_arrival),
        ("t", "boolean", False, 1, 0.25, second_arrival, second_arrival),
        ("z", "integer", False, 1, 0.25, second_arrival, second_arrival),
    ]


@_example
def rejected_events_redrive():
    records = make_record_rows(
        make_access_json(),
        make_access_json(
            trace={"id": 1}, Status=1, status="-7.9", metodo=ABSENT, endpoint='/"é'
        ),
        make_access_json(
            timestamp="2024-01-01T14:00:00.001999+02:00", tempo_resposta_ms=None
        ),
        make_access_json(extra=1, status="OK"),
        make_access_json(extra=1, metodo=["GET"]),
        make_access_json(extra=1, endpoint=None),
        make_access_json(timestamp="2024-02-30T12:00:00"),
    )
    return {"event_topic": records}, [
        (0, 1, ["Status", "trace"], NOON, None, '/"é', -7, 10, "192.0.2.1"),
        (0, 2, [], at(milliseconds=1), "GET", "/home", 200, 0, "192.0.2.1"),
    ]


@_example
def arrival_lag_profile():
    lagged_events = [
        {"arrived_at": NOON, "event_time": at(milliseconds=-lag_ms)}
        for lag_ms in (-1, 0, 30000, 30001)
    ]
    return _make_traffic_tables(*lagged_events, {"event_time": None}), [
        (NOON, 4, 1, 1, 0, 30001, 30001)
    ]


@_example
def log_delivery_audit():
    files = {"a": ["shared", "lost", "lost", ""], "b": ["shared", "doubled", " padded"]}
    lines = [
        (name, line_no, NOON, text)
        for name in files
        for line_no, text in enumerate(files[name])
    ]
    records = make_record_rows(
        "shared", "shared", "", "doubled", "doubled", "padded", None
    )
    return {"app_log_lines": lines, "event_topic": records}, [
        ("a", 4, 2, 0),
        ("b", 3, 1, 1),
    ]


@_example
def topic_offset_gaps():
    partition_offsets = [(0, 5), (0, 6), (0, 8), (1, 7), (0, 12)]
    records = [
        (*partition_offset, at(i), None)
        for i, partition_offset in enumerate(partition_offsets)
    ]
    return {"event_topic": records}, [
        (0, 7, 7, 1, at(1), at(2)),
        (0, 9, 11, 3, at(2), at(4)),
    ]


@_example
def result_window_gaps():
    records = make_record_rows(*map(_result, (1, 2, 2, 4, 8)), "{")
    return {"result_topic": records}, [(at(3), at(3), 1), (at(5), at(7), 3)]


@_example
def duplicate_impact():
    error_event = {
        "record_id": 9,
        "arrived_at": NOON,
        "status_code": 500,
        "client_ip": None,
    }
    events = [
        error_event,
        error_event,
        error_event | {"record_id": 8},
        {},
        {"status_code": None},
    ]
    return _make_traffic_tables(*events), [("/home", 4, 3, 2, 3, 1)]


@_example
def insight_store_audit():
    newer_cells = [
        ("/torn", "cf", "erros_5xx", at(1), "2"),
        ("/sound", "ops", "erros_5xx", at(1), "2"),
    ]
    cells = [
        *_make_summary_cells("/sound"),
        *_make_summary_cells("/stale"),
        *_make_summary_cells("/torn"),
        *_make_summary_cells("/half")[1:],
    ]
    traffic_tables = _make_traffic_tables(
        *({"endpoint": endpoint} for endpoint in ("/sound", "/torn", "/half", "/new"))
    )
    return traffic_tables | {"insight_cells": cells + newer_cells}, [
        ("/half", "incomplete", NOON),
        ("/new", "missing", None),
        ("/stale", "stale", NOON),
        ("/torn", "torn", at(1)),
    ]


@_example
def insight_regressions():
    baseline_latency_ms = {
        "/slower": "5.0",
        "/nearly": "5.01",
        "/rare": "1.0",
        "/faulty": "10.0",
    }
    cells = [
        cell
        for endpoint, latency in baseline_latency_ms.items()
        for cell in _make_summary_cells(
            endpoint, avg_latency_ms=latency, error_rate_pct="5.0"
        )
    ]
    events = [
        {"endpoint": endpoint} for endpoint in baseline_latency_ms for _ in range(9)
    ]
    events += [
        {"endpoint": "/slower"},
        {"endpoint": "/nearly"},
        {"endpoint": "/faulty", "status_code": 400},
    ]
    return _make_traffic_tables(*events) | {"insight_cells": cells}, [
        ("/faulty", None, 10, 10.0, 10.0, 10.0, 5.0),
        ("/slower", None, 10, 10.0, 0.0, 5.0, 5.0),
    ]


@_example
def error_incidents():
    events = [
        *_make_response_events(at(4, 59.999), 500, 500, *[200] * 8),
        *_make_response_events(at(5), 500, 999, endpoint="/cart"),
        *_make_response_events(at(10), 500, 500, *[499] * 9),
        *_make_response_events(at(15), 500, 500),
        *_make_response_events(at(20), 500),
    ]
    return _make_traffic_tables(*events), [
        ("shop", at(0), at(10), 12, 4, 2),
        ("shop", at(15), at(20), 2, 2, 1),
    ]


@_example
def error_budget_burn():
    events = [
        *_make_response_events(NOON, 500, 200),
        *_make_response_events(at(days=6), 200, 404),
        *_make_response_events(at(days=7), 200),
    ]
    return _make_traffic_tables(*events), [
        ("shop", _DAY, 2, 1, 0.5, 50.0),
        ("shop", date(2024, 1, 7), 2, 0, 1.0, 25.0),
        ("shop", date(2024, 1, 8), 1, 0, 1.0, 0.0),
    ]


@_example
def endpoint_silences():
    events = [{"event_time": time} for time in (NOON, at(15), at(15), at(30, 0.999))]
    uncategorized_events = _make_visit_events("a", ("/other", 0), ("/other", 60))
    return _make_traffic_tables(*events, *uncategorized_events), [
        ("/home", "shop", at(15), at(30, 0.999), 900)
    ]


@_example
def hourly_health():
    events = [
        *_make_response_events(NOON, 400, 399),
        *_make_response_events(at(hours=24), 200, latency_ms=None),
    ]
    return _make_traffic_tables(*events, *_make_response_events(at(hours=25), 500)), [
        ("/home", NOON, 2, 10.0, 50.0, 0, None, None),
        ("/home", at(hours=24), 1, None, 0.0, 2, 10.0, 50.0),
        ("/home", at(hours=25), 1, 10.0, 100.0, 0, None, None),
    ]


@_example
def latency_anomaly_hours():
    latencies_by_hour = [[9], [9], [10], [10], [11], [15], [15, 16]]
    events = [
        {"event_time": at(hours=hour), "latency_ms": ms}
        for hour, latencies in enumerate(latencies_by_hour)
        for ms in latencies
    ]
    return _make_traffic_tables(*events), [("/home", at(hours=6), 2, 15.5, 10.0, 1.0)]


@_example
def slowest_requests():
    slowest_event = {
        "record_id": 99,
        "arrived_at": NOON,
        "latency_ms": 11,
        "status_code": None,
    }
    tied_rows = [
        ("/home", rank, rank - 2, 10, NOON, 200, "192.0.2.1") for rank in range(2, 11)
    ]
    tables = _make_traffic_tables(
        *[{}] * 12,
        slowest_event,
        slowest_event,
        {"endpoint": "/cart", "latency_ms": None},
    )
    return tables, [("/home", 1, 99, 11, NOON, None, "192.0.2.1"), *tied_rows]


@_example
def traffic_rollup():
    categorized_metrics = (4, 1, 1, 1, 0, 1, 10.0)
    uncategorized_metrics = (1, 0, 0, 0, 1, 0, None)
    uncategorized_events = _make_response_events(
        NOON, 600, endpoint="/x", http_method=None, latency_ms=None
    )
    return _make_traffic_tables(
        *_make_response_events(NOON, 199, 299, 300, 499), *uncategorized_events
    ), [
        ("category", None, None, None, *uncategorized_metrics),
        ("category", "shop", None, None, *categorized_metrics),
        ("endpoint", None, "/x", None, *uncategorized_metrics),
        ("endpoint", "shop", "/home", None, *categorized_metrics),
        ("method", None, "/x", None, *uncategorized_metrics),
        ("method", "shop", "/home", "GET", *categorized_metrics),
        ("site", None, None, None, 5, 1, 1, 1, 1, 1, 10.0),
    ]


@_example
def dimension_coverage():
    events = [
        {},
        {"endpoint": "/cart", "status_code": None},
        *_make_visit_events("a", ("/Home", 1), ("/Home", 2)),
    ]
    return _make_traffic_tables(*events), [
        ("/Home", "unlisted", None, 2, at(2)),
        ("/cart", "unused", "shop", 0, None),
    ]


@_example
def rising_endpoints():
    counts = {
        "/tripled": (4, 12),
        "/nearly": (4, 11),
        "/new": (0, 10),
        "/small": (0, 9),
    }
    steps = [
        (endpoint, 10 * i)
        for endpoint in counts
        for i, count in enumerate(counts[endpoint])
        for _ in range(count)
    ]
    surges = [("/new", 10, 0, None), ("/tripled", 12, 4, 3.0)]
    expected = [
        (at(start), at(start + 10), *surge)
        for start in range(1, 11)
        for surge in surges
    ]
    return _make_traffic_tables(*_make_visit_events("a", *steps)), expected


@_example
def top_endpoints_per_window():
    ranked_rows = [
        (1, "z", 3, 0.375),
        *((rank, endpoint, 1, 0.125) for rank, endpoint in enumerate("Babc", 2)),
    ]
    expected = [
        (at(end - 10), at(end), *row) for end in range(1, 11) for row in ranked_rows
    ]
    return (
        _make_traffic_tables(*({"endpoint": endpoint} for endpoint in "dcbaBzzz")),
        expected,
    )


@_example
def watermark_delay_sweep():
    event_times = [at(10, 30), at(10, -0.001), at(10, -0.002), at(0, 59)]
    return _make_traffic_tables(*({"event_time": time} for time in event_times)), [
        (0, 4, 3, 1, 12),
        (10, 4, 3, 1, 12),
        (30, 4, 2, 1, 12),
        (60, 4, 1, 0, 9),
        (300, 4, 1, 0, 5),
        (1800, 4, 0, 0, 0),
    ]


@_example
def clock_ahead_episodes():
    timestamps = [
        (at(0), at(0, 30)),
        (at(1), at(13)),
        (at(2), at(2)),
        (at(12, 30), at(12, 30)),
    ]
    events = [
        {"arrived_at": arrived_at, "event_time": event_time}
        for arrived_at, event_time in timestamps
    ]
    return _make_traffic_tables(*events), [(at(13), at(1), at(2), 2, 1, 1, 10)]


@_example
def counter_window_backfill():
    tables = _make_counter_events(
        ("a", 60_000, 4), ("a", 0, 1), ("a", 59_999, 2), ("a", 0, None), (None, 0, 9)
    )
    totals = enumerate([3, *[7] * 9, 4], 1)
    return tables, [(at(end - 10), at(end), "a", total) for end, total in totals]


@_example
def counter_stream_window_sums():
    tables = _make_counter_events(
        ("login", 0, 1), ("login", 1, 2), ("other", 90_000, 5), ("login", 2, 4)
    )
    return tables, [(at(-9), at(1), "login", 3)]


@_example
def counter_stream_late_split():
    tables = _make_counter_events(
        (None, 30_002, 1), ("a", 1, 2), ("a", 0, None), ("a", None, 4)
    )
    routed_rows = zip(tables["counter_events"], ["main", "main", "late", "rejected"])
    return tables, [(row[0], *row[2:], route) for row, route in routed_rows]


@_example
def counters_to_totals():
    counter_events = [
        ("a", 30_002, 1),
        ("a", 1, 2),
        ("a", 0, -4),
        ("b", 0, 8),
        ("c", 10**6, "1"),
        ("c", 1, 0),
    ]
    payloads = (
        json.dumps(dict(zip(("endpoint", "timestamp", "count"), event)))
        for event in counter_events
    )
    records = make_record_rows(make_access_json(), *payloads)
    return {"event_topic": records}, [
        ("a", 2, 3, 1, -4),
        ("b", 0, 0, 1, 8),
        ("c", 1, 0, 0, 0),
    ]


@_example
def stream_error_alerts():
    events = [
        *_make_response_events(NOON, *[500] * 3, *[200] * 12),
        *_make_response_events(NOON, *[500] * 3, *[200] * 13, endpoint="/diluted"),
        *_make_response_events(NOON, 500, 500, endpoint="/late"),
        *_make_response_events(at(1, 30), 200),
        *_make_response_events(NOON, 500, endpoint="/late"),
    ]
    return _make_traffic_tables(*events), [(at(-9), at(1), "/home", 15, 3, 10.0)]


@_example
def result_history_ranking():
    topic_results = [
        (2, "/a", 2),
        (1, "/a", 2),
        (3, "/a", 1),
        (1, "/b", 5),
        (1, "/c", 1),
        (9, "/c", "9"),
    ]
    return {
        "result_topic": make_record_rows(
            *(_result(*result) for result in topic_results)
        )
    }, [
        ("/a", 3, 5, 2, at(1), at(3), 1),
        ("/b", 1, 5, 5, at(1), at(1), 1),
        ("/c", 1, 1, 1, at(1), at(1), 3),
    ]


@_example
def traffic_history_from_results():
    csv_results = [
        ("b", 1, 10, "2"),
        ("a", 2, 10, "90"),
        ("b", 2, 10, ""),
        ("z", 1, 60, "90"),
    ]
    lines = [
        (
            *file_position,
            f'{format_iso(at(end - 10))},{format_iso(at(end))[:-1]},"/a",{count}',
        )
        for *file_position, end, count in csv_results
    ]
    topic_results = [
        (60, "/a", 50),
        (60, "/a", 4),
        (70, "/a", 8),
        (11, "/a", 90),
        (30, "/a", 90, 20),
        (10, ""),
    ]
    tables = {
        "result_csv_lines": lines,
        "result_topic": make_record_rows(
            *(_result(*result) for result in topic_results)
        ),
    }
    return tables, [("/a", NOON, 2, 6), ("/a", at(60), 1, 8)]


@_example
def top_clients():
    top_client_events = [
        *_make_response_events(NOON, 400, 399, None, client_ip="z"),
        {"client_ip": "z", "endpoint": "/cart"},
    ]
    other_client_events = [{"client_ip": f"{i:02}"} for i in range(21)]
    tied_rows = [(_DAY, i + 2, f"{i:02}", 1, 1, 0, 0.04) for i in range(19)]
    return _make_traffic_tables(
        *top_client_events, *other_client_events, {"client_ip": None}
    ), [(_DAY, 1, "z", 4, 2, 1, 0.16), *tied_rows]


@_example
def client_retention():
    minutes_by_client = {"a": [0, 719, 2880], "b": [0], "c": [720, 2880]}
    events = [
        {"client_ip": client, "event_time": at(minute)}
        for client in minutes_by_client
        for minute in minutes_by_client[client]
    ]
    second_day = date(2024, 1, 2)
    return _make_traffic_tables(*events), [
        (_DAY, 0, 2, 1.0),
        (_DAY, 2, 1, 0.5),
        (second_day, 0, 1, 1.0),
        (second_day, 1, 1, 1.0),
    ]


@_example
def endpoint_transitions():
    events = _make_visit_events(
        "one", ("a", 0), ("a", 1), ("b", 31), ("a", 61.01), ("b", 62)
    )
    events += _make_visit_events("two", ("a", 0), ("b", 0)) + _make_visit_events(
        "three", ("a", 0), ("c", 1)
    )
    return _make_traffic_tables(*events), [
        ("a", "b", 3, 2, 0.75),
        ("a", "c", 1, 1, 0.25),
    ]


@_example
def conversion_probability():
    buyer_path = [(f"/{21 - i:02}", i) for i in range(21)]
    events = _make_visit_events(
        "buyer", *buyer_path, ("/pay/confirm", 21)
    ) + _make_visit_events("leaver", ("/01", 0))
    rows_within_step_limit = [(f"/{steps:02}", 0.5) for steps in range(1, 21)]
    return _make_traffic_tables(*events), [
        *rows_within_step_limit,
        ("/21", 0.0),
        ("/pay/confirm", 1.0),
    ]


@_example
def frequent_endpoint_sets():
    sessions = ["abcd"] * 9 + ["cbaa", "ab"] + ["e"] * 9
    events = [
        {"client_ip": str(i), "endpoint": endpoint}
        for i, endpoints in enumerate(sessions)
        for endpoint in endpoints
    ]
    itemset_counts = {"ab": 11, "abc": 10, "ac": 10, "bc": 10}
    return _make_traffic_tables(*events), [
        (list(endpoints), count, count / 20)
        for endpoints, count in itemset_counts.items()
    ]


@_example
def scanner_rings():
    probes_by_ip = {
        "c": ["/x"],
        "b": ["/x", "/y"],
        "d": ["/y", "/z", "/cart"],
        "a": ["/cart", "/alone"],
    }
    events = [
        {"client_ip": ip, "endpoint": endpoint, "status_code": 404}
        for ip in probes_by_ip
        for endpoint in probes_by_ip[ip]
    ]
    forbidden_event = {"client_ip": "a", "endpoint": "/x", "status_code": 403}
    return _make_traffic_tables(*events, forbidden_event), [
        (client, "b", 3, 3) for client in "bcd"
    ]


@_example
def approx_heavy_hitters():
    long_tail_events = [{"endpoint": f"/{i}"} for i in range(1197)]
    return _make_traffic_tables({}, {}, {}, *long_tail_events, {"client_ip": None}), [
        ("192.0.2.1", "/home", 3, 1200)
    ]
