"""Generate small, fully synthetic test tables with realistic edge cases.

Timestamps are coarse-grained so that ties and exact boundary values are common. The data is skewed
toward one client, one endpoint and one group of duplicates, and many payloads are deliberately
malformed.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterator, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq

from footfall.functions.times import EPOCH, to_millis
from footfall.operators.cells import QUALIFIERS
from footfall.operators.clients import PURCHASE_STEPS
from footfall.sources.tables import SCHEMAS
from tests.building import ABSENT, make_access_json, make_arrow_table, format_iso

_START_TIME = datetime(2024, 2, 27, 23, tzinfo=timezone.utc)
_ARRIVAL_GAPS_S = [0] * 30 + [10] * 20 + [30, 30, 60, 60, 300, 600, 900, 1800]
_LAGS_S = [0] * 12 + [1e-6, 10, 30, 30.000001, 30.001, 30.002, 60, 600, 630, 86400, -60]
_EDGE_CASE_PATHS = [
    "",
    " /Home/",
    '/a"b\\',
    "/x,y",
    "/\x1f\t",
    "/é",
    "/😀",
    "/～",
    "/item/7?a#b",
]
_PATHS = (
    ["/home"] * 12 + [*PURCHASE_STEPS, "/id/sign-in"] * 3 + _EDGE_CASE_PATHS + [None]
)
_CLIENTS = ["192.0.2.1"] * 5 + [
    "192.0.2.2",
    "192.0.2.256",
    "2001:db8::1",
    "unknown",
    "",
    None,
]
_STATUSES = [200] * 8 + [
    -1,
    199,
    299,
    399,
    400,
    401,
    401,
    404,
    499,
    500,
    500,
    503,
    999,
    None,
]
_LATENCIES = [-1, 0, 1, 7, 7, 20, 35, 50, 10_000, 60_000, 3_600_000, 2**31 - 1, None]
_CATEGORIES = {
    "/home": "home",
    "/é": "odd",
    "": "odd",
    "/unused": "idle",
    "/pay/card": "pay",
}
_EDGE_CASE_NUMBERS = [ABSENT, None, "200", "-7.9", "OK", 200.0, 12.75, 2**31, True, [1]]
_EDGE_CASE_TIMES = [
    ABSENT,
    None,
    5,
    "now",
    "2024-02-30T00:00:00Z",
    "2024-02-28",
    "2024-02-28T01:00:00",
]


def _events(rng: random.Random) -> list[dict[str, Any]]:
    rows: list[dict[str, Any]] = []
    arrived_at = _START_TIME

    def add_event(**overrides: Any) -> None:
        event_time = arrived_at - timedelta(seconds=rng.choice(_LAGS_S))
        random_fields = {
            "event_time": rng.choice(
                [event_time] * 60 + [None, EPOCH - timedelta(microseconds=1)]
            ),
            "http_method": rng.choice(["GET", "GET", "GET", "get", None]),
            "endpoint": rng.choice(_PATHS),
            "status_code": rng.choice(_STATUSES),
            "latency_ms": rng.choice(_LATENCIES),
            "client_ip": rng.choice(_CLIENTS),
        }
        rows.append(
            random_fields
            | overrides
            | {"arrived_at": arrived_at, "record_id": rng.getrandbits(62)}
        )

    for i in range(1500):
        arrived_at += timedelta(
            seconds=rng.choice(_ARRIVAL_GAPS_S), hours=20 * (i % 300 == 299)
        )
        add_event(**rng.choice(rows[-20:]) if rows and rng.random() < 0.1 else {})
        if i % 500 == 250:
            for status in [401, 401, 200, 500] * 25:
                add_event(
                    client_ip="192.0.2.1", endpoint="/id/sign-in", status_code=status
                )
        if i % 40 == 0:
            client_id, path_id = i // 80, (i + 40) // 80
            add_event(
                client_ip=f"scan-{client_id}",
                endpoint=f"/probe/{path_id}",
                status_code=404,
            )
    duplicate_row = next(row for row in rows[700:] if None not in row.values())
    return rows + rng.sample(rows, 100) + [duplicate_row] * 900


def _random_event_payload(rng: random.Random, event: Mapping[str, Any]) -> bytes | None:
    fields = {
        "timestamp": event["event_time"] and format_iso(event["event_time"]),
        "metodo": event["http_method"],
        "endpoint": event["endpoint"],
        "status": event["status_code"],
        "tempo_resposta_ms": event["latency_ms"],
        "ip_origem": event["client_ip"],
    }
    overrides = [
        {"status": rng.choice(_EDGE_CASE_NUMBERS)},
        {"tempo_resposta_ms": rng.choice(_EDGE_CASE_NUMBERS)},
        {"timestamp": rng.choice(_EDGE_CASE_TIMES)},
        {"trace": {"id": 1}},
        {
            "timestamp": to_millis(event["arrived_at"]),
            "count": rng.choice([1, -2, *_EDGE_CASE_NUMBERS]),
        },
    ]
    return _maybe_corrupt(
        rng, make_access_json(**fields | rng.choice(overrides + [{}] * 12))
    )


def _maybe_corrupt(rng: random.Random, text: str) -> bytes | None:
    payload = text.encode()
    corrupted_payloads = [
        None,
        b"",
        b"[]",
        payload[:-1],
        payload + b"x",
        b" " + payload,
        payload[:3] + b"\xff",
    ]
    return rng.choice([payload] * 60 + corrupted_payloads)


def _generate_topic_records(
    rng: random.Random, messages: list[tuple[datetime, bytes | None]]
) -> Iterator[tuple]:
    offsets = [0, 5, 2**31 - 50]
    for arrived_at, payload in sorted(messages, key=lambda message: message[0]):
        partition = rng.choice([0, 0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 20 + [2, 9])
        yield partition, offsets[partition], arrived_at, payload


def _random_result_payload(rng: random.Random) -> bytes | None:
    window_end = _START_TIME + timedelta(minutes=rng.randrange(8))
    fields = {
        "window_start": format_iso(window_end - timedelta(minutes=10)),
        "window_end": rng.choice([format_iso(window_end)] * 30 + _EDGE_CASE_TIMES),
        "endpoint": rng.choice(_PATHS),
        "count": rng.choice([1, 2, 3, -1] * 8 + _EDGE_CASE_NUMBERS),
    }
    present_fields = {
        key: value for key, value in fields.items() if value is not ABSENT
    }
    return _maybe_corrupt(rng, json.dumps(present_fields, separators=(",", ":")))


def _random_csv_line(rng: random.Random) -> str:
    endpoints = [
        "/a",
        "/a",
        '"/a"',
        " /a ",
        '"/x,""y"""',
        "/b\\",
        '"/b\\"',
        '"open',
        '""',
        "",
        "#",
    ]
    counts = [
        "1",
        "+2",
        "-3",
        '"4"',
        "",
        '""',
        "1.0",
        " 5",
        "count",
        "9" * 19,
        "1,extra",
    ]
    return ",".join(map(rng.choice, (["a,b", "a,b", "#,", ""], endpoints, counts)))


def _cells(rng: random.Random) -> Iterator[tuple]:
    values = [
        "7",
        "-7",
        "1.50",
        "1e3",
        "None",
        "",
        "2024-02-22 06:48:22",
        "2024-02-22 06:48:22.5",
    ]
    for row_key in ["/home", "/gone", "/pay/card", *_EDGE_CASE_PATHS]:
        is_single_version = rng.random() < 0.4
        for family, qualifier in [
            ("ops", "erros_5xx"),
            *(("cf", q) for q in QUALIFIERS.values()),
        ]:
            version_ages = rng.sample(range(1, 5), rng.choice([0, 1, 2, 3, 3]))
            for age_days in [1] if is_single_version else version_ages:
                yield row_key, family, qualifier, _START_TIME - timedelta(
                    days=age_days
                ), rng.choice(values)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate the rows of every source table, in random order."""
    rng = random.Random(seed)
    events = _events(rng)
    deduplicated_events = list({event["record_id"]: event for event in events}.values())
    messages = [
        (event["arrived_at"], _random_event_payload(rng, event)) for event in events
    ]
    log_lines = [
        (ts, payload.decode())
        for ts, payload in messages[::2]
        if payload and payload.isascii()
    ]
    tables = {
        "access_events": events,
        "app_log_lines": [
            (
                f"app-{ts.date()}.log",
                line_no,
                ts.replace(hour=23, minute=59, second=59),
                text,
            )
            for line_no, (ts, text) in enumerate(
                [*log_lines, (_START_TIME, ""), (_START_TIME, " lost ")]
            )
        ],
        "counter_events": [
            event
            | {"event_ms": event["event_time"] and to_millis(event["event_time"])}
            | {"hit_count": rng.choice([1, 1, 0, -1, 2**40, None])}
            for event in deduplicated_events
        ],
        "endpoint_categories": list(_CATEGORIES.items()),
        "event_topic": list(_generate_topic_records(rng, messages)),
        "insight_cells": list(_cells(rng)),
        "result_csv_lines": [
            ("saved.csv", line_no, _random_csv_line(rng)) for line_no in range(600)
        ],
        "result_topic": list(
            _generate_topic_records(
                rng, [(ts, _random_result_payload(rng)) for ts, _ in messages[:600]]
            )
        ),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def store(tables: Mapping[str, list], folder: Path) -> str:
    """Write every source table to a folder as Parquet. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
