"""Tests that jobs process large batches correctly in few scans. The traffic is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from footfall.operators import lateness, ordering
from footfall.operators.windows import DEFAULT_WINDOWS
from footfall.plans import trends
from footfall.session import clone_session
from footfall.sources import folders
from footfall.sources.tables import ARRIVAL_ORDER, EVENT_FIELDS, SCHEMAS
from footfall.streaming import arrivals, visits
from tests.building import (
    make_access_json,
    at,
    make_event_rows,
    format_iso,
    records,
    collect_sorted_rows,
    table,
)

EVENTS_SCHEMA = SCHEMAS["access_events"]
TIMED_SCHEMA = "record_id bigint, arrived_at timestamp, time bigint"


@pytest.fixture(autouse=True)
def hundreds_are_large(monkeypatch):
    monkeypatch.setattr(ordering, "MAX_SMALL_GROUP", 200)


@pytest.fixture
def run_batch(spark, tmp_path):
    """Provide a function that runs a job on new events as one batch and returns the scan count."""

    def run(start_job, rows):
        table(spark, EVENTS_SCHEMA, rows).write.parquet(
            f"{tmp_path}/events", mode="append"
        )
        stream = folders.stream_folder(spark, f"{tmp_path}/events", EVENTS_SCHEMA)
        query = start_job(stream, f"{tmp_path}/output", f"{tmp_path}/checkpoint")
        query.awaitTermination()
        return query.lastProgress.numInputRows / max(len(rows), 1)

    return run


def test_session_job_scans_large_batch_at_most_twice(spark, tmp_path, run_batch):
    regular_events = [{"event_time": at(seconds=second)} for second in range(400)]
    edge_cases = [
        {"event_time": at(1)},
        {"event_time": None},
        {"client_ip": None, "event_time": at(900)},
    ]
    rows = make_event_rows(*regular_events, *edge_cases, {"event_time": at(90)})
    staggered_rows = [
        {**row, "arrived_at": at(seconds=5 * row["record_id"])} for row in rows
    ]
    assert (
        0 < run_batch(visits.start_sessions, staggered_rows + staggered_rows[:3]) <= 2
    )
    sessions_df = folders.read_folder(
        spark, f"{tmp_path}/output", visits.SESSION_SCHEMA
    )
    assert collect_sorted_rows(sessions_df) == [
        ("192.0.2.1", at(), at(seconds=399), 403, 0)
    ]


def _make_timed_rows(kind):
    rng = random.Random(7)
    base_rows = [
        (n, at(seconds=n // 2 * 6), n + rng.randint(-90, 30)) for n in range(800)
    ]
    return {
        "none": [],
        "few": base_rows[:50],
        "steady": base_rows,
        "repeated ids": base_rows + base_rows[::7],
        "nulls": [
            (n, arrived_at if n % 31 else None, t if n % 5 else None)
            for n, arrived_at, t in base_rows
        ],
        "before 1970": [
            (n, arrived_at.replace(year=1969), t) for n, arrived_at, t in base_rows
        ],
        "sparse": [(n, at(n), t) for n, _, t in base_rows],
        "one instant": [(n, at(), t) for n, _, t in base_rows],
        "busy instant": base_rows
        + [(1000 + n, at(20, 30), 200 + n) for n in range(300)],
        "flood of copies": base_rows + [(1000, at(20, 30), 500)] * 300,
    }[kind]


@pytest.mark.parametrize(
    ("kind", "most_stored"),
    [
        ("none", 0),
        ("few", 0),
        ("steady", 40),
        ("repeated ids", 40),
        ("nulls", 41),
        ("before 1970", 40),
        ("sparse", 800),
        ("one instant", 800),
        ("busy instant", 320),
        ("flood of copies", 320),
    ],
)
def test_event_clock_matches_reference_without_materializing_low_volume_minutes(
    spark, kind, most_stored
):
    rows = _make_timed_rows(kind)
    expected = Counter()
    max_event_time = None
    materialized_dfs = []
    for record_id, _, event_time in sorted(
        rows, key=lambda row: (row[1] is not None, row[1], row[0])
    ):
        expected[record_id, max_event_time] += 1
        max_event_time = max({max_event_time, event_time} - {None}, default=None)
    if kind == "flood of copies":
        # Duplicates collapsed into one row all get the clock value of the first occurrence.
        duplicate_count = expected.pop((1000, 500))
        expected[next(key for key in expected if key[0] == 1000)] += duplicate_count

    def materialize_and_track(df):
        materialized_dfs.append(folders.materialize(df))
        return materialized_dfs[-1]

    clock = lateness.EventClock(
        table(spark, TIMED_SCHEMA, rows[::-1]), ARRIVAL_ORDER, "time"
    )
    actual_df = (
        clock.stamped(materialize_and_track).groupBy("record_id", "clock").sum("copies")
    )
    assert {
        (record_id, clock_value): copies
        for record_id, clock_value, copies in collect_sorted_rows(actual_df)
    } == expected
    assert (clock.row_count, clock.newest) == (len(rows), max_event_time)
    assert max((df.count() for df in materialized_dfs), default=0) == most_stored


def test_deduplication_scans_large_batch_at_most_three_times(
    spark, tmp_path, run_batch
):
    null_event = dict.fromkeys(EVENT_FIELDS)
    distinct_events = [{"latency_ms": latency} for latency in range(700)]
    rows = make_event_rows(
        *distinct_events,
        null_event,
        null_event,
        null_event,
        distinct_events[-1],
        distinct_events[0],
    )
    assert 0 < run_batch(arrivals.start_deduplication, rows[:702] + rows[:3]) <= 3
    run_batch(arrivals.start_deduplication, [])
    run_batch(arrivals.start_deduplication, rows[702:])
    deduplicated_df = folders.read_folder(spark, f"{tmp_path}/output", EVENTS_SCHEMA)
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        table(spark, EVENTS_SCHEMA, [*rows[:701], rows[-1]])
    )


@pytest.mark.parametrize(
    ("count", "name", "place", "is_large", "is_crowded"),
    [
        (0, "id", "id", False, False),
        (2000, "id % 100", "id", False, False),
        (2000, "if(id < 400, NULL, id)", "id", True, False),
        (2000, "greatest(id, 400)", "greatest(id, 400)", True, True),
    ],
)
def test_group_stats_count_all_rows_and_detect_skew(
    spark, count, name, place, is_large, is_crowded
):
    df = spark.range(count).selectExpr("id", f"{name} AS name", f"{place} AS place")
    row_count, max_id, sizes = ordering.compute_group_stats(
        df, ["name"], ["place"], "id"
    )
    assert (row_count, max_id) == (count, max(range(count), default=None))
    order = ordering.SkewAwareOrdering.of(
        df, ["name"], ["place"], row_count, sizes=sizes
    )
    assert (order.has_large_group, order.crowded) == (is_large, is_crowded)


@pytest.fixture
def strict(spark):
    """Return a Spark session with automatic broadcast joins limited to 100 bytes."""
    return clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"})


@pytest.mark.parametrize(
    ("most_slides", "is_shuffled"), [(lateness.MAX_SLIDES, False), (3, True)]
)
def test_window_closings_are_broadcast_only_within_slide_limit(
    strict, capsys, monkeypatch, most_slides, is_shuffled
):
    monkeypatch.setattr(lateness, "MAX_SLIDES", most_slides)
    timed_df = table(strict, TIMED_SCHEMA, [(i, at(i), 60_000 * i) for i in range(20)])
    lateness.WindowClock(
        timed_df, ARRIVAL_ORDER, "time", DEFAULT_WINDOWS
    ).stamped().explain()
    plan = capsys.readouterr().out
    assert ("Sort" in plan, "BroadcastHashJoin" in plan) == (
        is_shuffled,
        not is_shuffled,
    )


def test_late_events_retain_duplicates_and_ignore_invalid_records(strict, tmp_path):
    old, new = (
        make_access_json(timestamp=format_iso(at(minutes)), metodo=None)
        for minutes in (0, 11)
    )
    null_endpoint = make_access_json(timestamp=format_iso(at(900)), endpoint=None)
    topic_df = records(strict, null_endpoint, old, new, old, None, "", old, new)
    topic_df.write.parquet(f"{tmp_path}/event_topic.parquet")
    late_df = trends.trend_stream_late_events(strict, str(tmp_path))
    assert collect_sorted_rows(late_df, "topic_offset") == [(3,), (6,)]
