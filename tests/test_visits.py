"""Tests for sessions and client activity at exact time boundaries and across stream restarts."""

from __future__ import annotations

from functools import partial

from footfall.operators import abuse, clients, latency, reliability
from footfall.sources.folders import read_folder
from footfall.sources.tables import SCHEMAS
from footfall.streaming import arrivals, visits
from footfall.streaming.replay import replay_to_scratch
from tests.building import NOON, at, events, collect_sorted_rows

ADD, START, CARD, CONFIRM = clients.PURCHASE_STEPS


def _run_stream_with_restart(events_df, start_job, schema):
    """Run a streaming job, restarting it halfway through the input, and return its output."""
    return read_folder(
        events_df.sparkSession, replay_to_scratch(events_df, "test", start_job), schema
    )


def _make_requests(spark, *rows):
    return events(
        spark,
        *(dict(zip(("client_ip", "endpoint", "event_time"), row)) for row in rows),
    )


def test_session_ends_only_when_inactivity_gap_is_exceeded(spark):
    after_gap = at(60, microseconds=1)
    requests = [("/in", NOON), ("/also", NOON), ("/out", at(30)), ("/", after_gap)]
    events_df = _make_requests(spark, *(("a", *request) for request in requests))
    assert collect_sorted_rows(clients.sessions(events_df)) == [
        ("a", NOON, at(30), "/in", "/out", 3, 3, 0),
        ("a", after_gap, after_gap, "/", "/", 1, 1, 0),
    ]


def test_late_event_within_watermark_merges_open_sessions_after_restart(spark):
    event_times = [
        NOON,
        at(30, 10),
        at(30, 20),
        at(29, 50),
        at(29, 49.999),
        at(60, 50.001),
    ]
    events_df = events(spark, *({"event_time": time} for time in event_times))
    sessions_df = _run_stream_with_restart(
        events_df, visits.start_sessions, visits.SESSION_SCHEMA
    )
    assert collect_sorted_rows(sessions_df, "started_at", "ended_at", "requests") == [
        (NOON, at(30, 20), 4)
    ]


def test_payment_matches_strictly_earlier_basket_additions_within_timeout(spark):
    events_df = _make_requests(
        spark,
        *((client, ADD, NOON) for client in ("at once", "in time", "too late")),
        ("at once", CONFIRM, NOON),
        ("in time", CONFIRM, at(30)),
        ("too late", CONFIRM, at(30, microseconds=1)),
        ("waiting", ADD, at(31)),
    )
    outcomes_df = _run_stream_with_restart(
        events_df, visits.start_basket_outcomes, visits.BASKET_SCHEMA
    )
    assert collect_sorted_rows(outcomes_df, "client_ip", "paid_at", "abandoned") == [
        ("at once", None, True),
        ("in time", at(30), False),
        ("too late", None, True),
    ]


def test_each_duplicate_refreshes_deduplication_ttl(spark):
    arrival_times = [NOON, at(10), at(20), at(30, microseconds=1)]
    events_df = events(
        spark, *({"arrived_at": time, "client_ip": None} for time in arrival_times)
    )
    deduplicated_df = _run_stream_with_restart(
        events_df.union(events_df),
        arrivals.start_deduplication,
        SCHEMAS["access_events"],
    )
    assert collect_sorted_rows(deduplicated_df, "record_id") == [(0,), (3,)]


def test_request_expires_from_rate_limit_window_after_exactly_one_period(spark):
    events_df = events(
        spark, *({"arrived_at": at(seconds=second)} for second in (0, 1, 1, 60, 61))
    )
    start_job = partial(arrivals.start_rate_limit, limit=2)
    breaches_df = _run_stream_with_restart(
        events_df.union(events_df), start_job, arrivals.BREACH_SCHEMA
    )
    assert collect_sorted_rows(breaches_df, "record_id", "recent_requests") == [
        (2, 3),
        (3, 3),
    ]


def test_funnel_requires_steps_in_order(spark):
    steps_by_client = {
        "buyer": [CONFIRM, ADD, CARD, START, CARD, CONFIRM],
        "muddled": [ADD, CARD, START, CONFIRM, CARD],
        "skipper": [START, ADD, CARD, CONFIRM],
    }
    rows = [
        (client, step, at(i))
        for client, steps in steps_by_client.items()
        for i, step in enumerate(steps)
    ]
    funnel_df = clients.compute_funnel(_make_requests(spark, *rows))
    assert collect_sorted_rows(funnel_df, "step_no", "clients") == [
        (1, 3),
        (2, 2),
        (3, 2),
        (4, 1),
    ]


def test_retry_is_first_subsequent_request_within_one_minute(spark):
    attempts = [
        (0, 500),
        (0, 200),
        (60, 503),
        (60, 200),
        (70, 200),
        (80, 500),
        (140.001, 200),
    ]
    events_df = events(
        spark, *({"event_time": at(0, s), "status_code": code} for s, code in attempts)
    )
    assert collect_sorted_rows(reliability.retries(events_df.union(events_df))) == [
        ("/home", 3, 2, 1, 35.0)
    ]


def test_brute_force_window_includes_both_boundaries(spark):
    attempts = [(0, 401), (1, 200), (5, 401), (5, 401), (5, 200), (6, 204), (20, 401)]
    rows = [
        {"endpoint": abuse.SIGN_IN_ENDPOINT, "event_time": at(m), "status_code": c}
        for m, c in attempts
    ]
    flagged_df = abuse.detect_brute_force_clients(events(spark, *rows), min_failures=3)
    assert collect_sorted_rows(flagged_df) == [("192.0.2.1", at(5), 3, 4, at(6))]


def test_back_to_back_requests_are_not_concurrent(spark):
    requests = [(at(0, -1), 3000), (NOON, 1000), (at(0, 1), 1000), (at(0, 1), 0)]
    events_df = events(
        spark, *({"event_time": time, "latency_ms": ms} for time, ms in requests)
    )
    peaks_df = latency.hourly_peak_concurrency(events_df)
    assert collect_sorted_rows(peaks_df) == [
        (at(-60), 1, 1, at(0, -1)),
        (NOON, 2, 2, NOON),
    ]
