"""Tests for sliding windows and late-event handling in batch and streaming jobs."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from footfall.functions.times import EPOCH, instant
from footfall.operators import lateness, trends
from footfall.operators.decode import decode_results
from footfall.operators.windows import SlidingWindows
from footfall.sinks.catalog import create_scratch_database
from footfall.sources.topics import FolderTopic
from footfall.streaming import trends as jobs
from footfall.streaming.sql import start_sql_trend_job
from tests.building import (
    ABSENT,
    NOON,
    make_access_json,
    at,
    events,
    format_iso,
    records,
    collect_sorted_rows,
)

# (event time, open window count, whether the event is behind the watermark), in arrival order.
TRACE = [
    (at(0, 10), 10, False),
    (at(0, 50), 10, False),
    (at(1, 30), 10, False),
    (at(0, 59.999), 9, False),
    (at(0, 59.998), 9, True),
    (at(11, 30), 10, False),
    (at(1, 10), 0, True),
    (at(2), 1, True),
    (at(11, 15), 10, False),
    (at(30), 10, False),
]
PAYLOADS = [
    make_access_json(timestamp=format_iso(time), metodo=ABSENT) for time, _, _ in TRACE
]
# Expected event count for each window closed by TRACE, keyed by window end.
CLOSED_WINDOW_COUNTS = {
    at(end): count for end, count in enumerate([2, *[5] * 9, 1, 3, *[2] * 9], 1)
}


class TrendJob:
    """Test harness that runs the trend job with its topics and checkpoint in one folder."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.checkpoint = f"{folder}/checkpoint"
        self.sent = 0
        topic_names = ("source", "results", "late")
        self.source, self.results, self.late = (
            FolderTopic(f"{folder}/{name}") for name in topic_names
        )

    def send(self, *payloads):
        self.source.publish(records(self.spark, *payloads, first=self.sent), self.sent)
        self.sent += len(payloads)

    def start(self, **options):
        stream_df = self.source.stream(self.spark)
        return jobs.start_trend_job(
            stream_df, self.results, self.late, self.checkpoint, **options
        )

    def catch_up(self, **options):
        self.start(**options).awaitTermination()

    def counts(self):
        return collect_sorted_rows(
            decode_results(self.results.read(self.spark)), "window_end", "cnt"
        )

    def late_events(self):
        return collect_sorted_rows(
            self.late.read(self.spark), "topic_offset", "string(payload)"
        )


@pytest.fixture
def job(spark, tmp_path):
    return TrendJob(spark, tmp_path)


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    counts_df = trends.count_endpoints_per_window(
        events(spark, {}, {"event_time": None}, {"endpoint": None})
    )
    assert collect_sorted_rows(counts_df) == [
        (at(end - 10), at(end), "/home", 1) for end in range(1, 11)
    ]


@pytest.mark.parametrize("lengths", [(10, 0, 0), (10, 11, 0), (10, 1, -1)])
def test_rejects_invalid_window_durations(lengths):
    with pytest.raises(ValueError):
        SlidingWindows(*(timedelta(seconds=length) for length in lengths))


def test_classifies_watermark_and_window_lateness_at_boundaries(spark):
    classified_df = lateness.classify_lateness(
        events(spark, *({"event_time": time} for time, _, _ in TRACE))
    )
    assert collect_sorted_rows(
        classified_df,
        "record_id",
        "open_windows",
        "late_by_watermark",
        "late_by_window",
    ) == [
        (record_id, open_windows, late_by_watermark, open_windows == 0)
        for record_id, (_, open_windows, late_by_watermark) in enumerate(TRACE)
    ]


@pytest.mark.parametrize(
    "most_slides", [3, lateness.MAX_SLIDES], ids=["sorted", "looked up"]
)
@pytest.mark.parametrize("lengths", [(600, 60, 30), (70, 20, 0), (45, 45, 100)])
def test_undercounted_windows_match_row_by_row_replay(
    spark, monkeypatch, lengths, most_slides
):
    monkeypatch.setattr(lateness, "MAX_SLIDES", most_slides)
    size, slide, delay = (timedelta(seconds=length) for length in lengths)
    rng = random.Random(3)
    event_times = [
        at(seconds=5 * (i - rng.choice([0, 0, 6, 30, 150]))) for i in range(400)
    ]
    full_counts = Counter()
    missed_counts = Counter()
    max_event_time = EPOCH
    for time in event_times:
        end = time - (time - EPOCH) % slide + size
        while end > time:
            full_counts[end] += 1
            missed_counts[end] += end + delay <= max_event_time
            end -= slide
        max_event_time = max(max_event_time, time)

    events_df = events(
        spark, *({"event_time": time, "arrived_at": NOON} for time in event_times)
    )
    undercounted_df = lateness.find_undercounted_windows(
        events_df, SlidingWindows(size, slide, delay)
    )
    expected = sorted(
        (end, full_counts[end], count) for end, count in missed_counts.items() if count
    )
    assert (
        expected
        and collect_sorted_rows(undercounted_df, "window_end", "full_cnt", "missed")
        == expected
    )


@pytest.mark.parametrize("batch_size", [1, 4, 10])
def test_stream_output_is_independent_of_batch_size(job, batch_size):
    for offset in range(0, len(PAYLOADS), batch_size):
        job.send(*PAYLOADS[offset : offset + batch_size])
        job.catch_up()
    assert job.counts() == list(CLOSED_WINDOW_COUNTS.items())
    assert job.late_events() == [
        (
            6,
            '{"timestamp":"2024-01-01T12:01:10Z","endpoint":"/home","metodo":null,"status":200,'
            '"tempo_resposta_ms":10,"ip_origem":"192.0.2.1"}',
        )
    ]


def test_job_preserves_caller_spark_conf(spark, job):
    original_conf = spark.conf.getAll
    job.send(*PAYLOADS)
    job.catch_up()
    assert spark.conf.getAll == original_conf


def test_job_cannot_resume_with_different_window_config(job):
    job.send(*PAYLOADS[:5])
    job.catch_up()
    job.send(*PAYLOADS[5:])
    with pytest.raises(StreamingQueryException, match="other windows"):
        job.catch_up(windows=SlidingWindows(delay=timedelta(hours=1)))
    job.catch_up()
    assert job.counts() == list(CLOSED_WINDOW_COUNTS.items())


def test_rejected_records_do_not_advance_watermark(job):
    job.send(make_access_json(timestamp=format_iso(at(days=1)), unknown=1), *PAYLOADS)
    job.catch_up()
    assert job.counts() == list(CLOSED_WINDOW_COUNTS.items())


@pytest.mark.parametrize("failing", ["results", "late"])
def test_batch_retry_after_sink_failure_publishes_exactly_once(
    job, monkeypatch, failing
):
    original_publish = FolderTopic.publish

    def publish_or_fail(topic, *args):
        if topic == getattr(job, failing):
            raise OSError("the disk is full")
        original_publish(topic, *args)

    job.send(*PAYLOADS[:4])
    job.catch_up()
    job.send(*PAYLOADS[4:8])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk"
    ):
        patch.setattr(FolderTopic, "publish", publish_or_fail)
        job.catch_up()
    job.send(*PAYLOADS[8:])
    job.catch_up()
    assert job.counts() == list(CLOSED_WINDOW_COUNTS.items())
    assert [offset for offset, _ in job.late_events()] == [6]


def test_running_job_retains_only_state_needed_for_retry(job, tmp_path):
    query = job.start(every=timedelta(milliseconds=50))
    try:
        for offset in range(0, len(PAYLOADS), 3):
            job.send(*PAYLOADS[offset : offset + 3])
            query.processAllAvailable()
    finally:
        query.stop()
    assert job.counts() == list(CLOSED_WINDOW_COUNTS.items())
    assert sorted(
        path.name for path in (tmp_path / "checkpoint/carried").iterdir()
    ) == ["2", "3"]


def test_idle_timeout_closes_open_windows_and_marks_delayed_events_late(job):
    job.send(make_access_json())
    for _ in range(3):
        job.catch_up(idle_after=timedelta(minutes=1))
    job.send(make_access_json())
    job.catch_up(idle_after=timedelta(minutes=1))
    assert job.counts() == [(at(end), 1) for end in range(1, 11)]
    assert [json.loads(payload)["endpoint"] for _, payload in job.late_events()] == [
        "/home"
    ]


def test_batch_of_rejected_records_does_not_trigger_idle_timeout(job):
    counter_payload = '{"endpoint": "search", "timestamp": 0, "count": 1}'
    for payload in (
        make_access_json(),
        counter_payload,
        make_access_json(timestamp=format_iso(at(seconds=2))),
    ):
        job.send(payload)
        job.catch_up(idle_after=timedelta(minutes=1))
    assert job.counts() == []
    job.catch_up(idle_after=timedelta(minutes=1))
    assert (
        job.counts() == [(at(end), 2) for end in range(1, 11)]
        and job.late_events() == []
    )


def test_windows_stay_open_before_idle_timeout(spark, job):
    now = instant(datetime.now(timezone.utc))
    job.source.publish(
        records(spark, make_access_json()).withColumn("arrived_at", now), 0
    )
    for _ in range(2):
        job.catch_up(idle_after=timedelta(hours=1))
    assert job.counts() == []


def test_native_watermark_job_matches_batch_counts_for_ordered_input(spark, job):
    event_times = sorted(time for time, _, _ in TRACE)
    for batch_times in (event_times[:5], event_times[5:]):
        job.send(
            *(make_access_json(timestamp=format_iso(time)) for time in batch_times)
        )
        stream_df = job.source.stream(spark)
        jobs.start_watermark_trend_job(
            stream_df, job.results, job.checkpoint
        ).awaitTermination()
    batch_counts_df = trends.count_endpoints_per_window(
        events(spark, *({"event_time": time} for time in event_times))
    )
    closed_windows_df = batch_counts_df.filter(col("window_end") <= instant(at(29, 30)))
    assert job.counts() == collect_sorted_rows(closed_windows_df, "window_end", "cnt")


def test_sql_job_fails_on_malformed_record_until_quarantine_is_configured(
    spark, job, tmp_path
):
    table_name = f"{create_scratch_database(spark, f'{tmp_path}/warehouse')}.trends"
    quarantine = FolderTopic(f"{tmp_path}/quarantine")

    def run_sql_job(**options):
        stream_df = job.source.stream(spark)
        folder = f"{tmp_path}/trends"
        start_sql_trend_job(
            stream_df, table_name, folder, job.checkpoint, **options
        ).awaitTermination()

    job.send(
        make_access_json(endpoint=ABSENT),
        "{",
        make_access_json(timestamp=format_iso(at(1, 30))),
    )
    with pytest.raises(StreamingQueryException, match="offset 1"):
        run_sql_job()
    run_sql_job(quarantine=quarantine.path)
    assert collect_sorted_rows(spark.table(table_name)) == [(at(-9), at(1), None, 1)]
    assert collect_sorted_rows(quarantine.read(spark), "topic_offset", "payload") == [
        (1, b"{")
    ]
