"""Tests that backlogs run as bounded, ordered batches with few scans. The traffic is synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from footfall.functions.times import to_millis
from footfall.jobs.trends import start_logs_to_trends
from footfall.operators.decode import decode_results
from footfall.plans import ingest, trends
from footfall.sources import folders
from footfall.sources.tables import SCHEMAS, TOPIC_ORDER, TOPIC_SCHEMA, read_table
from footfall.sources.topics import FolderTopic
from footfall.streaming import counters, replay, shipping
from tests.awkward import store
from tests.building import (
    NOON,
    make_access_json,
    at,
    format_iso,
    make_record_rows,
    records,
    collect_sorted_rows,
    table,
)


def test_backlog_is_copied_in_ordered_batches_and_failed_batch_is_retried(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(f"{tmp_path}/topic")
    output_dir = f"{tmp_path}/output"
    appended_batch_ids = []
    append_batch = folders.append_batch

    def append_and_fail_once(df, folder, batch_id):
        append_batch(df, folder, batch_id)
        appended_batch_ids.append(batch_id)
        if appended_batch_ids == [0, 1]:
            raise OSError("the machine is gone")

    def run_bounded_copy():
        with monkeypatch.context() as patch:
            patch.setattr(folders, "append_batch", append_and_fail_once)
            stream = topic.stream(spark)
            checkpoint = f"{tmp_path}/checkpoint"
            shipping.start_bounded_copy(
                stream, output_dir, checkpoint, most_rows=4
            ).awaitTermination()

    same_timestamp_rows = [(i % 2, i, NOON, None) for i in range(10)]
    topic.publish(table(spark, TOPIC_SCHEMA, same_timestamp_rows[::-1]), 0)
    with pytest.raises(StreamingQueryException, match="the machine is gone"):
        run_bounded_copy()
    topic.publish(records(spark, "later", first=10), 1)
    run_bounded_copy()
    output_df = folders.read_folder(
        spark, output_dir, f"{TOPIC_SCHEMA}, batch_no bigint"
    )
    batch_numbers = [
        row[-1] for row in collect_sorted_rows(output_df, *TOPIC_ORDER, "batch_no")
    ]
    assert batch_numbers == [1, 1, 1, 1, 2, 2, 2, 2, 3, 3, 4]
    assert appended_batch_ids == [0, 1, 1, 2, 3]


def test_intake_report_assigns_every_record_to_a_bounded_batch(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    report_rows = collect_sorted_rows(
        ingest.stream_bounded_intake(spark, data_dir),
        *TOPIC_ORDER,
        "payload_bytes",
        "batch_no",
    )
    source_rows = collect_sorted_rows(
        read_table(spark, data_dir, "event_topic"),
        *TOPIC_ORDER,
        "octet_length(payload)",
    )
    batch_numbers = [row[-1] for row in report_rows]
    batch_sizes = Counter(batch_numbers)
    assert [row[:-1] for row in report_rows] == source_rows and batch_numbers == sorted(
        batch_numbers
    )
    assert list(batch_sizes) == list(range(1, len(batch_sizes) + 1))
    assert max(batch_sizes.values()) <= ingest.BATCH_LIMIT


def test_intake_report_applies_batch_limit_per_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "BATCH_LIMIT", 5)
    parallelism = spark.sparkContext.defaultParallelism
    backlog = [(i % 8, i, at(i), None) for i in range(30 * parallelism)]
    table(spark, TOPIC_SCHEMA, backlog).write.parquet(f"{tmp_path}/event_topic.parquet")
    report_df = ingest.stream_bounded_intake(spark, str(tmp_path))
    offsets, partitions, batch_numbers = zip(
        *collect_sorted_rows(report_df, "topic_offset", "topic_partition", "batch_no")
    )
    assert offsets == tuple(range(len(backlog))) and list(batch_numbers) == sorted(
        batch_numbers
    )
    assert max(Counter(zip(batch_numbers, partitions)).values()) <= 5
    assert batch_numbers[-1] <= parallelism


@pytest.mark.parametrize("keeps_times", [True, False])
def test_single_run_copies_multiple_batches_in_order_and_failed_batch_is_retried(
    spark, tmp_path, monkeypatch, keeps_times
):
    topic = FolderTopic(f"{tmp_path}/topic")
    output_dir = f"{tmp_path}/output"
    append_batch = folders.append_batch
    start = shipping.start
    appended_batch_ids = []
    start_calls = []
    # Partition 0 gets a burst at a single timestamp, amid otherwise round-robin records.
    backlog = [(i % 3, i, at(i), None) for i in range(12)]
    backlog += [(0, 100 + i, at(5), b"flood") for i in range(24)]
    topic.publish(table(spark, TOPIC_SCHEMA, backlog[::-1]), 0)

    def append_and_fail_once(df, folder, batch_id):
        append_batch(df, folder, batch_id)
        appended_batch_ids.append(batch_id)
        if appended_batch_ids == [0, 1, 2]:
            raise OSError("the machine is gone")

    def run_bounded_copy():
        shipping.start_bounded_copy(
            topic.stream(spark),
            output_dir,
            f"{tmp_path}/checkpoint",
            2,
            per="topic_partition",
        ).awaitTermination()

    monkeypatch.setattr(folders, "append_batch", append_and_fail_once)
    monkeypatch.setattr(
        shipping, "start", lambda *args: start_calls.append(1) or start(*args)
    )
    if not keeps_times:
        monkeypatch.setattr(folders, "date_in_order", lambda spark, paths: False)
    with pytest.raises(StreamingQueryException, match="the machine is gone"):
        run_bounded_copy()
    run_bounded_copy()
    output_df = folders.read_folder(
        spark, output_dir, f"{TOPIC_SCHEMA}, batch_no bigint"
    )
    _, partitions, _, batch_numbers = zip(
        *collect_sorted_rows(output_df, *TOPIC_ORDER, "batch_no")
    )
    assert collect_sorted_rows(output_df.drop("batch_no")) == collect_sorted_rows(
        topic.read(spark)
    )
    assert list(batch_numbers) == sorted(batch_numbers) and set(batch_numbers) == set(
        range(1, batch_numbers[-1] + 1)
    )
    assert max(Counter(zip(batch_numbers, partitions)).values()) == 2
    assert appended_batch_ids == [0, 1, 2, *range(2, batch_numbers[-1])]
    assert len(start_calls) == 1 + (2 if keeps_times else batch_numbers[-1])


def test_replay_scan_count_is_independent_of_batch_count(spark, tmp_path):
    def count_batches_and_reads(max_rows):
        rows_read = spark.sparkContext.accumulator(0)
        batches = []
        count_reads_udf = udf(lambda _: rows_read.add(1) or True, "boolean")

        def start_job(stream):
            return SimpleNamespace(awaitTermination=lambda: batches.append(stream))

        history_df = records(spark, *["x"] * 40).filter(count_reads_udf("topic_offset"))
        replay.replay(
            history_df, f"{tmp_path}/{max_rows}", start_job, max_rows, min_deliveries=1
        )
        return len(batches), rows_read.value

    (baseline_batches, baseline_reads), (split_batches, split_reads) = (
        count_batches_and_reads(40),
        count_batches_and_reads(2),
    )
    assert (baseline_batches, split_batches) == (
        1,
        20,
    ) and baseline_reads == split_reads <= 3 * 40


def test_counter_job_sums_counts_and_scans_batch_at_most_twice(spark, tmp_path):
    events = [(0, 1), (0, 2), (90_000, 5)]
    rows = [
        (n, at(n), "login", to_millis(NOON) + ms, count)
        for n, (ms, count) in enumerate(events)
    ]
    table(spark, SCHEMAS["counter_events"], rows).write.parquet(f"{tmp_path}/counters")
    stream = folders.stream_folder(
        spark, f"{tmp_path}/counters", SCHEMAS["counter_events"]
    )
    results_topic = FolderTopic(f"{tmp_path}/results")
    query = counters.start_counter_sums(stream, results_topic, f"{tmp_path}/checkpoint")
    query.awaitTermination()
    assert collect_sorted_rows(
        decode_results(results_topic.read(spark)), "endpoint", "cnt"
    ) == [("login", 3)]
    assert 0 < query.lastProgress.numInputRows <= 2 * len(rows)


@pytest.mark.parametrize("rows_per_delivery", [1, 100])
def test_idle_flush_output_is_independent_of_batch_size(
    spark, tmp_path, monkeypatch, rows_per_delivery
):
    monkeypatch.setattr(replay, "ROWS_PER_DELIVERY", rows_per_delivery)
    data_dir = store(
        {"event_topic": make_record_rows(make_access_json(), "{", make_access_json())},
        tmp_path,
    )
    flushed_df = trends.stream_idle_flush(spark, data_dir)
    assert collect_sorted_rows(flushed_df, "window_end", "cnt") == [
        (at(end), 2) for end in range(1, 11)
    ]


def test_on_time_logs_shipped_separately_by_two_servers_produce_no_late_events(
    spark, tmp_path
):
    topic, results_topic, late_topic = (
        FolderTopic(f"{tmp_path}/{name}") for name in ("topic", "results", "late")
    )

    def run_pipeline(**options):
        lines_df = folders.stream_folder(
            spark, f"{tmp_path}/logs", SCHEMAS["app_log_lines"]
        )
        pipeline = start_logs_to_trends(
            lines_df,
            topic,
            results_topic,
            late_topic,
            f"{tmp_path}/checkpoint",
            **options,
        )
        pipeline.awaitTermination()

    for server_index, server in enumerate(["east", "west"]):
        texts = [
            make_access_json(timestamp=format_iso(at(minutes)))
            for minutes in (0, 60, 120)
        ]
        lines = [
            (server, n, at(180 + server_index), text) for n, text in enumerate(texts)
        ]
        table(spark, SCHEMAS["app_log_lines"], lines).write.parquet(
            f"{tmp_path}/logs/{server}"
        )
        run_pipeline()
    run_pipeline(before=date(2024, 1, 2))
    expected = [(at(start + end), 2) for start in (0, 60) for end in range(1, 11)]
    assert (
        collect_sorted_rows(
            decode_results(results_topic.read(spark)), "window_end", "cnt"
        )
        == expected
    )
    assert late_topic.read(spark).isEmpty()
