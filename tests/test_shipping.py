"""Test producing to and consuming from topics using synthetic log lines, some malformed."""

from __future__ import annotations

import gzip
import os

import pytest

from footfall.sources.log_files import stream_log_files
from footfall.sources.tables import stream_table
from footfall.sources.topics import FolderTopic, KafkaTopic, from_kafka_rows, open_topic
from footfall.streaming import shipping
from footfall.streaming.replay import replay
from tests.building import NOON, records, collect_sorted_rows, table


@pytest.fixture
def logs(tmp_path):
    (tmp_path / "logs").mkdir()
    return tmp_path / "logs"


def _ship_and_read_topic(spark, log_dir):
    """Ship new log files and return all lines in the topic."""
    topic = FolderTopic(f"{log_dir.parent}/topic")
    checkpoint = f"{log_dir.parent}/checkpoint"
    lines_df = stream_log_files(spark, str(log_dir), "*.log.*")
    shipping.start_shipper(lines_df, topic, checkpoint).awaitTermination()
    topic_df = spark.read.parquet(topic.path, recursiveFileLookup=True)
    return collect_sorted_rows(
        topic_df, "substring_index(log_file, '/', -1)", "line_no", "payload"
    )


def test_rotated_log_lines_are_shipped_exactly_once_and_unchanged(spark, logs):
    lines = [b"{}", b"{}", b"", b"  ", b"a\rb", "é".encode(), b"\xff{", b"x" * 100_000]
    (logs / "app.log.1").write_bytes(b"\n".join(lines))
    (logs / "app.log").write_bytes(b"still being written")
    first_file_rows = [
        ("app.log.1", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    assert _ship_and_read_topic(spark, logs) == first_file_rows

    (logs / "app.log.2.gz").write_bytes(gzip.compress(b"{}\r\n\xff\r\n"))
    all_rows = [
        *first_file_rows,
        ("app.log.2.gz", 1, b"{}"),
        ("app.log.2.gz", 2, b"\xff"),
    ]
    assert _ship_and_read_topic(spark, logs) == all_rows
    assert _ship_and_read_topic(spark, logs) == all_rows


def test_late_arriving_file_with_old_mtime_is_shipped(spark, logs):
    (logs / "app.log.2").write_text("recent")
    _ship_and_read_topic(spark, logs)
    (logs / "app.log.1").write_text("restored")
    os.utime(logs / "app.log.1", (NOON.timestamp(), NOON.timestamp()))
    assert _ship_and_read_topic(spark, logs) == [
        ("app.log.1", 1, b"restored"),
        ("app.log.2", 1, b"recent"),
    ]


def test_line_numbers_are_contiguous_across_input_splits(spark, logs):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    (logs / "app.log.1").write_text(
        "".join(f"line {line_no}\n" for line_no in range(1, 1001))
    )
    expected = [
        ("app.log.1", line_no, b"line %d" % line_no) for line_no in range(1, 1001)
    ]
    assert _ship_and_read_topic(session, logs) == expected


def test_multiple_shippers_can_write_to_one_topic(spark, logs, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    for server in ("east", "west"):
        (logs / server).write_text(server)
        lines_df = stream_log_files(spark, str(logs), server)
        shipping.start_shipper(
            lines_df, topic, f"{tmp_path}/{server}"
        ).awaitTermination()
    assert collect_sorted_rows(topic.read(spark), "payload") == [(b"east",), (b"west",)]


def test_subscriber_starts_at_latest_and_resumes_from_checkpoint(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    sink = FolderTopic(f"{tmp_path}/copy")
    checkpoint = f"{tmp_path}/checkpoint"
    for offset, payload in enumerate(["history", "first", "second"]):
        topic.publish(records(spark, payload, first=offset), offset)
        stream_df = shipping.subscribe(spark, topic, checkpoint, at_latest=True)
        shipping.start_copy(stream_df, sink.path, checkpoint).awaitTermination()
    assert collect_sorted_rows(sink.read(spark), "topic_offset", "payload") == [
        (1, b"first"),
        (2, b"second"),
    ]


def test_interrupted_replay_can_be_retried(spark, tmp_path):
    history_df = records(spark, *"abcdef")
    sink = FolderTopic(f"{tmp_path}/copy")
    start_calls = []

    def start_job(stream_df):
        start_calls.append(stream_df)
        if len(start_calls) == 2:
            raise OSError("the machine is gone")
        return shipping.start_copy(stream_df, sink.path, f"{tmp_path}/checkpoint")

    with pytest.raises(OSError):
        replay(history_df, f"{tmp_path}/landing", start_job, min_deliveries=3)
    assert collect_sorted_rows(sink.read(spark), "payload") == [(b"a",), (b"b",)]
    replay(history_df, f"{tmp_path}/landing", start_job, min_deliveries=3)
    assert collect_sorted_rows(sink.read(spark)) == collect_sorted_rows(history_df)


def test_table_stored_as_directory_can_be_streamed(spark, tmp_path):
    history_df = records(spark, *"abc")
    sink = FolderTopic(f"{tmp_path}/copy")
    history_df.write.parquet(f"{tmp_path}/event_topic.parquet")
    stream_df = stream_table(spark, str(tmp_path), "event_topic")
    shipping.start_copy(
        stream_df, sink.path, f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert collect_sorted_rows(sink.read(spark)) == collect_sorted_rows(history_df)


def test_open_topic_parses_paths_and_kafka_uris():
    assert open_topic("/data/events") == FolderTopic("/data/events")
    servers = "one.example:9092,two.example:9092"
    topic = open_topic(f"kafka://{servers}/events?minPartitions=64")
    assert topic == KafkaTopic(servers, "events", {"minPartitions": "64"})
    with pytest.raises(ValueError):
        open_topic("kafka://one.example:9092")


def test_kafka_rows_are_converted_to_topic_records(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    converted_df = from_kafka_rows(
        table(spark, schema, [(None, b"{}", 3, 2**40, NOON)])
    )
    assert converted_df.dtypes == records(spark).dtypes
    assert collect_sorted_rows(converted_df) == [(3, 2**40, NOON, b"{}")]
