"""Publish and consume topic records without parsing their payloads."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import instant
from footfall.sources import folders
from footfall.sources.log_files import with_line_numbers
from footfall.sources.topics import FolderTopic, KafkaTopic, Topic
from footfall.streaming.batches import start
from footfall.streaming.replay import start_batched_replay


def _lines_to_records(lines: DataFrame) -> DataFrame:
    """Map log files to topic partitions and line numbers to offsets, preserving line order."""
    return lines.selectExpr(
        "shiftrightunsigned(xxhash64(log_file), 1) AS topic_partition",
        "line_no AS topic_offset",
        "closed_at AS arrived_at",
        "binary(line_text) AS payload",
        "log_file",
        "line_no",
    )


def start_shipper(
    lines: DataFrame, topic: Topic, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Publish a stream of log lines to a topic without parsing or shuffling them.

    The lines must come from ``stream_log_files`` or from a table with a ``line_no`` column.
    """
    checkpointer = folders.IterationCheckpointer(lines.sparkSession, "line-numbers")

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        numbered_df = (
            batch_df
            if "line_no" in batch_df.columns
            else with_line_numbers(batch_df, checkpointer)
        )
        topic.publish(_lines_to_records(numbered_df), batch_id)

    return start(lines.writeStream.foreachBatch(publish_batch), checkpoint, every)


def read_shipped_lines(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Read the records published by a shipper as text, with their source file and line number."""
    schema = "log_file string, line_no bigint, payload binary"
    records = folders.read_folder(spark, topic.path, schema)
    return records.withColumn("payload", col("payload").cast("string"))


def from_latest(
    stream: DataFrame, stored: DataFrame, checkpoint: str, as_of: datetime | None = None
) -> DataFrame:
    """Skip records already in the topic when the job with this checkpoint first subscribed.

    ``stored`` is a batch read of the same topic, and ``as_of`` backdates the subscription. The last
    offset of each partition is saved only once, so a restart does not skip newer records.
    """
    if as_of is not None:
        stored = stored.filter(col("arrived_at") < instant(as_of))
    last_offsets = stored.groupBy("topic_partition").agg(
        F.max("topic_offset").alias("skipped")
    )
    offsets_path = f"{checkpoint}/starting-offsets"
    folders.write_parquet_if_absent(last_offsets, offsets_path)
    saved_offsets = folders.read_folder(
        stream.sparkSession, offsets_path, last_offsets.schema
    )
    return (
        stream.join(saved_offsets, "topic_partition", "left")
        .filter("skipped IS NULL OR topic_offset > skipped")
        .select(*stream.columns)
    )


def subscribe(
    spark: SparkSession, topic: Topic, checkpoint: str, at_latest: bool = False
) -> DataFrame:
    """Stream a topic from its earliest offsets, or from the latest as of the job's first run."""
    if not at_latest:
        return topic.stream(spark)
    if isinstance(topic, KafkaTopic):
        return topic.stream(spark, "latest")
    return from_latest(topic.stream(spark), topic.read(spark), checkpoint)


def start_copy(
    stream: DataFrame, output: str, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Copy a stream to a Parquet folder, writing each batch atomically and exactly once."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        folders.append_batch(batch_df, output, batch_id)

    return start(stream.writeStream.foreachBatch(write_batch), checkpoint, every)


def start_bounded_copy(
    records: DataFrame,
    output: str,
    checkpoint: str,
    most_rows: int,
    every: timedelta | None = None,
    per: str | None = None,
) -> StreamingQuery:
    """Like :func:`start_copy`, but in ordered, size-limited batches numbered by ``batch_no``.

    Each batch has at most ``most_rows`` records in total, or per value of the ``per`` column.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        folders.append_batch(
            batch_df.selectExpr("*", f"{batch_id + 1}L AS batch_no"), output, batch_id
        )

    def start_job(stream: DataFrame, job_checkpoint: str) -> StreamingQuery:
        return start(stream.writeStream.foreachBatch(write_batch), job_checkpoint, None)

    folders.create_folder(records.sparkSession, output)
    return start_batched_replay(records, start_job, checkpoint, most_rows, every, per)


def start_console_sink(
    records: DataFrame, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Print the first records of each batch to inspect a topic's contents."""
    decoded_df = records.withColumn(
        "payload", make_valid_utf8(col("payload").cast("string"))
    )
    writer = decoded_df.writeStream.format("console").option("truncate", False)
    return start(writer, checkpoint, every)
