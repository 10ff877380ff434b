"""Topics: replayable logs of unkeyed records, backed by a folder or by Kafka.

Both backends read and write ``TOPIC_SCHEMA`` rows, so jobs can use them interchangeably.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from footfall.sources import folders
from footfall.sources.tables import TOPIC_SCHEMA

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Each batch is published atomically and exactly once."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records, from the earliest offset to the latest, without committing offsets."""
        return folders.read_folder(spark, self.path, TOPIC_SCHEMA)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all existing records, then new ones as they are published."""
        return folders.stream_folder(spark, self.path, TOPIC_SCHEMA)

    def publish(self, records: DataFrame, batch_id: int) -> None:
        """Append records, preserving their partitions, offsets and any extra columns."""
        folders.append_batch(records, self.path, batch_id)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector.

    ``options`` are passed to the connector: ``maxOffsetsPerTrigger`` limits micro-batch size, and
    ``minPartitions`` splits a large partition across tasks.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def _options(self, **overrides: str) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers, **overrides}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records, from the earliest offset to the latest, without committing offsets."""
        options = self._options(
            subscribe=self.name, startingOffsets="earliest", endingOffsets="latest"
        )
        return from_kafka_rows(spark.read.format("kafka").options(**options).load())

    def stream(
        self, spark: SparkSession, starting_offsets: str = "earliest"
    ) -> DataFrame:
        """Stream records from ``starting_offsets``, or from the job's checkpoint if it has one."""
        options = self._options(subscribe=self.name, startingOffsets=starting_offsets)
        return from_kafka_rows(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, records: DataFrame, batch_id: int) -> None:
        """Publish the record payloads; Kafka assigns their partitions and offsets."""
        values = records.select(col("payload").alias("value"))
        values.write.format("kafka").options(**self._options(topic=self.name)).save()


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/name[?option=value]`` or a folder path."""
    if address.startswith("kafka://"):
        url = urlsplit(address)
        if not url.netloc or not url.path[1:]:
            raise ValueError(f"expected kafka://host:port/name, got {address}")
        return KafkaTopic(url.netloc, url.path[1:], dict(parse_qsl(url.query)))
    return FolderTopic(address)


def from_kafka_rows(rows: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to ``TOPIC_SCHEMA``."""
    return rows.selectExpr(
        "bigint(partition) AS topic_partition",
        "offset AS topic_offset",
        "timestamp AS arrived_at",
        "value AS payload",
    )


def to_topic_records(
    rows: DataFrame, payload: Column, arrived_at: Column, batch_id: int
) -> DataFrame:
    """Convert a micro-batch to topic records without a shuffle.

    Each Spark partition maps to one topic partition, and each batch has its own offset range.
    """
    row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return rows.select(
        spark_partition_id().cast("bigint").alias("topic_partition"),
        (row_index + (batch_id << _ROW_INDEX_BITS)).alias("topic_offset"),
        arrived_at.alias("arrived_at"),
        payload.cast("binary").alias("payload"),
    )
