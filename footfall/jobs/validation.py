"""Strict topic validation, with a quarantine for rejected records and redrive of repaired ones."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.decode import decode_strict, repair_records
from footfall.sources import folders
from footfall.sources.tables import TOPIC_ORDER, TOPIC_SCHEMA
from footfall.sources.topics import FolderTopic


def validate_records(records: DataFrame, output: str) -> DataFrame:
    """Validate records, write them to a new folder, and return them as read back from it.

    Valid events go to ``outcome=accepted``. Rejected records go to ``outcome=quarantine`` with
    their ``reason`` and raw ``payload``. A single write produces both partitions, so each record
    is parsed once.
    """
    validated = decode_strict(records).selectExpr(
        "* EXCEPT (payload, time_text)",
        "if(reason IS NULL, NULL, payload) AS payload",
        "if(reason IS NULL, 'accepted', 'quarantine') AS outcome",
    )
    validated.write.parquet(output, partitionBy="outcome")
    return records.sparkSession.read.schema(validated.schema).parquet(output)


def read_quarantine(spark: SparkSession, validated_path: str) -> DataFrame:
    """Read the raw rejected records from an output folder of :func:`validate_records`."""
    records = spark.read.schema(f"{TOPIC_SCHEMA}, outcome string").parquet(
        validated_path
    )
    return records.filter("outcome = 'quarantine'").drop("outcome")


def read_retry_records(spark: SparkSession, retry_topic: FolderTopic) -> DataFrame:
    """Read the records of a retry topic, with their source positions and ``dropped_keys``."""
    folders.create_folder(spark, retry_topic.path)
    return folders.read_folder(
        spark, retry_topic.path, f"{TOPIC_SCHEMA}, dropped_keys array<string>"
    )


def redrive(quarantined: DataFrame, retry_topic: FolderTopic) -> None:
    """Repair rejected records and publish those not already in the retry topic.

    Only records that pass strict validation after repair are sent. The quarantine is not modified.
    """
    spark = quarantined.sparkSession
    unsent = quarantined.join(
        read_retry_records(spark, retry_topic), list(TOPIC_ORDER), "left_anti"
    )
    retry_topic.publish(repair_records(unsent), batch_id=time.time_ns())
