"""Cold storage for raw topic records, as Parquet partitioned by arrival date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.functions.aggregates import aliased_columns
from footfall.functions.times import on_utc_date, utc_date
from footfall.sources.folders import list_partition_dates, materialize
from footfall.sources.tables import TOPIC_ORDER, TOPIC_SCHEMA


def list_archived_dates(spark: SparkSession, archive_dir: str) -> list[date]:
    """Return the archive's partition dates in ascending order."""
    return list_partition_dates(spark, archive_dir, "arrival_date")


def archive_records(
    records: DataFrame, archive_dir: str, day: date | None = None
) -> None:
    """Append unarchived records of any date or, given ``day``, overwrite that UTC date's partition.

    Other archived data is unchanged, so history is preserved beyond the topic's retention period.
    Records are not repartitioned by date before writing, as that would put a whole day in one task.
    """
    dated_df = records.withColumn("arrival_date", utc_date("arrived_at"))
    if day is None:
        _filter_unarchived(dated_df, archive_dir).write.parquet(
            archive_dir, mode="append", partitionBy="arrival_date"
        )
    else:
        day_df = dated_df.filter(on_utc_date("arrived_at", day))
        writer = day_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(archive_dir, mode="overwrite", partitionBy="arrival_date")


def _filter_unarchived(df: DataFrame, archive_dir: str) -> DataFrame:
    """Return records for new partitions or missing from existing ones, by topic position only."""
    archived_dates = list_archived_dates(df.sparkSession, archive_dir)
    partition_exists = col("arrival_date").isin(archived_dates)
    min_date = (
        df.filter(partition_exists).agg(F.min("arrival_date")).first()[0]
        if archived_dates
        else None
    )
    if min_date is None:
        return df
    archived_df = read_archive(df.sparkSession, archive_dir).filter(
        col("arrival_date") >= min_date
    )
    join_keys = list(TOPIC_ORDER)
    missing_keys_df = materialize(
        df.filter(partition_exists)
        .select(join_keys)
        .join(archived_df, join_keys, "left_anti")
    )
    missing_df = df.filter(partition_exists).join(
        missing_keys_df, join_keys, "left_semi"
    )
    return df.filter(~partition_exists).unionByName(missing_df)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archived records. Filtering on ``arrival_date`` enables partition pruning."""
    return spark.read.schema(f"{TOPIC_SCHEMA}, arrival_date date").parquet(archive_dir)


def manifest(archived_df: DataFrame) -> DataFrame:
    """Return the record count, offset range and payload size per date and topic partition."""
    return archived_df.groupBy("arrival_date", "topic_partition").agg(
        *aliased_columns(
            records="count(*)",
            first_offset="min(topic_offset)",
            last_offset="max(topic_offset)",
            payload_bytes="sum(coalesce(octet_length(payload), 0))",
        )
    )
