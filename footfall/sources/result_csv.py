"""Read and parse window results stored as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_csv, inline_outer

from footfall.functions.numbers import parse_integer

CSV_SCHEMA = "window_start string, window_end string, endpoint string, count string"

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{3}}\z"


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of the CSV files at a path into a ``line_text`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line_text")


def parse_result_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into valid records, with the count as ``cnt`` (null if empty).

    Headers, blank lines, and lines with malformed quoting, the wrong number of fields, no endpoint
    or an unparseable count are skipped. The line format is validated first because Spark's CSV
    parser silently repairs malformed quoting.
    """
    record = from_csv("line_text", CSV_SCHEMA, {"escape": '"'})
    well_formed = lines.filter(col("line_text").rlike(_RECORD_PATTERN))
    return _parse_valid_records(
        well_formed.select("*", inline_outer(array(record))).drop("line_text")
    )


def read_csv_with_header(spark: SparkSession, path: str) -> DataFrame:
    """Read valid records from CSV files whose header includes ``endpoint`` and ``count``."""
    return _parse_valid_records(
        spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    )


def _parse_valid_records(raw_records: DataFrame) -> DataFrame:
    return (
        raw_records.withColumn("cnt", parse_integer("count"))
        .filter("endpoint <> '' AND (cnt IS NOT NULL OR coalesce(count, '') = '')")
        .drop("count")
    )
