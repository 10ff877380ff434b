"""Read rotated log files as a stream of numbered lines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from footfall.functions.times import DAY, to_millis
from footfall.operators.joins import join_lookup
from footfall.sources.folders import IterationCheckpointer


def stream_log_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    max_files: int | None = None,
    max_age: timedelta | None = None,
) -> DataFrame:
    """Stream lines from the files under a folder whose names match the glob pattern.

    Each file is read once, so the pattern must match only complete files. Large files are split
    into blocks and read in parallel; :func:`with_line_numbers` assigns per-file line numbers.

    A batch reads at most ``max_files`` files, oldest first. Each file name is tracked in memory
    until the file is ``max_age`` older than the newest one; files already that old on arrival are
    skipped. By default nothing expires, so set ``max_age`` when ingesting millions of files.
    """
    options = {
        "maxFileAge": f"{to_millis(max_age or 36500 * DAY)}ms",
        "pathGlobFilter": pattern,
    }
    if max_files:
        options["maxFilesPerTrigger"] = str(max_files)
    reader = spark.readStream.options(recursiveFileLookup="true", **options)
    return reader.text(folder, lineSep="\n").selectExpr(
        "_metadata.file_path AS log_file",
        "_metadata.file_block_start AS block_start",
        "_metadata.file_modification_time AS closed_at",
        r"if(endswith(value, '\r'), string(left(binary(value), octet_length(value) - 1)), value)"
        " AS line_text",
    )


def with_line_numbers(
    lines: DataFrame, checkpointer: IterationCheckpointer
) -> DataFrame:
    """Replace ``block_start`` with a 1-based ``line_no`` in a :func:`stream_log_files` batch.

    A scan preserves line order within a block, so a line number is the position in the block plus
    the line count of earlier blocks. Only one row per block is sorted, never a whole file.
    """
    block_keys = ["log_file", "block_start"]
    indexed_lines = lines.withColumn("_row", monotonically_increasing_id())
    running_window = Window.partitionBy("log_file").orderBy("block_start")
    block_offsets = (
        indexed_lines.groupBy(*block_keys)
        .agg(count("*").alias("lines"), F.max("_row").alias("last_row"))
        .select(
            *block_keys,
            (F.sum("lines").over(running_window) - col("last_row")).alias("_shift"),
        )
    )
    return join_lookup(
        indexed_lines, checkpointer.store(block_offsets), block_keys
    ).selectExpr("log_file", "_row + _shift AS line_no", "closed_at", "line_text")
