"""Replay historical data or a backlog through a streaming job in ordered, size-limited batches.

Spark's file source limits count files, and a file can contain rows from any time range. This module
sorts rows by arrival into size-limited files, using a single write regardless of the batch count.
The files are then moved into the job's landing folder one delivery at a time. Starting a job costs
more than processing a small batch, so a delivery may contain many batches, which a single run
processes and commits sequentially.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import timedelta
from functools import partial
from itertools import batched, chain
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, spark_partition_id, xxhash64
from pyspark.sql.streaming import StreamingQuery

from footfall.session import get_shuffle_partitions
from footfall.sources import folders
from footfall.sources.tables import ARRIVAL_ORDER, LOG_ORDER, TOPIC_ORDER
from footfall.streaming.batches import start

ROWS_PER_DELIVERY = 500_000_000
MIN_FILE_ROWS = 8_000
TASK_ROWS = 500_000
BATCHES_PER_RUN = 250
# Minimum split size when a single-file batch is read in parallel across cores.
MIN_SPLIT_BYTES = 512 << 10

# Staged files are short-lived, so optimize for write speed rather than size.
_STAGING = {"parquet.enable.dictionary": False}
# Spark part file names contain the task ID and the file's index within that task.
_FILE_NAME = re.compile(r"part-(\d+)-.*c(\d+)(?:\.\w+)*\.parquet")


def _get_arrival_order_columns(rows: DataFrame) -> tuple[str, ...]:
    candidates = (TOPIC_ORDER, ARRIVAL_ORDER, LOG_ORDER)
    return next(
        (cols for cols in candidates if set(cols) <= set(rows.columns)), ("arrived_at",)
    )


def _sort_by_arrival(rows: DataFrame, num_partitions: int) -> DataFrame:
    order_cols = _get_arrival_order_columns(rows)
    # Break ties on the input partition ID so that heavily duplicated rows do not cause skew.
    tagged_df = rows.withColumn("_task", spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(num_partitions, *order_cols, "_task")
    return partitioned_df.drop("_task").sortWithinPartitions(*order_cols)


def _list_part_files(spark: SparkSession, folder: str) -> list[tuple[int, int, str]]:
    """Return the task ID, index within the task and name of each part file in a folder."""
    matches = filter(None, map(_FILE_NAME.fullmatch, folders.list_names(spark, folder)))
    return [(int(match[1]), int(match[2]), match[0]) for match in matches]


def _stage_batches(
    rows: DataFrame, staged: str, most_rows: int, min_deliveries: int
) -> list[tuple]:
    """Write the rows in arrival order and return the file names for each batch."""
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    # Use enough files per batch to occupy all cores, unless that would create tiny files.
    max_files = min(max(most_rows // MIN_FILE_ROWS, 1), num_cores)
    max_partitions = max(get_shuffle_partitions(rows), num_cores * min_deliveries)
    num_partitions = max(
        min(rows.count() // MIN_FILE_ROWS, max_partitions), min_deliveries
    )
    options = {"maxRecordsPerFile": most_rows // max_files, **_STAGING}
    folders.write_parquet_if_absent(
        _sort_by_arrival(rows, num_partitions), staged, **options
    )

    file_names = [name for _, _, name in sorted(_list_part_files(spark, staged))]
    return list(
        batched(file_names, min(max_files, -(-len(file_names) // min_deliveries)))
    )


def _batch_index_in_task(per: str, most_rows: int) -> Column:
    """Return a batch index that increments when a ``per`` key would exceed ``most_rows`` rows."""

    def assign_batch_indices(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_index, key_counts = 0, {}
        for keys in chunks:
            indices = []
            for key in keys.to_numpy().tolist():
                if key_counts.get(key) == most_rows:
                    batch_index, key_counts = batch_index + 1, {}
                key_counts[key] = key_counts.get(key, 0) + 1
                indices.append(batch_index)
            yield pa.array(indices, pa.int64())

    # The UDF depends on row order, so the optimizer must not move it before the sort.
    return arrow_udf(assign_batch_indices, "bigint").asNondeterministic()(xxhash64(per))


def _stage_batches_per_key(
    rows: DataFrame, staged: str, most_rows: int, per: str
) -> list[tuple]:
    """Like :func:`_stage_batches`, but with a row limit per key and one file per batch."""
    spark, row_count = rows.sparkSession, rows.count()
    # Each partition ends with a partial batch, so use no more partitions than the data requires.
    max_partitions = max(
        row_count // max(TASK_ROWS, most_rows), spark.sparkContext.defaultParallelism
    )
    sorted_df = _sort_by_arrival(
        rows, max(min(-(-row_count // most_rows), max_partitions), 1)
    )
    batched_df = sorted_df.withColumn("_batch", _batch_index_in_task(per, most_rows))
    options = {
        "maxRecordsPerFile": 0,
        "parquet.block.size": MIN_SPLIT_BYTES,
        **_STAGING,
    }
    folders.write_parquet_if_absent(batched_df, staged, by="_batch", **options)
    files = (
        (task_id, int(folder.partition("=")[2]), f"{folder}/{name}")
        for folder in folders.list_names(spark, staged)
        if folder.startswith("_batch=")
        for task_id, _, name in _list_part_files(spark, f"{staged}/{folder}")
    )
    return [(path,) for _, _, path in sorted(files)]


def _schedule_deliveries(
    spark: SparkSession, staged: str, batches: list[tuple], per_run: int
) -> dict:
    """Group batches into deliveries. Two or more batches produce at least two deliveries."""
    per_run = min(per_run, -(-len(batches) // 2))
    # The file source reads the oldest files first. If modification times cannot be set, fall back
    # to one batch per run to preserve the order.
    probe_paths = [f"{staged}/{files[0]}" for files in batches[:3]]
    if per_run <= 1 or not all(
        folders.date_in_order(spark, probe_paths[::step]) for step in (-1, 1)
    ):
        return {"deliveries": batches}
    deliveries = [
        list(chain(*run_batches)) for run_batches in batched(batches, per_run)
    ]
    return {
        "deliveries": deliveries,
        "options": {"maxFilesPerTrigger": len(batches[0])},
    }


def replay(
    rows: DataFrame,
    landing_dir: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    most_rows: int | None = None,
    min_deliveries: int = 2,
    name: str = "history",
    batches_per_run: int = 1,
    per: str | None = None,
) -> None:
    """Deliver rows to a landing folder in arrival order, running a streaming job per delivery.

    Each batch has at most ``most_rows`` rows (default ``ROWS_PER_DELIVERY``). If ``per`` is set,
    the limit applies to each value of that column. A delivery contains up to ``batches_per_run``
    batches. Like a scheduled job, the job restarts from its checkpoint for each delivery, so
    ``start_job`` must return a query that terminates once it has processed all available data.
    An interrupted replay resumes when rerun with the same ``name``.
    """
    spark = rows.sparkSession
    temp_folders = folders.TempFolderTracker(rows.sparkSession)
    work_dir = f"{landing_dir}/_{name}"
    most_rows = most_rows or ROWS_PER_DELIVERY
    staging_dir = f"{work_dir}/staged"
    schedule_path = f"{work_dir}/deliveries.json"
    is_resumed = folders.exists(spark, staging_dir)
    if not folders.exists(spark, schedule_path):
        # Rows that are already staged keep their original limit type (total or per key).
        limit_config = {"per": None if is_resumed else per}
        if per := folders.write_metadata_if_absent(
            spark, f"{work_dir}/limit.json", limit_config
        )["per"]:
            batches = _stage_batches_per_key(rows, staging_dir, most_rows, per)
        else:
            batches = _stage_batches(rows, staging_dir, most_rows, min_deliveries)
        folders.write_metadata_if_absent(
            spark,
            schedule_path,
            _schedule_deliveries(spark, staging_dir, batches, batches_per_run),
        )

    finished_ids = set(folders.list_names(spark, f"{work_dir}/finished"))
    schedule = folders.read_metadata(spark, schedule_path)
    options = schedule.get("options", {})
    for delivery_id, files in enumerate(schedule["deliveries"]):
        if str(delivery_id) in finished_ids:
            continue
        delivery_dir = f"{landing_dir}/{name}-{delivery_id}"
        if not is_resumed:
            temp_folders.claim(delivery_dir)
        folders.create_folder(spark, delivery_dir)
        paths = [
            f"{delivery_dir}/{file.removeprefix('_batch=').replace('/', '-')}"
            for file in files
        ]
        for file, path in zip(files, paths):
            if folders.exists(spark, f"{staging_dir}/{file}"):
                folders.move(spark, f"{staging_dir}/{file}", path)
        if options and not folders.date_in_order(spark, paths):
            raise OSError(f"could not put the files of {delivery_dir} in order")
        start_job(
            folders.stream_folder(spark, landing_dir, rows.schema, **options)
        ).awaitTermination()
        folders.create_folder(spark, f"{work_dir}/finished/{delivery_id}")
        temp_folders.remove(delivery_dir)


def is_batched_replay_checkpoint(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether :func:`start_batched_replay` created a checkpoint (only it can resume one)."""
    return folders.exists(spark, f"{checkpoint}/intake")


def start_batched_replay(
    stream: DataFrame,
    start_job: Callable[[DataFrame, str], StreamingQuery],
    checkpoint: str,
    most_rows: int | None = None,
    every: timedelta | None = None,
    per: str | None = None,
    batches_per_run: int = BATCHES_PER_RUN,
) -> StreamingQuery:
    """Replay a stream's backlog through a job in batches, so a failure reprocesses only one batch.

    ``start_job`` receives its input stream and its checkpoint path, a subfolder of ``checkpoint``.
    See :func:`replay` for the batch limits.
    """
    if folders.exists(stream.sparkSession, f"{checkpoint}/offsets"):
        raise ValueError(
            "the checkpoint is that of a job without a batch limit; start a new one"
        )

    def process_backlog(backlog_df: DataFrame, batch_id: int) -> None:
        if per:
            # The backlog belongs to the query's cloned session, not the caller's session.
            backlog_df.sparkSession.conf.set(
                "spark.sql.files.openCostInBytes", MIN_SPLIT_BYTES
            )
        if not backlog_df.isEmpty():
            landing_dir = f"{checkpoint}/landing"
            name = f"backlog-{batch_id}"
            replay(
                backlog_df,
                landing_dir,
                resume_job,
                most_rows,
                1,
                name,
                batches_per_run,
                per,
            )

    def resume_job(landing_stream: DataFrame) -> StreamingQuery:
        return start_job(landing_stream, f"{checkpoint}/job")

    return start(
        stream.writeStream.foreachBatch(process_backlog), f"{checkpoint}/intake", every
    )


def replay_to_scratch(
    rows: DataFrame,
    label: str,
    start_job: Callable[..., StreamingQuery],
    **options: Any,
) -> str:
    """Replay rows through a job that writes to a scratch ``output`` folder, and return its path."""
    work_dir = folders.new_scratch_path(rows.sparkSession, label)
    output = f"{work_dir}/output"
    checkpoint = f"{work_dir}/checkpoint"
    start_configured_job = partial(
        start_job, output=output, checkpoint=checkpoint, **options
    )
    replay(rows, f"{work_dir}/landing", start_configured_job)
    return output
