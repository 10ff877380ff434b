"""Directory utilities for Hadoop-compatible file systems: scratch space and atomic writes."""

from __future__ import annotations

import json
import tempfile
import time
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Computes a DataFrame once and returns a reusable copy, as :func:`materialize` does.
Materializer = Callable[[DataFrame], DataFrame]


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they are missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path below ``spark.checkpoint.dir``, the folder that all executors share."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write a DataFrame to the shared scratch folder and read it back.

    The result survives executor loss and has no upstream lineage. Its size is known, so Spark
    broadcasts it in a join only if it is small.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return read_folder(rows.sparkSession, path, rows.schema)


def list_partition_dates(spark: SparkSession, path: str, column: str) -> list[date]:
    """Return the partition values of a date-partitioned Parquet folder, oldest first."""
    name_parts = (name.partition("=") for name in list_names(spark, path))
    return [
        date.fromisoformat(value) for name, _, value in name_parts if name == column
    ]


def split_by_date(rows: DataFrame, column: str) -> Iterator[tuple[date, DataFrame]]:
    """Materialize rows by date and yield each date with its rows minus ``column``, oldest first."""
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, "by-date")
    rows.write.parquet(path, partitionBy=column)
    for day in list_partition_dates(spark, path, column):
        yield day, read_folder(
            spark, f"{path}/{column}={day}", rows.drop(column).schema
        )


def read_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Recursively read all committed Parquet data under a folder."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def stream_folder(
    spark: SparkSession, path: str, schema: StructType | str, **options: Any
) -> DataFrame:
    """Like :func:`read_folder`, but stream the files as they arrive."""
    create_folder(spark, path)
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(path)


def _staging_path(path: str) -> str:
    """Return a unique sibling path that Spark's readers ignore."""
    return f"{path.rsplit('/', 1)[0]}/_pending-{uuid.uuid4().hex}"


def move(spark: SparkSession, source: str, path: str) -> None:
    """Rename a file or folder. The destination must not exist."""
    fs, target = _get_fs_and_path(spark, path)
    if fs.exists(target) or not fs.rename(_get_fs_and_path(spark, source)[1], target):
        raise OSError(f"could not publish {path}; is another job writing there?")


def date_in_order(spark: SparkSession, paths: Sequence[str]) -> bool:
    """Set increasing modification times up to now. Return whether the file system retains them."""
    for mtime_seconds, path in enumerate(paths, int(time.time()) - len(paths)):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.setTimes(hadoop_path, 1000 * mtime_seconds, -1)
        if fs.getFileStatus(hadoop_path).getModificationTime() != 1000 * mtime_seconds:
            return False
    return True


def write_parquet_if_absent(
    rows: DataFrame, path: str, by: str | None = None, **options: Any
) -> None:
    """Atomically write a Parquet folder unless it already exists.

    If ``by`` is set, the output is partitioned by that column.
    """
    if not exists(rows.sparkSession, path):
        staging_path = _staging_path(path)
        rows.write.options(**options).parquet(staging_path, partitionBy=by)
        move(rows.sparkSession, staging_path, path)


def get_current_query_id(spark: SparkSession) -> str | None:
    """Return this thread's streaming query id, if any. The id is persisted in the checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def append_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Idempotently append a micro-batch to an output folder.

    The batch path includes the streaming query id, so batches from another job, or from one
    restarted with a new checkpoint, are not mistaken for retries.
    """
    query_id = get_current_query_id(rows.sparkSession)
    write_parquet_if_absent(
        rows, f"{folder}/batch-{batch_id:010d}-{query_id or 'direct'}"
    )


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_metadata_if_absent(
    spark: SparkSession, path: str, note: dict[str, Any]
) -> dict[str, Any]:
    """Write a small JSON file unless it already exists, and return the stored contents."""
    if exists(spark, path):
        return read_metadata(spark, path)
    staging_path = _staging_path(path)
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(json.dumps(note, indent=2).encode())
    finally:
        stream.close()
    move(spark, staging_path, path)
    return note


class TempFolderTracker:
    """Tracks the folders created by a run so that cleanup never deletes any others."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: set[str] = set()

    def claim(self, path: str) -> None:
        """Track a folder that the run is about to create. Existing folders are not tracked."""
        if not exists(self._spark, path):
            self._paths.add(path)

    def remove(self, path: str) -> None:
        """Delete a folder if it is tracked."""
        if path in self._paths:
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)

    def keep_only(self, paths_to_keep: Collection[str]) -> None:
        """Delete all tracked folders except ``paths_to_keep``."""
        for path in self._paths.difference(paths_to_keep):
            self.remove(path)


class IterationCheckpointer:
    """Checkpoints an iterative job after each step, retaining only the latest checkpoint."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._root = new_scratch_path(spark, label)
        self._own = TempFolderTracker(spark)
        self._steps = 0

    def store(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but invalidate the DataFrame returned by the previous call."""
        self._steps += 1
        path = f"{self._root}/{self._steps}"
        self._own.claim(path)
        rows.write.parquet(path)
        self._own.keep_only([path])
        return read_folder(rows.sparkSession, path, rows.schema)
