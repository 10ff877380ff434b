"""Helpers for building a SparkSession, reading its config, and running actions concurrently."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Lets identical stages in different queries share codegen cache entries.
    "spark.sql.codegen.useIdInClassName": "false",
}
# Keep generated code cached across micro-batches and streaming query runs.
_STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None,
    hive: bool = False,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session tuned for these jobs. Job results do not depend on this tuning.

    Cluster size, shuffle partitions and ``spark.checkpoint.dir`` are left to ``spark-submit``.
    If ``hive`` is set, catalog tables are registered in the configured Hive metastore.
    """
    spark_conf = {**SETTINGS, **_STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("footfall").config(map=spark_conf)
    if master:
        builder = builder.master(master)
    if hive:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with this config plus overrides, leaving other sessions unchanged."""
    new_session = spark.newSession()
    initial_conf = new_session.conf.getAll
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if value != initial_conf.get(name):
            new_session.conf.set(name, value)
    return new_session


def rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind a DataFrame to another session in the application, to be planned with its config."""
    view_name = f"footfall_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small jobs do not leave the cluster idle.

    Waits for all actions, then returns their results or raises the first error in argument order.
    Actions inherit the caller's job group, so stopping a streaming query also cancels them.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
