"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from footfall.operators import graph, joins, ordering


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session in an unusual time zone, which must not affect any result."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    with SparkSession.builder.master("local[*]").config(
        map=spark_conf
    ).getOrCreate() as session:
        session.sparkContext.setLogLevel("FATAL")
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the test datasets for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="class")
def everything_is_large() -> Iterator[None]:
    """Lower the size thresholds so small inputs also exercise skew handling and partitioning."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "MAX_SMALL_GROUP", 5)
        patch.setattr(joins, "SAMPLED_SHARE", 1.0)
        patch.setattr(graph, "MIN_PARTITION_EDGES", 10)
        yield
