"""A cell store that is loaded daily and keeps only the latest version of each cell."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.functions.aggregates import aliased_columns
from footfall.functions.times import DAY, instant, utc_midnight, utc_date
from footfall.operators.cells import CELL_KEY
from footfall.sinks.keyed_table import KeyedTable
from footfall.sources import folders
from footfall.sources.tables import SCHEMAS

_LATEST_VERSION_AGGS = {
    "written_at": "max(written_at)",
    "cell_value": "max_by(cell_value, written_at)",
}


def cell_store(
    spark: SparkSession, path: str, tracker: folders.TempFolderTracker | None = None
) -> KeyedTable:
    """Return the table of latest cell versions, where ``superseded`` counts the older versions."""
    schema = f"{SCHEMAS['insight_cells']}, superseded bigint"
    merge_exprs = {**_LATEST_VERSION_AGGS, "superseded": "sum(superseded + 1) - 1"}
    return KeyedTable(
        spark, path, schema, CELL_KEY, merge_exprs, lookup_by="row_key", own=tracker
    )


def load_versions(
    versions: DataFrame, path: str, through: date | None = None
) -> KeyedTable:
    """Upsert each new UTC date of ``written_at`` in order, then compact and return the store.

    The store's version is the last date loaded, so no date is loaded twice. ``through`` must
    exclude any date that is still receiving versions.
    """
    spark = versions.sparkSession
    tracker = folders.TempFolderTracker(versions.sparkSession)
    if last_loaded := cell_store(spark, path).version():
        start_time = utc_midnight(date.fromordinal(last_loaded) + DAY)
        versions = versions.filter(col("written_at") >= instant(start_time))
    if through:
        versions = versions.filter(
            col("written_at") < instant(utc_midnight(through + DAY))
        )
    by_day_and_cell = versions.groupBy(utc_date("written_at").alias("day"), *CELL_KEY)
    latest = by_day_and_cell.agg(
        *aliased_columns(**_LATEST_VERSION_AGGS, superseded="count(*) - 1")
    )
    for day, cells in folders.split_by_date(latest, "day"):
        cell_store(spark, path, tracker).upsert(cells, day.toordinal())
    store = cell_store(spark, path, tracker)
    store.compact()
    return store
