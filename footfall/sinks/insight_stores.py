"""Stores for endpoint insights: a Parquet directory, a catalog table and a keyed table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from footfall.operators import cells
from footfall.operators.insights import INSIGHTS_SCHEMA
from footfall.session import run_concurrently
from footfall.sinks.catalog import replace_table, create_scratch_database
from footfall.sinks.keyed_table import KeyedTable
from footfall.sources.folders import read_folder

log = logging.getLogger(__name__)


class InconsistentStoresError(RuntimeError):
    """Raised when the stores are out of sync, for example after an interrupted publish."""


def open_cell_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the keyed table of string-valued cells at ``path``."""
    return KeyedTable(
        spark, path, cells.CELL_SCHEMA, cells.CELL_KEY, lookup_by="row_key"
    )


@dataclass(frozen=True)
class InsightStores:
    """The stores that serve insights for bulk reads, SQL queries and lookups by endpoint."""

    spark: SparkSession
    folder: str
    table: str
    keyed: str

    @classmethod
    def below(cls, spark: SparkSession, root: str) -> InsightStores:
        """Set up three empty stores with all their files under ``root``."""
        database = create_scratch_database(spark, f"{root}/warehouse")
        return cls(spark, f"{root}/insights", f"{database}.insights", f"{root}/cells")

    def publish(self, insights: DataFrame) -> int:
        """Write insights to all three stores and return the row count.

        Insights are computed once, overwriting the Parquet directory. That snapshot then
        overwrites the catalog table and is upserted into the keyed table, so all three get the
        same rows. Every step is idempotent: rerun an interrupted publish to recover.
        """
        observation = Observation()
        observed_df = insights.observe(observation, count("*").alias("endpoints"))
        observed_df.write.mode("overwrite").parquet(self.folder)
        endpoint_count = observation.get["endpoints"]
        log.info("computed insights for %d endpoints", endpoint_count)

        snapshot = self.read_folder()
        run_concurrently(
            self.spark,
            lambda: replace_table(snapshot, self.table),
            lambda: open_cell_table(self.spark, self.keyed).upsert(
                cells.insights_to_cells(snapshot)
            ),
        )
        return endpoint_count

    def read_folder(self) -> DataFrame:
        """Read insights from the Parquet directory."""
        return read_folder(self.spark, self.folder, INSIGHTS_SCHEMA)

    def read_table(self) -> DataFrame:
        """Read insights from the catalog table."""
        return self.spark.table(self.table)

    def read_cells(self) -> DataFrame:
        """Read cells from the keyed table, including those for endpoints from earlier runs."""
        return open_cell_table(self.spark, self.keyed).read()

    def side_by_side(self) -> DataFrame:
        """Return each endpoint's request count from all three stores, with null where missing."""
        folder_df = self.read_folder().selectExpr(
            "endpoint", "errors_5xx", "requests AS folder_requests"
        )
        table_df = self.read_table().selectExpr(
            "endpoint", "requests AS table_requests"
        )
        keyed_df = cells.cells_to_summaries(self.read_cells()).selectExpr(
            "endpoint", "category", "requests AS keyed_requests"
        )
        joined_df = keyed_df.join(folder_df, "endpoint", "full").join(
            table_df, "endpoint", "full"
        )
        count_cols = ("folder_requests", "table_requests", "keyed_requests")
        return joined_df.select("endpoint", "category", "errors_5xx", *count_cols)

    def verify(self) -> None:
        """Raise if request counts differ across stores for any endpoint in the latest run."""
        mismatched_df = self.side_by_side().filter(
            "folder_requests IS DISTINCT FROM table_requests"
            " OR folder_requests IS NOT NULL AND folder_requests IS DISTINCT FROM keyed_requests"
        )
        if example := mismatched_df.first():
            raise InconsistentStoresError(
                f"the stores differ, for example in {example}"
            )
