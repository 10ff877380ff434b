"""Serving layer for endpoint metrics, merging a nightly batch view with a streaming speed view."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.aggregates import (
    merge_expressions,
    merge_aggregates,
    aliased_columns,
)
from footfall.functions.times import instant, utc_midnight
from footfall.operators.insights import (
    MEAN_LATENCY,
    TRAFFIC_MEASURES,
    TOTALS_SCHEMA,
    traffic_totals,
)
from footfall.sinks.keyed_table import KeyedTable
from footfall.sources import folders
from footfall.streaming.tables import start_aggregate_upsert

_VIEW_SCHEMA = f"endpoint string, {TOTALS_SCHEMA}"


class ServingView:
    """A batch view and a speed view stored under one root folder.

    Both are stored by cutoff, a UTC midnight that splits rows by arrival time. Each row is
    therefore counted in exactly one view, and a new batch view starts with an empty speed view.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def cutoff(self) -> date:
        """Return the exclusive end date of the latest batch view."""
        names = folders.list_names(self._spark, f"{self._root}/batch")
        cutoffs = [date.fromisoformat(name) for name in names if name[0].isdigit()]
        if not cutoffs:
            raise LookupError(f"{self._root} has no batch view yet")
        return max(cutoffs)

    def publish_batch_view(self, events: DataFrame, cutoff: date) -> None:
        """Write totals for events that arrived before the cutoff, unless the view already exists."""
        batch_events = events.filter(col("arrived_at") < instant(utc_midnight(cutoff)))
        folders.write_parquet_if_absent(
            traffic_totals(batch_events, "endpoint"), f"{self._root}/batch/{cutoff}"
        )

    def start_speed_view(
        self, events: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start aggregating events that arrived since the cutoff. Restart after each batch view."""
        cutoff = self.cutoff()
        return start_aggregate_upsert(
            events.filter(col("arrived_at") >= instant(utc_midnight(cutoff))),
            lambda df: traffic_totals(df, "endpoint"),
            self._speed_view(cutoff),
            f"{self._root}/checkpoints/{cutoff}",
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return metrics for every endpoint, reading only the two stored views."""
        cutoff = self.cutoff()
        batch = folders.read_folder(
            self._spark, f"{self._root}/batch/{cutoff}", _VIEW_SCHEMA
        )
        speed = self._speed_view(cutoff).read()
        return (
            batch.selectExpr("*", "0L AS recent")
            .union(speed.selectExpr("*", "requests AS recent"))
            .groupBy("endpoint")
            .agg(
                *merge_aggregates(TRAFFIC_MEASURES),
                *aliased_columns(speed_requests="sum(recent)"),
            )
            .selectExpr(
                "endpoint",
                "requests - speed_requests AS batch_requests",
                "speed_requests",
                f"{MEAN_LATENCY} AS avg_latency_ms",
                "errors_5xx",
                "last_seen",
            )
        )

    def _speed_view(self, cutoff: date) -> KeyedTable:
        path = f"{self._root}/speed/{cutoff}"
        return KeyedTable(
            self._spark,
            path,
            _VIEW_SCHEMA,
            ["endpoint"],
            merge_expressions(TRAFFIC_MEASURES),
        )
