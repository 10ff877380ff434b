"""Daily endpoint insights, loaded incrementally by arrival date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.functions.aggregates import merge_expressions
from footfall.functions.times import DAY, instant, utc_midnight, utc_date
from footfall.operators.insights import (
    MEAN_LATENCY,
    TRAFFIC_MEASURES,
    TOTALS_SCHEMA,
    traffic_totals,
)
from footfall.sinks.keyed_table import KeyedTable
from footfall.sources.folders import split_by_date


class DailyInsights:
    """Totals per event date and endpoint, updated incrementally with each day's arrivals.

    A late event counts toward its original event date. The table's version is the last date
    loaded, so data and progress are committed atomically and no day can be counted twice.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark,
            path,
            f"event_date date, endpoint string, {TOTALS_SCHEMA}",
            ["event_date", "endpoint"],
            merge=merge_expressions(TRAFFIC_MEASURES),
        )

    def loaded_through(self) -> date | None:
        """Return the last UTC arrival date loaded, or None if nothing has been loaded."""
        version = self._table.version()
        return None if version is None else date.fromordinal(version)

    def catch_up(self, events: DataFrame, through: date | None = None) -> list[date]:
        """Load all new arrival dates, oldest first, and return them.

        Each date is loaded only once, so ``through`` must exclude any date still receiving rows.
        """
        if last_loaded := self.loaded_through():
            events = events.filter(
                col("arrived_at") >= instant(utc_midnight(last_loaded + DAY))
            )
        if through:
            events = events.filter(
                col("arrived_at") < instant(utc_midnight(through + DAY))
            )
        date_cols = utc_date("arrived_at").alias("day"), utc_date("event_time").alias(
            "event_date"
        )
        loaded_days = []
        for day, totals in split_by_date(
            traffic_totals(events, *date_cols, "endpoint"), "day"
        ):
            self._table.upsert(totals, day.toordinal())
            loaded_days.append(day)
        return loaded_days

    def read(self) -> DataFrame:
        """Return insights per event date and endpoint. Events with no timestamp get a null date."""
        return self._table.read().selectExpr(
            "event_date",
            "endpoint",
            "requests",
            f"{MEAN_LATENCY} AS avg_latency_ms",
            "errors_5xx",
            "errors_4xx_5xx",
            "last_seen",
        )
