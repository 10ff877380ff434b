"""Day-ahead forecast of request counts per category and hour."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lit

from footfall.functions.aggregates import aliased_columns
from footfall.functions.times import (
    HOUR,
    to_micros,
    utc_midnight,
    utc_date,
    utc_hour_of_day,
)
from footfall.operators.events import filter_not_null, with_category
from footfall.sources import folders

log = logging.getLogger(__name__)

# Half-life of the exponential decay applied to each day's weight.
HALF_LIFE_DAYS = 7
# Weight of the most recent day, so the forecast responds immediately to a level shift.
RECENT_WEIGHT = 0.2


def _hourly_counts(events: DataFrame, categories: DataFrame, day: date) -> DataFrame:
    """Count requests by category, hour and ``days_before`` the forecast date."""
    age = datediff(lit(day), utc_date("event_time"))
    return (
        with_category(filter_not_null(events, "endpoint", "event_time"), categories)
        .groupBy(
            "category",
            age.alias("days_before"),
            utc_hour_of_day("event_time").alias("hour"),
        )
        .agg(*aliased_columns(requests="count(*)"))
        .filter("days_before >= 0")
    )


def _fit(history: DataFrame) -> DataFrame:
    """Compute the ``forecast`` per category and hour of day from all days with requests.

    The forecast is mostly the hour's recency-weighted median, blended with the latest day. A spike
    or outage of any size shifts a median by only one rank, and spurious old dates from incorrect
    clocks have negligible weight.
    """
    days = history.select("days_before").distinct()
    min_days_before = days.agg(F.min("days_before")).first()[0] or 1
    weight = F.pow(0.5, (col("days_before") - min_days_before) / HALF_LIFE_DAYS)
    half_weight = (days.agg(F.sum(weight)).first()[0] or 0) / 2

    # Sort descending so missing hours need no zero-filling: their counts of 0 would come last.
    window = Window.partitionBy("category", "hour").orderBy(desc("requests"))
    ranked = history.withColumn("is_low", F.sum(weight).over(window) >= half_weight)
    categories = history.select("category").distinct()
    hour_grid = categories.selectExpr("*", "explode(sequence(0, 23)) AS hour")
    aggs = aliased_columns(
        forecast=f"{1 - RECENT_WEIGHT}D * max(if(is_low, requests, 0))"
        f" + {RECENT_WEIGHT}D * max(if(days_before = {min_days_before}, requests, 0))",
    )
    densified = ranked.unionByName(hour_grid, allowMissingColumns=True)
    return densified.groupBy("category", "hour").agg(*aggs)


def forecast_day(
    events: DataFrame, categories: DataFrame, day: date, output_dir: str
) -> DataFrame:
    """Forecast a UTC date from earlier events, alongside the ``actual`` request counts so far.

    Writes ``forecast`` and ``report.json`` to ``output_dir``. The report compares the forecast's
    absolute error with a naive baseline that repeats the previous day.
    """
    counts = folders.materialize(
        _hourly_counts(events, categories, day), "hourly-counts"
    )
    observed = counts.filter("days_before <= 1").selectExpr(
        "category",
        "hour",
        "if(days_before = 0, requests, 0) AS actual",
        "if(days_before = 1, requests, 0) AS baseline",
    )
    aggs = aliased_columns(
        actual="coalesce(sum(actual), 0)",
        forecast="max(forecast)",
        baseline="coalesce(sum(baseline), 0)",
    )
    hour_start = (
        f"timestamp_micros({to_micros(utc_midnight(day))} + hour * {to_micros(HOUR)}L)"
    )
    forecast = (
        _fit(counts.filter("days_before > 0"))
        .unionByName(observed, allowMissingColumns=True)
        .groupBy("category", *aliased_columns(hour_start=hour_start))
        .agg(*aggs)
        .filter("forecast IS NOT NULL")
    )
    forecast.write.parquet(f"{output_dir}/forecast")
    stored = folders.read_folder(
        events.sparkSession, f"{output_dir}/forecast", forecast.schema
    )

    error_aggs = aliased_columns(
        model_error="sum(abs(forecast - actual))",
        baseline_error="sum(abs(baseline - actual))",
    )
    report = stored.agg(*error_aggs).first().asDict()
    folders.write_metadata_if_absent(
        events.sparkSession, f"{output_dir}/report.json", report
    )
    log.info("absolute error of the forecast for %s: %s", day, report)
    return stored.drop("baseline")
