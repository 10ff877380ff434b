"""Summaries of published window results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, timestamp_micros, unix_micros

from footfall.functions.aggregates import aliased_columns
from footfall.functions.times import (
    HOUR,
    to_micros,
    format_utc_minute,
    parse_iso_sql,
    time_bucket_start,
)
from footfall.operators.decode import decode_results
from footfall.operators.events import filter_not_null
from footfall.operators.ranking import with_rank
from footfall.operators.windows import DEFAULT_WINDOWS
from footfall.sources.folders import materialize
from footfall.sources.tables import TOPIC_ORDER

RECENT_RESULTS = 20


def get_recent_results(records: DataFrame, last: int = RECENT_RESULTS) -> DataFrame:
    """Decode and return the most recent parseable records of a result topic.

    A cutoff is computed from arrival times alone, so only the tail of the topic is parsed.
    Falls back to parsing the whole topic if the tail has too few parseable records.
    """
    if last < 1:
        raise ValueError("the number of records must be at least 1")
    arrival_times = records.select(unix_micros("arrived_at").alias("at_us"))
    cutoff_us = (
        arrival_times.orderBy(desc("at_us"))
        .limit(10 * last)
        .agg(F.min("at_us"))
        .first()[0]
    )
    tail_records = records.filter(col("arrived_at") >= timestamp_micros(lit(cutoff_us)))
    results = decode_results(tail_records)
    if results.count() < last:
        results = decode_results(records)
    return results.drop("payload").orderBy(*map(desc, TOPIC_ORDER)).limit(last)


def newest_first(recent: DataFrame) -> DataFrame:
    """Rank recent results by window end, newest first. Ties get the same ``place``."""
    rank_expr = "rank() OVER (ORDER BY window_end DESC NULLS LAST) AS place"
    return recent.selectExpr("* EXCEPT (arrived_at)", rank_expr).orderBy(
        "place", "endpoint"
    )


def endpoint_totals(rows: DataFrame, count_col: str = "cnt") -> DataFrame:
    """Count ``records`` and sum ``count_col`` as ``total`` per endpoint. Null counts add 0."""
    aggregates = aliased_columns(
        records="count(*)", total=f"coalesce(sum({count_col}), 0)"
    )
    return filter_not_null(rows, "endpoint").groupBy("endpoint").agg(*aggregates)


def endpoint_ranking(recent: DataFrame) -> DataFrame:
    """Rank the endpoints in recent results by total count, with the rank in ``place``."""
    rank_expr = "rank() OVER (ORDER BY total DESC) AS place"
    ranked = endpoint_totals(recent).selectExpr("endpoint", "total", rank_expr)
    return ranked.orderBy("place", "endpoint")


def key_figures(recent: DataFrame) -> DataFrame:
    """Return the endpoint count, total count and latest window, or no rows for empty input.

    The total sums overlapping windows, so it counts an event more than once.
    """
    aggregates = aliased_columns(
        records="count(*)",
        endpoints="count(DISTINCT endpoint)",
        total="coalesce(sum(if(endpoint IS NULL, 0, cnt)), 0)",
        latest="max(window_end)",
    )
    return (
        recent.agg(*aggregates)
        .filter("records > 0")
        .select(
            "endpoints", "total", format_utc_minute("latest").alias("latest_window")
        )
    )


def rank_endpoint_history(records: DataFrame) -> DataFrame:
    """Rank all endpoints in a result topic by total count, and include each one's peak window."""
    aggregates = aliased_columns(
        results="count(*)",
        total="sum(cnt)",
        peak_cnt="max(cnt)",
        peak_window_end="max_by(window_end, struct(cnt, -unix_micros(window_end)))",
        latest_window_end="max(window_end)",
    )
    valid_results = filter_not_null(
        decode_results(records), "endpoint", "window_end", "cnt"
    )
    totals = materialize(
        valid_results.groupBy("endpoint").agg(*aggregates), "result-totals"
    )
    return with_rank(totals, "total")


def hourly_history(
    csv_rows: DataFrame,
    records: DataFrame,
    window_size: timedelta = DEFAULT_WINDOWS.size,
) -> DataFrame:
    """Compute hourly request counts per endpoint from parsed CSV rows and a result topic.

    Only windows aligned to a multiple of ``window_size`` are used, since those never overlap.
    Each window is deduplicated to its latest result, with the topic taking precedence over files.
    """
    bounds = {name: parse_iso_sql(name) for name in ("window_start", "window_end")}
    csv_results = csv_rows.select(
        *aliased_columns(**bounds), "endpoint", "cnt", "csv_file", "line_no"
    )
    start_us = "unix_micros(window_start)"
    size_us = to_micros(window_size)
    # CSV rows have a null arrival time, so they sort before topic records.
    latest_count = f"max_by(cnt, struct({', '.join(TOPIC_ORDER)}, csv_file, line_no))"
    return (
        csv_results.unionByName(decode_results(records), allowMissingColumns=True)
        .filter("endpoint <> '' AND cnt IS NOT NULL")
        .filter(
            f"{start_us} % {size_us} = 0 AND unix_micros(window_end) = {start_us} + {size_us}"
        )
        .groupBy("endpoint", "window_start")
        .agg(*aliased_columns(cnt=latest_count))
        .groupBy(
            "endpoint", time_bucket_start("window_start", HOUR).alias("hour_start")
        )
        .agg(*aliased_columns(windows="int(count(*))", requests="sum(cnt)"))
    )
