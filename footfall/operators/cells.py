"""Conversion between endpoint summaries and the string cells of a wide-column store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from footfall.functions.aggregates import aliased_columns
from footfall.functions.numbers import parse_decimal, parse_integer, format_two_decimals
from footfall.functions.times import parse_utc_timestamp, format_utc_timestamp
from footfall.operators.events import filter_traffic_events
from footfall.operators.joins import join_lookup

CELL_KEY = ("row_key", "col_family", "qualifier")
CELL_SCHEMA = "row_key string, col_family string, qualifier string, cell_value string"

# Storage format: the summary column family, the null sentinel and each column's qualifier.
COLUMN_FAMILY = "cf"
MISSING = "None"
QUALIFIERS = {
    "category": "categoria",
    "requests": "total_requisicoes",
    "avg_latency_ms": "tempo_resposta_medio_ms",
    "errors_5xx": "erros_5xx",
    "error_rate_pct": "taxa_erro_pct",
    "last_seen": "ultimo_evento",
}


def insights_to_cells(insights: DataFrame) -> DataFrame:
    """Unpivot each insights row into six string cells, using the endpoint as the row key."""
    formatted = insights.select(
        col("endpoint").alias("row_key"),
        lit(COLUMN_FAMILY).alias("col_family"),
        col("category"),
        col("requests").cast("string"),
        format_two_decimals("avg_latency_ms").alias("avg_latency_ms"),
        col("errors_5xx").cast("string"),
        format_two_decimals("error_rate_pct").alias("error_rate_pct"),
        format_utc_timestamp("last_seen").alias("last_seen"),
    )
    return (
        formatted.withColumnsRenamed(QUALIFIERS)
        .unpivot(
            ["row_key", "col_family"],
            list(QUALIFIERS.values()),
            "qualifier",
            "cell_value",
        )
        .fillna({"cell_value": MISSING})
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest ``written_at`` and ``cell_value`` for each cell."""
    return versions.groupBy(*CELL_KEY).agg(
        F.max("written_at").alias("written_at"),
        max_by("cell_value", "written_at").alias("cell_value"),
    )


def lookup(cells: DataFrame, keys: str | DataFrame) -> DataFrame:
    """Return the cells for one row key, or for all keys in a single-column DataFrame.

    A single key is pushed down as a scan filter, skipping all but a few pages of key-sorted files.
    """
    if isinstance(keys, str):
        return cells.filter(col("row_key") == keys)
    return join_lookup(cells, keys.toDF("row_key").distinct(), ["row_key"], "left_semi")


def cells_to_summaries(cells: DataFrame) -> DataFrame:
    """Pivot summary cells into one typed row per key. Missing or unparseable cells become null.

    Expects one row per cell, as provided by a keyed table or :func:`get_latest_versions`.
    """
    pivot_aggs = {
        column: f"nullif(max(cell_value) FILTER (WHERE qualifier = '{qualifier}'), '{MISSING}')"
        for column, qualifier in QUALIFIERS.items()
    }
    return (
        cells.filter(col("col_family") == COLUMN_FAMILY)
        .groupBy(col("row_key").alias("endpoint"))
        .agg(*aliased_columns(**pivot_aggs))
        .withColumns(
            {
                "requests": parse_integer("requests"),
                "avg_latency_ms": parse_decimal("avg_latency_ms"),
                "errors_5xx": parse_integer("errors_5xx"),
                "error_rate_pct": parse_decimal("error_rate_pct"),
                "last_seen": parse_utc_timestamp("last_seen"),
            }
        )
    )


def audit_cell_store(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Report row keys that are ``missing`` from the store, ``stale``, ``incomplete`` or ``torn``.

    A row is torn if the latest versions of its six cells do not share one write timestamp.
    """
    write_time_aggs = {
        name: f"max(if(col_family = '{COLUMN_FAMILY}' AND qualifier = '{name}', written_at, NULL))"
        for name in QUALIFIERS.values()
    }
    stored = versions.groupBy(col("row_key").alias("endpoint")).agg(
        *aliased_columns(last_written="max(written_at)", **write_time_aggs)
    )
    active = (
        filter_traffic_events(events)
        .select("endpoint")
        .distinct()
        .withColumn("active", lit(True))
    )
    qualifiers_sql = ", ".join(write_time_aggs)
    finding_expr = f"""CASE
        WHEN last_written IS NULL THEN 'missing'
        WHEN active IS NULL THEN 'stale'
        WHEN {" OR ".join(f"{qualifier} IS NULL" for qualifier in write_time_aggs)} THEN 'incomplete'
        WHEN least({qualifiers_sql}) < greatest({qualifiers_sql}) THEN 'torn'
    END"""
    return (
        stored.join(active, "endpoint", "full")
        .selectExpr("endpoint", f"{finding_expr} AS finding", "last_written")
        .filter("finding IS NOT NULL")
    )


def detect_regressions(
    cells: DataFrame,
    insights: DataFrame,
    min_requests: int = 10,
    min_latency_ratio: float = 2,
    min_error_rate_increase: float = 5,
) -> DataFrame:
    """Return endpoints whose latency or error rate has regressed from the stored summary."""
    stored = cells_to_summaries(cells).selectExpr(
        "endpoint",
        "avg_latency_ms AS stored_latency_ms",
        "error_rate_pct AS stored_error_rate_pct",
    )
    return (
        insights.filter(f"requests >= {min_requests}")
        .select("endpoint", "category", "requests", "avg_latency_ms", "error_rate_pct")
        .join(stored, "endpoint")
        .filter(
            f"stored_latency_ms > 0 AND avg_latency_ms >= {min_latency_ratio} * stored_latency_ms"
            f" OR error_rate_pct >= stored_error_rate_pct + {min_error_rate_increase}"
        )
    )
