"""Detection of brute-force sign-in attempts and coordinated scans."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.functions.aggregates import aliased_columns
from footfall.functions.times import to_micros
from footfall.operators import graph
from footfall.operators.events import attributed, filter_not_null
from footfall.operators.joins import join_lookup, join_salted
from footfall.operators.sequences import count_open_intervals
from footfall.sources.folders import materialize

SIGN_IN_ENDPOINT = "/id/sign-in"


def detect_brute_force_clients(
    events: DataFrame,
    min_failures: int = 10,
    window_duration: timedelta = timedelta(minutes=5),
    endpoint: str = SIGN_IN_ENDPOINT,
) -> DataFrame:
    """Return clients with a burst of failed sign-ins and the time of their next success, if any."""
    attempts = attributed(events).filter(col("endpoint") == endpoint)
    failure_intervals = attempts.filter("status_code = 401").selectExpr(
        "client_ip",
        "record_id",
        "unix_micros(event_time) AS start_us",
        f"unix_micros(event_time) + {to_micros(window_duration) + 1} AS end_us",
    )
    aggs = {
        "flagged_at": f"timestamp_micros(min(if(burst >= {min_failures}, start_us, NULL)))",
        "peak_failures": "max(burst)",
        "failures": "count(*)",
    }
    flagged = (
        count_open_intervals(failure_intervals, ["client_ip"], "burst")
        .groupBy("client_ip")
        .agg(*aliased_columns(**aggs))
        .filter("flagged_at IS NOT NULL")
    )
    is_later_success = "status_code BETWEEN 200 AND 299 AND event_time > flagged_at"
    return (
        join_salted(attempts, flagged, ["client_ip"])
        .groupBy("client_ip", *aggs)
        .agg(
            *aliased_columns(
                success_at=f"min(if({is_later_success}, event_time, NULL))"
            )
        )
    )


def detect_scanner_groups(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Find connected components of clients that requested the same non-existent paths.

    Each client gets an edge only to the minimum ``client_ip`` of each path it probed. This gives
    the same components as linking all pairs, with at most one edge per probe.
    """
    not_found = filter_not_null(events, "client_ip", "endpoint").filter(
        "status_code = 404"
    )
    unmatched = not_found.join(categories, "endpoint", "left_anti")
    probes = materialize(
        unmatched.selectExpr("client_ip AS src", "endpoint").distinct(), "probes"
    )
    path_hubs = probes.groupBy("endpoint").agg(F.min("src").alias("dst"))
    components = graph.components(join_lookup(probes, path_hubs, ["endpoint"]))

    path_counts = path_hubs.groupBy(col("dst").alias("node")).agg(
        *aliased_columns(paths="count(*)")
    )
    component_stats = (
        components.join(path_counts, "node", "left")
        .groupBy("component")
        .agg(*aliased_columns(ring_clients="count(*)", ring_paths="sum(paths)"))
    )
    return join_lookup(components, component_stats, ["component"]).withColumnsRenamed(
        {"node": "client_ip", "component": "ring"}
    )
