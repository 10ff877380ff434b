"""Approximate aggregates using mergeable, bounded-size sketches, and weighted log sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.aggregates import (
    Measure,
    partial_aggregates,
    merge_aggregates,
    aliased_columns,
)
from footfall.functions.http import SERVER_ERROR
from footfall.functions.times import utc_date
from footfall.operators.events import attributed, filter_not_null, with_category

# 2^14 registers: 8 KB at most, and a standard error of 0.8 percent. Client IPs are hashed first
# because the sketches skip empty strings.
CLIENT_SKETCH = Measure(
    "client_sketch", "hll_sketch_agg(xxhash64(client_ip), 14)", "hll_union_agg"
)
ESTIMATED_CLIENTS = "hll_sketch_estimate(client_sketch)"

_DAILY_SKETCH_MEASURES = (Measure("requests", "count(*)"), CLIENT_SKETCH)


def build_daily_client_sketches(events: DataFrame) -> DataFrame:
    """Return the request count and a HyperLogLog sketch of clients per endpoint and day."""
    event_date = utc_date("event_time").alias("event_date")
    return (
        attributed(events)
        .groupBy("endpoint", event_date)
        .agg(*partial_aggregates(_DAILY_SKETCH_MEASURES))
    )


def estimate_distinct_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per endpoint at ``day`` and ``all`` grain from daily sketches."""
    overall = sketches.groupBy("endpoint").agg(
        *merge_aggregates(_DAILY_SKETCH_MEASURES)
    )
    return sketches.unionByName(overall, allowMissingColumns=True).selectExpr(
        "if(event_date IS NULL, 'all', 'day') AS grain",
        "endpoint",
        "event_date",
        "requests",
        f"{ESTIMATED_CLIENTS} AS clients",
    )


def estimate_daily_latency_quantiles(
    events: DataFrame, categories: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p95 and p99 latency per category and day."""
    quantiles = f"percentile_approx(latency_ms, array(0.5, 0.95, 0.99), {round(1 / rank_error)})"
    return (
        with_category(
            filter_not_null(events, "endpoint", "event_time", "latency_ms"), categories
        )
        .groupBy("category", utc_date("event_time").alias("event_date"))
        .agg(*aliased_columns(samples="count(*)", found=quantiles))
        .selectExpr(
            "* EXCEPT (found)",
            "found[0] AS p50_ms",
            "found[1] AS p95_ms",
            "found[2] AS p99_ms",
        )
    )


def find_heavy_hitters(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Find the (client, endpoint) pairs that account for more than ``share`` of all requests.

    The first pass keeps ``O(1 / share)`` counters per task (Karp, Shenker and Papadimitriou, 2003)
    and has no false negatives. The second pass counts only those candidates, so the result is
    exact and the number of pairs per task stays within the same bound.
    """
    if not 1e-3 <= share <= 1:
        raise ValueError("the share must lie between 0.001 and 1")
    pairs = filter_not_null(events, "client_ip", "endpoint").selectExpr(
        "client_ip", "endpoint", "xxhash64(client_ip, endpoint) AS pair"
    )
    candidates = pairs.freqItems(["pair"], share / 2).first()[0]
    is_candidate = f"pair IN ({', '.join(f'{pair}L' for pair in candidates) or 'NULL'})"
    return (
        pairs.groupBy(
            *aliased_columns(
                counted=f"if({is_candidate}, struct(client_ip, endpoint), NULL)"
            )
        )
        .agg(*aliased_columns(requests="count(*)"))
        .selectExpr("counted.*", "requests", "sum(requests) OVER () AS total_requests")
        .filter(f"client_ip IS NOT NULL AND requests > {share} * total_requests")
    )


def estimate_audience_overlap(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of categories with clients.

    Events are aggregated into one theta sketch per category. Pairs are generated from the category
    dimension table, so their number does not grow with traffic.
    """
    audiences = (
        filter_not_null(events, "client_ip")
        .join(categories, "endpoint")
        .groupBy("category")
        .agg(*aliased_columns(audience="theta_sketch_agg(xxhash64(client_ip), 14)"))
    )
    following_rows = (
        "ORDER BY category ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
    )
    pairs = (
        categories.select("category")
        .distinct()
        .selectExpr(
            "category AS category_a",
            f"collect_list(category) OVER ({following_rows}) AS others",
        )
        .selectExpr("category_a", "explode(others) AS category_b")
    )
    union_size = "theta_sketch_estimate(theta_union(audience_a, audience_b, 14))"
    intersection_size = (
        "theta_sketch_estimate(theta_intersection(audience_a, audience_b))"
    )
    return (
        pairs.join(audiences.toDF("category_a", "audience_a"), "category_a")
        .join(audiences.toDF("category_b", "audience_b"), "category_b")
        .selectExpr(
            "category_a",
            "category_b",
            f"{union_size} AS either_clients",
            f"least({intersection_size}, {union_size}) AS shared_clients",
        )
    )


def weighted_sample(events: DataFrame, downsample_factor: int = 20) -> DataFrame:
    """Keep all server errors and one in ``downsample_factor`` other records.

    ``sample_weight`` is the inverse of each record's sampling probability. Sampling uses a hash of
    ``record_id``, so it is deterministic and happens before any shuffle.
    """
    sampled = events.filter(
        f"{SERVER_ERROR} OR pmod(xxhash64(record_id), {downsample_factor}) = 0"
    ).distinct()
    return sampled.selectExpr(
        "*", f"if({SERVER_ERROR}, 1, {downsample_factor}) AS sample_weight"
    )
