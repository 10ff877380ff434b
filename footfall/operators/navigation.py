"""Clickstream analysis: client transitions between endpoints and metrics derived from them."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footfall.functions.aggregates import aliased_columns
from footfall.functions.http import SUCCESS
from footfall.functions.times import to_micros, utc_date
from footfall.operators import graph
from footfall.operators.clients import PURCHASE_STEPS, SESSION_GAP
from footfall.operators.events import attributed
from footfall.operators.joins import join_lookup
from footfall.operators.ordering import SkewAwareOrdering
from footfall.session import get_shuffle_partitions
from footfall.sources.folders import materialize

HOME_PAGE = "/home"

_IS_TRANSITION = "src <> dst"


def get_navigation_steps(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each record's ``client_ip``, previous endpoint (``src``) and endpoint (``dst``).

    ``src`` is null for the first request of a session.
    """
    requests = attributed(events).select(
        "client_ip", "event_time", "record_id", "endpoint"
    )
    order = SkewAwareOrdering.of(requests, ["client_ip"], ["event_time", "record_id"])
    same_session = (
        f"unix_micros(event_time) - unix_micros(earlier.event_time) <= {to_micros(gap)}"
    )
    src_expr = f"if({same_session}, earlier.endpoint, NULL) AS src"
    return (
        order.previous(
            order.fold_copies(requests),
            ["event_time", "record_id", "endpoint"],
            "earlier",
        )
        .filter("earlier.record_id IS DISTINCT FROM record_id")
        .selectExpr("client_ip", src_expr, "endpoint AS dst")
    )


def _build_edges(events: DataFrame) -> DataFrame:
    """Materialize request counts by ``src`` and ``dst``. Every endpoint appears as ``dst``."""
    edge_counts = (
        get_navigation_steps(events)
        .groupBy("src", "dst")
        .agg(*aliased_columns(moves="count(*)"))
    )
    return materialize(edge_counts, "links")


def _get_nodes(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("dst AS node").distinct()


def _with_transition_probability(edges: DataFrame) -> DataFrame:
    outgoing_totals = edges.groupBy("src").agg(*aliased_columns(leaving="sum(moves)"))
    return join_lookup(edges, outgoing_totals, ["src"]).selectExpr(
        *edges.columns, "moves / leaving AS share"
    )


def count_transitions(events: DataFrame) -> DataFrame:
    """Count direct transitions and distinct clients from each endpoint to each other endpoint."""
    aggs = aliased_columns(moves="count(*)", clients="count(DISTINCT client_ip)")
    transitions = (
        get_navigation_steps(events)
        .filter(_IS_TRANSITION)
        .groupBy("src", "dst")
        .agg(*aggs)
    )
    edges = _with_transition_probability(materialize(transitions, "moves"))
    return edges.withColumnsRenamed({"src": "from_endpoint", "dst": "to_endpoint"})


def compute_centrality(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each endpoint's PageRank ``score``, with edges weighted by transition probability."""
    edge_counts = _build_edges(events)
    edges = _with_transition_probability(edge_counts.filter(_IS_TRANSITION)).selectExpr(
        "src", "dst", "share AS weight"
    )
    return graph.pagerank(_get_nodes(edge_counts), edges, damping).toDF(
        "endpoint", "score"
    )


def compute_click_depth(events: DataFrame, start: str = HOME_PAGE) -> DataFrame:
    """Compute the shortest path length from ``start`` to each endpoint, or null if unreachable.

    Only successful requests are considered.
    """
    edges = _build_edges(events.filter(SUCCESS))
    distances = graph.shortest_path_lengths(
        _get_nodes(edges).filter(col("node") == start), edges.filter(_IS_TRANSITION)
    )
    return _get_nodes(edges).join(distances, "node", "left").toDF("endpoint", "hops")


def compute_hitting_probability(
    events: DataFrame, target: str = PURCHASE_STEPS[-1], max_steps: int = 20
) -> DataFrame:
    """Compute each endpoint's ``probability`` of reaching ``target`` within ``max_steps`` requests.

    Navigation is modeled as a Markov chain in which a session may also end. Probabilities are
    propagated backwards from the target along the observed edges.
    """
    edge_counts = _build_edges(events)
    request_counts = edge_counts.groupBy(col("dst").alias("src")).agg(
        *aliased_columns(requests="sum(moves)")
    )
    forward_edges = join_lookup(
        edge_counts.filter(col("src") != target), request_counts, ["src"]
    )
    reversed_edges = forward_edges.selectExpr("dst", "src", "moves / requests")
    target_node = request_counts.filter(col("src") == target)
    edges = reversed_edges.union(target_node.selectExpr("src", "src", "1D")).toDF(
        "src", "dst", "weight"
    )
    initial_values = target_node.selectExpr("src AS node", "1D AS value")
    probabilities = graph.iterate(
        initial_values, materialize(edges, "edges"), "sum(weight * value)", max_steps
    )
    return request_counts.join(
        probabilities.toDF("src", "value"), "src", "left"
    ).selectExpr("src AS endpoint", "least(coalesce(value, 0), 1) AS probability")


def find_frequent_itemsets(
    events: DataFrame, min_percent: float = 2, min_visits: int = 10
) -> DataFrame:
    """Find sets of two or more endpoints that clients frequently request on the same day.

    Infrequent endpoints cannot be in a frequent itemset and are pruned before baskets are built,
    so even a crawler's basket is bounded by the small number of frequent endpoints.
    """
    visit_key = ["client_ip", "event_date"]
    dated = attributed(events).withColumn("event_date", utc_date("event_time"))
    visit_endpoints = materialize(
        dated.select(*visit_key, "endpoint").distinct(), "uses"
    )
    total_visits = max(visit_endpoints.select(*visit_key).distinct().count(), 1)
    min_count = max(math.ceil(total_visits * min_percent / 100), min_visits)
    frequent_endpoints = (
        visit_endpoints.groupBy("endpoint").count().filter(f"count >= {min_count}")
    )
    all_baskets = (
        join_lookup(visit_endpoints, frequent_endpoints, ["endpoint"], "left_semi")
        .groupBy(*visit_key)
        .agg(*aliased_columns(items="collect_list(endpoint)"))
    )
    baskets = materialize(
        all_baskets.filter("size(items) >= 2").select("items"), "baskets"
    )
    # FPGrowth takes a fraction and rounds the resulting count up, so subtract 0.5 to compensate.
    min_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    num_partitions = get_shuffle_partitions(visit_endpoints)
    return (
        FPGrowth(minSupport=min_support, numPartitions=num_partitions)
        .fit(baskets.repartition(num_partitions))
        .freqItemsets.filter(f"size(items) >= 2 AND freq >= {min_count}")
        .selectExpr(
            "sort_array(items) AS endpoints",
            "freq AS visits",
            f"freq / {total_visits} AS support",
        )
    )
