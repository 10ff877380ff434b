"""Iterative graph algorithms on edge tables with ``src`` and ``dst`` columns.

Each step is one join and one aggregation. Several steps run as one query, whose result is
checkpointed to the shared scratch directory to truncate the lineage. High-degree nodes do not cause
skew: their outgoing edges are salted across all tasks, and their incoming edges are partially
aggregated before the shuffle.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, when

from footfall.functions.aggregates import aliased_columns
from footfall.operators.joins import join_lookup
from footfall.session import rebind_to_session, get_shuffle_partitions, clone_session
from footfall.sources.folders import IterationCheckpointer, materialize

STEPS_PER_QUERY = 12
MIN_PARTITION_EDGES = 15_000
FULL_PARTITION_EDGES = 1_000_000
FIRST_HOPS = 5

# Every step has the same plan, known in advance. These settings reduce the per-step overhead of
# planning, code generation, hash map setup and decompressing the cached edges.
_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def _partitions(edges: DataFrame, edge_count: int) -> int:
    """Choose a partition count: up to one per core, adding a wave only when those are full.

    Each task reports the metrics of all earlier steps in its query, so for small tasks the
    scheduling and metrics overhead exceeds the run time.
    """
    cores = edges.sparkSession.sparkContext.defaultParallelism
    waves = 1 + edge_count // (cores * FULL_PARTITION_EDGES)
    return min(
        get_shuffle_partitions(edges),
        2 + edge_count // MIN_PARTITION_EDGES,
        cores * waves,
    )


def _find_hot_nodes(edges: DataFrame, edge_count: int, num_partitions: int) -> list:
    """Return nodes whose outgoing edges exceed half a partition (at most two per partition)."""
    degree_threshold = max(edge_count // num_partitions // 2, MIN_PARTITION_EDGES)
    if edge_count <= degree_threshold:
        return []
    return [
        row.src
        for row in edges.groupBy("src")
        .count()
        .filter(f"count > {degree_threshold}")
        .collect()
    ]


def iterate(
    values: DataFrame, edges: DataFrame, aggregate: str, steps: int, **others: str
) -> DataFrame:
    """Propagate the ``value`` of each ``node`` along materialized edges for ``steps`` iterations.

    ``aggregate`` is a SQL aggregate over a node's incoming edges and the ``value`` at their
    sources. A node that receives no message in a step is absent from that step's output. The edges
    are repartitioned once and cached, so each step shuffles only the values. ``others`` maps
    additional column names to their aggregate expressions.
    """
    spark = edges.sparkSession
    edge_count = edges.count()
    num_partitions = _partitions(edges, edge_count)
    hot_nodes = _find_hot_nodes(edges, edge_count, num_partitions)
    is_hot = col("src").isin(hot_nodes)
    edge_salt = when(is_hot, pmod(F.hash("dst"), lit(num_partitions))).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_partitions - 1).otherwise(0)))
    join_keys = ["src", "_share"] if hot_nodes else ["src"]

    session = clone_session(
        spark, {**_STEP_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)}
    )
    cached_edges = rebind_to_session(
        session, edges.withColumn("_share", edge_salt) if hot_nodes else edges
    )
    cached_edges = cached_edges.repartition(num_partitions, *join_keys).persist()
    group_key = col("dst").alias("src")
    agg_columns = aliased_columns(value=aggregate, **others)

    def propagate(sources: DataFrame) -> DataFrame:
        if hot_nodes:
            sources = sources.withColumn("_share", all_salts)
        return (
            cached_edges.join(sources.hint("shuffle_hash"), join_keys)
            .groupBy(group_key)
            .agg(*agg_columns)
        )

    checkpointer = IterationCheckpointer(spark, "values")
    values = rebind_to_session(
        session, values.selectExpr("node AS src", "value", *others)
    )
    try:
        for step in range(1, steps + 1):
            values = propagate(values)
            if step % STEPS_PER_QUERY == 0 or step == steps:
                values = checkpointer.store(values)
    finally:
        cached_edges.unpersist()
    return rebind_to_session(spark, values).toDF("node", "value", *others)


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank ``score`` per ``node``. Each node's outgoing ``weight`` must sum to 1.

    Solves ``rank = 1 + damping * incoming rank`` and normalizes the solution to sum to 1. This is
    equivalent to teleporting uniformly from dangling nodes, but avoids a global sum in each step.

    Each step adds a node's residual to its rank and propagates it. The largest residual bounds the
    relative error of every rank, so iteration stops once it is within the tolerance, or at the
    latest when damping alone has reduced the total error to the tolerance. A node that no longer
    receives any residual has converged and is excluded from later batches of steps.
    """
    # Use numeric IDs instead of node names, since the algorithm runs many steps.
    node_ids = materialize(
        nodes.selectExpr("node", "monotonically_increasing_id() AS id"), "node-ids"
    )
    for node_col in ("src", "dst"):
        edges_with_id = join_lookup(edges, node_ids.toDF(node_col, "id"), [node_col])
        edges = edges_with_id.drop(node_col).withColumnRenamed("id", node_col)
    # A zero-weight self-loop preserves each node's rank between steps.
    edges = edges.unionByName(
        node_ids.selectExpr("id AS src", "id AS dst", "0D AS weight")
    )
    active = node_ids.selectExpr("id AS node", "1D AS value", "0D AS rank")
    residual_expr = f"{damping}D * sum(weight * value)"
    rank_expr = "max(if(src = dst, rank + value, 0))"

    converged, max_residual, steps_done = [], 1.0, 0
    max_steps = math.ceil(math.log(tolerance) / math.log(damping))
    while max_residual > tolerance and steps_done < max_steps:
        if steps_done:
            edges = join_lookup(
                edges, active.selectExpr("node AS src"), ["src"], "left_semi"
            )
        edges = materialize(edges, "edges")
        steps = min(max(steps_done, STEPS_PER_QUERY), max_steps - steps_done)
        updated = iterate(active, edges, residual_expr, steps, rank=rank_expr)
        converged.append(updated.filter("value = 0"))
        active = updated.filter("value > 0")
        steps_done = steps_done + steps
        max_residual = updated.agg(F.max("value")).first()[0] or 0

    ranks = reduce(DataFrame.union, converged, active).selectExpr(
        "node AS id", "rank + value AS rank"
    )
    total_rank = ranks.agg(F.sum("rank")).first()[0]
    return node_ids.join(ranks, "id").select(
        "node", (col("rank") / lit(total_rank)).alias("score")
    )


def shortest_path_lengths(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the minimum number of ``hops`` from any source ``node`` to each reachable node.

    Runs a breadth-first search in growing batches of hops. Each batch starts from the frontier and
    uses only edges into unvisited nodes, so a long chain does not need a full graph scan per hop.
    """
    # A zero-length self-loop preserves each node's distance in later steps.
    with_self_loops = edges.selectExpr(
        "explode(array(src, dst)) AS src", "dst"
    ).distinct()
    remaining_edges = with_self_loops.selectExpr("*", "int(src <> dst) AS length")
    frontier = reached = sources.selectExpr("node", "0 AS value")
    distance_batches, depth = [reached], 0
    while not frontier.isEmpty():
        unvisited_edges = join_lookup(
            remaining_edges, reached.selectExpr("node AS dst"), ["dst"], "left_anti"
        )
        remaining_edges = materialize(unvisited_edges, "edges")
        hops = max(depth, FIRST_HOPS)
        reached = iterate(frontier, remaining_edges, "min(value + length)", hops)
        distance_batches.append(reached)
        depth += hops
        frontier = reached.filter(f"value = {depth}")
    return reduce(DataFrame.union, distance_batches).withColumnRenamed("value", "hops")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of that node and its neighbors."""
    min_neighbors = edges.groupBy(col("src").alias("dst")).agg(
        F.min("dst").alias("least")
    )
    joined = join_lookup(edges, min_neighbors, ["dst"], "left")
    return joined.selectExpr("src", "coalesce(least, dst) AS dst")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("src").agg(F.min("dst").alias("least"))
    joined = join_lookup(edges, min_neighbors, ["src"])
    return joined.selectExpr("if(dst = least, src, dst) AS src", "least AS dst")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    edge_nodes = edges.selectExpr("stack(2, src, true, dst, false) AS (node, is_leaf)")
    node_flags = edge_nodes.groupBy("node").agg(
        expr("bool_or(is_leaf) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node in its connected ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which shorten long chains geometrically and never add edges.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession, "components")
    oriented_edges = edges.filter("src <> dst").selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst"
    )
    current_edges = checkpointer.store(oriented_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = checkpointer.store(
            _small_star(_large_star(current_edges)).distinct()
        )
    roots = current_edges.selectExpr("dst AS node", "dst AS component").distinct()
    return current_edges.toDF("node", "component").union(roots)
