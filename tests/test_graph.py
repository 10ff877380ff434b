"""Compare graph algorithms with reference solutions."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest

from footfall.operators import graph
from footfall.plans import clients
from footfall.session import clone_session
from tests.awkward import generate_edge_case_tables, store
from tests.building import collect_sorted_rows, table
from tests.comparing import query

pytestmark = pytest.mark.usefixtures("everything_is_large")


def test_pagerank_matches_random_walk_stationary_distribution(spark, tmp_path):
    data_dir = store(generate_edge_case_tables(seed=2), tmp_path)
    endpoints = query(data_dir, clients.NAVIGATED_ENDPOINTS_SQL)
    index = {endpoint: i for i, (endpoint,) in enumerate(endpoints)}
    transition_matrix = np.zeros((len(index), len(index)))
    for source, target, _, _, probability in query(
        data_dir, clients.ENDPOINT_TRANSITIONS_SQL
    ):
        transition_matrix[index[source], index[target]] = 0.85 * probability
    assert (
        transition_matrix.sum(axis=1) == 0
    ).any(), "some endpoint should have no outgoing move"
    transition_matrix += (1 - transition_matrix.sum(axis=1, keepdims=True)) / len(index)

    expected = dict(zip(index, np.linalg.matrix_power(transition_matrix, 1024)[0]))
    actual = dict(collect_sorted_rows(clients.endpoint_pagerank(spark, data_dir)))
    assert actual == pytest.approx(expected, rel=1e-7)


def test_pagerank_stops_when_residual_is_within_tolerance(spark, monkeypatch):
    original_iterate, calls = graph.iterate, []

    def iterate_spy(values, edges, aggregate, steps, **kwargs):
        calls.append((values.count(), steps))
        return original_iterate(values, edges, aggregate, steps, **kwargs)

    monkeypatch.setattr(graph, "iterate", iterate_spy)
    # A source node links to a cycle that passes most of its rank to a dangling node.
    edges = [(0, 1, 1.0), (1, 2, 0.25), (1, 3, 0.75), (2, 1, 1.0)]
    edges_df = table(spark, "src bigint, dst bigint, weight double", edges)
    actual = collect_sorted_rows(graph.pagerank(spark.range(4).toDF("node"), edges_df))
    incoming_weights = np.zeros((4, 4))
    for source, target, weight in edges:
        incoming_weights[target, source] = 0.85 * weight
    ranks = np.linalg.solve(np.eye(4) - incoming_weights, np.ones(4))
    assert [score for _, score in actual] == pytest.approx(
        ranks / ranks.sum(), rel=1e-8
    )
    assert calls == [(4, 12), (3, 12)]


def test_iteration_tasks_exceed_core_count_only_when_partitions_are_full(
    spark, monkeypatch
):
    sc = spark.sparkContext
    cores = sc.defaultParallelism
    tracker = sc.statusTracker()
    session = clone_session(spark, {"spark.sql.shuffle.partitions": str(10 * cores)})
    nodes_df = session.range(100 * cores)
    ring_df = nodes_df.selectExpr("id AS src", f"(id + 1) % {100 * cores} AS dst")

    def measure_max_stage_tasks(job_group):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            result_df = graph.iterate(
                ring_df.toDF("node", "value"), ring_df, "sum(value)", 2
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert collect_sorted_rows(result_df) == [
            (node, (node - 1) % (100 * cores)) for node in range(100 * cores)
        ]
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
        return max(stage.numTasks for stage in stages if stage)

    assert measure_max_stage_tasks("roomy") == cores
    monkeypatch.setattr(graph, "FULL_PARTITION_EDGES", 40)
    assert measure_max_stage_tasks("full") == 3 * cores


def test_shortest_paths_handle_long_chains_and_shortcuts(spark):
    edges = [*pairwise(range(48)), (3, 7), (30, 0), (90, 91), (91, 5)]
    sources_df = table(spark, "node int", [(0,)])
    result_df = graph.shortest_path_lengths(
        sources_df, table(spark, "src int, dst int", edges)
    )
    assert collect_sorted_rows(result_df) == [
        (node, node if node < 7 else node - 3) for node in range(48)
    ]


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [*pairwise(chain), *((250, leaf) for leaf in range(200, 250)), (300, 300)]
    result_df = graph.components(table(spark, "src int, dst int", edges))
    expected = [(node, 0) for node in range(100)] + [
        (node, 200) for node in range(200, 251)
    ]
    assert collect_sorted_rows(result_df) == expected
