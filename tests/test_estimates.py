"""Compare approximate aggregations with exact results on stored and edge-case datasets."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from footfall.operators import sketches
from footfall.plans import estimates
from footfall.sources.tables import read_table
from tests.awkward import generate_edge_case_tables, store
from tests.building import collect_sorted_rows
from tests.comparing import query


@pytest.fixture(scope="module", params=["stored", "awkward"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "stored":
        return str(data_root / "sf0.1")
    return store(generate_edge_case_tables(seed=3), tmp_path_factory.mktemp("awkward"))


def assert_close(estimated, exact):
    """Assert that rows match, allowing the last column to differ by up to 5% or 2."""
    actual, expected = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert len(estimated) == len(exact) > 0
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_distinct_clients_per_endpoint(spark, data_dir):
    result_df = estimates.approx_distinct_clients(spark, data_dir)
    assert_close(
        collect_sorted_rows(result_df),
        query(data_dir, estimates.EXACT_ENDPOINT_CLIENTS_SQL),
    )


def test_approx_distinct_clients_per_closed_window(spark, data_dir):
    result_df = estimates.stream_approx_window_clients(spark, data_dir)
    estimated = collect_sorted_rows(
        result_df, "unix_millis(window_end)", "requests", "clients"
    )
    assert_close(estimated, query(data_dir, estimates.EXACT_WINDOW_CLIENTS_SQL))


def test_latency_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[2] for row in query(data_dir, estimates.SORTED_DAILY_LATENCIES_SQL)
    }
    actual = collect_sorted_rows(estimates.approx_latency_quantiles(spark, data_dir))
    assert len(actual) == len(exact)
    for category, day, sample_count, *quantiles in actual:
        latencies = exact[category, day]
        assert sample_count == len(latencies)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert (
                bisect_left(latencies, estimate)
                <= (probability + 0.002) * sample_count + 1
            )
            assert (
                bisect_right(latencies, estimate)
                >= (probability - 0.002) * sample_count - 1
            )


def test_approx_audience_overlap(spark, data_dir):
    audience_rows = query(data_dir, estimates.CATEGORY_AUDIENCES_SQL)
    audiences = {category: set(clients) for category, clients in audience_rows}
    actual = collect_sorted_rows(estimates.approx_audience_overlap(spark, data_dir))
    assert len(actual) == math.comb(len(audiences), 2)
    for category_a, category_b, union_size, intersection_size in actual:
        clients_a = audiences[category_a]
        clients_b = audiences[category_b]
        tolerance = max(0.05 * len(clients_a | clients_b), 2)
        assert category_a < category_b and 0 <= intersection_size <= union_size
        assert abs(union_size - len(clients_a | clients_b)) <= tolerance
        assert abs(intersection_size - len(clients_a & clients_b)) <= tolerance


def test_sample_keeps_all_server_errors_and_five_percent_of_other_strata(
    spark, data_dir
):
    sample_rows = collect_sorted_rows(
        estimates.weighted_log_sample(spark, data_dir), "record_id", "sample_weight"
    )
    weights = dict(sample_rows)
    assert len(weights) == len(sample_rows)
    for is_server_error, record_ids in query(
        data_dir, estimates.DELIVERIES_BY_PART_SQL
    ):
        count = len(record_ids)
        sampled_weights = [weights[key] for key in record_ids if key in weights]
        if is_server_error:
            assert sampled_weights == [1] * count
        else:
            assert set(sampled_weights) <= {20}
            assert abs(len(sampled_weights) - count / 20) <= 5 + 1.1 * math.sqrt(count)


def test_sample_is_independent_of_partitioning_and_duplicates(spark, data_dir):
    events_df = read_table(spark, data_dir, "access_events")
    resampled_df = sketches.weighted_sample(events_df.union(events_df).repartition(3))
    assert collect_sorted_rows(resampled_df, "record_id") == collect_sorted_rows(
        sketches.weighted_sample(events_df), "record_id"
    )
