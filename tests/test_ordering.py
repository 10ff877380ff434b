"""Test that ordered computations match naive implementations regardless of how groups are split."""

from __future__ import annotations

import random
import statistics

import pytest

from footfall.functions.aggregates import aliased_columns
from footfall.operators import quantiles
from footfall.operators.ordering import SkewAwareOrdering
from footfall.operators.sequences import count_open_intervals, forward_asof_join
from footfall.session import clone_session
from footfall.sources.folders import materialize
from tests.building import at, collect_sorted_rows, table

pytestmark = pytest.mark.usefixtures("everything_is_large")

GROUPS = ["hot"] * 12 + [None] * 6 + [f"rare-{i}" for i in range(12)]


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.fixture
def rows(spark, chance):
    data = [
        (chance.choice(GROUPS), chance.randrange(9), i, chance.randrange(99))
        for i in range(1500)
    ]
    return table(spark, "name string, major int, minor bigint, value bigint", data)


@pytest.mark.parametrize("group", [[], ["name"]])
def test_skew_aware_windows_match_native_window_functions(rows, group):
    ordering = SkewAwareOrdering.of(rows, group, ["major", "minor"])
    assert ordering.has_large_group and not ordering.crowded
    partition_clause = f"PARTITION BY {', '.join(group) or 0}"
    window_spec = f"{partition_clause} ORDER BY major, minor"

    def collect_expected(*expressions):
        return collect_sorted_rows(rows, "*", *expressions)

    assert collect_sorted_rows(
        ordering.preceding(rows, "max", "value", "found")
    ) == collect_expected(
        f"max(value) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    assert collect_sorted_rows(
        ordering.previous(rows, ["value"], "found")
    ) == collect_expected(f"lag(struct(value)) OVER ({window_spec})")
    assert collect_sorted_rows(
        ordering.running_sum(rows, "value", "found", total="total")
    ) == collect_expected(
        f"sum(value) OVER ({window_spec})", f"sum(value) OVER ({partition_clause})"
    )


def test_large_group_is_split_into_balanced_slices(rows):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    SkewAwareOrdering.of(
        rows, ["name"], ["major", "minor"], store=materialize_spy
    ).previous(rows, ["value"], "found")
    slices_df, summaries_df = materialized_dfs
    assert (
        max(
            count
            for _, count in collect_sorted_rows(slices_df.groupBy("_slice").count())
        )
        < 1500 / 5
    )
    assert slices_df.filter("name = 'hot'").select("_slice").distinct().count() >= 3
    assert summaries_df.count() < 2 * 8


def test_small_groups_are_not_split(rows):
    assert not SkewAwareOrdering.of(rows, ["value"], ["major", "minor"]).has_large_group


def test_plan_size_is_independent_of_partition_count(spark, capsys):
    plan_sizes = []
    for num_partitions in (8, 1024):
        session = clone_session(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        )
        ids_df = session.range(0, 3000, numPartitions=1)
        ordering = SkewAwareOrdering.of(ids_df, [], ["id"], store=lambda df: df)
        ordering.preceding(ids_df, "max", "id", "found").explain(True)
        plan_sizes.append(len(capsys.readouterr().out))
    assert ordering.has_large_group and plan_sizes[1] == pytest.approx(
        plan_sizes[0], rel=0.05
    )


def test_heavily_duplicated_rows_are_aggregated_before_sorting(spark):
    skewed_df = spark.range(900).selectExpr("least(id, 600) AS id")
    aggregated_df = SkewAwareOrdering.of(skewed_df, [], ["id"]).fold_copies(skewed_df)
    assert collect_sorted_rows(aggregated_df.filter("id >= 599")) == [
        (599, 1),
        (600, 300),
    ]


def test_quantiles_are_exact(rows):
    counts_df = quantiles.compute_cumulative_counts(rows, ["name"], "value")
    agg_exprs = aliased_columns(
        median=quantiles.median_expr("value"),
        p95=quantiles.percentile_expr("value", 95),
    )
    pairs = collect_sorted_rows(rows, "name", "value")
    for name, median, p95 in collect_sorted_rows(
        counts_df.groupBy("name").agg(*agg_exprs)
    ):
        values = [value for group, value in pairs if group == name]
        assert (median, p95) == (
            statistics.median(values),
            values[(len(values) * 95 - 1) // 100],
        )


def test_open_interval_counts_match_brute_force(spark, chance):
    starts = [chance.randrange(60) for _ in range(300)]
    intervals = [
        (i, start, start + chance.randint(1, 20)) for i, start in enumerate(starts)
    ]
    intervals_df = table(
        spark,
        "record_id bigint, start_us bigint, end_us bigint",
        intervals + intervals[:50],
    )
    assert collect_sorted_rows(
        count_open_intervals(intervals_df, [], "found"), "record_id", "found"
    ) == [
        (
            i,
            sum(
                (other_start, j) <= (start, i) and start < other_end
                for j, other_start, other_end in intervals
            ),
        )
        for i, start, _ in intervals
    ]


def test_forward_asof_join_matches_brute_force(spark, chance):
    data = [
        (n, chance.choice(GROUPS), at(chance.randrange(40)), n % 4 == 0)
        for n in range(400)
    ]
    schema = "record_id bigint, name string, event_time timestamp, is_answer boolean"
    joined_df = forward_asof_join(table(spark, schema, data + data[:60]), ["name"])

    def find_next_match(name, left_time):
        candidates = [
            (time, n)
            for n, group, time, is_answer in data
            if is_answer and group == name
        ]
        return next((n for time, n in sorted(candidates) if time > left_time), None)

    expected = [
        (n, find_next_match(name, time))
        for n, name, time, is_answer in data
        if not is_answer
    ]
    assert (
        collect_sorted_rows(joined_df, "record_id", "answer.record_id AS answer")
        == expected
    )
