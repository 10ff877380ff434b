"""Test the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re
from functools import partial

import pytest

from footfall.operators import cells, decode, lateness
from footfall.operators.windows import DEFAULT_WINDOWS
from footfall.plans import clients, health, insights, traffic, trends
from footfall.sinks.insight_stores import open_cell_table
from footfall.sources.tables import ARRIVAL_ORDER, read_table
from tests.building import collect_sorted_rows, table


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def stored(spark, data_dir):
    return partial(read_table, spark, data_dir)


@pytest.fixture
def explained(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _list_plan_operators(plan):
    """Return the operator names of a formatted plan in data flow order."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_insights_prune_columns_and_shuffle_only_partial_aggregates(
    spark, data_dir, explained
):
    plan = explained(insights.endpoint_overview(spark, data_dir))
    nodes = _list_plan_operators(plan)
    assert nodes.count("Exchange") == 1 and "BroadcastHashJoin" in nodes
    assert nodes[nodes.index("Exchange") - 1] == "HashAggregate"
    assert "PushedFilters: [IsNotNull(endpoint), IsNotNull(status_code)]" in plan
    assert (
        "struct<event_time:timestamp,endpoint:string,status_code:int,latency_ms:int>"
        in plan
    )


def test_dimension_above_threshold_is_not_broadcast(spark, data_dir, explained):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "Broadcast" not in explained(
        traffic.enrich_events_with_category(session, data_dir)
    )


@pytest.mark.parametrize("decoder", [decode.decode_permissive, decode.valid_events])
def test_payload_is_parsed_once_despite_downstream_filters(stored, explained, decoder):
    plan = explained(
        decoder(stored("event_topic")).filter("status_code > 1 AND endpoint > ''")
    )
    assert plan.count("from_json(") == plan.count("split(") == 1
    assert "Python" not in plan and "Exchange" not in plan


def test_open_window_assignment_requires_no_shuffle(stored, explained):
    events_df = stored("access_events")
    time_expr = "unix_millis(event_time)"
    annotated_df = lateness.WindowClock(
        events_df, ARRIVAL_ORDER, time_expr, DEFAULT_WINDOWS
    ).stamped()
    assert {"Exchange", "Sort"}.isdisjoint(
        _list_plan_operators(explained(annotated_df))
    )


def test_windows_are_expanded_only_after_last_shuffle(spark, data_dir, explained):
    nodes = _list_plan_operators(
        explained(trends.sliding_counts_backfill(spark, data_dir))
    )
    steps = [node for node in nodes if node in ("Exchange", "Generate")]
    assert steps == ["Exchange", "Generate", "Exchange", "Generate"]


@pytest.mark.parametrize(
    "plan",
    [health.slowest_requests, clients.top_clients, trends.top_endpoints_per_window],
)
def test_rankings_apply_group_limit_before_shuffle(spark, data_dir, explained, plan):
    nodes = _list_plan_operators(explained(plan(spark, data_dir)))
    assert nodes[nodes.index("WindowGroupLimit") + 1] == "Exchange"


@pytest.fixture
def keyed(spark, tmp_path):
    keyed_table = open_cell_table(spark, str(tmp_path))
    for value, num_keys in (("old", 200), ("new", 50)):
        rows = [(f"/{i}", "cf", "erros_5xx", value) for i in range(num_keys)]
        keyed_table.upsert(table(spark, cells.CELL_SCHEMA, rows))
    return keyed_table


def test_point_lookup_reads_one_bucket(keyed, explained):
    def get_input_buckets(df):
        return {path.split("/")[-2] for path in df.inputFiles()}

    result_df = keyed.lookup("/7")
    assert (
        collect_sorted_rows(result_df, "cell_value") == [("new",)]
        and keyed.lookup("/absent").isEmpty()
    )
    assert len(get_input_buckets(result_df)) == 1 < len(get_input_buckets(keyed.read()))
    assert "EqualNullSafe(row_key,/7)" in explained(result_df)
    assert "EqualTo(row_key,/7)" in explained(cells.lookup(keyed.read(), "/7"))


def test_keyed_table_read_shuffles_only_newer_folders(keyed, explained):
    nodes = _list_plan_operators(explained(keyed.read()))
    assert nodes.count("Exchange") == 1
    assert nodes.index("BroadcastHashJoin") < nodes.index("Exchange")
    assert collect_sorted_rows(keyed.read().groupBy("cell_value").count()) == [
        ("new", 50),
        ("old", 150),
    ]
