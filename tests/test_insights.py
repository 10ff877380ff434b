"""Test endpoint insight aggregation, serialization to text cells, and publishing."""

from __future__ import annotations

from datetime import date

import pytest

from footfall.jobs.daily import DailyInsights
from footfall.jobs.insights import run_insights
from footfall.jobs.serving import ServingView
from footfall.operators import cells, insights
from footfall.sinks import insight_stores
from footfall.sinks.insight_stores import InsightStores, InconsistentStoresError
from footfall.sources.tables import default_categories
from footfall.streaming.replay import replay
from tests.building import (
    NOON,
    make_access_json,
    at,
    events,
    records,
    collect_sorted_rows,
    table,
)


@pytest.fixture
def stores(spark, tmp_path):
    return InsightStores.below(spark, str(tmp_path))


def _publish(stores, *endpoints):
    topic_df = records(
        stores.spark, *(make_access_json(endpoint=endpoint) for endpoint in endpoints)
    )
    return run_insights(topic_df, default_categories(stores.spark), stores, verify=True)


def test_insights_at_status_class_boundaries(spark):
    requests = [
        ("/login", 399, 10),
        ("/login", 400, 15),
        ("/login", 500, None),
        ("/carrinho", 499, 100),
        ("/health", 200, None),
        (None, 200, 5),
        ("/carrinho", None, 5),
    ]
    rows = [
        dict(zip(("endpoint", "status_code", "latency_ms"), request))
        for request in requests
    ]
    assert collect_sorted_rows(
        insights.endpoint_insights(events(spark, *rows), default_categories(spark))
    ) == [
        ("/carrinho", "carrinho", 1, 100.0, 0, 1, NOON, 100.0),
        ("/health", None, 1, None, 0, 0, NOON, 0.0),
        ("/login", "autenticacao", 3, 12.5, 1, 2, NOON, 66.67),
    ]


def test_metrics_are_rounded_from_shortest_decimal_representation(spark):
    latency_rows = [{"endpoint": "/a", "latency_ms": 1 + (i == 0)} for i in range(200)]
    status_rows = [
        {"endpoint": "/b", "status_code": 404 if n < 23 else 200} for n in range(160)
    ]
    result_df = insights.endpoint_insights(
        events(spark, *latency_rows, *status_rows), default_categories(spark)
    )
    assert collect_sorted_rows(result_df, "avg_latency_ms", "error_rate_pct") == [
        (1.01, 0.0),
        (10.0, 14.37),
    ]


def test_paths_are_normalized_to_routes(spark):
    paths = ["/Item/17/?ref=1", " item//007 #top", "/item/17a", "/É/1/2", "?q", ""]
    routes_df = insights.route_insights(
        events(spark, *({"endpoint": path} for path in paths))
    )
    expected = [("/", 2), ("/item/17a", 1), ("/item/{id}", 2), ("/É/{id}/{id}", 1)]
    assert collect_sorted_rows(routes_df, "route", "endpoints") == expected


def test_only_canonical_ipv4_addresses_map_to_a_network(spark):
    addresses = [
        "192.0.2.0",
        "192.0.2.255",
        "192.0.2.01",
        "192.0.2.256",
        "192.0.2.1\n",
        None,
    ]
    networks_df = insights.network_insights(
        events(spark, *({"client_ip": ip} for ip in addresses))
    )
    expected = [("192.0.2.0/24", 2, 2), ("other", 3, 4)]
    assert (
        collect_sorted_rows(networks_df, "network", "clients", "requests") == expected
    )


def test_summaries_round_trip_through_text_cells(spark):
    rows = [
        ("/a", None, 3, 12_345_678.5, 1, 3, at(seconds=0.25), 100.0),
        ("/b", "shop", 1, None, 0, 0, NOON, 0.05),
    ]
    cells_df = cells.insights_to_cells(table(spark, insights.INSIGHTS_SCHEMA, rows))
    assert dict(
        collect_sorted_rows(cells.lookup(cells_df, "/a"), "qualifier", "cell_value")
    ) == {
        "categoria": "None",
        "total_requisicoes": "3",
        "tempo_resposta_medio_ms": "12345678.5",
        "erros_5xx": "1",
        "taxa_erro_pct": "100.0",
        "ultimo_evento": "2024-01-01 12:00:00.250000",
    }
    assert collect_sorted_rows(cells.cells_to_summaries(cells_df)) == [
        ("/a", None, 3, 12_345_678.5, 1, 100.0, at(seconds=0.25)),
        ("/b", "shop", 1, None, 0, 0.05, NOON),
    ]


def test_publish_overwrites_folder_and_table_but_upserts_keyed_store(stores):
    columns = ("endpoint", "folder_requests", "table_requests", "keyed_requests")
    assert _publish(stores, "/a", "/b", "/b") == 2
    assert _publish(stores, "/b", "/c") == 2
    expected = [("/a", None, None, 1), ("/b", 1, 1, 1), ("/c", 1, 1, 1)]
    assert collect_sorted_rows(stores.side_by_side(), *columns) == expected

    assert _publish(stores) == 0
    assert stores.read_folder().isEmpty() and stores.read_table().isEmpty()
    assert stores.read_cells().count() == 18


def test_rerun_recovers_from_partial_publish(stores, monkeypatch):
    def fail(*_):
        raise OSError("the catalog is down")

    _publish(stores, "/a")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(insight_stores, "replace_table", fail)
        _publish(stores, "/a", "/a")
    with pytest.raises(InconsistentStoresError):
        stores.verify()

    _publish(stores, "/a", "/a")
    assert collect_sorted_rows(stores.read_table(), "endpoint", "requests") == [
        ("/a", 2)
    ]


def test_daily_runs_load_each_date_once_and_merge_late_events(spark, tmp_path):
    events_df = events(
        spark, {}, {"arrived_at": at(days=2), "latency_ms": 20}, {"event_time": None}
    )
    daily_job = DailyInsights(spark, str(tmp_path))
    assert daily_job.catch_up(events_df, through=date(2024, 1, 2)) == [date(2024, 1, 1)]
    assert daily_job.catch_up(events_df) == [date(2024, 1, 3)]
    assert daily_job.catch_up(events_df) == []
    actual = collect_sorted_rows(
        daily_job.read(), "event_date", "requests", "avg_latency_ms"
    )
    assert actual == [(None, 1, 10.0), (date(2024, 1, 1), 2, 15.0)]


def test_new_batch_view_supersedes_speed_view_rows(spark, tmp_path):
    events_df = events(
        spark, {}, {"arrived_at": at(hours=12)}, {"arrived_at": at(hours=13)}
    )
    view = ServingView(spark, f"{tmp_path}/views")
    with pytest.raises(LookupError):
        view.read()

    view.publish_batch_view(events_df, date(2024, 1, 2))
    replay(events_df, f"{tmp_path}/landing", view.start_speed_view)
    assert collect_sorted_rows(view.read(), "batch_requests", "speed_requests") == [
        (1, 2)
    ]
    view.publish_batch_view(events_df, date(2024, 1, 3))
    assert collect_sorted_rows(view.read(), "batch_requests", "speed_requests") == [
        (3, 0)
    ]
