"""Tests for folder utilities, keyed tables, the archive and the HBase sink."""

from __future__ import annotations

import json
import uuid
from contextlib import nullcontext
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException

from footfall.functions.times import instant
from footfall.jobs.cell_store import load_versions
from footfall.operators.cells import CELL_SCHEMA
from footfall.sinks import archive, catalog
from footfall.sinks.hbase import HBaseTable
from footfall.sinks.keyed_table import KeyedTable
from footfall.sources import folders
from footfall.sources.tables import SCHEMAS, default_categories
from footfall.streaming import tables
from tests.building import at, events, records, collect_sorted_rows, table

SCHEMA = "name string, label string, cnt bigint"


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), SCHEMA, ["name"], {"cnt": "sum(cnt)"}, most_folders=3
    )


def test_upsert_replaces_or_merges_values_and_preserves_other_keys(spark, keyed):
    assert collect_sorted_rows(keyed.read()) == []
    keyed.upsert(table(spark, SCHEMA, [("a", "old", 1), (None, "old", 1)]))
    keyed.upsert(table(spark, SCHEMA, [("b", "new", 2), (None, None, 2)]))
    assert collect_sorted_rows(keyed.read()) == [
        (None, None, 3),
        ("a", "old", 1),
        ("b", "new", 2),
    ]


def test_versioned_upsert_is_idempotent_and_rejects_older_versions(spark, keyed):
    updates_df = table(spark, SCHEMA, [("a", "", 1)])
    keyed.upsert(updates_df, version=4)
    keyed.upsert(updates_df, version=4)
    with pytest.raises(ValueError):
        keyed.upsert(updates_df, version=3)
    assert collect_sorted_rows(keyed.read(), "cnt") == [(1,)]


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, keyed):
    updates_df = table(spark, SCHEMA, [("a", "", 1), ("b", "", 1)])
    keyed.upsert(updates_df)
    with pytest.raises(SparkRuntimeException):
        keyed.upsert(updates_df.filter("assert_true(name = 'a') IS NULL"))
    assert collect_sorted_rows(keyed.read(), "cnt") == [(1,), (1,)]
    keyed.upsert(updates_df)
    assert collect_sorted_rows(keyed.read(), "cnt") == [(2,), (2,)]


def test_compaction_preserves_data_and_limits_folder_count(spark, keyed, tmp_path):
    for i in range(11):
        keyed.upsert(table(spark, SCHEMA, [("a", str(i), 1), (f"only-{i}", "", 1)]))
    assert keyed.read().count() == 12
    assert collect_sorted_rows(keyed.read().filter("name = 'a'")) == [("a", "10", 11)]
    assert len(list(tmp_path.iterdir())) <= 6


def test_small_upserts_do_not_rewrite_large_table(spark, keyed):
    keyed.upsert(table(spark, SCHEMA, [(f"key-{i}", "", 1) for i in range(20_000)]))
    initial_files = set(keyed.read().inputFiles())
    for _ in range(5):
        keyed.upsert(table(spark, SCHEMA, [("a", "", 1)]))
    assert initial_files < set(keyed.read().inputFiles())
    assert collect_sorted_rows(keyed.read(), "count(*)", "sum(cnt)") == [
        (20_001, 20_005)
    ]


def test_existing_table_rejects_stream_with_new_checkpoint(spark, tmp_path):
    def run_stream(checkpoint):
        stream_df = folders.stream_folder(
            spark, f"{tmp_path}/events", SCHEMAS["access_events"]
        )
        paths = (f"{tmp_path}/table", f"{tmp_path}/{checkpoint}")
        tables.start_running_insights(
            stream_df, default_categories(spark), *paths
        ).awaitTermination()

    events(spark, {}, {}).write.parquet(f"{tmp_path}/events")
    run_stream("first")
    with pytest.raises(StreamingQueryException, match="belongs to another job"):
        run_stream("second")
    assert collect_sorted_rows(
        tables.read_running_insights(spark, f"{tmp_path}/table"), "requests"
    ) == [(2,)]


def test_cell_store_keeps_latest_version_across_runs_and_compactions(spark, tmp_path):
    writes = [
        ("/a", 0, "1"),
        ("/a", 1, "2"),
        ("/A", 2, "None"),
        ("/a", 24, ""),
        ("/b", 48, "4"),
    ]
    rows = [(key, "cf", "q", at(hours=hours), value) for key, hours, value in writes]
    versions_df = table(spark, SCHEMAS["insight_cells"], rows)
    store = load_versions(versions_df, str(tmp_path), through=date(2024, 1, 2))
    assert len(list(tmp_path.iterdir())) == 1 and store.superseded() == []

    for _ in range(2):
        store = load_versions(versions_df, str(tmp_path))
    expected = [("/A", "None", 0), ("/a", "", 2), ("/b", "4", 0)]
    assert (
        collect_sorted_rows(store.read(), "row_key", "cell_value", "superseded")
        == expected
    )
    assert collect_sorted_rows(store.lookup("/a"), "written_at", "superseded") == [
        (at(hours=24), 2)
    ]
    assert len(store.superseded()) == 1


def test_interrupted_compaction_preserves_data_and_can_be_retried(
    spark, keyed, monkeypatch
):
    def fail_move(*_):
        raise OSError("the machine is gone")

    for label in "ab":
        keyed.upsert(table(spark, SCHEMA, [("a", label, 1)]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(folders, "move", fail_move)
        keyed.compact()
    for _ in range(3):
        assert collect_sorted_rows(keyed.read()) == [("a", "b", 2)]
        keyed.compact()


def test_temp_folder_cleanup_preserves_preexisting_folders(spark, tmp_path):
    existing_dir = tmp_path / "found"
    new_dir = tmp_path / "made"
    existing_dir.mkdir()
    tracker = folders.TempFolderTracker(spark)
    tracker.claim(str(existing_dir))
    tracker.claim(str(new_dir))
    new_dir.mkdir()
    tracker.keep_only([])
    assert existing_dir.exists() and not new_dir.exists()


def test_cluster_scratch_path_requires_shared_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "/shared/"}
    )
    assert folders.new_scratch_path(configured_session, "edges").startswith(
        "/shared/edges-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.new_scratch_path(
            SimpleNamespace(sparkContext=cluster_context, conf={}), "edges"
        )


def test_replace_table_overwrites_data_without_catalog_entry(spark, tmp_path):
    for row_count in (1, 2):
        table_name = f"{catalog.create_scratch_database(spark, str(tmp_path))}.totals"
        catalog.replace_table(spark.range(row_count), table_name)
    assert spark.table(table_name).count() == 2


def _make_two_day_records(spark, *payloads, first=0):
    first_day_df = records(spark, *payloads, first=first)
    return first_day_df.union(
        first_day_df.withColumn("arrived_at", instant(at(hours=12)))
    )


def _read_archived_rows(spark, folder):
    return collect_sorted_rows(
        archive.read_archive(spark, str(folder)), "day(arrival_date)", "payload"
    )


def test_rearchiving_date_overwrites_only_that_partition(spark, tmp_path):
    archive.archive_records(_make_two_day_records(spark, None, b"\xff"), str(tmp_path))
    archive.archive_records(
        _make_two_day_records(spark, b"new"), str(tmp_path), date(2024, 1, 1)
    )
    assert _read_archived_rows(spark, tmp_path) == [
        (1, b"new"),
        (2, None),
        (2, b"\xff"),
    ]


def test_full_run_archives_older_dates_and_late_records_without_duplicates(
    spark, tmp_path
):
    archive.archive_records(
        _make_two_day_records(spark, b"a", b"b"), str(tmp_path), date(2024, 1, 2)
    )
    archive.archive_records(_make_two_day_records(spark, b"a", b"b"), str(tmp_path))
    # The topic's earliest records have expired, and new ones have arrived for the same dates.
    for _ in range(2):
        archive.archive_records(
            _make_two_day_records(spark, b"b", b"c", first=1), str(tmp_path)
        )
    assert _read_archived_rows(spark, tmp_path) == [
        (day, payload) for day in (1, 2) for payload in (b"a", b"b", b"c")
    ]


def test_hbase_upsert_sends_one_put_per_row_key_from_executors(spark, tmp_path):
    # Fake the gateway, recording each call in a file so the driver can see executor calls.
    def record_call(*call):
        (tmp_path / uuid.uuid4().hex).write_text(json.dumps(call))

    def put(row_key, cells):
        record_call(
            "put",
            row_key.decode(),
            {column.decode(): value.decode() for column, value in cells.items()},
        )

    def connect(host, port):
        batch = nullcontext(SimpleNamespace(put=put))
        return SimpleNamespace(
            tables=list,
            create_table=lambda name, families: record_call("create", name, families),
            table=lambda name: SimpleNamespace(batch=lambda batch_size: batch),
            close=lambda: None,
        )

    cells = [
        ("/é", "cf", "one", "1"),
        ("/é", "cf", "two", "2"),
        ("/b", "cf", "one", "3"),
    ]
    hbase_table = HBaseTable("gateway.example", "insights", connect=connect)
    hbase_table.upsert(table(spark, CELL_SCHEMA, cells))
    assert sorted(json.loads(path.read_text()) for path in tmp_path.iterdir()) == [
        ["create", "insights", {"cf": {}}],
        ["put", "/b", {"cf:one": "3"}],
        ["put", "/é", {"cf:one": "1", "cf:two": "2"}],
    ]


def test_hbase_address_parsing():
    assert HBaseTable.at("gateway.example:91/cells") == HBaseTable(
        "gateway.example", "cells", 91
    )
    with pytest.raises(ValueError):
        HBaseTable.at("gateway.example")
