"""End-to-end CLI tests, from log files to every output. The traffic is synthetic."""

from __future__ import annotations

import shlex

import pytest

from footfall import cli
from footfall.sinks.catalog import create_scratch_database
from footfall.sources.tables import SCHEMAS
from tests.building import (
    make_access_json,
    at,
    format_iso,
    records,
    collect_sorted_rows,
    table,
)

LINES = [
    *[make_access_json(endpoint="/login", status=500)] * 3,
    make_access_json(endpoint="/carrinho", timestamp=format_iso(at(1))),
    make_access_json(timestamp=format_iso(at(60))),
    make_access_json(endpoint="/late"),
    '{"endpoint": "search", "timestamp": 0, "count": 7}',
    '{"endpoint": "search", "timestamp": 90000, "count": 1}',
]


class CliRunner:
    """Runs CLI commands, expanding ``@`` to the test directory."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.database = create_scratch_database(spark, f"{folder}/warehouse")

    def run(self, command):
        args = [arg.replace("@", f"{self.folder}/") for arg in shlex.split(command)]
        cli.run(self.spark, cli.parse_args(args))

    def rows(self, path, *columns):
        df = self.spark.read.parquet(f"{self.folder}/{path}", recursiveFileLookup=True)
        return collect_sorted_rows(df, *columns)


@pytest.fixture(scope="module")
def shell(spark, tmp_path_factory):
    """Return a ``CliRunner`` with ``LINES`` already shipped and decoded in its directory."""
    runner = CliRunner(spark, tmp_path_factory.mktemp("cli"))
    (runner.folder / "logs").mkdir()
    (runner.folder / "logs/app.log.1").write_text("\n".join(LINES))
    runner.run("ship @logs @topic --checkpoint @progress/ship")
    runner.run("decode @topic @events --checkpoint @progress/events")
    runner.run(
        "decode @topic @counters --rules counters --checkpoint @progress/counters"
    )
    return runner


def test_logs_to_lookup_end_to_end(spark, shell, capsys):
    sink_options = (
        f"--folder @insights --table {shell.database}.insights --keyed @cells"
    )
    shell.run(
        f"logs-to-insights @logs @topic --checkpoint @progress/ship {sink_options}"
    )
    shell.run(f"insights @topic --verify {sink_options}")
    assert "autenticacao" in capsys.readouterr().out
    shell.run(f"categories {shell.database}.insights --output @categories")
    expected = [(None, 2), ("autenticacao", 3), ("carrinho", 1)]
    assert shell.rows("categories", "category", "requests") == expected

    shell.run("lookup @cells /login --output @one")
    assert ("erros_5xx", "3") in shell.rows("one", "qualifier", "cell_value")
    keys_df = table(spark, "wanted string", [("/late",), ("/late",), ("/missing",)])
    keys_df.write.parquet(f"{shell.folder}/keys")
    shell.run("lookup @cells @keys --from-table --output @many")
    assert shell.rows("many", "row_key") == [("/late",)] * 6
    shell.run("scan summaries @cells --output @all")
    assert len(shell.rows("all")) == 4

    shell.run("compact @cells")
    assert len(capsys.readouterr().out.split()) == 2
    shell.run("lookup @cells /login --output @compacted")
    assert shell.rows("compacted") == shell.rows("one")


def test_logs_to_trends_matches_trends_in_bounded_batches(shell):
    window_options = "--size 5m --slide 5m"
    chained_args = (
        "@lines @chained @chained-late --before 9000-01-01 --max-files 1 --max-age 30d"
    )
    shell.run(
        f"logs-to-trends @logs {chained_args} {window_options} --checkpoint @progress/chained"
    )
    bounded_args = "@bounded @bounded-late --max-rows 3"
    shell.run(
        f"trends @topic {bounded_args} {window_options} --checkpoint @progress/bounded"
    )
    assert len(shell.rows("chained")) == 2 and shell.rows(
        "chained-late", "topic_offset"
    ) == [(6,)]
    assert shell.rows("bounded", "payload") == shell.rows("chained", "payload")
    assert shell.rows("bounded-late") == shell.rows("chained-late")
    assert (shell.folder / "progress/bounded/job/commits/2").exists()


def test_counters_are_aggregated_and_published_to_topic(shell):
    shell.run(
        "counters-to-totals @topic @punctual @side --checkpoint @progress/routed --output @sums"
    )
    assert shell.rows("sums") == [("search", 2, 8, 0, 0)]
    shell.run(
        "counter-split @counters @rest --results @main --checkpoint @progress/main"
    )
    assert shell.rows("main", "string(payload)") == [
        (line.replace(" ", ""),) for line in LINES[-2:]
    ]


def test_redrive_republishes_repaired_events_only_once(spark, shell):
    records(spark, make_access_json(), make_access_json(trace=1), "{").write.parquet(
        f"{shell.folder}/dirty"
    )
    shell.run("validate @dirty @sorted")
    for _ in range(2):
        shell.run("redrive @sorted @retries")
    assert shell.rows("retries", "topic_offset", "dropped_keys") == [(1, ["trace"])]
    assert shell.rows("sorted/outcome=quarantine", "topic_offset") == [(1,), (2,)]


def test_load_cells_then_scan_returns_latest_version(spark, shell):
    versions = [("/a", "cf", "q", at(days=day), str(day)) for day in (0, 1)]
    table(spark, SCHEMAS["insight_cells"], versions).write.parquet(
        f"{shell.folder}/versions"
    )
    shell.run("load-cells @versions @store")
    shell.run("scan cell-store @store --output @newest")
    assert shell.rows("newest", "cell_value", "superseded") == [("1", 1)]


def test_trends_to_dashboard_end_to_end(shell, capsys):
    window_options = "--size 5m --slide 5m --delay 1s"
    shell.run(
        f"trends @topic @results @late {window_options} --checkpoint @progress/trends"
    )
    assert shell.rows("late", "topic_offset") == [(6,)]
    shell.run("dashboard @results --last 5")
    assert "|2        |4    |2024-01-01 12:05 UTC|" in capsys.readouterr().out

    shell.run("result-table @results @result-table --checkpoint @progress/result-table")
    shell.run("scan result-table @result-table --output @windows")
    assert shell.rows("windows", "endpoint", "cnt") == [("/carrinho", 1), ("/login", 3)]


def test_streams_print_to_console(spark, shell, capsys):
    table_name = f"{shell.database}.trends"
    options = "--quarantine @quarantine --echo --checkpoint @progress/sql"
    shell.run(f"sql-trends @topic {table_name} @sql-trends {options}")
    assert "/carrinho" in capsys.readouterr().out
    assert spark.table(table_name).count() == 20
    shell.run("consume @topic --checkpoint @progress/print")
    assert (shell.folder / "progress/print/commits/0").exists()


def test_sql_insert_runs_custom_streaming_query(spark, shell):
    table_name = f"{shell.database}.statuses"
    statement = """SELECT window.end, status_code, count(*) AS cnt FROM event_stream WHERE NOT fatal
        GROUP BY window(event_time, '10 minutes', '5 minutes'), status_code"""
    options = "--keep-fatal --checkpoint @progress/insert"
    shell.run(f'sql-insert @topic {table_name} @statuses "{statement}" {options}')
    expected = [
        (at(end), *status_count)
        for end in (5, 10)
        for status_count in [(200, 2), (500, 3)]
    ]
    assert collect_sorted_rows(spark.table(table_name)) == expected


@pytest.mark.parametrize(
    ("command", "options", "rows"),
    [
        ("consume @topic --output", "", 8),
        ("watermark-trends @topic", "--slide 10m", 3),
        ("counter-sums @counters", "", 1),
        ("counter-split @counters", "--delay 5s", 2),
        ("error-alerts @events", "--min-errors 3", 10),
        ("audience @events", "--slide 10m", 1),
        ("sessions @events", "--gap 30s", 2),
        ("baskets @events", "--addition /carrinho", 1),
        ("deduplicate @events", "--memory 1h", 4),
        ("rate-limit @events", "--limit 4", 2),
    ],
)
def test_append_streams_write_expected_row_count(shell, command, options, rows):
    subcommand = command.split()[0]
    shell.run(f"{command} @{subcommand} {options} --checkpoint @progress/{subcommand}")
    assert len(shell.rows(subcommand)) == rows


@pytest.mark.parametrize(
    ("kind", "options", "total"),
    [
        ("running-insights", "--checkpoint @progress/running", "requests"),
        ("category-trends", "--slide 10m --checkpoint @progress/categories", "cnt"),
        ("daily-insights", "--through 9000-01-01", "requests"),
    ],
)
def test_aggregate_tables_count_each_event_once_after_rerun(
    shell, kind, options, total
):
    for _ in range(2):
        shell.run(f"{kind} @events @{kind} {options}")
    shell.run(f"scan {kind} @{kind} --output @{kind}-rows")
    assert shell.rows(f"{kind}-rows", f"sum({total})") == [(6,)]


def test_serving_view_combines_batch_and_speed_views(shell):
    shell.run("batch-view @events @views --cutoff 2024-01-01")
    shell.run("speed-view @events @views")
    shell.run("scan serving-view @views --output @served")
    assert shell.rows("served", "sum(batch_requests)", "sum(speed_requests)") == [
        (0, 6)
    ]


def test_validation_and_archive(shell):
    shell.run("validate @topic @validated --output @reasons")
    assert shell.rows("reasons") == [
        ("accepted", None, 6),
        ("quarantine", "unknown_key", 2),
    ]
    quarantined = shell.rows("validated/outcome=quarantine", "string(payload)")
    assert quarantined == [(line,) for line in LINES[-2:]]
    shell.run("archive @topic @archive --output @manifest")
    assert shell.rows("manifest", "records", "first_offset", "last_offset") == [
        (8, 1, 8)
    ]


def test_csv_totals_and_report_commands(shell, data_root):
    csv_text = (
        "window_start,window_end,endpoint,count\r\na,b,login,1\r\na,b,login,2\r\n"
    )
    (shell.folder / "saved.csv").write_text(csv_text)
    shell.run("csv-totals @saved.csv --output @totals")
    assert shell.rows("totals", "endpoint", "total") == [("login", 3)]
    (shell.folder / "other.csv").write_text(
        "count,note,endpoint\n4,x,login\n5,,login\n"
    )
    shell.run("csv-totals @other.csv --by-header --output @other-totals")
    assert shell.rows("other-totals", "endpoint", "total") == [("login", 9)]
    shell.run(f"report dashboard_kpis {data_root}/sf0.001 --output @figures")
    assert len(shell.rows("figures")) == 1


@pytest.mark.parametrize(
    "line",
    [
        "",
        "dashboard a --last 0",
        "trends a b c --checkpoint d --size ten",
        "report a b",
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(line):
    with pytest.raises(SystemExit):
        cli.parse_args(line.split())
