"""Tests for cross-document line deduplication."""

from __future__ import annotations

import random

import duckdb

from footfall.llm import queries
from footfall.llm.lines import drop_repeated_lines
from tests.building import collect_sorted_rows
from tests.comparing import assert_tables_equal
from tests.llm import brute_force
from tests.llm.building import collect_by_doc_id, documents

LINE = "forty code points, one of them is a 😀..."


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = connection.sql(queries.LINE_DEDUP_SQL).to_arrow_table()
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_tables_equal(queries.line_dedup(spark, data_dir).toArrow(), expected)


def test_normalises_only_ascii_case_and_whitespace(spark):
    assert len(LINE) == 40
    equivalent_lines = [LINE, LINE.upper(), f" \t{LINE}\x0b\x0c\r"]
    other_lines = [
        LINE[1:],
        f"  {LINE[1:]}  ",
        f"\xa0{LINE}",
        f"é{LINE}",
        f"É{LINE}",
        "",
        " ",
    ]
    rng = random.Random(1)
    texts = {
        n: "\n".join(rng.choices(equivalent_lines + other_lines, k=n % 7))
        for n in range(-5, 15)
    }
    actual = collect_by_doc_id(
        drop_repeated_lines(documents(spark, texts)), "text", "n_lines - n_dropped"
    )
    expected_lines = brute_force.deduplicate_lines(texts)
    assert actual == {
        doc_id: ("\n".join(lines), len(lines))
        for doc_id, lines in expected_lines.items()
    }


def test_counts_distinct_documents_and_keeps_all_occurrences_in_highest_id(spark):
    rare_line = f"rare {LINE}"
    repeated_text = f"{LINE}\n{rare_line}\n{LINE}\n{rare_line}"
    rows = [(1, repeated_text), (1, repeated_text), (1, f"x\n{LINE}")]
    rows += [(2, repeated_text), (3, repeated_text), (4, LINE), (9, repeated_text)]
    assert collect_sorted_rows(
        drop_repeated_lines(documents(spark, rows)), "doc_id", "text"
    ) == [
        *[(1, f"{rare_line}\n{rare_line}")] * 2,
        (1, "x"),
        *((doc_id, f"{rare_line}\n{rare_line}") for doc_id in (2, 3)),
        (4, ""),
        (9, repeated_text),
    ]
