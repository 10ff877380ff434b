"""Tests for the corpus operator CLI."""

from __future__ import annotations

import inspect

import pytest

from footfall.llm.__main__ import COMMANDS, parse_args, run
from tests.llm.building import collect_by_doc_id, generate_text, store


@pytest.mark.parametrize("name", COMMANDS)
def test_options_match_operator_signature(name):
    operator, options = COMMANDS[name]
    inspect.signature(operator).bind("documents", **options)


def test_command_reads_tables_and_applies_options(spark, tmp_path):
    documents = [(1, generate_text(1, 40), "en"), (2, generate_text(2), "fr")]
    data_dir = store(tmp_path, documents=documents, benchmark=[(1, generate_text(1))])
    path_args = f"{data_dir}/documents.parquet {data_dir}/out --benchmark {data_dir}/benchmark.parquet"
    run(spark, parse_args(f"contamination {path_args} --threshold 0.5".split()))
    actual = collect_by_doc_id(
        spark.read.parquet(f"{data_dir}/out"), "lang", "contaminated"
    )
    assert actual == {1: ("en", True), 2: ("fr", False)}


def test_missing_path_is_rejected_before_spark_starts():
    with pytest.raises(SystemExit):
        parse_args(["encode", "in", "out"])
