"""Tests for dashboard summaries and result CSV parsing. The malformed records are synthetic."""

from __future__ import annotations

import json

import pytest

from footfall.operators import dashboard
from footfall.sources.result_csv import parse_result_lines
from tests.building import at, format_iso, records, collect_sorted_rows, table


def _make_result_json(end_minute, endpoint, count):
    return json.dumps(
        {"window_end": format_iso(at(end_minute)), "endpoint": endpoint, "count": count}
    )


@pytest.mark.parametrize("unreadable", [1, 300])
def test_recent_results_skip_malformed_records_before_applying_limit(spark, unreadable):
    topic_df = records(
        spark,
        *[_make_result_json(1, "/a", 1)] * 25,
        *["{", b"{\xff}", None] * unreadable,
    )
    assert collect_sorted_rows(
        dashboard.get_recent_results(topic_df), "topic_offset"
    ) == [(n,) for n in range(5, 25)]


def test_computes_kpis_endpoint_ranking_and_recency_ranking(spark):
    results = [(1, "/a", 1), (2, "/a", 2), (2, "/b", 3), (1, "/c", "9"), (7, None, 50)]
    recent_df = dashboard.get_recent_results(
        records(spark, *(_make_result_json(*result) for result in results), "{}")
    )
    assert collect_sorted_rows(dashboard.key_figures(recent_df)) == [
        (3, 6, "2024-01-01 12:07 UTC")
    ]
    assert collect_sorted_rows(dashboard.endpoint_ranking(recent_df)) == [
        ("/a", 3, 1),
        ("/b", 3, 1),
        ("/c", 0, 3),
    ]
    ranks = collect_sorted_rows(
        dashboard.newest_first(recent_df), "topic_offset", "place"
    )
    assert ranks == list(enumerate([4, 2, 2, 4, 1, 6]))


def test_kpis_are_empty_without_valid_records(spark):
    assert dashboard.key_figures(
        dashboard.get_recent_results(records(spark, "[]"))
    ).isEmpty()


def test_recent_results_reject_zero_limit(spark):
    with pytest.raises(ValueError):
        dashboard.get_recent_results(records(spark), last=0)


def test_csv_parsing_is_strict_and_preserves_whitespace(spark):
    valid = ['a,b,"/x,""y""",+1', "a,b, /pad ,", ",,/back\\,-3", 'a,b,/q,"4"']
    skipped = [
        "window_start,window_end,endpoint,count",
        "",
        "a,b,,1",
        "a,b,/a",
        "a,b,/a,1,2",
    ]
    malformed = [
        'a,b,"/open,1',
        'a,b,"/a"x,1',
        "a,b,/a,1.0",
        "a,b,/a, 1",
        f"a,b,/a,{2**63}",
    ]
    lines_df = table(
        spark, "line_text string", [(line,) for line in valid + skipped + malformed]
    )
    expected = [(" /pad ", None), ("/back\\", -3), ("/q", 4), ('/x,"y"', 1)]
    assert (
        collect_sorted_rows(parse_result_lines(lines_df), "endpoint", "cnt") == expected
    )
