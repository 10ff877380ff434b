"""Tests for benchmark contamination detection against a brute-force reference."""

from __future__ import annotations

import random

import pytest

from footfall.llm import contamination, queries
from footfall.llm.corpus import SCHEMAS
from tests.building import collect_sorted_rows, table
from tests.llm import brute_force
from tests.llm.building import (
    collect_by_doc_id,
    documents,
    generate_text,
    read_texts,
    generate_words,
)


@pytest.mark.parametrize(
    ("percent", "cells"), [(80, contamination.FILTER_CELLS), (50, 64)]
)
def test_detects_items_of_all_sizes_at_or_above_threshold(
    spark, monkeypatch, percent, cells
):
    monkeypatch.setattr(contamination, "FILTER_CELLS", cells)
    rng = random.Random(5)
    items = {
        count: generate_text(count, count) for count in (3, 5, 9, 14, 24, 54, 204, 1004)
    }
    texts = [items[3], f"{items[54].upper().replace(' ', ', ')}!"]
    for count in items:
        n_shingles = max(count - 4, 1)
        item_words = generate_words(count, count)
        for n_shared in {
            n_shingles,
            n_shingles * percent // 100,
            n_shingles * percent // 100 - 1,
        }:
            split_index = rng.randint(0, max(n_shared, 0))
            fragments = " ".join(item_words[split_index : n_shared + 4]), " ".join(
                item_words[: split_index + 4]
            )
            texts.append(
                f"{generate_text(7, 500)} {fragments[0]} {generate_text(8, 3000)} {fragments[1]}"
            )
    texts = dict(enumerate(texts))

    benchmark_df = table(spark, SCHEMAS["benchmark"], list(items.items()))
    leaks_df = contamination.find_leaks(
        documents(spark, texts), benchmark_df, threshold=percent / 100
    )
    expected = brute_force.leaks(texts, items, percent)
    assert collect_sorted_rows(leaks_df) == sorted(
        (*pair, containment) for pair, containment in expected.items()
    )
    assert {item_id for _, item_id in expected} == set(
        items
    ) and percent / 100 in expected.values()


def test_empty_benchmark_flags_no_documents(spark):
    docs = documents(spark, {1: generate_text(1)})
    benchmark_df = table(spark, SCHEMAS["benchmark"], [])
    flagged_df = contamination.flag_contaminated(docs, benchmark_df)
    assert collect_by_doc_id(flagged_df, "contaminated", "n_items", "containment") == {
        1: (False, 0, 0)
    }


def test_query_flags_contaminated_documents(spark, data_dir):
    texts = read_texts(data_dir)
    contaminated_ids = {
        doc_id
        for doc_id, _ in brute_force.leaks(texts, read_texts(data_dir, "benchmark"))
    }
    actual = collect_by_doc_id(
        queries.benchmark_contamination(spark, data_dir), "contaminated"
    )
    assert contaminated_ids and actual == {
        doc_id: doc_id in contaminated_ids for doc_id in texts
    }
