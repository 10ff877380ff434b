"""MinHash signatures, and groups of near duplicates against comparing all pairs."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from footfall.llm import near_duplicates, queries, tiles
from footfall.llm.minhash import band_buckets, compute_signatures
from tests.building import collect_sorted_rows, table
from tests.llm import brute_force
from tests.llm.building import (
    collect_by_doc_id,
    documents,
    generate_text,
    read_texts,
    generate_words,
)


def _generate_set_pairs(size, count):
    """Generate random set pairs with Jaccard similarity 0.8 and the given union size."""
    unions = np.random.default_rng(1).integers(0, 2**64, (count, size), np.uint64)
    return list(unions), list(unions[:, : size * 4 // 5])


@pytest.mark.parametrize("size", [5, 40, 2000])
def test_signatures_estimate_jaccard_regardless_of_empty_bins(size):
    supersets, subsets = _generate_set_pairs(size, 500)
    match_rates = (
        compute_signatures(supersets, 160) == compute_signatures(subsets, 160)
    ).mean(axis=1)
    assert (
        match_rates.mean() == pytest.approx(0.8, abs=0.01) and match_rates.std() < 0.06
    )
    assert (
        (band_buckets(supersets, 32, 5) == band_buckets(subsets, 32, 5))
        .any(axis=1)
        .all()
    )


@pytest.fixture(scope="module")
def texts():
    """Build threshold cases, a transitive chain, duplicates, borderline edits and boilerplate."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    samples = [" ".join(vocabulary[:count]) for count in (103, 83, 66)]
    samples += [
        " ".join(vocabulary[start : start + 100]) for start in range(150, 300, 8)
    ]
    samples += ["A b", " a\tB\n", "b a", "É", "é", " ", ""] + [generate_text(1)] * 60
    for _ in range(40):
        variant = generate_words(2, 100)
        for position in rng.sample(range(100), rng.randint(1, 3)):
            variant[position] = str(rng.random())
        samples.append(" ".join(variant))
    samples += [
        f"{generate_text(3, 80)} {generate_text(100 + count, count)}"
        for count in range(4, 40)
    ]
    return dict(zip(rng.sample(range(-500, 500), len(samples)), samples))


def _find_components(spark, texts):
    result_df = near_duplicates.group_near_duplicates(documents(spark, texts), width=4)
    return collect_by_doc_id(result_df, "n_shingles", "component_id")


@pytest.mark.usefixtures("everything_is_large")
def test_groups_match_brute_force(spark, texts):
    assert _find_components(spark, texts) == brute_force.find_near_duplicate_groups(
        texts, 4
    )


def test_preserves_edges_when_bucket_centre_is_dissimilar(spark, texts, monkeypatch):
    def assign_single_bucket(sets, bands, rows):
        return np.zeros((len(sets), bands), np.int64)

    monkeypatch.setattr(near_duplicates, "band_buckets", assign_single_bucket)
    monkeypatch.setattr(tiles, "SLICE_ELEMENTS", 3000)
    monkeypatch.setattr(tiles, "MANY_SLICES", 2)
    monkeypatch.setattr(tiles, "_COLUMNS_AT_ONCE", 50)
    result_df = near_duplicates.group_near_duplicates(
        documents(spark, texts), width=4, bands=1
    )
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id"
    ) == brute_force.find_near_duplicate_groups(texts, 4)


def test_compares_sets_larger_than_slice_size(spark, monkeypatch):
    monkeypatch.setattr(tiles, "SLICE_ELEMENTS", 100)
    sets = [(1, range(100)), (2, range(80)), (3, range(64)), (4, range(50))]
    neighbours = [(1, node, node, len(elements)) for node, elements in sets]
    edges_df = tiles.link_components(
        table(
            spark, "main bigint, node bigint, component bigint, size bigint", neighbours
        ),
        table(spark, "node bigint, set array<bigint>", sets),
        Fraction(4, 5),
    )
    assert collect_sorted_rows(edges_df) == [(2, 1), (3, 2)]


def test_query_keeps_lowest_doc_id_per_group(spark, data_dir):
    actual = collect_by_doc_id(
        queries.minhash_near_dedup(spark, data_dir),
        "n_shingles",
        "component_id",
        "kept",
    )
    expected = brute_force.find_near_duplicate_groups(read_texts(data_dir), 4)
    assert actual == {
        doc_id: (*row, row[1] == doc_id) for doc_id, row in expected.items()
    }
