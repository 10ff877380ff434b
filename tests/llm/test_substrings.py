"""Tests for suffix sorting and deduplication of passages that appear in an earlier document."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import minimizers, queries, substrings
from footfall.llm.batches import lengths_to_offsets
from footfall.llm.suffix_sort import sort_suffixes
from tests.llm import brute_force
from tests.llm.building import collect_by_doc_id, documents, generate_text, read_texts

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a" * 21, b"ab" * 9, b"\0", b"\xff", b"c"])
).map(b"".join)


def _assert_matches_brute_force(spark, texts, length):
    result_df = substrings.remove_repeated_passages(documents(spark, texts), length)
    actual = {
        doc_id: (retained, [(span["start"], span["end"]) for span in spans])
        for doc_id, (retained, spans) in collect_by_doc_id(
            result_df, "kept", "removed"
        ).items()
    }
    assert actual == brute_force.remove_repeated_spans(texts, length)
    return actual


@settings(deadline=None, database=None)
@given(REPETITIVE_BYTES, st.integers(1, 60))
def test_sorts_suffixes_and_flags_first_occurrences(data, depth):
    starts = np.arange(len(data) - depth + 1)
    order, is_first = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    suffixes = [data[pos : pos + depth] for pos in starts[order]]
    assert sorted(order) == list(starts) and suffixes == sorted(suffixes)
    assert list(is_first) == [
        curr != prev for curr, prev in zip(suffixes, [None, *suffixes])
    ]


@settings(deadline=None, database=None)
@given(st.lists(REPETITIVE_BYTES, min_size=1), st.integers(1, 60))
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(texts, length):
    data = np.frombuffer(b"".join(texts), np.uint8)
    runs = minimizers.window_runs(
        data, lengths_to_offsets([len(text) for text in texts]), length
    )
    windows = [
        (row, start + n, anchor)
        for row, start, count, anchor in zip(*runs)
        for n in range(count)
    ]
    expected = [
        (row, pos)
        for row, text in enumerate(texts)
        for pos in range(len(text) - length + 1)
    ]
    assert [window[:2] for window in windows] == expected
    anchors = {(texts[row][pos : pos + length], anchor) for row, pos, anchor in windows}
    assert len(anchors) == len(dict(anchors))


def test_removed_span_boundaries(spark):
    passage = "".join(map(chr, range(48, 108)))
    texts = {
        -1: f"{passage} {passage}",
        2: f"!{passage[:49]}!",
        3: f"~{passage[:50]}~",
        4: passage[:50] + passage[10:],
        5: "~" * 30,
        6: "~" * 30,
        7: "~" * 60,
        8: "é" * 25 + "ä",
        9: "é" * 25 + "ö",
    }
    actual = _assert_matches_brute_force(spark, texts, 50)
    removed = {doc_id: spans for doc_id, (_, spans) in actual.items() if spans}
    assert removed == {3: [(1, 51)], 4: [(0, 100)], 9: [(0, 51)]}


@pytest.mark.parametrize(("length", "crowded"), [(50, 2), (50, 0), (7, 2)])
def test_deduplicates_identical_documents_and_phrase_in_varied_contexts(
    spark, monkeypatch, length, crowded
):
    monkeypatch.setattr(substrings, "CROWDED", crowded)
    rng = random.Random(3)
    blocks = [generate_text(seed, 4) for seed in range(12)] + ["a" * 70, "\0" * 30]
    texts = {
        n: f" {generate_text(99, 5)} ".join(rng.choices(blocks, k=n % 9))
        for n in range(300)
    }
    _assert_matches_brute_force(
        spark, texts | dict.fromkeys(range(300, 450), generate_text(50)), length
    )


def test_dedup_query_counts_and_hashes_match_brute_force(spark, data_dir):
    texts = read_texts(data_dir)
    result_df = queries.suffix_array_dedup(spark, data_dir)
    assert collect_by_doc_id(
        result_df, "n_bytes", "n_bytes - n_removed", "n_spans", "kept_sha256"
    ) == {
        doc_id: (
            len(texts[doc_id].encode()),
            len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (retained, spans) in brute_force.remove_repeated_spans(
            texts
        ).items()
    }
