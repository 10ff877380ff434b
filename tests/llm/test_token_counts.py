"""Tests that prefix token counts match the result of encoding each prefix separately."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from footfall.llm import queries, token_counts
from footfall.llm.token_counts import (
    PrefixTokenCounter,
    count_prefix_tokens,
    longest_prefix,
    tokens_up_to,
)
from tests.llm.building import collect_by_doc_id, documents, generate_text, read_texts

EDGE_CASE_FRAGMENTS = [*"  \n\t\xa0\x1c\x85''", "s", "ll", "re", "v", "the", "ing"]
EDGE_CASE_FRAGMENTS += [
    "7",
    "²",
    ".",
    "!",
    "é",
    "漢",
    "😀",
    "\0",
    "<|endoftext|>",
    "<|",
    "endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def counter(tokenizer):
    return PrefixTokenCounter(tokenizer.to_str())


def _count_prefix_tokens(tokenizer, text):
    return [len(tokenizer.encode(text[:end])) for end in range(1, len(text) + 1)]


@settings(deadline=None, database=None, max_examples=400)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
@example(
    texts=[
        "we'll've",
        "'",
        "s",
        "a  \n\n b \n",
        " x",
        "",
        "aaaaaaaaaaaaaaaaaaaaa",
        "-" * 200,
    ]
)
def test_counts_match_encoding_each_prefix_separately(tokenizer, counter, texts):
    assert counter(pa.array(texts)).to_pylist() == [
        _count_prefix_tokens(tokenizer, text) for text in texts
    ]


def test_counts_handle_slot_collisions_and_short_word_boundary(tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "STEP_SLOTS", 7)
    boundary_lengths = range(token_counts.SHORT_WORD - 1, token_counts.SHORT_WORD + 2)
    texts = [
        generate_text(1),
        *(("nationalization" * 9)[:length] for length in boundary_lengths),
    ]
    counter = PrefixTokenCounter(tokenizer.to_str())
    expected = [_count_prefix_tokens(tokenizer, t) for t in texts]
    assert [counter(pa.array(texts)).to_pylist() for _ in range(2)] == [
        expected,
        expected,
    ]


def test_token_budget_lookups_use_stored_prefix_counts(spark, tokenizer):
    texts = {
        1: "a internationalization of it",
        2: generate_text(1),
        3: "short",
        4: "漢漢漢",
        5: "",
    }
    counts_df = count_prefix_tokens(
        documents(spark, texts), queries.tokenizer_path(queries.BYTE_TOKENIZER)
    )
    counts_col = col("prefix_tokens")
    lookup_cols = {
        "fits": longest_prefix(counts_col, 2),
        "head": tokens_up_to(counts_col, lit(9)),
    }
    actual = collect_by_doc_id(counts_df.withColumns(lookup_cols), *lookup_cols)
    for doc_id, text in texts.items():
        ends_within_budget = [
            end
            for end, count in enumerate(_count_prefix_tokens(tokenizer, text), 1)
            if count <= 2
        ]
        assert actual[doc_id] == (
            max(ends_within_budget, default=0),
            len(tokenizer.encode(text[:9])),
        )
    assert (
        max(_count_prefix_tokens(tokenizer, texts[1][: actual[1][0]])) > 2
    ), "a shorter prefix should not fit"


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_prefix_tokens(
            documents(spark, {}), queries.tokenizer_path("word_bpe_49k.json")
        )


def test_token_counts_query_matches_tokenizers_library(spark, data_dir, tokenizer):
    texts = read_texts(data_dir)
    counts = map(len, tokenizer.encode_batch_fast(list(texts.values())))
    assert collect_by_doc_id(
        queries.token_counts(spark, data_dir), "n_bytes", "n_tokens", "over_limit"
    ) == {
        doc_id: (len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in zip(texts, counts)
    }
