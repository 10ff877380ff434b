"""Tests for each operator's handling of nulls, duplicates, long texts and column name conflicts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from footfall.llm.contamination import flag_contaminated
from footfall.llm.corpus import SCHEMAS
from footfall.llm.credentials import find_secrets
from footfall.llm.fingerprints import fingerprint_documents
from footfall.llm.lines import drop_repeated_lines
from footfall.llm.near_duplicates import group_near_duplicates
from footfall.llm.pieces import encode_pieces
from footfall.llm.quality import fit_quality, score_quality
from footfall.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_path
from footfall.llm.substrings import remove_repeated_passages
from footfall.llm.token_counts import count_prefix_tokens
from footfall.llm.toxicity import fit_from_labels, score_toxicity
from tests.building import collect_sorted_rows, table
from tests.llm.building import generate_text

# This password is fake test data.
SHARED_LINE = f"{generate_text(1)} password=letmein"
LONG_TEXT = f"{generate_text(2, 170_000)}\n{SHARED_LINE}"
ROWS = [
    (1, SHARED_LINE),
    (1, SHARED_LINE),
    (2, LONG_TEXT),
    (None, SHARED_LINE),
    (3, None),
    (4, ""),
    (None, None),
]
CONFLICTING_COLUMNS = (
    "version position line_hash salt keeper node component size key row bucket runs spans start end"
    " rank kind hash item ballot draw n_lines n_dropped fingerprint secrets kept removed n_shingles"
    " component_id prefix_tokens token_ids parity round_trip contaminated n_items containment"
    " quality_score keep toxic toxicity is_toxic _value _version _found"
).split()


def _run_contamination_check(docs):
    items = [
        (7, generate_text(1)),
        (7, generate_text(1)),
        (8, None),
        (9, ""),
        (None, generate_text(1, 20)),
    ]
    return flag_contaminated(
        docs, table(docs.sparkSession, SCHEMAS["benchmark"], items)
    )


def _run_toxicity_scoring(docs):
    label_rows = [
        (1, None, 0),
        (1, None, 0),
        (2, 1, None),
        (None, 1, 1),
        (3, 1, 1),
        (99, 1, 1),
    ]
    labels_df = table(docs.sparkSession, SCHEMAS["labels"], label_rows)
    return score_toxicity(docs, fit_from_labels(docs, labels_df))


# Each case is (operator, SQL expression over its output, expected value for each input row).
CASES = {
    "lines": (
        lambda docs: drop_repeated_lines(docs, min_documents=2),
        "array(n_lines, n_dropped, length(text))",
        [[1, 1, 0]] * 2
        + [[2, 0, len(LONG_TEXT)], [1, 0, len(SHARED_LINE)]]
        + [[1, 0, 0]] * 3,
    ),
    "quality": (
        lambda docs: score_quality(docs, fit_quality(docs)),
        "keep",
        [True] * 4 + [False] * 3,
    ),
    "tokens": (
        lambda docs: count_prefix_tokens(docs, tokenizer_path(BYTE_TOKENIZER)),
        "size(prefix_tokens)",
        [len(text or "") for _, text in ROWS],
    ),
    "fingerprints": (
        fingerprint_documents,
        "count(*) OVER (PARTITION BY fingerprint)",
        [3, 3, 1, 3, 3, 3, 3],
    ),
    "passages": (
        remove_repeated_passages,
        "nvl(octet_length(text), 0) - octet_length(kept)",
        [0, 0, len(SHARED_LINE.encode()), 0, 0, 0, 0],
    ),
    "pieces": (
        lambda docs: encode_pieces(docs, tokenizer_path(PIECE_MODEL)),
        "array(parity AND round_trip, size(token_ids) > 0)",
        [[True, True]] * 4 + [[True, False]] * 3,
    ),
    "near duplicates": (
        group_near_duplicates,
        "array(component_id, int(kept), int(n_shingles > 0))",
        [[doc_id, 1, int(bool(text))] for doc_id, text in ROWS],
    ),
    "toxicity": (
        _run_toxicity_scoring,
        "toxicity BETWEEN 0 AND 1 AND is_toxic = (toxicity >= 0.5)",
        [True] * 7,
    ),
    "contamination": (_run_contamination_check, "n_items", [2, 2, 2, 2, 0, 0, 0]),
    "secrets": (
        find_secrets,
        "secrets.end",
        [[len(text)] if text else [] for _, text in ROWS],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    """Run the operators concurrently on edge-case and empty inputs, and yield their futures."""

    def run_case(name, rows):
        indexed_rows = [(index, *row) for index, row in enumerate(rows)]
        docs = table(spark, "number int, doc_id bigint, text string", indexed_rows)
        operator, result_expr, _ = CASES[name]
        conflicting_df = docs.withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, lit(None).cast("string"))
        )
        return collect_sorted_rows(
            operator(conflicting_df), "number", f"{result_expr} AS result"
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: [pool.submit(run_case, name, rows) for rows in (ROWS, [])]
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_edge_case_rows_return_expected_results(outcomes, name):
    assert outcomes[name][0].result() == list(enumerate(CASES[name][2]))


@pytest.mark.parametrize("name", CASES)
def test_empty_input_returns_empty_result(outcomes, name):
    assert outcomes[name][1].result() == []
