"""End-to-end pipeline tests on a corpus seeded with known cases. The toxic terms are made up."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from footfall.llm.corpus import DOCUMENT_COLUMNS
from footfall.llm.pieces import decode_pieces
from footfall.llm.queries import PIECE_MODEL, tokenizer_path
from tests.building import collect_sorted_rows
from tests.llm.building import generate_text, store

FOOTER = "Subscribe to our newsletter for more of these stories."
CLEAN_DOCS = {doc_id: generate_text(doc_id, 120) for doc_id in range(100)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id)} snarfhead, grumblewit"
    for doc_id in range(100, 130)
}
DOCS_WITH_FOOTER = {
    doc_id: f"{generate_text(doc_id)}\n{FOOTER}" for doc_id in range(200, 205)
}
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[1],
    301: CLEAN_DOCS[2] + " end",
    302: generate_text(200),
    303: TOXIC_DOCS[100].rsplit(" ", 2)[0],
}
CONTAMINATED_DOCS = {
    400: f"{generate_text(400)} {generate_text(999, 20)} {generate_text(401)}"
}
EDGE_CASE_ROWS = [(500, None), (501, ""), (None, CLEAN_DOCS[3]), (4, CLEAN_DOCS[4])]


@pytest.fixture(scope="module")
def passage(spark, tmp_path_factory):
    """Run the pipeline and return each stage's input rows along with the final result."""
    rows = [
        *(
            CLEAN_DOCS
            | TOXIC_DOCS
            | DOCS_WITH_FOOTER
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
        ).items(),
        *EDGE_CASE_ROWS,
    ]
    data_dir = store(
        tmp_path_factory.mktemp("corpus"),
        documents=[(doc_id, text, None, None, None) for doc_id, text in rows],
        labels=[
            (doc_id, None, int(doc_id in TOXIC_DOCS)) for doc_id in range(0, 130, 2)
        ],
        benchmark=[(1, generate_text(999, 20))],
    )
    stage_inputs = {}

    def instrument_stage(name, stage):
        def run_stage(spark, docs, sf_dir):
            assert tuple(docs.columns) == DOCUMENT_COLUMNS
            stage_inputs[name] = collect_sorted_rows(docs, "doc_id", "text", "n_chars")
            conflicting_columns = dict.fromkeys(
                ["is_toxic", "kept", "contaminated", "token_ids"], lit(True)
            )
            return stage(spark, docs.withColumns(conflicting_columns), sf_dir)

        return name, run_stage

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [instrument_stage(*stage) for stage in corpus_pipeline.STAGES],
        )
        return stage_inputs, corpus_pipeline.run(spark, data_dir)


def _get_dropped_ids(pipeline_run, stage, next_stage):
    input_ids, output_ids = (
        {row[0] for row in pipeline_run[0][name]} for name in (stage, next_stage)
    )
    return input_ids - output_ids


def test_drops_labelled_and_unlabelled_toxic_documents(passage):
    assert _get_dropped_ids(passage, "toxicity", "line_dedup") == set(TOXIC_DOCS)


def test_keeps_repeated_line_only_in_last_document(passage):
    rows = passage[0]["minhash_near_dedup"]
    assert [doc_id for doc_id, text, _ in rows if FOOTER in text] == [204]
    assert all(length == len(text) for _, text, length in rows)
    assert len(rows) == len(passage[0]["line_dedup"])


def test_near_deduplication_uses_output_of_earlier_stages(passage):
    assert _get_dropped_ids(
        passage, "minhash_near_dedup", "benchmark_decontamination"
    ) == {300, 301, 302}
    assert [row[0] for row in passage[0]["benchmark_decontamination"]].count(4) == 1


def test_drops_contaminated_documents(passage):
    assert _get_dropped_ids(
        passage, "benchmark_decontamination", "sentencepiece"
    ) == set(CONTAMINATED_DOCS)


def test_output_decodes_to_retained_documents(passage):
    stage_inputs, result_df = passage
    decoded_df = decode_pieces(
        result_df.filter("parity AND round_trip"), tokenizer_path(PIECE_MODEL)
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == [
        row[:2] for row in stage_inputs["sentencepiece"]
    ]


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, store(tmp_path)).isEmpty()
