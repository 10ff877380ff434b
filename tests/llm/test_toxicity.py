"""Tests for the positive-unlabelled (PU) toxicity classifier. The insults are synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from footfall.llm import queries, toxicity
from footfall.llm.corpus import read_table
from footfall.llm.linear import SparseVectors, sigmoid
from tests.building import collect_sorted_rows
from tests.llm.building import collect_by_doc_id, documents, generate_text, store


def _generate_insults(seed):
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice(['Grumbl', 'snarf'])}{rng.randrange(999)}!" for _ in range(3)
    )


def _generate_text(seed):
    return (
        f"{generate_text(seed)} {_generate_insults(seed)}"
        if seed % 5 == 0
        else generate_text(seed)
    )


def test_unlabelled_toxic_texts_are_not_treated_as_negatives(spark):
    unlabelled_df = documents(
        spark, {seed: _generate_text(seed) for seed in range(600)}
    )
    model = toxicity.fit_toxicity(
        unlabelled_df.filter("doc_id % 25 = 0"), unlabelled_df, prior=0.2
    )
    unseen_texts = {seed: _generate_text(seed) for seed in range(600, 700)}
    unseen_texts |= {
        1000: f"{generate_text(1, 1000)} {_generate_insults(1)} {_generate_insults(2)}",
        1001: generate_text(1, 20_000),
        1002: "",
    }
    actual = collect_by_doc_id(
        toxicity.score_toxicity(documents(spark, unseen_texts), model), "is_toxic"
    )
    assert actual == {seed: seed % 5 == 0 for seed in unseen_texts}


def test_estimated_risk_stays_non_negative_when_model_can_overfit():
    def make_unique_feature_vectors(start, count):
        columns = np.column_stack(
            [np.zeros(count, int), start + np.arange(count)]
        ).ravel()
        return SparseVectors(
            count, np.arange(count).repeat(2), columns, np.ones(2 * count)
        )

    toxic = make_unique_feature_vectors(1, 20)
    unlabelled = make_unique_feature_vectors(21, 200)
    weights = toxicity.minimise_risk(toxic, unlabelled, prior=0.3, size=221)
    negative_class_risk = (
        sigmoid(unlabelled.times(weights)).mean()
        - 0.3 * sigmoid(toxic.times(weights)).mean()
    )
    assert negative_class_risk > -0.02


@pytest.mark.parametrize("prior", [0, 0.25, 1])
def test_scores_equal_prior_without_positive_examples(spark, prior):
    docs_df = documents(spark, {1: generate_text(1)})
    scored_df = toxicity.score_toxicity(
        docs_df, toxicity.fit_toxicity(docs_df.limit(0), docs_df, prior)
    )
    assert collect_by_doc_id(scored_df, "toxicity") == {1: pytest.approx(prior)}


@pytest.fixture(scope="module")
def scores(spark, data_dir):
    return queries.toxicity_scores(spark, data_dir)


def test_toxicity_query_meets_held_out_accuracy_and_auc_thresholds(
    spark, data_dir, scores
):
    held_out_df = scores.filter("held_out").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    score, predicted, toxic = map(
        np.array, zip(*collect_sorted_rows(held_out_df, "score", "predicted", "toxic"))
    )
    assert (predicted == (score >= 0.5)).all() and (predicted == toxic).mean() > 0.93
    assert (score[toxic == 1, None] > score[toxic == 0]).mean() > 0.9


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, data_dir, scores, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    docs, labels = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    modified_dir = store(
        tmp_path,
        documents=[row | {"lang": None, "source": "other"} for row in docs],
        labels=[
            row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])} for row in labels
        ],
    )
    assert collect_by_doc_id(
        queries.toxicity_scores(spark, modified_dir), "score"
    ) == pytest.approx(collect_by_doc_id(scores, "score"))
    assert all(
        flag == is_held_out(doc_id)
        for doc_id, flag in collect_by_doc_id(scores, "held_out").items()
    )
