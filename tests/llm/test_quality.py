"""Tests for the label model on simulated votes and the quality scorer on held-out labels."""

from __future__ import annotations

import numpy as np
import pytest

from footfall.llm import quality, queries
from footfall.llm.corpus import read_table, sample_texts
from tests.building import collect_sorted_rows
from tests.llm.building import (
    collect_by_doc_id,
    documents,
    generate_text,
    generate_words,
)


def test_expectation_maximisation_recovers_simulated_labeller_accuracies():
    rng = np.random.default_rng(7)
    num_labellers = len(quality.LABELLING_FUNCTIONS)
    accuracies = np.linspace(0.6, 0.95, num_labellers)
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, num_labellers)) < accuracies
    votes = np.where(is_correct == is_good, quality.GOOD, quality.BAD)
    votes[rng.random(votes.shape) < 0.4] = quality.ABSTAIN
    encoded_votes = votes @ 3 ** np.arange(num_labellers)

    model = quality.fit_label_model(*np.unique(encoded_votes, return_counts=True))
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)
    assert model.priors == pytest.approx([0.3, 0.7], abs=0.02)
    majority = (votes == quality.GOOD).sum(axis=1) >= (votes == quality.BAD).sum(axis=1)
    posterior = model.posterior(encoded_votes) >= 0.5
    assert (posterior == is_good[:, 0]).mean() > (majority == is_good[:, 0]).mean()


def test_quality_model_generalises_to_unseen_texts(spark):
    def make_corpus(seeds):
        """Build a corpus of clean texts (non-negative IDs) and corrupted texts (negative IDs)."""
        corruptions = [
            lambda words: "!! ".join(words).upper(),
            " | ".join,
            lambda words: " ".join(word for word in words[:6] for _ in range(10)),
        ]
        corrupted = {
            -seed: corruptions[seed % 3](generate_words(seed, 60))
            for seed in seeds[::5]
        }
        return documents(
            spark, corrupted | {seed: generate_text(seed) for seed in seeds}
        )

    model = quality.fit_quality(make_corpus(range(1, 200)), max_examples=150)
    keep_flags = collect_by_doc_id(
        quality.score_quality(make_corpus(range(200, 300)), model), "keep"
    )
    assert keep_flags == {doc_id: doc_id > 0 for doc_id in keep_flags}


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark, {doc_id: generate_text(doc_id % 50, 3) for doc_id in range(200)}
    )
    sample = collect_sorted_rows(sample_texts(docs_df, 20))
    assert len(set(sample)) == len(sample) == 20
    assert sample == collect_sorted_rows(sample_texts(docs_df.repartition(5), 20))


def test_quality_query_agrees_with_stored_labels(spark, data_dir):
    scored_df = queries.quality_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    (_, bad_keep_rate), (_, good_keep_rate) = collect_sorted_rows(
        scored_df.selectExpr("quality", "int(keep)").groupBy("quality").avg("keep")
    )
    assert bad_keep_rate < 0.05 and good_keep_rate > 0.99
