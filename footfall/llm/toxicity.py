"""Toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators confirm toxic texts, but there are no confirmed negatives. The negative-class risk is
estimated as the loss on unlabelled texts minus the prior-weighted contribution of the positives
among them. A negative estimate indicates overfitting, so the gradient step is reversed (Kiryo et
al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The selected features, ``cues``, are hashed words and word prefixes that are significantly more
frequent in toxic texts. Counts are not normalised by length, so a long text does not dilute an
insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, log, xxhash64

from footfall.llm.batches import (
    get_byte_buffers,
    run_start_mask,
    iter_chunks,
    chunked_udf,
    concat_ranges,
)
from footfall.llm.corpus import sample_texts, sanitized_text, with_derived_columns
from footfall.llm.linear import (
    SparseVectors,
    collect_vectors,
    minimise_with_adam,
    sigmoid,
)
from footfall.llm.words import (
    TokenizedTexts,
    normalize_texts,
    hash_texts,
    mix64,
    split_words,
)
from footfall.sources.folders import materialize

STEM_BYTES = range(3, 8)
# Minimum log-likelihood ratio to select a feature; about 1 in 1,000 reach it by chance.
MIN_EVIDENCE = 5.0
# L1 regularisation strength, relative to the loss of one positive example.
PENALTY = 0.02

# The bias and the text-length weight precede the feature weights.
_FIXED_WEIGHTS = 2


class ToxicityModel(NamedTuple):
    """A linear model holding the sorted hashes of the selected features and the fitted weights."""

    cues: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the estimated probability that a text is toxic. The text must not be null."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(_vectorize(texts, self.cues).times(self.weights)))

        return chunked_udf(lambda: score_batch, "double", text)


def _extract_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word ids and feature hashes for each word and its prefixes."""
    data, offsets = get_byte_buffers(vocabulary)
    padded = np.append(data, np.zeros(8, np.uint8))
    leading_bytes = np.ndarray(len(data), "<u8", padded, strides=1)[offsets[:-1]]
    prefix_hashes = (
        mix64(leading_bytes & np.uint64(256**length - 1)) for length in STEM_BYTES
    )
    hashes = np.column_stack([hash_texts(vocabulary), *prefix_hashes])
    is_valid = np.diff(offsets)[:, None] >= [0, *STEM_BYTES]
    return np.nonzero(is_valid)[0], hashes[is_valid].view(np.int64)


def _distinct_words(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, word id) pairs as parallel arrays."""
    pairs = np.sort(words.rows << 32 | words.ids)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(normalize_texts(chunk["text"]))
        feature_word_ids, hashes = _extract_features(words.vocabulary)
        features, inverse = np.unique(hashes, return_inverse=True)
        counts = np.bincount(
            inverse, np.bincount(_distinct_words(words)[1])[feature_word_ids]
        )
        yield pa.record_batch({"feature": features, "uses": counts.astype(np.int64)})


def _select_features(
    toxic: DataFrame, unlabelled: DataFrame, prior: float
) -> np.ndarray:
    """Return the sorted hashes of features significantly overrepresented in toxic texts."""
    toxic_counts, unlabelled_counts = (
        texts.mapInArrow(_count_features, "feature bigint, uses bigint")
        for texts in (toxic, unlabelled)
    )
    combined = toxic_counts.selectExpr(
        "feature", "uses AS toxic", "0 AS unlabelled"
    ).union(unlabelled_counts.selectExpr("feature", "0", "uses"))
    sums = [F.sum(name).alias(name) for name in ("toxic", "unlabelled")]
    counts = materialize(combined.groupBy("feature").agg(*sums), "feature-counts")
    toxic_total, unlabelled_total = counts.agg(*sums).first()
    observed = F.col("toxic")
    expected = (F.col("unlabelled") + 1) * (
        (toxic_total or 1) / (unlabelled_total or 1)
    )
    llr = observed * log(observed / expected) - observed + expected
    # A feature exclusive to toxic texts has a lift of 1 / prior. Require half that on a log scale.
    selected = counts.filter(
        (llr >= MIN_EVIDENCE) & (observed * prior**0.5 >= expected)
    )
    return np.sort(selected.select("feature").toArrow()["feature"].to_numpy())


def _vectorize(texts: pa.Array, cues: np.ndarray) -> SparseVectors:
    words = split_words(normalize_texts(texts))
    feature_word_ids, hashes = _extract_features(words.vocabulary)
    indices = np.searchsorted(cues, hashes)
    is_selected = (np.append(cues, 0)[indices] == hashes) & (indices < len(cues))
    n_features = np.bincount(
        feature_word_ids[is_selected], minlength=len(words.vocabulary)
    )
    rows, ids = _distinct_words(words)
    columns = indices[is_selected][
        concat_ranges((np.cumsum(n_features) - n_features)[ids], n_features[ids])
    ]

    row_keys = np.arange(len(texts)) << 32
    feature_keys = np.repeat(rows, n_features[ids]) << 32 | columns + _FIXED_WEIGHTS
    keys, counts = np.unique(
        np.concatenate([row_keys, row_keys + 1, feature_keys]), return_counts=True
    )
    values = np.sqrt(counts)
    # Any word can match a feature by chance, so a negative length term lets the model compensate.
    values[keys & 0xFFFFFFFF == 1] = np.bincount(rows, minlength=len(texts)) / -1000
    return SparseVectors(len(texts), keys >> 32, keys & 0xFFFFFFFF, values)


def minimise_risk(
    toxic: SparseVectors, unlabelled: SparseVectors, prior: float, size: int
) -> np.ndarray:
    """Fit weights minimising non-negative PU risk (sigmoid loss). Only the bias may be negative."""
    is_bias = np.arange(size) == 0
    penalty = np.where(is_bias, 0, PENALTY * prior / toxic.count)

    def mean_score_and_grad(
        texts: SparseVectors, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = sigmoid(texts.times(weights))
        return scores.mean(), texts.gradient(scores * (1 - scores) / texts.count, size)

    def gradient(weights: np.ndarray) -> np.ndarray:
        pos_mean, pos_grad = mean_score_and_grad(toxic, weights)
        unlabelled_mean, unlabelled_grad = mean_score_and_grad(unlabelled, weights)
        neg_risk = unlabelled_mean - prior * pos_mean
        neg_grad = unlabelled_grad - prior * pos_grad
        return penalty + (neg_grad - prior * pos_grad if neg_risk >= 0 else -neg_grad)

    init_weights = np.where(is_bias, np.log(prior / (1 - prior)), 0)
    return minimise_with_adam(
        gradient,
        init_weights,
        steps=500,
        rate=0.2,
        lowest=np.where(is_bias, -np.inf, 0),
    )


def fit_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_toxic: int = 10_000,
    max_unlabelled: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the ``text`` columns of the toxic and unlabelled DataFrames.

    ``prior`` is the fraction of unlabelled texts that are toxic. Training uses deterministic
    samples of at most ``max_toxic`` and ``max_unlabelled`` distinct texts. If either input is
    empty, or the prior is 0 or 1, the model predicts the prior for every text.
    """
    toxic = materialize(sample_texts(toxic, max_toxic), "toxic-sample")
    unlabelled = materialize(
        sample_texts(unlabelled, max_unlabelled), "unlabelled-sample"
    )
    if not 0 < prior < 1 or toxic.isEmpty() or unlabelled.isEmpty():
        odds = (prior + 1e-300) / (1 - prior + 1e-300)
        return ToxicityModel(np.zeros(0, np.int64), np.array([np.log(odds), 0]))
    cues = _select_features(toxic, unlabelled, prior)
    vectorize = partial(_vectorize, cues=cues)
    vectors = [collect_vectors(sample, vectorize)[0] for sample in (toxic, unlabelled)]
    return ToxicityModel(
        cues, minimise_risk(*vectors, prior, _FIXED_WEIGHTS + len(cues))
    )


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic: int = 10_000,
    max_unlabelled: int = 20_000,
) -> ToxicityModel:
    """Fit a model from ``toxic`` labels (0 or 1) on a random subset of the documents.

    Documents labelled 1 are the positives, and the full corpus is the unlabelled set. Labels of 0
    are used only to estimate the prior. Null labels and null ids are ignored, and a document with
    multiple labels is toxic if any of them is 1.
    """
    doc_labels = labels.dropna(subset="toxic").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    prior = doc_labels.agg(avg("toxic")).first()[0] or 0.0
    toxic_ids = (
        doc_labels.filter("toxic = 1").select("doc_id").orderBy(xxhash64("doc_id"))
    )
    toxic = docs.join(broadcast(toxic_ids.limit(max_toxic)), "doc_id", "left_semi")
    return fit_toxicity(toxic, docs, prior, max_toxic, max_unlabelled)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and an ``is_toxic`` flag for scores of 0.5 or more.

    The score depends only on the text, so null ids and duplicate rows need no special handling.
    Null or empty texts are scored as having no matching features. Existing columns with the same
    names are overwritten.
    """
    score = model.score(sanitized_text())
    return with_derived_columns(
        docs, score, lambda col: {"toxicity": col, "is_toxic": col >= 0.5}
    )
