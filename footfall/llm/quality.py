"""A text quality classifier trained with weak supervision instead of manual labels.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation uses
their agreement to estimate each function's vote distribution on good and bad texts (Dawid and
Skene, 1979), giving a posterior for every vote pattern. These soft labels train a linear classifier
on hashed words and word shapes, which also scores texts on which the labelling functions abstain.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from footfall.llm.batches import run_start_mask, chunked_udf
from footfall.llm.corpus import sample_texts, sanitized_text, with_derived_columns
from footfall.llm.linear import (
    SparseVectors,
    collect_vectors,
    minimise_with_adam,
    sigmoid,
)
from footfall.llm.words import TokenizedTexts, hash_texts, mix64, split_words
from footfall.sources.folders import materialize

NUM_FEATURES = 1 << 16
# Variance of the Gaussian prior on the weights (inverse L2 regularisation strength).
WEIGHT_VARIANCE = 30.0
ABSTAIN, BAD, GOOD = range(3)
# Ratios are unreliable below this word count, so all labelling functions abstain.
MIN_WORDS = 8

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to a in is that it for with as was on",
    "der die das und ist von zu den mit ein eine nicht",
    "le la les de des du et un une est que en",
    "el los las del y es por con para se no",
)
WORD_KINDS = {
    "plain": r"^[\pP]?\pL[\p{Ll}\p{Lo}\pM'’-]*[\pP]?$",
    "shouted": r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$",
    "symbolic": r"[#$%&*|<>=~^{}]|[!?]{2}",
    "sentence_end": r"\pL[.!?。]$",
    "function": f"^({'|'.join(' '.join(FUNCTION_WORDS).split())})$",
}


class LabellingFunction(NamedTuple):
    """A heuristic that votes when a word ratio is in either inclusive range, or else abstains."""

    share: str
    bad: tuple[float, float]
    good: tuple[float, float] | None = None


LABELLING_FUNCTIONS = (
    LabellingFunction("plain", bad=(0, 0.6), good=(0.85, 1)),
    LabellingFunction("shouted", bad=(0.4, 1)),
    LabellingFunction("symbolic", bad=(0.2, 1)),
    LabellingFunction("sentence_end", bad=(0, 0.01), good=(0.03, 0.3)),
    LabellingFunction("function", bad=(0, 0.03), good=(0.1, 0.6)),
    LabellingFunction("stuttered", bad=(0.25, 1), good=(0, 0.05)),
    LabellingFunction("commonest", bad=(0.3, 1)),
    LabellingFunction("distinct", bad=(0, 0.15), good=(0.4, 1)),
    LabellingFunction("distinct_pairs", bad=(0, 0.5), good=(0.8, 1)),
)
_PLACE_VALUES = 3 ** np.arange(len(LABELLING_FUNCTIONS))


class LabelModel(NamedTuple):
    """Class priors (bad, good) and each labelling function's vote probabilities per class."""

    priors: np.ndarray
    vote_chances: np.ndarray

    def posterior(self, vote_patterns: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given its base-3 encoded votes."""
        log_likelihoods = np.einsum(
            "blv,clv->cb", _one_hot_votes(vote_patterns), np.log(self.vote_chances)
        )
        log_joint_bad, log_joint_good = log_likelihoods + np.log(self.priors)[:, None]
        return sigmoid(log_joint_good - log_joint_bad)

    def accuracies(self) -> dict[str, float]:
        """Return each labelling function's estimated accuracy, excluding abstentions."""
        joint_bad, joint_good = self.vote_chances * self.priors[:, None, None]
        correct = joint_bad[:, BAD] + joint_good[:, GOOD]
        incorrect = joint_bad[:, GOOD] + joint_good[:, BAD]
        return dict(
            zip(
                (labeller.share for labeller in LABELLING_FUNCTIONS),
                (correct / (correct + incorrect)).tolist(),
            )
        )


class QualityModel(NamedTuple):
    """The fitted label model and classifier weights."""

    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` (must be non-null) is good; 0 if it has no words."""

        def score_batch(texts: pa.Array) -> pa.Array:
            vectors = _vectorize(texts)
            has_words = np.bincount(vectors.rows, minlength=len(texts)) > 0
            return pa.array(sigmoid(vectors.times(self.weights)) * has_words)

        return chunked_udf(lambda: score_batch, "double", text)


def _classify_words(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Flag the words that match each ``WORD_KINDS`` pattern or repeat the previous word."""
    matches = (
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in WORD_KINDS.values()
    )
    flags = (match.to_numpy(zero_copy_only=False)[words.ids] for match in matches)
    return {
        **dict(zip(WORD_KINDS, flags)),
        "stuttered": ~run_start_mask(words.rows << 32 | words.ids),
    }


def _hash_bigrams(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hash each word's value together with that of the previous word in the same text."""
    previous = np.where(run_start_mask(rows), 0, np.roll(values, 1) + 1).astype(
        np.uint64
    )
    return mix64(mix64(previous) + values.astype(np.uint64))


def _compute_word_ratios(words: TokenizedTexts) -> dict[str, np.ndarray]:
    rows, num_texts = words.rows, len(words.counts)
    counts = {
        kind: np.bincount(rows, flags, num_texts)
        for kind, flags in _classify_words(words).items()
    }
    word_keys, frequencies = np.unique(rows << 32 | words.ids, return_counts=True)
    counts["distinct"] = np.bincount(word_keys >> 32, minlength=num_texts)
    counts["commonest"] = np.zeros(num_texts, np.int64)
    np.maximum.at(counts["commonest"], word_keys >> 32, frequencies)
    bigram_hashes = _hash_bigrams(hash_texts(words.vocabulary)[words.ids], rows)
    bigram_keys = np.sort(rows << 32 | (bigram_hashes >> 32).view(np.int64))
    counts["distinct_pairs"] = np.bincount(
        bigram_keys[run_start_mask(bigram_keys)] >> 32, minlength=num_texts
    )
    return {name: count / np.maximum(words.counts, 1) for name, count in counts.items()}


def _encode_votes(texts: pa.Array) -> pa.Array:
    """Apply all labelling functions and encode each text's votes as one base-3 integer."""
    words = split_words(texts)
    ratios = _compute_word_ratios(words)
    votes = np.full((len(texts), len(LABELLING_FUNCTIONS)), ABSTAIN)
    for labeller_votes, (name, *ranges) in zip(votes.T, LABELLING_FUNCTIONS):
        for vote, (low, high) in zip((BAD, GOOD), filter(None, ranges)):
            labeller_votes[(low <= ratios[name]) & (ratios[name] <= high)] = vote
    votes[words.counts < MIN_WORDS] = ABSTAIN
    return pa.array(votes @ _PLACE_VALUES)


def _one_hot_votes(vote_patterns: np.ndarray) -> np.ndarray:
    """One-hot encode each pattern's votes. All-abstain patterns carry no signal and are zeroed."""
    return (
        np.eye(3)[vote_patterns[:, None] // _PLACE_VALUES % 3]
        * (vote_patterns > 0)[:, None, None]
    )


def fit_label_model(
    vote_patterns: np.ndarray, counts: np.ndarray, max_steps: int = 200
) -> LabelModel:
    """Fit the label model by expectation-maximisation on distinct vote patterns and their counts.

    The initial estimate halves the probability of being good for each bad vote. Pseudocounts for
    one correctly labelled text per class keep the classes separate if the corpus lacks one of them.
    """
    votes = _one_hot_votes(vote_patterns)
    pseudocounts = np.full((2, len(LABELLING_FUNCTIONS), 3), 0.1)
    pseudocounts[0, :, BAD] += 1
    for good_pseudocounts, labeller in zip(pseudocounts[1], LABELLING_FUNCTIONS):
        good_pseudocounts[GOOD if labeller.good else ABSTAIN] += 1
    prob_good = 0.5 ** votes[:, :, BAD].sum(axis=1)
    for _ in range(max_steps):
        class_counts = np.stack([1 - prob_good, prob_good]) * counts
        vote_counts = np.einsum("cb,blv->clv", class_counts, votes) + pseudocounts
        priors = (class_counts.sum(axis=1) + 1) / (counts.sum() + 2)
        model = LabelModel(priors, vote_counts / vote_counts.sum(axis=2, keepdims=True))
        prob_good, prev_prob_good = model.posterior(vote_patterns), prob_good
        if np.allclose(prob_good, prev_prob_good, rtol=0, atol=1e-9):
            break
    return model


def _vectorize(texts: pa.Array) -> SparseVectors:
    """Build a bias term and square-root frequencies of hashed words, shapes and shape bigrams."""
    words = split_words(texts)
    rows = words.rows
    kind_flags = _classify_words(words).values()
    shapes = sum(flags.astype(np.uint64) << bit for bit, flags in enumerate(kind_flags))
    word_hashes = hash_texts(words.vocabulary)[words.ids]
    feature_hashes = (word_hashes, mix64(~shapes), _hash_bigrams(shapes, rows))
    columns = [
        0,
        *(
            1 + (hashes % (NUM_FEATURES - 1)).view(np.int64)
            for hashes in feature_hashes
        ),
    ]
    entry_keys, frequencies = np.unique(
        [rows << 32 | indices for indices in columns], return_counts=True
    )
    values = np.sqrt(frequencies / words.counts[entry_keys >> 32])
    return SparseVectors(len(texts), entry_keys >> 32, entry_keys & 0xFFFFFFFF, values)


def fit_quality(docs: DataFrame, max_examples: int = 10_000) -> QualityModel:
    """Fit the label model on all rows, then train the classifier on a soft-labelled sample.

    The sample is deterministic and has at most ``max_examples`` distinct texts. If the corpus is
    empty, the model scores any text that contains words as 0.5.
    """
    vote_pattern = chunked_udf(lambda: _encode_votes, "bigint", sanitized_text()).alias(
        "ballot"
    )
    pattern_counts = (
        docs.select(vote_pattern).groupBy("ballot").count().toArrow().sort_by("ballot")
    )
    label_model = fit_label_model(
        pattern_counts["ballot"].to_numpy(), pattern_counts["count"].to_numpy()
    )

    sample_df = materialize(
        sample_texts(docs, max_examples).select("text", vote_pattern), "quality-sample"
    )
    vectors, other_columns = collect_vectors(sample_df, _vectorize)
    targets = label_model.posterior(other_columns["ballot"].to_numpy())

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = sigmoid(vectors.times(weights)) - targets
        return vectors.gradient(errors, NUM_FEATURES) + weights / WEIGHT_VARIANCE

    return QualityModel(
        label_model,
        minimise_with_adam(
            compute_gradient, np.zeros(NUM_FEATURES), steps=150, rate=0.3
        ),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality_score`` between 0 and 1, and a ``keep`` flag for scores of at least 0.5.

    Scores depend only on the text, so null ids and duplicate rows need no special handling. Text
    with no words (including null) scores 0. Existing columns with the same name as an output column
    are overwritten.
    """
    score_col = model.score(sanitized_text())
    return with_derived_columns(
        docs, score_col, lambda score: {"quality_score": score, "keep": score >= 0.5}
    )
