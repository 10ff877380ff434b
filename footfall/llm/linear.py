"""Sparse feature vectors and gradient descent for fitting linear models on a sample."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from footfall.llm.batches import list_array, chunked_udf, struct_array


class SparseVectors(NamedTuple):
    """A sparse COO matrix with ``count`` rows, one per text. Entries are sorted by row."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(self.rows, weights[self.columns] * self.values, self.count)

    def gradient(self, output_grads: np.ndarray, num_features: int) -> np.ndarray:
        """Backpropagate the loss gradient from each row's dot product to the weights."""
        return np.bincount(
            self.columns, output_grads[self.rows] * self.values, num_features
        )


def collect_vectors(
    sample_df: DataFrame, vectorize: Callable[[pa.Array], SparseVectors]
) -> tuple[SparseVectors, pa.Table]:
    """Vectorize a bounded sample's ``text`` on executors; collect the vectors and other columns."""

    def vectorize_batch(texts: pa.Array) -> pa.Array:
        count, rows, columns, values = vectorize(texts)
        entries = struct_array(
            column=columns.astype(np.int32), value=values.astype(np.float32)
        )
        return list_array(entries, np.searchsorted(rows, np.arange(count + 1)))

    vector = chunked_udf(
        lambda: vectorize_batch, "array<struct<column: int, value: float>>", col("text")
    )
    # Floating-point sums are order-dependent, so sort by text hash to keep the fit deterministic.
    hashed_df = sample_df.withColumn("draw", xxhash64("text"))
    table = hashed_df.withColumn("text", vector).toArrow().sort_by("draw")
    vectors = table["text"].combine_chunks()
    other_columns = table.drop_columns(["draw", "text"])
    columns, values = (field.to_numpy() for field in vectors.flatten().flatten())
    return (
        SparseVectors(
            len(vectors), vectors.value_parent_indices().to_numpy(), columns, values
        ),
        other_columns,
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    steps: int,
    rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise a loss with Adam, decaying the learning rate linearly to zero."""
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
        )
        weights = np.maximum(weights - rate * (1 - step / steps) * direction, lowest)
    return weights
