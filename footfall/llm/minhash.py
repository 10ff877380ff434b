"""One-permutation MinHash signatures and locality-sensitive hashing (LSH) bands."""

from __future__ import annotations

import itertools

import numpy as np

from footfall.llm.words import hash_sequences, mix64

_EMPTY_BIN = np.iinfo(np.uint64).max


def compute_signatures(hash_sets: list[np.ndarray], num_bins: int) -> np.ndarray:
    """Compute a MinHash signature of ``num_bins`` values for each set of hashes.

    Two signatures match in a given bin with probability equal to the sets' Jaccard similarity.
    Each hash is assigned to one bin, which stores its minimum. An empty bin probes its own fixed
    random sequence of bins and copies the first non-empty one (Shrivastava, "Optimal Densification
    for Fast and Accurate Minwise Hashing", 2017). The bins of an empty set remain empty.
    """
    sizes = np.array([len(hash_set) for hash_set in hash_sets])
    hashes = np.concatenate(hash_sets)
    min_hashes = np.full(len(hash_sets) * num_bins, _EMPTY_BIN)
    row_starts = np.repeat(np.arange(len(hash_sets)) * num_bins, sizes)
    np.minimum.at(min_hashes, row_starts + (hashes % num_bins).astype(np.int64), hashes)

    signatures = min_hashes.copy()
    bin_ids = np.arange(num_bins, dtype=np.uint64)
    empty_indices = np.flatnonzero(
        (min_hashes == _EMPTY_BIN) & np.repeat(sizes > 0, num_bins)
    )
    for attempt in itertools.count(1):
        if not len(empty_indices):
            return signatures.reshape(-1, num_bins)
        probe_offsets = (mix64(bin_ids + attempt * num_bins) % num_bins - bin_ids).view(
            np.int64
        )
        signatures[empty_indices] = min_hashes[
            empty_indices + probe_offsets[empty_indices % num_bins]
        ]
        empty_indices = empty_indices[signatures[empty_indices] == _EMPTY_BIN]


def band_buckets(hash_sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """Return ``bands`` LSH bucket ids per set, each a hash of ``rows`` signature values."""
    banded_signatures = compute_signatures(hash_sets, bands * rows).reshape(
        len(hash_sets), bands, rows
    )
    band_ids = np.arange(bands, dtype=np.uint64)
    return hash_sequences([band_ids, *banded_signatures.transpose(2, 0, 1)]).view(
        np.int64
    )
