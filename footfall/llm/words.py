"""Vectorized tokenization and shingle hashing for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from footfall.llm.batches import (
    binary_array,
    get_byte_buffers,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
)

_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)),
    np.uint8,
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``.

    Per-word values are computed once over the vocabulary and then looked up by ``ids``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    ]
    encoded = tokens.filter(is_word).dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace ASCII punctuation with spaces."""
    data, offsets = get_byte_buffers(pc.utf8_lower(texts))
    return binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.string())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_sequences(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine columns of hashes into one order-sensitive hash per row."""
    combined = np.uint64(0)
    for column in columns:
        combined = mix64(combined + column)
    return combined


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    raw = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def shingle_sets(words: TokenizedTexts, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``width`` words.

    A text with fewer words yields one shingle, and a text with no words yields none.
    """
    counts = words.counts
    # Zero-pad each text so that a short text still fills one shingle.
    starts = lengths_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = hash_texts(words.vocabulary)[words.ids]
    hashes = hash_sequences(
        padded[shift : starts[-1] + shift] for shift in range(width)
    )
    ends = starts[:-1] + np.maximum(counts - width + 1, counts > 0)
    sorted_hashes = (
        np.sort(hashes[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]
