"""Exact token counts for every prefix of a text, using a byte-level BPE tokenizer.

A token sequence is a valid BPE encoding if and only if every adjacent pair re-encodes to itself.
So exactly one of the tokens ending at a given byte is compatible with the last token of the
preceding prefix, and ``count[end] = count[end - len(token)] + 1``. Stored counts make any budget
check or truncation a lookup. They are not monotonic: one more character can merge several tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, get, least, lit, transform, when
from tokenizers import Tokenizer

from footfall.llm.batches import (
    binary_array,
    get_byte_buffers,
    list_array,
    lengths_to_offsets,
    chunked_udf,
)
from footfall.llm.corpus import sanitized_text

# Per-task cache sizes for token pairs and for steps. A prime slot count reduces collisions.
REMEMBERED = 1 << 18
STEP_SLOTS = 2_000_003
# Words up to this many bytes are vectorized. Longer words are rare and processed one at a time.
SHORT_WORD = 64

_UNSEEN, _LETTER, _NUMBER, _SIGN, _BLANK = range(5)
# Contraction suffixes that the byte-level pre-tokenizer treats as separate words.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")


def _byte_alphabet() -> dict[int, int]:
    """Map unprintable bytes to the code points that represent them in a byte-level vocabulary."""
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {byte: 256 + index for index, byte in enumerate(unprintable)}


def _check_supported(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in options)
        or any(token[flag] for token in config["added_tokens"] for flag in flags)
    ):
        raise ValueError("prefix counts need a plain byte-level BPE tokenizer")


def _memoize(function: Callable[[int], int]) -> Callable[[np.ndarray], np.ndarray]:
    """Vectorize a function of non-negative integers, memoized in a direct-mapped cache."""
    cached_keys = np.full(STEP_SLOTS, -1)
    cached_values = np.zeros(STEP_SLOTS, np.int64)

    def apply(keys: np.ndarray) -> np.ndarray:
        slots = keys % STEP_SLOTS
        results = cached_values[slots]
        misses = np.flatnonzero(cached_keys[slots] != keys)
        if len(misses):
            new_keys, codes = np.unique(keys[misses], return_inverse=True)
            computed = np.fromiter(map(function, new_keys.tolist()), np.int64)
            results[misses] = computed[codes]
            new_slots, indices = np.unique(new_keys % STEP_SLOTS, return_index=True)
            cached_keys[new_slots], cached_values[new_slots] = (
                new_keys[indices],
                computed[indices],
            )
        return results

    return apply


class _WordTokenCounter:
    """Finds the last token of each prefix of a word by trying progressively longer suffixes.

    Every candidate is a suffix of some token, so the vocabulary bounds the number of suffix ids.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._model = tokenizer.model
        self._alphabet = _byte_alphabet()
        self._endings, self._numbers = [b""], {b"": 0}
        self._follows = lru_cache(REMEMBERED)(self._can_follow)
        self._steps = _memoize(self._step)

    def _can_follow(self, previous: bytes, token: bytes) -> bool:
        pair_text = (previous + token).decode("latin-1").translate(self._alphabet)
        lengths = [len(piece.value) for piece in self._model.tokenize(pair_text)]
        return lengths == [len(piece) for piece in (previous, token) if piece]

    def _step(self, key: int) -> int:
        """Prepend a byte to a suffix; return twice the new id, plus 1 if it can follow a token.

        ``key`` packs the preceding token's id, the suffix id (24 bits) and the byte.
        """
        suffix = bytes([key & 0xFF]) + self._endings[key >> 8 & 0xFFFFFF]
        if suffix not in self._numbers:
            self._numbers[suffix] = len(self._endings)
            self._endings.append(suffix)
        return 2 * self._numbers[suffix] + self._follows(
            self._endings[key >> 32], suffix
        )

    def count_one(self, word: bytes) -> list[int]:
        """Return the token count for each byte prefix of a word."""
        can_follow = self._follows
        last_tokens = [b""]
        counts = [0]
        for end in range(1, len(word) + 1):
            start = end - 1
            while not can_follow(last_tokens[start], token := word[start:end]):
                start -= 1
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts[1:]

    def count_all(self, words: pa.Array) -> pa.Array:
        """Return the prefix counts of each word; a vectorized :meth:`count_one`."""
        data, offsets = get_byte_buffers(words)
        lengths = np.diff(offsets)
        # Insert a sentinel before each word to represent its empty prefix.
        padded = np.insert(data, offsets[:-1], 0)
        word_starts = lengths_to_offsets(lengths + 1)[:-1]
        last_tokens = np.zeros(len(padded), np.int64)
        counts = np.zeros(len(padded), np.int32)
        active = np.flatnonzero(lengths <= SHORT_WORD)
        length = 1
        while len(active := active[lengths[active] >= length]):
            starts = ends = word_starts[active] + length
            suffix_ids = np.zeros(len(ends), np.int64)
            while len(ends):
                results = self._steps(
                    last_tokens[starts - 1] << 32 | suffix_ids << 8 | padded[starts]
                )
                last_tokens[ends], counts[ends] = results >> 1, counts[starts - 1] + 1
                pending = np.flatnonzero(results & 1 == 0)
                starts = starts[pending] - 1
                ends = ends[pending]
                suffix_ids = results[pending] >> 1
            length += 1
        counts = np.delete(counts, word_starts)
        for index in np.flatnonzero(lengths > SHORT_WORD).tolist():
            counts[offsets[index] : offsets[index + 1]] = self.count_one(
                words[index].as_py()
            )
        return list_array(counts, offsets)


class PrefixTokenCounter:
    """Maps a chunk of texts to their prefix token counts. Instantiated once per task."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._words = _WordTokenCounter(self._tokenizer)
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = map(re.escape, sorted(added, key=len, reverse=True))
        self._special = re.compile("|".join(longest_first) or "(?!)")
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify each code point via the tokenizer, so results match its Unicode version."""
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        examples = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
        for code in np.unique(
            code_points[self._classes[code_points] == _UNSEEN]
        ).tolist():
            matches = (
                kind
                for kind, char in examples.items()
                if len(split(char + chr(code))) == 1
            )
            self._classes[code] = next(matches, _BLANK)
        return self._classes[code_points]

    def _sum_words(self, text: str, is_boundary: np.ndarray) -> np.ndarray:
        """Count the tokens before each position, splitting words only at the given boundaries."""
        data = np.frombuffer(text.encode(), np.uint8)
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, byte_offsets[boundaries]).dictionary_encode()
        word_counts = self._words.count_all(words.dictionary)
        local_counts = (
            word_counts.take(words.indices).flatten().to_numpy()[byte_offsets[1:] - 1]
        )
        token_offsets = lengths_to_offsets(local_counts[boundaries[1:] - 1])[:-1]
        return np.append(
            0, local_counts + np.repeat(token_offsets, np.diff(boundaries))
        )

    def _running_counts(self, text: str, breaks: np.ndarray) -> np.ndarray:
        """Count the tokens before each position, encoding the parts between breaks separately."""
        code_points = np.frombuffer(f"{text}\n".encode("utf-32-le"), np.uint32)
        classes = self._classify(code_points)
        is_break = np.zeros(len(code_points), bool)
        is_break[breaks] = True
        # The last whitespace before a word is split from its run; a space attaches to that word.
        is_whitespace = classes == _BLANK
        precedes_word = is_whitespace & np.roll(~is_whitespace & ~is_break, -1)
        is_joined = (classes == np.roll(classes, 1)) | np.roll(
            precedes_word & (code_points == ord(" ")), 1
        )
        is_boundary = is_break | precedes_word | ~is_joined
        long_contractions = []
        for pos in np.flatnonzero(is_boundary & (code_points == ord("'"))).tolist():
            contraction = _CONTRACTION.match(text, pos)
            if contraction and not is_break[pos + 1 : contraction.end()].any():
                is_boundary[pos + 1], is_boundary[contraction.end()] = False, True
                long_contractions += [pos] * (len(contraction[0]) == 3)

        # A prefix pre-tokenizes differently if it ends mid-contraction or in a whitespace run.
        counts = self._sum_words(text, is_boundary)
        for pos in long_contractions:
            counts[pos + 2] = counts[pos] + 2
        boundaries = np.flatnonzero(is_boundary)
        run_ends = np.flatnonzero(precedes_word & np.roll(is_whitespace, 1) & ~is_break)
        run_starts = boundaries[np.searchsorted(boundaries, run_ends) - 1]
        for start, end in zip(run_starts.tolist(), (run_ends + 1).tolist()):
            counts[end] = (
                counts[start] + self._words.count_one(text[start:end].encode())[-1]
            )
        return counts

    def __call__(self, chunk: pa.Array) -> pa.Array:
        texts = chunk.to_pylist()
        offsets = lengths_to_offsets([len(text) for text in texts])
        special_spans = [
            (offset + match.start(), offset + match.end())
            for offset, text in zip(offsets.tolist(), texts)
            for match in self._special.finditer(text)
        ]
        breaks = np.array([*offsets, *(end for _, end in special_spans)])
        deltas = np.diff(self._running_counts("".join(texts), breaks))
        # A special token counts as ordinary text until its last character, then as one token.
        for start, end in special_spans:
            deltas[end - 1] = 1 - deltas[start : end - 1].sum()
        totals = lengths_to_offsets(deltas)
        counts = totals[1:] - np.repeat(totals[offsets[:-1]], np.diff(offsets))
        return list_array(counts.astype(np.int32), offsets)


def count_prefix_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``prefix_tokens``, whose n-th element is the token count of the first n code points.

    ``tokenizer_path`` is a local ``tokenizers`` JSON file. Each count matches that library's result
    for the prefix alone: no tokens are added, and a special token in the text counts as one.

    Null and empty texts get an empty array. Rows are processed independently, regardless of id, and
    an existing ``prefix_tokens`` column is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    _check_supported(json.loads(tokenizer_json))
    counts = chunked_udf(
        lambda: PrefixTokenCounter(tokenizer_json), "array<int>", sanitized_text()
    )
    return docs.withColumn("prefix_tokens", counts)


def tokens_up_to(prefix_tokens: Column, length: Column | None = None) -> Column:
    """Return the token count of the first ``length`` code points (default: the whole text)."""
    size = F.size(prefix_tokens)
    end = size if length is None else least(size, length)
    return coalesce(get(prefix_tokens, end - 1), lit(0)).cast("bigint")


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens."""
    valid_lengths = transform(
        prefix_tokens, lambda count, i: when(count <= budget, i + 1)
    )
    max_len = coalesce(array_max(valid_lengths), lit(0))
    return when(tokens_up_to(prefix_tokens) <= budget, F.size(prefix_tokens)).otherwise(
        max_len
    )
