"""Tests that Order MinHash responds to edits, reordering and repetition as defined."""

from __future__ import annotations

from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from footfall.llm.fingerprints import (
    CHARACTERS,
    fingerprint_documents,
    fingerprint_similarity,
    order_minhash,
)
from tests.building import table
from tests.llm.building import (
    collect_by_doc_id,
    documents,
    generate_text,
    generate_words,
)


def _spark_xxhash64(*values: bytes) -> int:
    """Compute Spark's ``xxhash64`` of the values as an unsigned integer."""
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value, seed)
    return seed


def _reference_fingerprint(text: str) -> str:
    """Compute a fingerprint by sorting all occurrence-indexed word bigrams for each slot."""
    symbols = [word.encode() for word in text.split()]
    kmers = [
        _spark_xxhash64(*symbols[i : i + 2]) for i in range(max(len(symbols) - 1, 1))
    ]
    counts, ranks = Counter(), []
    for kmer in (kmer >> 32 << 32 for kmer in kmers):
        occurrence_hash = _spark_xxhash64(
            kmer.to_bytes(8, "little"), counts[kmer].to_bytes(4, "little")
        )
        ranks.append(occurrence_hash >> 32)
        counts[kmer] += 1

    def compute_slot(origin: int) -> str:
        ranked = sorted(range(len(kmers)), key=lambda i: (ranks[i] - origin) % 2**32)
        selected = sorted((ranked * 2)[:2])
        return f"{_spark_xxhash64(*(kmers[i].to_bytes(8, 'little') for i in selected)) % 65536:04x}"

    return "".join(map(compute_slot, range(2**31, 2**31 + 2**32, 2**26)))


def _compute_similarities(spark, text, other_texts, **options):
    pairs_df = table(spark, "doc_id int, other string", list(enumerate(other_texts)))
    fingerprints = (
        order_minhash(column, slots=512, **options)
        for column in (lit(text), col("other"))
    )
    return [
        value
        for _, value in sorted(
            collect_by_doc_id(
                pairs_df.withColumn("x", fingerprint_similarity(*fingerprints)), "x"
            ).items()
        )
    ]


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        "",
        "one",
        "two words",
        "a b c",
        "a b " * 40,
        generate_text(1, 300) + " x y" * 100,
        "😀\té\n",
    ]
    actual = collect_by_doc_id(
        fingerprint_documents(documents(spark, enumerate(texts))), "fingerprint"
    )
    assert actual == dict(enumerate(map(_reference_fingerprint, texts)))


def test_similarity_estimates_probability_of_sharing_both_selected_kmers(spark):
    original = generate_words(1, 4000)
    replacements = generate_words(2, 4000)
    edit_counts = [0, 400, 1000, 2000, 4000]
    edited = [
        " ".join(replacements[:count] + original[count:]) for count in edit_counts
    ]
    expected = [((4000 - count) / (4000 + count)) ** 2 for count in edit_counts]
    assert _compute_similarities(spark, " ".join(original), edited) == pytest.approx(
        expected, abs=0.06
    )


def test_reordering_or_repeating_kmers_lowers_similarity(spark):
    first = generate_text(1, 2000)
    second = generate_text(2, 2000)
    text = f"{first} {second}"
    swapped_score, doubled_score = _compute_similarities(
        spark, text, [f"{second} {first}", f"{text} {text}"]
    )
    assert (swapped_score, doubled_score) == pytest.approx((1 / 2, 1 / 4), abs=0.07)


def test_character_kmers_support_scripts_without_spaces(spark):
    text = "".join(chr(0x4E00 + i * 37 % 2000) for i in range(400))
    edited_score, reversed_score = _compute_similarities(
        spark, text, [text[:200] + text[201:], text[::-1]], k=3, symbol=CHARACTERS
    )
    assert edited_score > 0.9 and reversed_score < 0.01
