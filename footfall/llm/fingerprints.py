"""Order MinHash fingerprints, whose likeness follows edit distance. Built-in functions alone.

After Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Every k-mer is
numbered by how often it has occurred before, so repeats matter. Each slot of a fingerprint selects
the few numbered k-mers that are least under its own permutation and hashes them in text order, so
moved passages matter too.

The permutations are rotations of one hash. Each is uniformly random, and one sort serves them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    get,
    greatest,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from footfall.llm.corpus import sanitized_text
from footfall.llm.expressions import count_below, let

WORDS = r"\S+"
CHARACTERS = r"(?s)."
SLOT_DIGITS = 4

# A hash in the upper half of a long and a position in the lower sort as one plain number.
_POSITION_MASK = (1 << 32) - 1


def _hash_part(packed: Column) -> Column:
    return packed.bitwiseAND(~_POSITION_MASK)


def _position_part(packed: Column) -> Column:
    return packed.bitwiseAND(_POSITION_MASK)


def _kmer_hashes(symbols: Column, k: int) -> Column:
    """The hash of each k-mer in text order. Fewer than ``k`` symbols are one k-mer."""
    starts = sequence(lit(0), greatest(size(symbols) - k, lit(0)))
    return transform(
        starts, lambda at: xxhash64(*(get(symbols, at + n) for n in range(k)))
    )


def _rank_kmers(kmers: Column) -> Column:
    """The positions of the k-mers, sorted under a hash of each k-mer and its occurrence number."""

    def numbered(by_kmer: Column) -> Column:
        def rehash(packed: Column, index: Column) -> Column:
            kmer = _hash_part(packed)
            is_repeat = get(by_kmer, index - 1) >= kmer
            occurrence = when(is_repeat, index - count_below(by_kmer, kmer)).otherwise(
                0
            )
            return _hash_part(xxhash64(kmer, occurrence)).bitwiseOR(
                _position_part(packed)
            )

        return sort_array(transform(by_kmer, rehash))

    placed = transform(kmers, lambda kmer, at: _hash_part(kmer).bitwiseOR(at))
    return let(sort_array(placed), numbered)


def _hash_slots(kmers: Column, ranked: Column, selected: int, slots: int) -> Column:
    def digits(first: Column) -> Column:
        least = (ranked[(first + n) % size(ranked)] for n in range(selected))
        positions = sort_array(
            array(*(_position_part(each).cast("int") for each in least))
        )
        in_text_order = transform(positions, lambda at: kmers[at])
        value = xxhash64(in_text_order).bitwiseAND(16**SLOT_DIGITS - 1)
        return lpad(F.hex(value), SLOT_DIGITS, "0")

    origins = lit([(slot << 64) // slots - (1 << 63) for slot in range(slots)])
    firsts = transform(origins, lambda origin: count_below(ranked, origin))
    return lower(array_join(transform(firsts, digits), ""))


def order_minhash(
    text: Column, k: int = 2, selected: int = 2, slots: int = 64, symbol: str = WORDS
) -> Column:
    """The fingerprint of a text: ``slots`` hashes of ``selected`` k-mers each, in hexadecimal.

    ``symbol`` is the regular expression for one element of a k-mer. Use ``CHARACTERS`` for scripts
    that are written without spaces. All texts without symbols, null included, share a fingerprint.
    """
    symbols = regexp_extract_all(coalesce(text, lit("")), lit(symbol), 0)
    return let(
        let(symbols, lambda each: _kmer_hashes(each, k)),
        lambda kmers: let(
            _rank_kmers(kmers),
            lambda ranked: _hash_slots(kmers, ranked, selected, slots),
        ),
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """The share of slots in which two fingerprints agree: 1 for equal texts, about 0 by chance."""

    def agreeing_share(both: Column) -> Column:
        def agrees(slot: Column) -> Column:
            at = slot * SLOT_DIGITS + 1
            length = lit(SLOT_DIGITS)
            return both[0].substr(at, length) == both[1].substr(at, length)

        slots = (octet_length(both[0]) / SLOT_DIGITS).cast("int")
        return array_size(F.filter(sequence(lit(0), slots - 1), agrees)) / slots

    return let(array(first.cast("binary"), second.cast("binary")), agreeing_share)


def fingerprint_documents(docs: DataFrame, **options: int | str) -> DataFrame:
    """Add the ``fingerprint`` of each text, with the options of :func:`order_minhash`.

    It depends on the text alone, so null ids and repeated rows need no rule. A null text is empty.
    """
    return docs.withColumn("fingerprint", order_minhash(sanitized_text(), **options))
