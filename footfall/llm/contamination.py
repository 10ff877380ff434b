"""Benchmark contamination detection using MinHash containment search.

Jaccard similarity cannot detect a short item in a long document, so this module uses containment:
the fraction of the item's shingles that occur in the document. The item's smallest hashes are a
uniform sample of its shingles, so the fraction of them found among the document's hashes estimates
containment at any document length.

Items are partitioned by size, in powers of two. A partition's sketches are longer than the number
of missing shingles allowed for its largest item, so there are no false negatives. Large items thus
sample only small hashes, and a document probes each partition only with hashes up to that
partition's maximum sketch hash. Candidates are then verified against the actual words.
"""

from __future__ import annotations

from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
)

from footfall.llm.batches import (
    list_array,
    lengths_to_offsets,
    chunked_udf,
    struct_array,
)
from footfall.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    sanitized_text,
    join_derived_columns,
)
from footfall.llm.words import normalize_texts, shingle_sets, split_words
from footfall.operators.joins import join_lookup
from footfall.sources.folders import materialize

# Size in bits of the bitmap (at most 16 MB) that each task uses to skip hashes not in any sketch.
# If a benchmark saturates it, more hashes reach the join but the result is the same.
FILTER_CELLS = 1 << 27

_PROBES = "array<struct<partition: int, hash: bigint>>"
_OVERLAP = "struct<found: bigint, size: bigint>"


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, non-negative shingle hashes, concatenated, and their offsets."""
    hash_sets = shingle_sets(split_words(normalize_texts(texts)), width)
    return (np.concatenate(hash_sets) >> 1).view(np.int64), lengths_to_offsets(
        [len(s) for s in hash_sets]
    )


def _build_sketches(items: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one row per item and sketch ``hash``. A document must match ``needed`` of them."""

    def max_missing(size: Column) -> Column:
        tolerance = 1 - threshold
        return floor(
            size.cast("bigint") * tolerance.numerator / tolerance.denominator
        ).cast("int")

    hashes = chunked_udf(
        lambda: lambda texts: list_array(*_shingle_hashes(texts, width)),
        "array<bigint>",
        col("item"),
    )
    size = F.size("hashes")
    return (
        items.select("item_key", hashes.alias("hashes"))
        .filter(size > 0)
        .withColumn("partition", ceil(log2(size)).cast("int"))
        .withColumn(
            "sketch", F.slice("hashes", 1, max_missing(F.pow(2, "partition")) + 2)
        )
        .withColumn("needed", F.size("sketch") - max_missing(size))
        .select("item_key", "partition", "needed", explode("sketch").alias("hash"))
    )


class _SketchPrefilter:
    """Maps a chunk of texts to the shingle hashes that may occur in each partition's sketches."""

    def __init__(self, width: int, max_hashes: pa.Table, cells: pa.Table) -> None:
        self._width = width
        self._partitions = max_hashes["partition"].to_numpy()
        self._ceilings = max_hashes["ceiling"].to_numpy()
        self._cells = np.zeros(FILTER_CELLS // 64, np.int64)
        self._cells[cells["word"].to_numpy()] = cells["bits"].to_numpy()

    def __call__(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = _shingle_hashes(texts, self._width)
        hit_indices = np.flatnonzero(
            self._cells[hashes % FILTER_CELLS >> 6] >> (hashes & 63) & 1
        )
        rows, partitions = np.nonzero(hashes[hit_indices, None] <= self._ceilings)
        probes = struct_array(
            partition=self._partitions[partitions], hash=hashes[hit_indices[rows]]
        )
        return list_array(probes, np.searchsorted(hit_indices[rows], offsets))


def _find_candidate_pairs(
    texts: DataFrame, sketches: DataFrame, width: int
) -> DataFrame:
    """Return the document-item pairs with enough sketch matches to possibly meet the threshold."""
    max_hashes = (
        sketches.groupBy("partition").agg(F.max("hash").alias("ceiling")).toArrow()
    )
    by_bitmap_word = sketches.groupBy(expr(f"hash % {FILTER_CELLS} div 64 AS word"))
    bitmap = by_bitmap_word.agg(
        expr("bit_or(shiftleft(1L, int(hash % 64))) AS bits")
    ).toArrow()
    probes = chunked_udf(
        lambda: _SketchPrefilter(width, max_hashes, bitmap), _PROBES, col("text")
    )
    doc_probes = texts.withColumn("probes", probes).select(*ROW_KEY, inline("probes"))
    hits = join_lookup(doc_probes, sketches, ["partition", "hash"])
    hit_counts = hits.groupBy(*ROW_KEY, "item_key", "needed").count()
    return hit_counts.filter("count >= needed").select(*ROW_KEY, "item_key")


def _compute_overlaps(texts: pa.Array, items: pa.Array, width: int) -> pa.Array:
    # A document's candidates are adjacent, so its shingle set is built only once.
    @lru_cache(2)
    def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.split()
        return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))

    pairs = zip(
        *(
            normalize_texts(array).cast(pa.binary()).to_pylist()
            for array in (texts, items)
        )
    )
    shingle_pairs = ((get_shingles(text), get_shingles(item)) for text, item in pairs)
    overlaps, sizes = zip(
        *((len(item & text), len(item)) for text, item in shingle_pairs)
    )
    return struct_array(
        found=pa.array(overlaps, pa.int64()), size=pa.array(sizes, pa.int64())
    )


def _find_contaminated_pairs(
    docs: DataFrame, benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is a share above 0 and up to 1")
    min_ratio = Fraction(str(threshold))
    texts = select_keyed_texts(docs)
    items = benchmark.select("item_id", sanitized_text().alias("item")).distinct()
    items = materialize(
        items.withColumn("item_key", monotonically_increasing_id()), "items"
    )
    sketches = materialize(_build_sketches(items, width, min_ratio), "item-sketches")
    candidates = materialize(
        _find_candidate_pairs(texts, sketches, width), "candidates"
    )

    pairs = join_lookup(texts, join_lookup(candidates, items, ["item_key"]), ROW_KEY)
    overlap = chunked_udf(
        lambda: partial(_compute_overlaps, width=width),
        _OVERLAP,
        col("text"),
        col("item"),
    )
    return (
        pairs.withColumn("overlap", overlap)
        .filter(
            f"overlap.found * {min_ratio.denominator} >= overlap.size * {min_ratio.numerator}"
        )
        .selectExpr(*ROW_KEY, "item_id", "overlap.found / overlap.size AS containment")
        .distinct()
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return every (``doc_id``, ``item_id``) pair whose ``containment`` is at least ``threshold``.

    ``benchmark`` has ``item_id`` and ``text``. Shingles are ``width`` consecutive words, ignoring
    case and ASCII punctuation. A shorter item matches only a document of exactly those words, and
    an item that is null or has no words matches nothing. Duplicate rows in either table produce
    one pair, and null ids are reported unchanged.
    """
    return _find_contaminated_pairs(docs, benchmark, width, threshold).drop("version")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add a ``contaminated`` flag to each document, using the matching rules of :func:`find_leaks`.

    ``n_items`` is the number of matched items, and ``containment`` is their maximum, or 0. Null and
    empty texts are never flagged, and an empty benchmark flags nothing. Duplicate rows and rows
    with a null id are flagged like any other. Columns with the same name as a result are replaced.
    """
    leaks = _find_contaminated_pairs(docs, benchmark, width, threshold)
    per_document = leaks.groupBy(*ROW_KEY).agg(
        count("*").alias("items"), F.max("containment").alias("containment")
    )
    return join_derived_columns(
        docs,
        materialize(per_document, "leaks"),
        lambda result: {
            "contaminated": result.isNotNull(),
            "n_items": coalesce(result["items"], lit(0)),
            "containment": coalesce(result["containment"], lit(0.0)),
        },
    )
