"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Collapse documents with identical shingle sets into one *node*, so exact duplicates add no work.
2. Assign nodes to MinHash LSH buckets. Each bucket yields a star of candidate edges from its centre
   to every other member, so it never has more edges than members.
3. Verify the candidates against the full shingle sets and compute connected components.
4. Two members can match each other without matching the centre. For buckets that still span several
   components, prune members that cannot link to another component using an exact bound, and compare
   the rest across components in ``tiles``. No matching pair that shares a bucket is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    size,
    struct,
    when,
)

from footfall.functions.aggregates import pushdown_barrier_sql, aliased_columns
from footfall.llm.batches import (
    list_array,
    lengths_to_offsets,
    chunked_udf,
    struct_array,
)
from footfall.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    row_key,
    join_derived_columns,
)
from footfall.llm.minhash import band_buckets
from footfall.llm.tiles import to_star_edges, should_probe, link_components
from footfall.llm.words import shingle_sets, split_words
from footfall.operators.graph import components
from footfall.operators.joins import join_lookup, join_salted
from footfall.sources.folders import materialize

LINKS_PER_TASK = 1_000_000

_SKETCH = "struct<size: bigint, digest: binary, buckets: array<bigint>>"


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    return shingle_sets(split_words(pc.ascii_lower(texts)), width)


def _build_sketches(texts: pa.Array, width: int, bands: int, rows: int) -> pa.Array:
    hash_sets = _build_shingle_sets(texts, width)
    buckets = band_buckets(hash_sets, bands, rows)
    return struct_array(
        size=pa.array(map(len, hash_sets), pa.int64()),
        digest=pa.array(map(xxhash.xxh3_128_digest, hash_sets), pa.binary()),
        buckets=list_array(buckets.ravel(), np.arange(len(hash_sets) + 1) * bands),
    )


def _build_shingle_arrays(texts: pa.Array, width: int) -> pa.Array:
    hash_sets = _build_shingle_sets(texts, width)
    return list_array(
        np.concatenate(hash_sets).view(np.int64),
        lengths_to_offsets([len(hash_set) for hash_set in hash_sets]),
    )


def _meets_jaccard_threshold(
    intersection_size: Column, union_size: Column, threshold: Fraction
) -> Column:
    return intersection_size * threshold.denominator >= union_size * threshold.numerator


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Pair the ``centre`` of each ``bucket`` with every other ``node`` in it.

    Half of the buckets use the smallest set as the centre, since it is the most similar to the
    others when a shared passage causes the collisions. The rest use a pseudorandom centre, so each
    variant is compared with many different ones.
    """
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    rank_sql = (
        "if(bucket % 2 = 0, shiftleft(size, 32) + hash(node), xxhash64(node, bucket))"
    )
    agg_exprs = aliased_columns(centre=f"min_by(node, {rank_sql})", members="count(*)")
    centres = members.groupBy("bucket").agg(*agg_exprs)
    candidate_buckets = centres.filter("members > 1").drop("members")
    return join_salted(members.drop("size"), candidate_buckets, ["bucket"]).filter(
        "node <> centre"
    )


def _verify_pairs(
    pairs: DataFrame, node_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the (``src``, ``dst``) pairs whose exact Jaccard similarity meets ``threshold``."""
    for endpoint in ("src", "dst"):
        pairs = join_lookup(
            pairs, node_shingles.toDF(endpoint, f"{endpoint}_set"), [endpoint]
        )
    overlaps = pairs.selectExpr(
        "src",
        "dst",
        pushdown_barrier_sql(
            "bigint(size(array_intersect(src_set, dst_set)))", "common"
        ),
        "size(src_set) + size(dst_set) AS both",
    )
    is_match = _meets_jaccard_threshold(
        col("common"), col("both") - col("common"), threshold
    )
    return overlaps.filter(is_match).select("src", "dst")


def _resolve_components(edges: DataFrame) -> DataFrame:
    """Compute connected components, merging within each partition first to reduce iterations."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            endpoints = (
                column.to_numpy()
                for column in pa.Table.from_batches(partition_batches).columns
            )
            yield from to_star_edges(*endpoints).to_batches()

    edges = materialize(edges, "links")
    partitioned_edges = edges.repartition(edges.count() // LINKS_PER_TASK + 1)
    return components(
        partitioned_edges.mapInArrow(merge_partition, "src bigint, dst bigint")
    )


def _with_component(rows: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = join_lookup(rows, labels, ["node"], "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span multiple components."""
    bucket_flags = members.groupBy("bucket").agg(
        expr("min(component) < max(component) AS is_mixed")
    )
    return join_lookup(
        members,
        bucket_flags.filter("is_mixed").select("bucket"),
        ["bucket"],
        "left_semi",
    )


def _filter_linkable_nodes(
    nodes: DataFrame, node_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep nodes with enough shingles ``shared`` with other components to reach ``threshold``."""
    shingles = node_shingles.join(nodes, "node").select(
        "node", "component", size("set").alias("size"), explode("set").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(component) < max(component) AS is_shared")
    )
    shared_shingles = join_lookup(
        shingles, shingle_flags.filter("is_shared"), ["shingle"], "left_semi"
    )
    shared_counts = shared_shingles.groupBy("node").agg(
        F.min("size").cast("bigint").alias("size"), count("*").alias("shared")
    )
    return shared_counts.filter(
        _meets_jaccard_threshold(col("shared"), col("size"), threshold)
    )


def _build_neighbourhoods(
    members: DataFrame, node_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair remaining candidates with the largest (``main``) component of each unresolved bucket."""
    mixed_members = materialize(
        _filter_multi_component_buckets(members), "mixed-buckets"
    )
    linkable = _filter_linkable_nodes(
        mixed_members.select("node", "component").distinct(), node_shingles, threshold
    )
    candidates = materialize(
        join_lookup(mixed_members, linkable, ["node"]), "open-members"
    )
    agg_exprs = aliased_columns(
        main="max(struct(count, component)).component", components="count(*)"
    )
    buckets = (
        candidates.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(*agg_exprs)
    )
    unresolved = join_lookup(candidates, buckets.filter("components > 1"), ["bucket"])
    return materialize(
        unresolved.select("main", "node", "component", "size").distinct(), "near"
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one near-duplicate."""
    star_edges = materialize(_build_star_edges(nodes), "stars")
    candidate_ids = star_edges.select(
        explode(array("node", "centre")).alias("doc_id")
    ).distinct()
    shingles_col = chunked_udf(
        lambda: partial(_build_shingle_arrays, width=width),
        "array<bigint>",
        col("text"),
    )
    candidate_texts = texts.join(candidate_ids, "doc_id", "left_semi").dropDuplicates(
        list(ROW_KEY)
    )
    node_shingles = materialize(
        candidate_texts.select(col("doc_id").alias("node"), shingles_col.alias("set")),
        "sets",
    )

    def find_unresolved_nodes(labels: DataFrame) -> DataFrame:
        return _build_neighbourhoods(
            _with_component(star_edges.drop("centre"), labels), node_shingles, threshold
        )

    def merge_components(
        labels: DataFrame, neighbours: DataFrame, probe: bool
    ) -> DataFrame:
        new_edges = materialize(
            link_components(neighbours, node_shingles, threshold, probe), "bridges"
        )
        return (
            labels
            if new_edges.isEmpty()
            else _resolve_components(new_edges.union(labels))
        )

    candidate_pairs = star_edges.selectExpr("centre AS src", "node AS dst").distinct()
    labels = _resolve_components(
        _verify_pairs(candidate_pairs, node_shingles, threshold)
    )
    neighbours = find_unresolved_nodes(labels)
    if should_probe(neighbours):
        labels = merge_components(labels, neighbours, probe=True)
        neighbours = find_unresolved_nodes(labels)
    return merge_components(labels, neighbours, probe=False)


def _find_duplicate_groups(
    docs: DataFrame, width: int, threshold: float, bands: int, rows: int
) -> DataFrame:
    """Return the shingle set ``size`` and ``component`` for each row key."""
    texts = select_keyed_texts(docs)
    sketch_fn = partial(_build_sketches, width=width, bands=bands, rows=rows)
    sketched = texts.withColumn(
        "sketch", chunked_udf(lambda: sketch_fn, _SKETCH, col("text"))
    )
    sketches = materialize(sketched.select(*ROW_KEY, "sketch.*"), "sketches")

    is_comparable = expr("size > 0 AND doc_id IS NOT NULL")
    digest_groups = sketches.filter(is_comparable).groupBy("digest", "size", "buckets")
    nodes = materialize(digest_groups.agg(F.min("doc_id").alias("node")), "nodes")
    labels = _find_components(nodes, texts, width, Fraction(str(threshold)))
    labels_by_digest = _with_component(nodes.select("digest", "node"), labels)
    labelled = join_salted(
        sketches.drop("buckets"), labels_by_digest, ["digest"], "left"
    )
    component = when(is_comparable, col("component")).otherwise(col("doc_id"))
    return labelled.select(*ROW_KEY, "size", component.alias("component")).distinct()


def group_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    bands: int = 32,
    rows: int = 5,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and a ``kept`` flag for each group's representative.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds the
    64-bit hashes of its ``width``-word n-grams, or one hash of all its words if it is shorter.
    Documents are linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is
    the minimum id in the connected component. LSH misses a pair of similarity s with probability
    ``(1 - s**rows) ** bands``, by default 3 in a million at 0.8; a lower threshold needs fewer rows
    or more bands.

    Rows with no words (including null text) or a null id are never linked and always kept.
    Duplicate rows get the same result. Existing columns with the same name as an output column are
    overwritten.
    """
    return join_derived_columns(
        docs,
        _find_duplicate_groups(docs, width, threshold, bands, rows),
        lambda result: {
            "n_shingles": result["size"],
            "component_id": result["component"],
            "kept": result["component"].eqNullSafe(result["doc_id"]),
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    bands: int = 32,
    rows: int = 5,
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` marks as kept, with columns unchanged.

    Rows with the same id and text are deduplicated.
    """
    representatives = _find_duplicate_groups(
        docs, width, threshold, bands, rows
    ).filter("component <=> doc_id")
    keyed_docs = docs.select(struct(*row_key()).alias("key"), struct("*").alias("row"))
    retained_docs = keyed_docs.join(
        representatives.select(struct(*ROW_KEY).alias("key")), "key", "left_semi"
    )
    return retained_docs.dropDuplicates(["key"]).select("row.*")
