"""Exact Jaccard similarity of sets, computed in bounded-size tiles without materializing row pairs.

A *neighbourhood* is a ``main`` component plus the external nodes that may link to it or to each
other. Both sides are hash-partitioned into slices, and a tile compares one external slice with one
other slice via a matrix product. Members of the main component are never compared with each other.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.functions.aggregates import aliased_columns
from footfall.operators.joins import join_lookup

# Target elements per slice. A fixed overhead per set caps a slice at about 1,000 sets.
SLICE_ELEMENTS = 1 << 18
_PER_SET = 256
_COLUMNS_AT_ONCE = 2048
MANY_SLICES = 32

# SQL for a node's slice id (external slices come first) and for the slices it is compared with.
_SLICE = "if(component = main, outside + pmod(hash(node), inside), pmod(hash(node), outside))"
_ALL_SLICES = "sequence(0, outside + if(component = main, 0, inside) - 1)"
_PROBED_SLICES = """CASE WHEN slice < outside THEN array(outside)
    WHEN slice = outside THEN sequence(0, outside - 1) END"""


def _intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    shared = pa.array(np.intersect1d(left.flatten(), right.flatten()))
    columns = [
        pc.index_in(side.flatten(), shared).fill_null(-1).to_numpy()
        for side in (left, right)
    ]

    def to_multi_hot(sets: pa.Array, col_indices: np.ndarray, width: int) -> np.ndarray:
        in_range = (col_indices >= 0) & (col_indices < width)
        matrix = np.zeros((len(sets), width), np.float32)
        matrix[
            sets.value_parent_indices().to_numpy()[in_range], col_indices[in_range]
        ] = 1
        return matrix

    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared), _COLUMNS_AT_ONCE):
        width = min(_COLUMNS_AT_ONCE, len(shared) - start)
        left_matrix = to_multi_hot(left, columns[0] - start, width)
        counts += (
            left_matrix @ to_multi_hot(right, columns[1] - start, width).T
        ).astype(np.int64)
    return counts


def to_star_edges(sources: np.ndarray, targets: np.ndarray) -> pa.Table:
    """Reduce each connected component to a star, with one edge from each non-root node."""
    nodes, endpoints = np.unique([sources, targets], return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_leaf = nodes != nodes[roots]
    return pa.table({"src": nodes[is_leaf], "dst": nodes[roots[is_leaf]]})


def _compare_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    sides = [
        tile.filter(pc.equal(tile["slice"], tile[side])) for side in ("low", "high")
    ]
    left, right = (side["set"].combine_chunks() for side in sides)
    intersection = _intersection_sizes(left, right)
    union = np.add.outer(left.value_lengths(), right.value_lengths()) - intersection
    matches = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )
    return to_star_edges(
        *(side["component"].to_numpy()[rows] for side, rows in zip(sides, matches))
    )


def _slice_counts(neighbours: DataFrame) -> DataFrame:
    def count_slices(condition: str) -> str:
        return f"ceil(sum(if({condition}, size + {_PER_SET}, 0)) / {SLICE_ELEMENTS})"

    counts = aliased_columns(
        outside=count_slices("component <> main"),
        inside=count_slices("component = main"),
    )
    return neighbours.groupBy("main").agg(*counts)


def should_probe(neighbours: DataFrame) -> bool:
    """Return whether any neighbourhood has enough tiles to warrant pruning external nodes first."""
    return (
        not _slice_counts(neighbours)
        .filter(f"outside + inside > {MANY_SLICES}")
        .isEmpty()
    )


def link_components(
    neighbours: DataFrame, sets: DataFrame, threshold: Fraction, probe: bool = False
) -> DataFrame:
    """Return ``src``/``dst`` edges connecting components with similar sets in each neighbourhood.

    ``neighbours`` has columns ``main``, ``node``, ``component`` and ``size``; ``sets`` has ``node``
    and ``set``. With ``probe``, external nodes are compared with only one slice of the main
    component. This takes linear time and links nearly all nodes that belong to that component.
    """
    tiled_df = (
        join_lookup(neighbours, _slice_counts(neighbours), ["main"])
        .selectExpr("*", f"{_SLICE} AS slice")
        .selectExpr(
            "*", f"explode({_PROBED_SLICES if probe else _ALL_SLICES}) AS other"
        )
        .selectExpr("*", "least(slice, other) AS low", "greatest(slice, other) AS high")
    )
    return (
        join_lookup(tiled_df, sets, ["node"])
        .select("main", "low", "high", "slice", "component", "set")
        .groupBy("main", "low", "high")
        .applyInArrow(
            lambda tile: _compare_tile(tile, threshold), "src bigint, dst bigint"
        )
    )
