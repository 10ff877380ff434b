"""Deep-shallow sorting of the suffixes in one bucket.

Based on Manzini and Ferragina, "Engineering a lightweight suffix array construction algorithm"
(2004). Multikey quicksort resolves most suffixes within a few bytes. The remaining groups share
long prefixes and are sorted with blind tries, which skip to the bytes where members differ. Both
phases are vectorized across all unresolved groups at each level.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from footfall.llm.batches import run_start_mask

SHALLOW_DEPTH = 16
_KEY_BYTES = 4


class _SuffixGroups:
    """Partially sorted suffixes. A group is a run of ties and stays *open* until resolved."""

    def __init__(self, starts: np.ndarray) -> None:
        self._starts = starts
        self.order = np.arange(len(starts))
        self.is_first = self.order == 0
        self.open = self.order.copy()

    def open_members(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and group id of each suffix in an open group."""
        return (
            self._starts[self.order[self.open]],
            np.cumsum(self.is_first[self.open]) - 1,
        )

    def split(self, group_ids: np.ndarray, keys: np.ndarray) -> None:
        """Quicksort each open group by a 32-bit key. Tied members remain an open group."""
        keys = group_ids.astype(np.uint64) << 32 | keys
        sort_order = np.argsort(keys, kind="quicksort")
        self.order[self.open] = self.order[self.open[sort_order]]
        self.is_first[self.open] = is_first = run_start_mask(keys[sort_order])
        self.open = self.open[~(is_first & np.roll(is_first, -1))]


def _multikey_quicksort(data: np.ndarray, suffixes: _SuffixGroups, depth: int) -> None:
    keys = np.ndarray(max(len(data) - _KEY_BYTES + 1, 0), ">u4", data, strides=1)
    for offset in range(0, depth, _KEY_BYTES):
        starts, group_ids = suffixes.open_members()
        suffixes.split(group_ids, keys[starts + offset])


def _blind_tries(
    data: np.ndarray, suffixes: _SuffixGroups, sorted_depth: int, depth: int
) -> None:
    """Sort each open group with a blind trie, whose nodes store only their branching offset."""
    tails = sliding_window_view(data[sorted_depth:], depth - sorted_depth)
    while len(suffixes.open):
        starts, nodes = suffixes.open_members()
        first_indices = np.flatnonzero(run_start_mask(nodes))
        differs = tails[starts] != tails[starts[first_indices][nodes]]
        lcp_lengths = np.where(
            differs.any(axis=1), sorted_depth + differs.argmax(axis=1), depth
        )
        branch_offsets = np.minimum.reduceat(lcp_lengths, first_indices)[nodes]
        is_internal = branch_offsets < depth
        suffixes.open = suffixes.open[is_internal]
        suffixes.split(nodes[is_internal], data[(starts + branch_offsets)[is_internal]])


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Returns the suffix array as indices into
    ``starts``, and a mask of the entries that differ from their predecessor.
    """
    suffixes = _SuffixGroups(starts)
    if len(starts):
        shallow_depth = min(SHALLOW_DEPTH, (depth - 1) // _KEY_BYTES * _KEY_BYTES)
        _multikey_quicksort(data, suffixes, shallow_depth)
        _blind_tries(data, suffixes, shallow_depth, depth)
    return suffixes.order, suffixes.is_first
