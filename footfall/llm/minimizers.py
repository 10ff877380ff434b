"""Partition fixed-length text windows into buckets so that identical windows are co-located.

A window's *anchor* is its minimizer: the minimum hash among its substrings of about half its length
(Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
Identical windows share an anchor, as do most adjacent ones. A *run* of consecutive windows with the
same anchor is shuffled as one record, and each chunk's records are packed into one row per bucket.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from footfall.llm.batches import (
    binary_array,
    get_byte_buffers,
    run_start_mask,
    concat_ranges,
)
from footfall.llm.words import mix64

PACKED_RECORDS_SCHEMA = "bucket bigint, records binary"
MAX_RUN = 27


class WindowRuns(NamedTuple):
    """Runs of ``count`` windows sharing an ``anchor``, from byte ``start`` of text ``row``."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the substring of ``length`` bytes at each position."""
    width = 8 if length >= 8 else 1
    blocks = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in (*range(0, length - width, width), length - width):
        hashes ^= hashes >> 29
        hashes += blocks[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> WindowRuns:
    """Group each text's ``length``-byte windows into runs of at most ``MAX_RUN`` windows."""
    anchor_length = max(length // 2 - 1, 1)
    hashes = _substring_hashes(
        np.append(data, np.zeros(length, np.uint8)), anchor_length
    )
    anchors = _sliding_minimum(hashes, length - anchor_length + 1)
    is_run_start = run_start_mask(anchors)
    is_run_start[offsets] = True
    bounds = np.flatnonzero(is_run_start)
    starts = bounds[:-1]
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(bounds[1:], offsets[rows + 1] - length + 1)

    num_segments = np.maximum(-((starts - ends) // MAX_RUN), 0)
    rows, starts, ends = (
        np.repeat(values, num_segments) for values in (rows, starts, ends)
    )
    starts += MAX_RUN * concat_ranges(np.zeros_like(num_segments), num_segments)
    counts = np.minimum(ends - starts, MAX_RUN)
    return WindowRuns(rows, starts - offsets[rows], counts, mix64(anchors[starts]))


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket hashes by their high 32 bits, leaving the low bits to distinguish them in a bucket."""
    return ((hashes >> 32) % buckets).astype(np.int64)


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack fixed-size records into one binary payload per bucket."""
    order = np.argsort(buckets, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(buckets[order]))
    offsets = np.append(bucket_starts, len(order)) * records.itemsize
    payloads = binary_array(records.take(order).view(np.uint8), offsets)
    return pa.record_batch(
        {"bucket": buckets[order[bucket_starts]], "records": payloads}
    )


def unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack binary payloads into an array of ``dtype`` records."""
    return get_byte_buffers(packed["records"].combine_chunks())[0].view(dtype)
