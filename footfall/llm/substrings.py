"""Exact substring deduplication against earlier documents, using a partitioned suffix array.

Suffixes are compared only up to the match length, so each is a *window* of that many bytes. Windows
are bucketed by anchor (see ``minimizers``), and each bucket is suffix-sorted independently.

1. Shuffle anchors without their text. A window whose anchor is unique in the corpus cannot repeat.
2. Shuffle the remaining candidate spans to their buckets, where equal windows become adjacent in
   the suffix array. Hashes are used only for partitioning; matches are verified on the bytes.
3. Join duplicate windows back to their source documents, merge them into spans and remove them.

The bucket count scales with the corpus, so bucket size stays bounded. Copies of a passage are
deduplicated within each chunk before the shuffle. A bucket that is still skewed, e.g. by one phrase
in many different contexts, is exploded into single windows partitioned by a full-content hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, octet_length

from footfall.llm import minimizers
from footfall.llm.batches import (
    binary_array,
    get_byte_buffers,
    run_start_mask,
    iter_chunks,
    list_array,
    lengths_to_offsets,
    chunked_udf,
    concat_ranges,
    struct_array,
)
from footfall.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    sanitized_text,
    join_derived_columns,
    with_derived_columns,
)
from footfall.llm.minimizers import MAX_RUN, PACKED_RECORDS_SCHEMA, assign_buckets
from footfall.llm.suffix_sort import sort_suffixes
from footfall.llm.words import hash_sequences, mix64
from footfall.session import rebind_to_session, get_shuffle_partitions, clone_session
from footfall.sources.folders import materialize

# Average bytes of source text per bucket, for the anchor and window shuffles respectively.
ANCHOR_BUCKET_BYTES = 16 << 20
WINDOW_BUCKET_BYTES = 1 << 20
# Skew factor: a bucket is skewed if its window count exceeds this multiple of the expected load.
CROWDED = 2

# Each step is materialized, so its shuffle files can be cleaned up as soon as it finishes.
_STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# A run is packed as its first window's offset, shifted by this many bits, plus its window count.
_COUNT_BITS = 8
_ANCHOR = np.dtype([("anchor", "u4"), ("run", "i8"), ("doc_id", "i8")])
_CUT = "struct<kept: binary, spans: array<struct<start: bigint, end: bigint>>>"


def _segment_dtype(length: int) -> np.dtype:
    """Return the dtype of a segment: a run and its bytes, zeroed once it is marked ``repeated``."""
    content = [("count", "u1"), ("bytes", "u1", length + MAX_RUN - 1)]
    metadata = [("version", "i8"), ("start", "i4"), ("doc_id", "i8"), ("repeated", "?")]
    return np.dtype([("content", content), *metadata])


def _plan_buckets(texts: DataFrame, bucket_bytes: int) -> tuple[int, int]:
    """Return the number of buckets needed and the expected bytes per bucket."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(total_bytes // bucket_bytes + 1, 2 * get_shuffle_partitions(texts))
    return buckets, total_bytes // buckets + 1


def _partition_anchors(
    batches: Iterator, length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        runs = minimizers.window_runs(*get_byte_buffers(chunk["text"]), length)
        records = np.empty(len(runs.row), _ANCHOR)
        records["anchor"] = runs.anchor
        records["run"] = runs.start << _COUNT_BITS | runs.count
        records["doc_id"] = chunk["doc_id"].to_numpy()[runs.row]
        # Co-locate anchors repeated in this chunk with a per-chunk salt; also emit one unsalted.
        _, first_indices, codes, counts = np.unique(runs.anchor, True, True, True)
        salted = np.where(
            counts[codes] > 1, mix64(runs.anchor + runs.anchor.sum()), runs.anchor
        )
        representatives = first_indices[counts > 1]
        bucket_ids = assign_buckets(
            np.concatenate([salted, runs.anchor[representatives]]), buckets
        )
        yield minimizers.pack_records(
            np.concatenate([records, records[representatives]]), bucket_ids
        )


def _find_shared_anchors(parcels: pa.Table) -> pa.Table:
    records = minimizers.unpack_records(parcels, _ANCHOR)
    _, codes, counts = np.unique(
        records["anchor"], return_inverse=True, return_counts=True
    )
    is_shared = counts[codes] > 1
    return pa.table({name: records[name][is_shared] for name in ("doc_id", "run")})


def _merge_covered_spans(
    offsets: np.ndarray, runs: pa.Array, length: int
) -> tuple[np.ndarray, ...]:
    """Merge each text's window runs into maximal spans and return their rows, starts and ends."""
    rows = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy())
    packed = runs.flatten().to_numpy()
    starts = packed >> _COUNT_BITS
    counts = packed & (1 << _COUNT_BITS) - 1
    text_lengths = np.diff(offsets)[rows]
    # Pack the row index into the high 32 bits so spans from different texts never merge.
    ends = np.sort(rows << 32 | np.minimum(starts + counts + length - 1, text_lengths))
    starts = np.sort(rows << 32 | np.minimum(starts, text_lengths))
    is_span_start = starts > np.append(-1, ends)[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _extract_spans(batches: Iterator, length: int) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        data, offsets = get_byte_buffers(chunk["text"])
        rows, starts, ends = _merge_covered_spans(offsets, chunk["runs"], length)
        content = data[concat_ranges(offsets[rows] + starts, ends - starts)]
        text = binary_array(content, lengths_to_offsets(ends - starts))
        keys = {name: chunk[name].take(rows) for name in ROW_KEY}
        yield pa.record_batch({**keys, "start": starts, "text": text})


def _find_candidate_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return the ``text`` and ``start`` of candidate spans, which cover every repeated window."""
    buckets, _ = _plan_buckets(texts, ANCHOR_BUCKET_BYTES)
    partition = partial(_partition_anchors, length=length, buckets=buckets)
    packed_df = texts.select("doc_id", "text").mapInArrow(
        partition, PACKED_RECORDS_SCHEMA
    )
    shared_df = packed_df.groupBy("bucket").applyInArrow(
        _find_shared_anchors, "doc_id bigint, run bigint"
    )
    runs_df = materialize(
        shared_df.groupBy("doc_id").agg(collect_set("run").alias("runs")), "runs"
    )
    return texts.join(runs_df, "doc_id").mapInArrow(
        partial(_extract_spans, length=length),
        "doc_id bigint, version bigint, start bigint, text binary",
    )


def _deduplicate_contents(
    segments: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct contents, each segment's index into them, and each content's min doc id."""
    contents = np.ascontiguousarray(segments["content"])
    offsets = np.arange(len(contents) + 1) * contents.itemsize
    encoded = binary_array(contents.view(np.uint8), offsets).dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, np.ascontiguousarray(segments["doc_id"]))
    return (
        get_byte_buffers(encoded.dictionary)[0].view(contents.dtype),
        codes,
        min_doc_ids,
    )


def _mark_duplicate_segments(segments: np.ndarray, hashes: np.ndarray) -> None:
    """Mark in-batch duplicates of earlier documents in place and rehash them to avoid skew."""
    _, codes, min_doc_ids = _deduplicate_contents(segments)
    duplicates = np.flatnonzero(segments["doc_id"] > min_doc_ids[codes])
    segments["repeated"][duplicates] = True
    segments["content"]["bytes"][duplicates] = 0
    hashes[duplicates] = mix64(segments["doc_id"][duplicates].view(np.uint64))


def _build_segments(
    spans: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split spans into one segment per run and return the segments and their partition hashes."""
    data, offsets = get_byte_buffers(spans["text"])
    runs = minimizers.window_runs(data, offsets, length)
    width = length + MAX_RUN - 1
    byte_slices = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)
    in_run = np.arange(width) < (runs.count + length - 1)[:, None]
    segments = np.zeros(len(runs.row), _segment_dtype(length))
    segments["content"]["count"] = runs.count
    segments["content"]["bytes"] = byte_slices[offsets[runs.row] + runs.start] * in_run
    segments["start"] = spans["start"].to_numpy()[runs.row] + runs.start
    for name in ROW_KEY:
        segments[name] = spans[name].to_numpy()[runs.row]
    _mark_duplicate_segments(segments, runs.anchor)
    return segments, runs.anchor


def _explode_windows(
    segments: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`_build_segments`, but return one segment per window, hashed on all its bytes."""
    counts = segments["content"]["count"]
    exploded = segments.repeat(counts)
    offsets = concat_ranges(np.zeros(len(counts), np.int64), counts)
    content = exploded["content"]
    windows = sliding_window_view(content["bytes"], length, axis=1)[
        np.arange(len(offsets)), offsets
    ]
    content["count"] = 1
    content["bytes"] = np.pad(windows, ((0, 0), (0, MAX_RUN - 1)))
    exploded["start"] += offsets
    hashes = hash_sequences(windows.T)
    _mark_duplicate_segments(exploded, hashes)
    return exploded, hashes


def _compute_bucket_loads(
    batches: Iterator, length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        segments, hashes = _build_segments(chunk, length)
        bucket_ids, codes = np.unique(
            assign_buckets(hashes, buckets), return_inverse=True
        )
        window_counts = np.bincount(codes, segments["content"]["count"]).astype(
            np.int64
        )
        yield pa.record_batch({"bucket": bucket_ids, "windows": window_counts})


def _partition_segments(
    batches: Iterator, length: int, buckets: int, crowded: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        segments, hashes = _build_segments(chunk, length)
        bucket_ids = assign_buckets(hashes, buckets)
        is_skewed = np.isin(bucket_ids, crowded) & ~segments["repeated"]
        yield minimizers.pack_records(
            segments.compress(~is_skewed), bucket_ids[~is_skewed]
        )
        skewed = segments.compress(is_skewed)
        for part in np.array_split(
            skewed, len(skewed) * MAX_RUN // (len(segments) + 1) + 1
        ):
            exploded, hashes = _explode_windows(part, length)
            yield minimizers.pack_records(exploded, assign_buckets(hashes, buckets))


def _min_doc_id_per_window(
    contents: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Suffix-sort the windows of all contents and return the min doc id that contains each."""
    counts = contents["count"]
    byte_offsets = (
        np.arange(len(contents)) * contents.itemsize + contents.dtype.fields["bytes"][1]
    )
    order, is_first = sort_suffixes(
        contents.view(np.uint8), concat_ranges(byte_offsets, counts), length
    )
    doc_ids = np.repeat(doc_ids, counts)
    min_doc_ids = np.minimum.reduceat(doc_ids[order], np.flatnonzero(is_first))
    doc_ids[order] = min_doc_ids[np.cumsum(is_first) - 1]
    return doc_ids


def _find_repeats_in_bucket(parcels: pa.Table, length: int) -> pa.Table:
    """Return the runs of a bucket's windows that also occur in a document with a smaller id."""
    records = minimizers.unpack_records(parcels, _segment_dtype(length))
    known_repeats = records.compress(records["repeated"])
    segments = records.compress(~records["repeated"])
    contents, codes, min_doc_ids = _deduplicate_contents(segments)
    counts = segments["content"]["count"]
    window_indices = concat_ranges(lengths_to_offsets(contents["count"])[codes], counts)
    window_min_ids = _min_doc_id_per_window(contents, min_doc_ids, length)[
        window_indices
    ]
    is_repeat = window_min_ids < segments["doc_id"].repeat(counts)

    offsets = lengths_to_offsets(counts)
    is_boundary = np.append(run_start_mask(is_repeat), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_repeat_run = is_repeat[boundaries[:-1]]
    run_starts = boundaries[:-1][is_repeat_run]
    run_lengths = np.diff(boundaries)[is_repeat_run]
    rows = np.searchsorted(offsets, run_starts, "right") - 1
    starts = np.append(
        segments["start"][rows] + run_starts - offsets[rows], known_repeats["start"]
    )
    runs = starts << _COUNT_BITS | np.append(
        run_lengths, known_repeats["content"]["count"]
    )
    keys = {
        name: np.append(segments[name][rows], known_repeats[name]) for name in ROW_KEY
    }
    return pa.table({**keys, "run": runs})


def _find_repeated_runs(candidates_df: DataFrame, length: int) -> DataFrame:
    """Return the ``runs`` of windows that each document shares with an earlier document."""
    buckets, avg_load = _plan_buckets(candidates_df, WINDOW_BUCKET_BYTES)
    compute_loads = partial(_compute_bucket_loads, length=length, buckets=buckets)
    loads_df = candidates_df.mapInArrow(compute_loads, "bucket bigint, windows bigint")
    totals_df = loads_df.groupBy("bucket").agg(F.sum("windows").alias("windows"))
    skewed = (
        totals_df.filter(col("windows") > CROWDED * avg_load)
        .toArrow()["bucket"]
        .to_numpy()
    )

    partition = partial(
        _partition_segments, length=length, buckets=buckets, crowded=skewed
    )
    repeats_df = (
        candidates_df.mapInArrow(partition, PACKED_RECORDS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            lambda parcels: _find_repeats_in_bucket(parcels, length),
            "doc_id bigint, version bigint, run bigint",
        )
    )
    return repeats_df.groupBy(*ROW_KEY).agg(collect_set("run").alias("runs"))


def _remove_spans(texts: pa.Array, runs: pa.Array, length: int) -> pa.Array:
    data, offsets = get_byte_buffers(texts)
    rows, starts, ends = _merge_covered_spans(offsets, runs, length)
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    remaining = np.delete(data, concat_ranges(offsets[rows] + starts, ends - starts))
    return struct_array(
        kept=binary_array(
            remaining, offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
        spans=list_array(struct_array(start=starts, end=ends), span_offsets),
    )


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Add each text's duplicate spans as ``removed`` and its remaining bytes as ``kept``.

    A byte is removed if it lies in a substring of ``length`` UTF-8 bytes that also occurs in a
    document with a smaller id. Spans are maximal and use zero-based, end-exclusive byte offsets.
    They can split a multi-byte character, which is why ``kept`` is binary.

    Repeats within a document or across rows with the same id are preserved, as are texts that are
    null, are too short or have no id. Existing columns with an output column's name are replaced.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs).dropna(subset="doc_id")
    texts = rebind_to_session(clone_session(spark, _STEP_SETTINGS), texts)
    candidates_df = materialize(_find_candidate_spans(texts, length), "stretches")
    repeats_df = rebind_to_session(
        spark, materialize(_find_repeated_runs(candidates_df, length), "repeats")
    )

    def remove_repeats(matches: Column) -> dict[str, Column]:
        remove_spans = partial(_remove_spans, length=length)
        return {
            "kept": chunked_udf(
                lambda: remove_spans, _CUT, sanitized_text(), matches["runs"]
            )
        }

    return with_derived_columns(
        join_derived_columns(docs, repeats_df, remove_repeats),
        col("kept"),
        lambda result: {"kept": result["kept"], "removed": result["spans"]},
    )
