"""Running array code over texts inside tasks, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Working arrays are many times the size of their text. At this size they also fit a CPU's cache.
CHUNK_BYTES = 1 << 20


def _chunk_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """The offset and length of runs of rows that hold a chunk's bytes, plus at most one row."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = measure(values).fill_null(0).to_numpy().astype(np.int64)
    chunk = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    _, offsets, lengths = np.unique(chunk, return_index=True, return_counts=True)
    return zip(offsets.tolist(), lengths.tolist())


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches into chunks by the size of one column. No row is cut."""
    for batch in batches:
        for offset, length in _chunk_bounds(batch[column]):
            yield batch.slice(offset, length)


def chunked_udf(
    prepare: Callable[[], Callable[..., pa.Array]], result_type: str, *columns: Column
) -> Column:
    """A column that is computed from chunks of others, cut by the size of the first.

    ``prepare`` runs once in each task and returns the function that maps the arrays of a chunk.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = prepare()
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for offset, length in _chunk_bounds(arrays[0]):
                yield function(*(array.slice(offset, length) for array in arrays))
        # The worker outlives its task. While idle, it would hold on to all that Arrow has freed.
        del function
        pa.default_memory_pool().release_unused()

    # Otherwise the optimizer would compute it once more for each filter on its result.
    return arrow_udf(compute, result_type).asNondeterministic()(*columns)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``lengths[i]`` consecutive numbers from each ``starts[i]``, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal ones."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some texts end to end, without a copy, and the offsets of the texts in them."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`bytes_of`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The values between each two offsets as one list."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Arrays of equal length as the named fields of one."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
