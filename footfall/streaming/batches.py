"""Helpers for starting ``foreachBatch`` jobs and managing their state across micro-batches.

Spark's stateful operators cannot order rows within a batch, have no side output, and keep a key's
state in one task. Jobs affected by these limits treat each micro-batch as a table instead. Their
state is immutable and stored by batch id alongside the query's checkpoint, so a retried batch
starts from the same state and writes the same results.

Micro-batches must be in arrival order, but rows within a batch may be unordered. To limit batch
size, feed a job through ``replay``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.functions.times import to_millis
from footfall.operators.lateness import EventClock, WindowClock
from footfall.operators.ordering import SkewAwareOrdering, compute_group_stats
from footfall.operators.windows import SlidingWindows
from footfall.session import SETTINGS, run_concurrently, get_shuffle_partitions
from footfall.sources import folders
from footfall.sources.topics import Topic

# A small batch with little state uses fewer shuffle partitions, and so writes fewer files.
MIN_PARTITION_ROWS = 6_000
MIN_PARTITION_STATE_BYTES = 100_000

# Rows are cached for only one batch, so compression is not worth the overhead.
_BATCH_SETTINGS = {**SETTINGS, "spark.sql.inMemoryColumnarStorage.compressed": "false"}
_PARTITIONS = "spark.sql.shuffle.partitions"


def start(
    writer: DataStreamWriter, checkpoint: str, every: timedelta | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``; if None, process available data and stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    if every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{to_millis(every)} milliseconds").start()


def start_foreach_batch_with_state_commit(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Run ``write_batch`` on every micro-batch of a stream that may use Spark's state store.

    The state store commits only if its output is consumed, and a retried write consumes nothing
    if its output already exists. Each batch is therefore fully evaluated first.
    """

    def run_batch(rows: DataFrame, batch_id: int) -> None:
        try:
            rows.persist().count()
            write_batch(rows, batch_id)
        finally:
            rows.unpersist()

    return start(stream.writeStream.foreachBatch(run_batch), checkpoint, every)


def _bigint_literal(value: int | None) -> str:
    return "bigint(NULL)" if value is None else f"({value}L)"


class MicroBatch:
    """One micro-batch of a stateful job: its input rows, previous state and updated state.

    Each job has a clock: the running maximum of ``time_expr``, an integer SQL expression. The
    batch handler only registers outputs. :meth:`commit` then writes them concurrently, each
    exactly once.
    """

    def __init__(
        self, rows: DataFrame, batch_id: int, time_expr: str, checkpoint: str
    ) -> None:
        self.id = batch_id
        self.folder = f"{checkpoint}/carried/{batch_id}"
        self.previous_folder = f"{checkpoint}/carried/{batch_id - 1}"
        self.rows = rows
        self._row_count: int | None = None
        self._spark = rows.sparkSession
        self._time = time_expr
        self._checkpoint = checkpoint
        self._cached: list[DataFrame] = []
        self._stored = folders.TempFolderTracker(self._spark)
        self._writes: list[Callable[[], Any]] = []
        self._recalled = self._notes_in(self.previous_folder) if batch_id else {}
        is_retry = folders.exists(self._spark, f"{self.folder}/notes.json")
        self._notes = self._notes_in(self.folder) if is_retry else {}
        self._clock = self.recall("clock")

    @property
    def row_count(self) -> int:
        """The number of rows in the batch."""
        self._measure()
        return self._row_count

    @property
    def clock(self) -> str:
        """The clock after this batch as a SQL literal; null until a non-null time is seen."""
        self._measure()
        return _bigint_literal(self._clock)

    @property
    def needed_folders(self) -> list[str]:
        """The state folders required by the next batch or by a retry of this one."""
        buffer_ids = [*self._recalled.get("held", []), *self._notes.get("held", [])]
        return [self.previous_folder, self.folder, *map(self.held_folder, buffer_ids)]

    def held_folder(self, batch_id: int) -> str:
        """Return the path of the rows buffered by the given batch."""
        return f"{self._checkpoint}/held/{batch_id}"

    def hold_back(self, value_expr: str, cutoff: int | None) -> None:
        """Buffer rows until the cutoff exceeds their ``value_expr`` (SQL). Call this first.

        The cutoff never decreases. Buffered rows are reread only by a batch that advances it.
        """
        previous_cutoff = self.recall("cutoff")
        buffer_ids = self.recall("held") or []
        cutoff = self.remember(
            "cutoff", max({cutoff, previous_cutoff} - {None}, default=None)
        )
        pending = self.rows
        if buffer_ids and cutoff != previous_cutoff:
            reader = self._spark.read.schema(pending.schema)
            pending = pending.union(reader.parquet(*map(self.held_folder, buffer_ids)))
            buffer_ids = []
        self.remember("held", [*buffer_ids, self.id])
        buffered = pending.filter(f"{value_expr} >= {_bigint_literal(cutoff)}")
        self._writes.append(
            lambda: folders.write_parquet_if_absent(buffered, self.held_folder(self.id))
        )
        self.rows = pending.filter(f"{value_expr} < {_bigint_literal(cutoff)}")

    def advance_clock(self, new_time: int | None) -> None:
        """Advance the clock to ``new_time``. The clock never moves backwards."""
        if new_time is not None and (self._clock is None or new_time > self._clock):
            self._clock = new_time

    def order_of(
        self, rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> SkewAwareOrdering:
        """Build a per-group ordering of ``rows``, which must contain each batch row exactly once.

        The pass that detects skewed groups also counts the batch and advances its clock.
        """
        row_count, max_time, sizes = compute_group_stats(
            rows, group_cols, order_cols, self._time
        )
        self._measured(row_count, max_time)
        return SkewAwareOrdering.of(
            rows, group_cols, order_cols, self.row_count, self.store, sizes
        )

    def stamped(self, arrival_cols: Sequence[str]) -> DataFrame:
        """Return the rows with the ``clock`` as of their arrival and a ``copies`` weight."""
        clock = EventClock(self.rows, arrival_cols, self._time, self.cache)
        self._measured(clock.row_count, clock.newest)
        return self.resumed(clock.stamped(self.store))

    def stamped_for(
        self, windows: SlidingWindows, arrival_cols: Sequence[str]
    ) -> DataFrame:
        """Like :meth:`stamped` but shuffle-free, for jobs that only check if windows are open."""
        clock = WindowClock(self.rows, arrival_cols, self._time, windows, self.cache)
        self._measured(clock.row_count, clock.newest)
        return self.resumed(clock.stamped(self.store))

    def resumed(self, with_clock: DataFrame) -> DataFrame:
        """Raise each row's batch-local ``clock`` to at least the previous batch's final clock."""
        previous_clock = _bigint_literal(self.recall("clock"))
        return with_clock.withColumn(
            "clock", expr(f"greatest(clock, {previous_clock})")
        )

    def cache(self, rows: DataFrame) -> DataFrame:
        """Persist rows until the batch ends."""
        self._cached.append(rows.persist())
        return rows

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize rows to a scratch folder that is deleted when the batch ends."""
        path = f"{self.folder}/scratch-{uuid.uuid4().hex}"
        self._stored.claim(path)
        rows.write.parquet(path)
        return folders.read_folder(self._spark, path, rows.schema)

    def carried(self, template: DataFrame, name: str = "rows") -> DataFrame:
        """Read the named state saved by the previous batch, using the schema of ``template``."""
        if self.id == 0:
            return template.limit(0)
        return folders.read_folder(
            self._spark, f"{self.previous_folder}/{name}", template.schema
        )

    def carry(self, rows: DataFrame, name: str = "rows") -> None:
        """Queue rows to be saved as state for the next batch."""
        self._writes.append(
            lambda: folders.write_parquet_if_absent(rows, f"{self.folder}/{name}")
        )

    def append(self, rows: DataFrame, folder: str) -> None:
        """Queue rows to be appended to an output folder."""
        self._output(lambda: folders.append_batch(rows, folder, self.id))

    def publish(self, records: DataFrame, topic: Topic) -> None:
        """Queue records to be published to a topic."""
        self._output(lambda: topic.publish(records, self.id))

    def recall(self, key: str) -> Any:
        """Return the metadata value that the previous batch saved under ``key``, or None."""
        return self._recalled.get(key)

    def remember(self, key: str, value: Any) -> Any:
        """Set and return a metadata value for the next batch. Retries reuse the original value."""
        return self._notes.setdefault(key, value)

    def commit(self) -> None:
        """Save the batch metadata so that retries reuse it, then write all outputs."""
        self._measure()
        self.remember("clock", self._clock)
        folders.write_metadata_if_absent(
            self._spark, f"{self.folder}/notes.json", self._notes
        )
        writes, self._writes = self._writes, []
        run_concurrently(self._spark, *writes)

    def release(self) -> None:
        """Unpersist cached DataFrames and delete scratch folders."""
        while self._cached:
            self._cached.pop().unpersist()
        self._stored.keep_only([])

    def _measure(self) -> None:
        """Compute the row count and maximum time, unless an earlier pass already did."""
        if self._row_count is None:
            self._measured(
                *self.rows.selectExpr("count(*)", f"max({self._time})").first()
            )

    def _measured(self, row_count: int, max_time: int | None) -> None:
        self._row_count = row_count
        self.advance_clock(max_time)
        state_partitions = (
            folders.get_folder_size(self._spark, self.previous_folder)
            // MIN_PARTITION_STATE_BYTES
        )
        target_partitions = 1 + row_count // MIN_PARTITION_ROWS + state_partitions
        self._spark.conf.set(
            _PARTITIONS, min(target_partitions, get_shuffle_partitions(self.rows))
        )

    def _output(self, write: Callable[[], Any]) -> None:
        # Skip batches with no rows and an unchanged clock to avoid accumulating empty folders.
        if self.id == 0 or self.row_count or self._clock != self.recall("clock"):
            self._writes.append(write)

    def _notes_in(self, folder: str) -> dict[str, Any]:
        return folders.read_metadata(self._spark, f"{folder}/notes.json")


def start_stateful_query(
    stream: DataFrame,
    time_expr: str,
    process_batch: Callable[[MicroBatch], None],
    checkpoint: str,
    every: timedelta | None,
    cache_input: bool = False,
) -> StreamingQuery:
    """Run ``process_batch`` on every micro-batch of a stream, with a clock driven by ``time_expr``.

    Each batch is read more than once. Rescanning Parquet is faster than caching it, so set
    ``cache_input`` only for streams that are expensive to compute, such as those that need parsing.
    """
    folder_tracker = folders.TempFolderTracker(stream.sparkSession)
    settings = {**_BATCH_SETTINGS, _PARTITIONS: get_shuffle_partitions(stream)}

    def run_batch(rows: DataFrame, batch_id: int) -> None:
        # Batches run in the query's cloned session, so these settings do not affect the caller.
        spark = rows.sparkSession
        for key, value in settings.items():
            spark.conf.set(key, value)
        with ExitStack() as cleanup:
            if cache_input:
                cleanup.callback(rows.persist().unpersist)
            batch = MicroBatch(rows, batch_id, time_expr, checkpoint)
            cleanup.callback(batch.release)
            folder_tracker.claim(batch.folder)
            folder_tracker.claim(batch.held_folder(batch_id))
            process_batch(batch)
            batch.commit()
        # Spark has not committed this batch yet, so a retry may still need the previous state.
        folder_tracker.keep_only(batch.needed_folders)

    return start(stream.writeStream.foreachBatch(run_batch), checkpoint, every)
