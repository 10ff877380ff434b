"""A merge-on-read Parquet table that supports upserts by key.

Parquet files are immutable, and rewriting a large table for every micro-batch would not scale.
Instead, each upsert writes only its own rows to a new versioned commit directory, and reads merge
the commits by key. Upserts periodically compact the newest commits to limit read amplification.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from footfall.operators.joins import join_lookup
from footfall.session import get_shuffle_partitions
from footfall.sources import folders

_COMMIT_DIR_PATTERN = re.compile(r"(\d{12})-since-(\d{12})(?:-in-(\d+))?(?:-by-(.+))?")
_BUCKET_COLUMN = "key_bucket"


class _Commit(NamedTuple):
    """A directory containing the merged upserts from version ``since`` through ``version``."""

    version: int
    since: int
    # Number of hash buckets for lookups, or 0 if unbucketed.
    buckets: int
    # ID of the streaming query that wrote the commit, if any.
    writer: str | None
    path: str


class KeyedTable:
    """A single-writer table with one row per key, created by its first upsert.

    By default, an upserted row replaces the existing one. ``merge`` maps non-key columns to a
    custom SQL aggregate over the existing and new values, such as ``{"cnt": "sum(cnt)"}``. If
    ``lookup_by`` names a key column, files are hash-bucketed by it so lookups can prune buckets.

    A run deletes only superseded commits that it wrote itself. A run that opens the table more
    than once should pass the same ``own`` tracker each time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        merge: Mapping[str, str] | None = None,
        most_folders: int = 16,
        lookup_by: str | None = None,
        own: folders.TempFolderTracker | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._key = list(key)
        self._merge = dict(merge or {})
        self._most_folders = most_folders
        self._lookup_by = lookup_by
        self._own = own or folders.TempFolderTracker(spark)

    def version(self) -> int | None:
        """Return the version of the latest upsert, or None if there are no commits."""
        commits = self._current_commits()
        return commits[-1].version if commits else None

    def read(self) -> DataFrame:
        """Read the current snapshot. Key column filters are pushed down to the key-sorted files."""
        commits = self._current_commits()
        paths = [commit.path for commit in commits]
        if len(paths) <= 1:
            return self._rows(paths).select(*self._columns)
        if self._merge:
            return self._combined(self._rows(paths)).select(*self._columns)
        # While the delta commits are small, their keys are broadcast to avoid shuffling the base.
        base_df = self._rows(paths[:1])
        delta_df = self._rows(paths[1:])
        unchanged_df = join_lookup(
            base_df, delta_df.select(self._key), self._key, "left_anti"
        )
        return unchanged_df.unionByName(self._combined(delta_df)).select(*self._columns)

    def lookup(self, value: Any) -> DataFrame:
        """Return rows whose ``lookup_by`` column equals ``value``. Reads one bucket per commit."""
        if self._lookup_by is None:
            raise ValueError(f"{self.path} was opened without lookup_by")
        lookup_key = lit(value).cast(
            StructType.fromDDL(self._schema)[self._lookup_by].dataType
        )
        key_hash = self.spark.sql("VALUES 0").select(xxhash64(lookup_key)).first()[0]
        paths = [
            (
                f"{commit.path}/{_BUCKET_COLUMN}={key_hash % commit.buckets}"
                if commit.buckets
                else commit.path
            )
            for commit in self._current_commits()
        ]
        candidates_df = self._rows(
            [path for path in paths if folders.exists(self.spark, path)]
        )
        matched_df = candidates_df.filter(col(self._lookup_by).eqNullSafe(lookup_key))
        return self._combined(matched_df).select(*self._columns)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Atomically upsert rows, which must have unique keys. Other keys are unchanged.

        Pass an increasing ``version``, such as a batch ID, to make retries idempotent: an upsert
        at the table's current version is skipped. Versions are not comparable across streaming
        queries, so a table written by one query rejects upserts from any other.
        """
        commits = self._current_commits()
        writer_id = folders.get_current_query_id(self.spark)
        if commits and commits[-1].writer != writer_id:
            raise ValueError(
                f"{self.path} belongs to another job, or to another checkpoint"
            )
        current_version = commits[-1].version if commits else -1
        version = current_version + 1 if version is None else version
        if version == current_version:
            return
        if version < current_version:
            raise ValueError(
                f"{self.path} is at version {current_version}, beyond {version}"
            )

        rows = rows.selectExpr(*self._columns, f"{version}L AS _version")
        to_compact = self._to_absorb(commits)
        if to_compact:
            rows = self._combined(
                self._rows([commit.path for commit in to_compact]).unionByName(rows)
            )
        path = self._write(
            rows, version, to_compact[0].since if to_compact else version, writer_id
        )
        if to_compact:
            # Retain the newly superseded commits until the next compaction for in-flight reads.
            self._own.keep_only([path, *(commit.path for commit in commits)])

    def compact(self) -> None:
        """Compact the table into a single commit. Run only when there are no active readers.

        The new commit is published atomically before any is deleted, so this is safe to interrupt
        and retry.
        """
        commits = self._current_commits()
        paths = [commit.path for commit in commits]
        if len(commits) > 1:
            merged_df = self._combined(self._rows(paths))
            latest = commits[-1]
            paths = [
                self._write(merged_df, latest.version, commits[0].since, latest.writer)
            ]
        self._own.keep_only(paths)

    def superseded(self) -> list[str]:
        """Return the paths of superseded commits. Those from earlier runs need manual cleanup."""
        active_commits = self._current_commits()
        return [
            commit.path for commit in self._commits() if commit not in active_commits
        ]

    def _write(
        self, rows: DataFrame, version: int, since: int, writer_id: str | None
    ) -> str:
        dir_name = f"{version:012d}-since-{since:012d}"
        sort_cols = self._key
        partition_by = None
        if self._lookup_by:
            num_buckets = min(
                get_shuffle_partitions(rows), self.spark.sparkContext.defaultParallelism
            )
            bucket_id = pmod(xxhash64(self._lookup_by), lit(num_buckets))
            rows = rows.withColumn(_BUCKET_COLUMN, bucket_id).hint(
                "rebalance", _BUCKET_COLUMN
            )
            dir_name = f"{dir_name}-in-{num_buckets}"
            sort_cols = [_BUCKET_COLUMN, *sort_cols]
            partition_by = _BUCKET_COLUMN
        path = (
            f"{self.path}/{dir_name}-by-{writer_id}"
            if writer_id
            else f"{self.path}/{dir_name}"
        )
        self._own.claim(path)
        folders.write_parquet_if_absent(
            rows.sortWithinPartitions(*sort_cols), path, partition_by
        )
        return path

    def _to_absorb(self, commits: list[_Commit]) -> list[_Commit]:
        """Select the commits to compact once the commit count reaches ``most_folders``.

        Compaction starts at the oldest commit that is no larger than all later commits combined,
        or at the latest commit if none qualifies.
        """
        if len(commits) < self._most_folders:
            return []
        sizes = [folders.get_folder_size(self.spark, commit.path) for commit in commits]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return commits[next(eligible_indices, -1) :]

    def _commits(self) -> list[_Commit]:
        """List all commits in write order."""
        matches = map(
            _COMMIT_DIR_PATTERN.fullmatch, folders.list_names(self.spark, self.path)
        )
        commits = [
            _Commit(
                int(match[1]),
                int(match[2]),
                int(match[3] or 0),
                match[4],
                f"{self.path}/{match[0]}",
            )
            for match in filter(None, matches)
        ]
        return sorted(commits, key=lambda commit: (commit.version, -commit.since))

    def _current_commits(self) -> list[_Commit]:
        """List the commits not superseded by compaction, oldest first."""
        active_commits: list[_Commit] = []
        for commit in self._commits():
            active_commits = [
                *(prev for prev in active_commits if prev.version < commit.since),
                commit,
            ]
        return active_commits

    def _rows(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self._schema}, _version bigint")
        return reader.option("recursiveFileLookup", "true").parquet(*paths)

    def _combined(self, rows: DataFrame) -> DataFrame:
        agg_exprs = [
            expr(self._merge.get(name, f"max_by({name}, _version)")).alias(name)
            for name in self._columns
            if name not in self._key
        ]
        return rows.groupBy(*self._key).agg(
            *agg_exprs, F.max("_version").alias("_version")
        )
