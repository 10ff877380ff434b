"""Skew-aware window functions for groups of any size.

``Window.partitionBy(group)`` sends a whole group to one task, which fails for a gateway that
sends a third of all requests, or for a watermark computed over the whole log. If sampling detects
such a group, the rows are range partitioned by sort key into slices, which are materialized. The
window runs within each slice, and one summary row per slice carries the result across boundaries.
Sampling only affects how work is distributed: any slice boundaries give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, spark_partition_id

from footfall.functions.aggregates import aliased_columns
from footfall.operators.joins import join_lookup
from footfall.session import get_shuffle_partitions
from footfall.sources.folders import Materializer, materialize

# A group is large if it would fill half a shuffle partition and has more rows than this.
MAX_SMALL_GROUP = 500_000
SAMPLES_PER_PARTITION = 64
# A group size estimated from fewer samples than this is unreliable.
MIN_SAMPLES = 8

_THROUGH = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_BEFORE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_WHOLE = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_OF_TWO = {"max": "greatest", "min": "least"}


def _hash_expr(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})" if columns else "0L"


def compute_group_stats(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[str], value: str
) -> tuple[int, Any, tuple[float, float]]:
    """Return the row count, the maximum ``value`` and ``sizes`` for :meth:`SkewAwareOrdering.of`.

    This takes one pass: the sampling rate is fixed and high enough to detect any large group, so
    it does not depend on the row count. Unsampled rows are counted as a single group.
    """
    fraction = min(SAMPLES_PER_PARTITION / MAX_SMALL_GROUP, 1.0)
    hashed = rows.selectExpr("*", f"rand(1) < {fraction} AS _drawn").selectExpr(
        "_drawn",
        f"if(_drawn, {_hash_expr(group)}, 0) AS of_group",
        f"if(_drawn, {_hash_expr(order_by)}, 0) AS of_position",
        f"{value} AS value",
    )
    grouped = hashed.groupingSets(
        [["_drawn", "of_group"], ["_drawn", "of_position"]],
        "_drawn",
        "of_group",
        "of_position",
    )
    counts = grouped.agg(*aliased_columns(n="count(*)", greatest="max(value)"))
    row_count, max_value, max_group_size, max_ties = counts.selectExpr(
        "nvl(sum(n) FILTER (WHERE of_group IS NOT NULL), 0)",
        "max(greatest)",
        "nvl(max(n) FILTER (WHERE _drawn AND of_group IS NOT NULL), 0)",
        "nvl(max(n) FILTER (WHERE _drawn AND of_position IS NOT NULL), 0)",
    ).first()
    return row_count, max_value, (max_group_size / fraction, max_ties / fraction)


@dataclass(frozen=True)
class SkewAwareOrdering:
    """An ascending sort order within groups, with the skew flags that determine partitioning."""

    group: tuple[str, ...]
    order: tuple[str, ...]
    store: Materializer
    has_large_group: bool = False
    # Whether one sort key has as many rows as a large group. Range partitioning can't split ties.
    crowded: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        group: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
        store: Materializer = materialize,
        sizes: tuple[float, float] | None = None,
    ) -> SkewAwareOrdering:
        """Build an ordering, sampling the rows to detect skew. Sort columns must not be null.

        The result also applies to any aggregate of these rows that keeps the group and sort
        columns, so sample before a shuffle rather than after it. An estimated ``row_count`` saves
        a pass. So do estimated ``sizes``: the maximum rows per group and per sort key.
        """
        if row_count is None:
            row_count = rows.count()
        if row_count <= MAX_SMALL_GROUP:
            return cls(tuple(group), tuple(order_by), store)

        num_partitions = get_shuffle_partitions(rows)
        threshold = max(MAX_SMALL_GROUP, row_count / num_partitions / 2)
        if sizes is not None:
            max_group_size, max_ties = sizes
            return cls(
                tuple(group),
                tuple(order_by),
                store,
                max_group_size > threshold,
                max_ties > threshold,
            )

        fraction = min(SAMPLES_PER_PARTITION * num_partitions / row_count, 1.0)
        hashes = aliased_columns(
            of_group=_hash_expr(group), of_position=_hash_expr(order_by)
        )
        sample = rows.sample(fraction, seed=1).select(*hashes).repartition(1)
        by_group = sample.groupBy("of_group", "of_position").count().groupBy("of_group")
        sizes = by_group.agg(
            *aliased_columns(members="sum(count)", copies="max(count)")
        )
        max_group_size, max_ties = sizes.selectExpr(
            "nvl(max(members), 0)", "nvl(max(copies), 0)"
        ).first()
        sample_threshold = max(fraction * threshold, MIN_SAMPLES)
        return cls(
            tuple(group),
            tuple(order_by),
            store,
            max_group_size > sample_threshold,
            max_ties > sample_threshold,
        )

    def fold_copies(self, rows: DataFrame) -> DataFrame:
        """Add ``copies``, the number of identical rows that each output row represents.

        Rows are deduplicated only if duplicates would overfill a slice, which usually avoids a
        shuffle.
        """
        if self.crowded:
            return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))
        return rows.selectExpr("*", "1L AS copies")

    def preceding(
        self,
        rows: DataFrame,
        agg_func: Literal["max", "min"],
        value: str,
        output_col: str,
        dedup_col: str | None = None,
    ) -> DataFrame:
        """Add the max or min of ``value`` (SQL) over the group's preceding rows, or null if none.

        Of consecutive rows with the same value in ``dedup_col``, only the first is kept.
        """
        local_exprs = {"_local": f"{agg_func}({value}) OVER ({self._inside} {_BEFORE})"}
        if dedup_col:
            local_exprs["_repeated"] = (
                f"lag({dedup_col}) OVER ({self._inside}) <=> {dedup_col}"
            )
        carry_exprs = {
            "_carried": f"{agg_func}(_summary) OVER ({self._across} {_BEFORE})"
        }
        scanned = self._scan(rows, local_exprs, f"{agg_func}({value})", carry_exprs)
        if dedup_col:
            scanned = scanned.filter("NOT _repeated")
        return scanned.selectExpr(
            *rows.columns, f"{_OF_TWO[agg_func]}(_local, _carried) AS {output_col}"
        )

    def previous(
        self, rows: DataFrame, columns: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add a struct of ``columns`` from the group's previous row, or null if none."""
        struct_expr = f"struct({', '.join(columns)})"
        local_exprs = {"_local": f"lag({struct_expr}) OVER ({self._inside})"}
        last_row_expr = f"max_by({struct_expr}, struct({', '.join(self.order)}))"
        carry_exprs = {"_carried": f"lag(_summary) OVER ({self._across})"}
        scanned = self._scan(rows, local_exprs, last_row_expr, carry_exprs)
        return scanned.selectExpr(
            *rows.columns, f"coalesce(_local, _carried) AS {output_col}"
        )

    def running_sum(
        self, rows: DataFrame, value: str, output_col: str, total: str | None = None
    ) -> DataFrame:
        """Add the inclusive running sum of a non-null ``value``, and optionally the group total."""
        local_exprs = {
            "_local": f"sum({value}) OVER ({self._inside} {_THROUGH})",
            "_local_total": f"sum({value}) OVER ({self._inside} {_WHOLE})",
        }
        carry_exprs = {
            "_carried": f"sum(_summary) OVER ({self._across} {_BEFORE})",
            "_total": f"sum(_summary) OVER ({self._across} {_WHOLE})",
        }
        output_exprs = [f"_local + coalesce(_carried, 0) AS {output_col}"]
        if total:
            output_exprs.append(f"coalesce(_total, _local_total) AS {total}")
        return self._scan(rows, local_exprs, f"sum({value})", carry_exprs).selectExpr(
            *rows.columns, *output_exprs
        )

    @property
    def _inside(self) -> str:
        # The leading integer hash resolves most sort comparisons without reading the full rows.
        keys = ("_hash", "_slice", *self.group)
        return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(self.order)}"

    @property
    def _across(self) -> str:
        return f"PARTITION BY {', '.join(('_hash', *self.group))} ORDER BY _slice"

    def _scan(
        self,
        rows: DataFrame,
        local_exprs: dict[str, str],
        summary_expr: str,
        carry_exprs: dict[str, str],
    ) -> DataFrame:
        """Add window columns: ``local_exprs`` per slice, ``carry_exprs`` over slice summaries."""
        hashed = rows.selectExpr("*", f"{_hash_expr(self.group)} AS _hash")
        if not self.has_large_group:
            single_slice = hashed.selectExpr("*", "0 AS _slice")
            return single_slice.select(
                "*",
                *aliased_columns(**local_exprs, **dict.fromkeys(carry_exprs, "NULL")),
            )

        partitioned = hashed.repartitionByRange(
            get_shuffle_partitions(rows), "_hash", *self.order
        )
        sliced = self.store(partitioned.withColumn("_slice", spark_partition_id()))
        # Only groups that span a slice boundary need summaries, so each boundary adds at most two.
        keys = ["_hash", "_slice", *self.group]
        summaries = (
            sliced.groupBy(*keys)
            .agg(*aliased_columns(_summary=summary_expr))
            .select(
                *keys,
                *aliased_columns(
                    _slices=f"count(*) OVER ({self._across} {_WHOLE})", **carry_exprs
                ),
            )
            .filter("_slices > 1")
        )
        return join_lookup(
            sliced.select("*", *aliased_columns(**local_exprs)),
            self.store(summaries),
            keys,
            "left",
        )
