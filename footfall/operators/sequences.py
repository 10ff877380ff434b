"""As-of joins and interval overlap counts, implemented with sorting instead of self-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from footfall.operators.ordering import SkewAwareOrdering
from footfall.sources.folders import Materializer, materialize


def forward_asof_join(
    rows: DataFrame,
    join_keys: Sequence[str],
    value_cols: Sequence[str] = (),
    store: Materializer = materialize,
) -> DataFrame:
    """Match each left row to the first strictly later right row with the same join keys.

    Both sides are passed in one DataFrame, with ``is_answer`` true for the right side. Rows need an
    ``event_time`` and a ``record_id``, which breaks ties; duplicates count once. The match is added
    as ``answer``, a struct of those two columns and ``value_cols``, or null if there is none.
    """
    # Scan in reverse time order. Left rows sort first on ties, which excludes exact time matches.
    with_sort_key = rows.selectExpr("*", "-unix_micros(event_time) AS _ago_us")
    order = SkewAwareOrdering.of(
        with_sort_key, join_keys, ["_ago_us", "is_answer", "record_id"], store=store
    )
    right_struct = f"if(is_answer, struct({', '.join(('event_time', 'record_id', *value_cols))}), NULL)"
    matched = order.preceding(
        order.fold_copies(with_sort_key), "min", right_struct, "answer", "record_id"
    )
    return (
        matched.filter("NOT is_answer")
        .select(*rows.columns, "answer")
        .drop("is_answer")
    )


def count_open_intervals(
    intervals: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
    store: Materializer = materialize,
) -> DataFrame:
    """Count the group's open intervals at the start of each interval, including that interval.

    Expects ``record_id``, ``start_us``, ``end_us`` (exclusive) and the group columns; duplicates
    count once. Intervals with the same start are opened in ``record_id`` order. The count is a
    running sum over starts and ends (a sweep line), so the work is linear regardless of overlap.
    """

    def explode_boundaries(rows: DataFrame) -> DataFrame:
        boundaries = rows.selectExpr("*", "explode(array(1, -1)) AS change")
        at_us = "if(change = 1, start_us, end_us) AS at_us"
        return boundaries.selectExpr(*group_cols, "record_id", "change", at_us)

    order = SkewAwareOrdering.of(
        explode_boundaries(intervals),
        group_cols,
        ["at_us", "change", "record_id"],
        store=store,
    )
    open_counts = order.running_sum(
        explode_boundaries(intervals.distinct()), "change", output_col
    )
    return open_counts.filter("change = 1").selectExpr(
        *group_cols, "record_id", "at_us AS start_us", output_col
    )
