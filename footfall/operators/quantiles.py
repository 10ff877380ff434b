"""Exact quantiles of integers in groups of any size.

Spark's exact ``percentile`` holds all of a group's values in one task's memory. This module builds
a histogram first, then derives ranks from a skew-aware running sum over the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from footfall.operators.ordering import SkewAwareOrdering
from footfall.sources.folders import materialize


def compute_cumulative_counts(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return a cumulative histogram with one row per group and value. Values must not be null.

    ``occurrences`` counts the rows equal to the value, ``at_or_below`` those less than or equal to
    it, and ``samples`` all rows in the group.
    """
    counts = rows.groupBy(*group_cols, value_col).agg(count("*").alias("occurrences"))
    histogram = materialize(counts, "histogram")
    order = SkewAwareOrdering.of(histogram, group_cols, [value_col])
    return order.running_sum(histogram, "occurrences", "at_or_below", total="samples")


def percentile_expr(value_col: str, percent: int) -> str:
    """Return a SQL aggregate that computes the nearest-rank percentile from cumulative counts."""
    return f"min(if(at_or_below * 100 >= samples * {percent}, {value_col}, NULL))"


def median_expr(value_col: str) -> str:
    """Return a SQL aggregate that computes the median from cumulative counts.

    For an even number of samples, this is the mean of the two middle values.
    """
    upper_median = f"min(if(at_or_below * 2 > samples, {value_col}, NULL))"
    return f"(double({percentile_expr(value_col, 50)}) + {upper_median}) / 2"
