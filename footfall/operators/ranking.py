"""Ranking operators that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from footfall.operators.joins import join_lookup
from footfall.operators.quantiles import compute_cumulative_counts


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group by ``order_by`` (SQL), numbered from 1 as ``place``.

    For ``n`` up to 1000, Spark applies the limit in every task before the shuffle.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by})"
    )
    return rows.selectExpr("*", f"{row_number} AS place").filter(f"place <= {n}")


def with_rank(rows: DataFrame, score_col: str) -> DataFrame:
    """Add ``place``: 1 plus the number of rows with a higher integer score. Scans rows twice."""
    ranks = compute_cumulative_counts(rows, [], score_col).select(
        score_col, expr("samples - at_or_below + 1 AS place")
    )
    return join_lookup(rows, ranks, [score_col])
