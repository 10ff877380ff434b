"""Aliased expressions and measures with mergeable partial aggregates."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns from SQL, as in ``agg(*aliased_columns(requests="count(*)"))``."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def pushdown_barrier_sql(expression: str, name: str) -> str:
    """Return SQL that selects an expensive expression without later filters re-evaluating it.

    The expression is wrapped in a generator, which blocks Catalyst's predicate pushdown.
    """
    return f"explode_outer(array({expression})) AS {name}"


@dataclass(frozen=True)
class Measure:
    """An aggregate that can be computed on subsets of the data and then merged."""

    name: str
    # The SQL aggregate over events.
    aggregate: str
    # The SQL function that merges partial aggregates.
    merge: str = "sum"


def partial_aggregates(measures: Iterable[Measure]) -> list[Column]:
    """Return the aggregate columns that compute the measures from events."""
    return aliased_columns(**{measure.name: measure.aggregate for measure in measures})


def merge_expressions(measures: Iterable[Measure]) -> dict[str, str]:
    """Map each measure name to the SQL that merges its partial aggregates."""
    return {measure.name: f"{measure.merge}({measure.name})" for measure in measures}


def merge_aggregates(measures: Iterable[Measure]) -> list[Column]:
    """Return the columns that merge the measures' partial aggregates."""
    return aliased_columns(**merge_expressions(measures))
