"""Helpers for building column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    lit,
    log2,
    sequence,
    size,
    transform,
    try_element_at,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a value once and pass it to ``body``.

    Without this, an expression used inside a lambda is re-evaluated for every element.
    """
    return transform(array(value), body)[0]


def count_below(sorted_array: Column, target: Column) -> Column:
    """Count the elements less than ``target`` in a non-empty, ascending array by binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), exponent)
        return when(
            try_element_at(sorted_array, candidate) < target, candidate
        ).otherwise(count)

    exponents = sequence(ceil(log2(size(sorted_array))).cast("int"), lit(0))
    return aggregate(exponents, lit(0), advance)
