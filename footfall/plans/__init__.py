"""Predefined reports: functions that take a Spark session and the input data directory.

A plan that runs a job writes the job's topics, tables and checkpoints to a new scratch directory,
then reads back and returns the output. Where a result can be expressed in plain SQL, a DuckDB
reference query named ``<NAME>_SQL`` follows the plan. It is not written to scale; it defines the
expected result that the tests compare the plan against.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Discover all plans in this package and return them keyed by name."""
    plans = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, member in inspect.getmembers(
            importlib.import_module(module_info.name)
        ):
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if (
                is_module_function
                and not name.startswith("_")
                and _has_plan_signature(member)
            ):
                plans[name] = member
    return plans


def _has_plan_signature(function: Callable) -> bool:
    return list(inspect.signature(function).parameters) == ["spark", "data_dir"]
