"""Helpers for comparing a plan's result with its reference SQL."""

from __future__ import annotations

import sys

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.plans import Plan
from footfall.sources.tables import SCHEMAS


def get_reference_sql(plan: Plan) -> str | None:
    """Return the reference SQL defined in the plan's module, if any."""
    return getattr(sys.modules[plan.__module__], f"{plan.__name__.upper()}_SQL", None)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def query(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement against the tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


def _normalise_table(table: pa.Table) -> pa.Table:
    """Drop time zones, convert lists to strings and sort by the non-float columns."""
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us"))
        elif pa.types.is_list(column.type):
            column = pc.binary_join(column.cast(pa.list_(pa.string())), "\0")
        columns[name] = column
    sort_keys = [
        name
        for name, column in columns.items()
        if not pa.types.is_floating(column.type)
    ]
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, with a float tolerance for summation order."""
    actual, expected = _normalise_table(actual), _normalise_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-11,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            pairs = enumerate(zip(actual[name].to_pylist(), expected[name].to_pylist()))
            mismatch_index = next(
                index for index, (left, right) in pairs if left != right
            )
            left, right = (
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(f"{name} differs: {left} is not {right}")


def assert_matches_sql(result: pa.Table, statement: str, data_dir: str) -> None:
    """Assert that ``result`` matches the statement's output on the tables in ``data_dir``."""
    with connect(data_dir) as connection:
        assert_tables_equal(result, connection.sql(statement).to_arrow_table())
