"""Parse and format the numeric strings used in stores and CSV files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _parsed(column: str, pattern: str, sql_type: str) -> Column:
    return expr(
        rf"if({column} RLIKE r'^{pattern}\z', try_cast({column} AS {sql_type}), NULL)"
    )


def parse_integer(column: str) -> Column:
    """Parse decimal digits with an optional sign as a 64-bit integer; null otherwise."""
    return _parsed(column, r"[+-]?\d++", "bigint")


def parse_decimal(column: str) -> Column:
    """Parse decimal digits with an optional sign and fraction as a double; null otherwise."""
    return _parsed(column, r"[+-]?\d++(\.\d++)?", "double")


def format_two_decimals(column: str) -> Column:
    """Format a double like ``100.0``, ``12.5`` or ``66.67``. A plain cast can give ``1.0E7``."""
    return expr(f"regexp_replace(string(cast({column} AS decimal(38, 2))), '0$', '')")
