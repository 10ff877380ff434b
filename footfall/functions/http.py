"""Expressions that classify HTTP status codes and normalize paths and client addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    expr,
    lit,
    regexp_replace,
    split,
    translate,
)

# SQL predicates on access events. Error ranges have no upper bound; ANY_ERROR covers SERVER_ERROR.
SERVER_ERROR = "status_code >= 500"
ANY_ERROR = "status_code >= 400"
SUCCESS = "status_code BETWEEN 200 AND 399"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"


def route_template(column: str) -> Column:
    """Normalize a path to its route template: ``/Article//17/?ref=x`` becomes ``/article/{id}``.

    Only ASCII letters are lowercased, since a server would not case-fold other scripts.
    """
    path = expr(f"trim(substring_index(substring_index({column}, '?', 1), '#', 1))")
    lowercase_path = translate(
        path, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    segments = array_join(array_remove(split(lowercase_path, "/"), ""), "/")
    return regexp_replace(concat(lit("/"), segments), r"/\d++(?=/|\z)", "/{id}")


def client_network(column: str) -> Column:
    """Return the /24 network of a canonical IPv4 address, or ``other`` for any other value."""
    return expr(
        rf"if({column} RLIKE r'^{_OCTET}(?:\.{_OCTET}){{3}}\z',"
        f" substring_index({column}, '.', 3) || '.0/24', 'other')"
    )
