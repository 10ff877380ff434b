"""Extract typed fields from JSON payloads, parsing each record once.

The decoders need details that ``from_json`` with a typed schema hides: whether ``200`` was quoted,
whether there are unknown keys, and whether there is trailing text. A payload is parsed by one of
two paths, which produce the same fields:

* The *fast path* (``Field.usual``) handles payloads with the producer's keys in the expected order
  and plain values. One regex verifies this, and values are extracted by splitting on quotes.
* The *fallback* (``Field.other``) prefixes every string with a tag before calling ``from_json``, to
  preserve type information. Its values are *tokens*: a string is its text prefixed with ``s``, any
  other value is its JSON text, and a missing or null value is null.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from footfall.functions.times import ISO_UTC, parse_iso_sql

# Fast-path values: printable ASCII without quotes or escapes, JSON integers, and UTC timestamps.
_FAST_PATH_PATTERNS = {
    str: r'"[\]-~#-\[ !]*+"',
    int: r"(?:0|-?[1-9]\d{0,18}+)",
    datetime: f'"{ISO_UTC}"',
}
_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_TAGGED_STRING = r'"s((?:[^"\\]++|\\.)*+")'
_NUMBER = r"^s?([+-]?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?)\z"

# Tagging also prevents a payload from forging the untagged sentinel object, so finding the sentinel
# as the second element proves that the payload was exactly one complete JSON value.
_PARSE_TAGGED = f"""from_json(
    '[' || regexp_replace(try_validate_utf8(string(payload)), r'{_STRING}', '"s$1')
        || ',{{"end":0}}]',
    'array<map<string, string>>',
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
_WHOLE_OBJECT = (
    "if(size(parsed) = 2 AND get(parsed, 1)['end'] = '0', get(parsed, 0), NULL)"
)
_LAST_VALUE = "get(map_values(members), size(members) - int(array_position(reverse(map_keys(members)), key)))"
_TOKEN_TYPE = r"""CASE WHEN token IS NULL THEN 'null' WHEN token LIKE 's%' THEN 'string'
    WHEN token IN ('true', 'false') THEN 'boolean' WHEN token RLIKE r'^-?\d++\s*\z' THEN 'integer'
    WHEN token LIKE '[%' THEN 'array' WHEN token LIKE '{%' THEN 'object' ELSE 'number' END"""


class Field(NamedTuple):
    """A field's SQL expressions for the fast path (``usual``) and the fallback (``other``)."""

    usual: str
    other: str


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``value`` to ``name`` in ``body``, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefilter_by_key(records: DataFrame, key: str) -> DataFrame:
    """Drop records that contain neither the literal key nor a Unicode escape, without parsing."""
    return records.filter(
        rf"""contains(string(payload), '"{key}"') OR contains(string(payload), r'\u')"""
    )


class JsonLayout:
    """The expected schema of the UTF-8 JSON object in a ``payload`` column.

    List keys in the order and with the type (``str``, ``int`` or ``datetime``) that the producer
    normally writes. Keys are case-sensitive, and the last value of a duplicate key is used.
    """

    def __init__(self, key_types: Mapping[str, type]) -> None:
        self._keys = dict(key_types)
        self._tagged_keys = f"array({', '.join(repr(f's{key}') for key in key_types)})"

    @property
    def keys(self) -> list[str]:
        """The keys declared in the layout."""
        return list(self._keys)

    def read(self, records: DataFrame, **fields: Field) -> DataFrame:
        """Add the fields as columns to a batch or streaming DataFrame."""
        members_pattern = ", ?+".join(
            f'"{re.escape(key)}": ?+{_FAST_PATH_PATTERNS[value_type]}'
            for key, value_type in self._keys.items()
        )
        is_fast_path = rf"string(payload) RLIKE r'^\{{{members_pattern}\}}\z'"
        fast_path_sql = ", ".join(
            f"'{name}', {field.usual}" for name, field in fields.items()
        )
        fallback_sql = ", ".join(
            f"'{name}', {field.other}" for name, field in fields.items()
        )
        values = f"if(_pieces IS NULL, {self._parsed(fallback_sql)}, named_struct({fast_path_sql}))"
        # The generator blocks Catalyst's predicate pushdown, so later filters cannot reparse.
        return (
            records.selectExpr(
                "*", f"""if({is_fast_path}, split(payload, '"'), NULL) AS _pieces"""
            )
            .selectExpr("* EXCEPT (_pieces)", f"{values} AS _values")
            .selectExpr("* EXCEPT (_values)", "inline_outer(array(_values))")
        )

    def is_object(self) -> Field:
        """Check whether the payload is exactly one JSON object."""
        return Field("true", "members IS NOT NULL")

    def has_other_keys(self) -> Field:
        """Check whether the object has keys not declared in the layout."""
        return Field(
            "false", f"size(array_except(map_keys(members), {self._tagged_keys})) > 0"
        )

    def other_keys(self) -> Field:
        """Extract the sorted, distinct keys not declared in the layout."""
        unknown_keys = f"array_except(map_keys(members), {self._tagged_keys})"
        return Field(
            "array()",
            f"array_sort(transform({unknown_keys}, key -> substring(key, 2)))",
        )

    def value_types(self) -> Field:
        """Extract a (``json_key``, ``json_type``) struct for each distinct key in the object."""
        format_struct = "named_struct('json_key', {}, 'json_type', {})".format
        fast_path_sql = ", ".join(
            format_struct(repr(key), "'integer'" if value_type is int else "'string'")
            for key, value_type in self._keys.items()
        )
        fallback_sql = format_struct(
            "substring(key, 2)", _let("token", _LAST_VALUE, _TOKEN_TYPE)
        )
        return Field(
            f"array({fast_path_sql})",
            f"transform(array_distinct(map_keys(members)), key -> {fallback_sql})",
        )

    def has_nested_value(self) -> Field:
        """Check whether any declared key holds an object or an array."""
        return Field(
            "false", "exists(tokens, token -> nvl(left(token, 1), '') IN ('{', '['))"
        )

    def present(self, key: str) -> Field:
        """Check whether the key has a non-null value."""
        return Field("true", f"{self._token(key)} IS NOT NULL")

    def text(self, key: str) -> Field:
        """Extract a string value unescaped, or any other value as its JSON text."""
        token = self._token(key)
        untagged = f"""regexp_replace({token}, r'{_TAGGED_STRING}', '"$1')"""
        return Field(
            self._piece(key),
            f"if({token} LIKE 's%', substring({token}, 2), {untagged})",
        )

    def integer(self, key: str, sql_type: str) -> Field:
        """Parse an ``int`` field, accepting only unquoted integers that fit ``sql_type``."""
        token = self._token(key)
        return Field(
            f"try_cast({self._piece(key)} AS {sql_type})",
            f"if({token} LIKE 's%', NULL, try_cast({token} AS {sql_type}))",
        )

    def lenient_int(self, key: str) -> Field:
        """Parse an ``int`` field from any number in 32-bit range, truncating toward zero."""
        number = f"try_cast(regexp_extract({self._token(key)}, r'{_NUMBER}') AS double)"
        in_range = f"if(number BETWEEN {-(2**31)} AND {2**31 - 1}, int(number), NULL)"
        return Field(self.integer(key, "int").usual, _let("number", number, in_range))

    def instant(self, key: str) -> Field:
        """Parse a ``datetime`` field if it is a valid ISO timestamp; no offset means UTC."""
        return Field(
            f"try_cast({self._piece(key)} AS timestamp)",
            parse_iso_sql(f"substring({self._token(key)}, 2)"),
        )

    def _piece(self, key: str) -> str:
        """Return fast-path SQL for a key's value. Each key and string value adds two quotes."""
        preceding_types = list(self._keys.values())[: list(self._keys).index(key)]
        index_after_key = (
            sum(2 if value_type is int else 4 for value_type in preceding_types) + 2
        )
        if self._keys[key] is int:
            delimiter = "," if len(preceding_types) + 1 < len(self._keys) else "}"
            return f"substring(substring_index(get(_pieces, {index_after_key}), '{delimiter}', 1), 2)"
        return f"get(_pieces, {index_after_key + 1})"

    def _token(self, key: str) -> str:
        return f"tokens[{list(self._keys).index(key)}]"

    def _parsed(self, fields_sql: str) -> str:
        """Return fallback SQL for a struct of fields, with ``members`` and ``tokens`` in scope."""
        tokens = f"transform({self._tagged_keys}, key -> {_LAST_VALUE})"
        members = _let("parsed", _PARSE_TAGGED, _WHOLE_OBJECT)
        return _let(
            "members", members, _let("tokens", tokens, f"named_struct({fields_sql})")
        )
