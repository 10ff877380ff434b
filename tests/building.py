"""Builders for small test inputs. All requests, addresses and payloads are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.tables import SCHEMAS, TOPIC_SCHEMA

NOON = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)
ABSENT = object()


def at(minutes: float = 0, seconds: float = 0, **kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, seconds=seconds, **kwargs)


def format_iso(timestamp: datetime) -> str:
    """Format a UTC timestamp as ISO 8601 with a ``Z`` suffix, as producers do."""
    return timestamp.isoformat().replace("+00:00", "Z")


def make_arrow_table(
    schema: str, rows: Iterable[Mapping[str, Any] | Sequence[Any]]
) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def table(spark: SparkSession, schema: str, rows: Iterable[Any]) -> DataFrame:
    """Build a DataFrame from tuples or dicts that is evaluated in tasks, not by the optimizer."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema).coalesce(3)


def make_event_rows(*rows: Mapping[str, Any]) -> list[dict[str, Any]]:
    """Build access events in the given arrival order, with defaults for unspecified fields."""
    defaults = {
        "event_time": NOON,
        "http_method": "GET",
        "endpoint": "/home",
        "status_code": 200,
        "latency_ms": 10,
        "client_ip": "192.0.2.1",
    }
    return [
        {
            "record_id": index,
            "arrived_at": at(hours=1, seconds=index),
            **defaults,
            **row,
        }
        for index, row in enumerate(rows)
    ]


def events(spark: SparkSession, *rows: Mapping[str, Any]) -> DataFrame:
    """Build a DataFrame of access events using :func:`make_event_rows`."""
    return table(spark, SCHEMAS["access_events"], make_event_rows(*rows))


def make_access_json(**overrides: Any) -> str:
    """Build an access event payload from defaults and overrides; ``ABSENT`` omits a field."""
    fields = {
        "timestamp": format_iso(NOON),
        "metodo": "GET",
        "endpoint": "/home",
        "status": 200,
        "tempo_resposta_ms": 10,
        "ip_origem": "192.0.2.1",
        **overrides,
    }
    return json.dumps(
        {key: value for key, value in fields.items() if value is not ABSENT}
    )


def make_record_rows(*payloads: str | bytes | None, first: int = 0) -> list[tuple]:
    """Build topic records in the given arrival order, with offsets starting at ``first``."""
    encoded = (
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    )
    return [
        (0, n, at(hours=1, seconds=n), payload)
        for n, payload in enumerate(encoded, first)
    ]


def records(
    spark: SparkSession, *payloads: str | bytes | None, first: int = 0
) -> DataFrame:
    """Build a DataFrame of topic records using :func:`make_record_rows`."""
    return table(spark, TOPIC_SCHEMA, make_record_rows(*payloads, first=first))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first, with timestamps in UTC."""
    selected_df = df.selectExpr(*columns or ["*"])
    rows = zip(*(column.to_pylist() for column in selected_df.toArrow().columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
