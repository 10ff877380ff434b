"""Write summary cells to HBase for low-latency point lookups."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import closing
from dataclasses import dataclass
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Row

from footfall.functions.aggregates import aliased_columns
from footfall.operators.cells import COLUMN_FAMILY

THRIFT_PORT = 9090


def _open_thrift_connection(host: str, port: int) -> Any:
    try:
        import happybase
    except ImportError as error:
        raise RuntimeError("writing to HBase needs happybase on every node") from error
    return happybase.Connection(host, port)


@dataclass(frozen=True)
class HBaseTable:
    """A table behind an HBase Thrift gateway. ``connect`` opens a HappyBase connection."""

    host: str
    name: str
    port: int = THRIFT_PORT
    batch_size: int = 1000
    connect: Callable[[str, int], Any] = _open_thrift_connection

    @classmethod
    def at(cls, address: str) -> HBaseTable:
        """Parse a ``host[:port]/name`` address into a table reference."""
        parts = urlsplit(f"//{address}")
        if not parts.hostname or not parts.path[1:]:
            raise ValueError(f"expected host[:port]/name, got {address}")
        return cls(parts.hostname, parts.path[1:], parts.port or THRIFT_PORT)

    def upsert(self, cells: DataFrame) -> None:
        """Upsert cells from the executors, creating the table if it is missing.

        All cells for a row key are written in one atomic put, so readers never see a partial
        summary. Task retries are idempotent.
        """
        with closing(self.connect(self.host, self.port)) as connection:
            if self.name.encode() not in connection.tables():
                connection.create_table(self.name, {COLUMN_FAMILY: {}})
        cell_expr = "struct(col_family || ':' || qualifier, cell_value)"
        puts = cells.groupBy("row_key").agg(
            *aliased_columns(cells=f"collect_list({cell_expr})")
        )
        puts.foreachPartition(self._send)

    def _send(self, puts: Iterable[Row]) -> None:
        with (
            closing(self.connect(self.host, self.port)) as connection,
            connection.table(self.name).batch(batch_size=self.batch_size) as batch,
        ):
            for key, cells in puts:
                batch.put(
                    key.encode(), {col.encode(): value.encode() for col, value in cells}
                )
