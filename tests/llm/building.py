"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from footfall.llm.corpus import SCHEMAS
from tests.building import make_arrow_table, table

_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tra", "ven", "ö", "ré", "dun", "pel", "is"]
_FUNCTION_WORDS = ["the", "of", "and", "to", "in"]


def generate_words(seed: int, count: int) -> list[str]:
    """Generate synthetic words deterministically from a seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return [generate_word() + "." * (rng.random() < 0.1) for _ in range(count)]


def generate_text(seed: int, count: int = 60) -> str:
    """Generate space-separated text using :func:`generate_words`."""
    return " ".join(generate_words(seed, count))


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text`` from a dictionary or from pairs."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return table(spark, "doc_id bigint, text string", list(rows))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect a mapping from ``doc_id`` to a column's value, or a tuple for multiple columns."""
    arrow_table = df.selectExpr("doc_id", *columns).toArrow()
    ids, *values = (column.to_pylist() for column in arrow_table.columns)
    return dict(zip(ids, values[0] if len(values) == 1 else zip(*values)))


def read_texts(data_dir: str, name: str = "documents") -> dict[int, str]:
    """Read a Parquet table's texts keyed by id, replacing nulls with empty strings."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return dict(
        zip(
            arrow_table.column(0).to_pylist(),
            arrow_table["text"].fill_null("").to_pylist(),
        )
    )


def store(output_dir: Path, **tables: list) -> str:
    """Write all corpus tables to ``output_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
