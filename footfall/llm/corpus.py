"""Corpus table schemas, and helpers for keying documents and joining results back to them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Results are keyed by id and text hash, so they never join to a different text with the same id.
ROW_KEY = ("doc_id", "version")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def row_key() -> tuple[Column, Column]:
    """Return the ``ROW_KEY`` column expressions for a table of documents."""
    return col("doc_id").cast("bigint").alias("doc_id"), xxhash64("text").alias(
        "version"
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the row key and sanitized ``text`` of each row."""
    return docs.select(*row_key(), sanitized_text().alias("text"))


def _unique_column_name(docs: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    docs: DataFrame,
    value: Column,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Compute ``value`` once per row and add the columns that ``derive_columns`` builds from it."""
    temp_name = _unique_column_name(docs, "_value")
    return (
        docs.withColumn(temp_name, value)
        .withColumns(derive_columns(col(temp_name)))
        .drop(temp_name)
    )


def join_derived_columns(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``results`` on the row key and add the columns built by ``derive_columns``.

    ``results`` must have at most one row per row key. ``derive_columns`` receives that row as a
    struct, or null if there is no match.
    """
    version_name = _unique_column_name(docs, "_version")
    result_name = _unique_column_name(docs, "_found")
    result = col(result_name)
    join_condition = col("doc_id").eqNullSafe(result["doc_id"]) & (
        col(version_name) == result["version"]
    )
    joined = docs.withColumn(version_name, row_key()[1]).join(
        results.select(struct("*").alias(result_name)), join_condition, "left"
    )
    return joined.withColumns(derive_columns(result)).drop(version_name, result_name)


def sample_texts(docs: DataFrame, max_texts: int) -> DataFrame:
    """Sample up to ``max_texts`` distinct texts by smallest hash, regardless of partitioning."""
    hashed = docs.select(sanitized_text().alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    smallest_hashes = hashed.select("draw").distinct().orderBy("draw").limit(max_texts)
    cutoff = smallest_hashes.agg(F.max("draw")).first()[0]
    return hashed.filter(col("draw") <= lit(cutoff)).select("text").distinct()
