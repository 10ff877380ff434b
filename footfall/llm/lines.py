"""Dropping boilerplate: lines that many documents share. Runs on built-in functions alone."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from footfall.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    sanitized_text,
    join_derived_columns,
)
from footfall.llm.expressions import let
from footfall.session import get_shuffle_partitions
from footfall.sources.folders import materialize


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """The ``position`` and 128-bit ``line_hash`` of each line whose key is long enough."""
    texts = select_keyed_texts(docs).dropna(subset="doc_id")
    lines = texts.select(
        *ROW_KEY, posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = btrim("line", lit(string.whitespace))
    key = translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    return lines.filter(length(stripped) >= min_length).select(
        *ROW_KEY, "position", unhex(md5(key)).alias("line_hash")
    )


def _find_positions_to_drop(lines: DataFrame, min_documents: int) -> DataFrame:
    """The ``positions`` that each document loses.

    A line's documents are salted by their ids. Only one total per salt meets in a task, and the
    outcome goes back to just the salts that occur, so a line in every document is no hot key.
    """
    salts = lit(get_shuffle_partitions(lines))
    salted = lines.withColumn("salt", pmod(xxhash64("doc_id"), salts))
    per_salt = salted.groupBy("line_hash", "salt").agg(
        count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")
    )
    all_salts = Window.partitionBy("line_hash")
    repeated = per_salt.withColumns(
        {
            "documents": F.sum("documents").over(all_salts),
            "keeper": F.max("keeper").over(all_salts),
        }
    ).filter(col("documents") >= min_documents)
    dropped = salted.join(repeated, ["line_hash", "salt"]).filter("doc_id <> keeper")
    return dropped.groupBy(*ROW_KEY).agg(collect_set("position").alias("positions"))


def _remove_lines(lines: Column, positions: Column) -> Column:
    kept = array_except(sequence(lit(0), size(lines) - 1), positions)
    return array_join(transform(kept, lambda position: lines[position]), "\n")


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove from ``text`` the lines that many documents share; add ``n_lines`` and ``n_dropped``.

    Lines end at ``\\n``. A line's key has no ASCII white space at its ends and A-Z in lower case.
    A key of ``min_length`` code points or more that occurs in ``min_documents`` or more documents
    stays only in the one with the largest id, there as often as it occurs.

    A null or empty text is one empty line and comes back empty. Repeated rows count once and are
    all returned. Rows without id lose nothing, and columns named like a result are replaced.
    """
    hashed = materialize(_hash_lines(docs, min_length), "lines")
    lines = split(sanitized_text(), "\n")

    def results(dropped: Column) -> dict[str, Column]:
        shortened = let(lines, lambda each: _remove_lines(each, dropped["positions"]))
        return {
            "text": when(dropped.isNull(), sanitized_text()).otherwise(shortened),
            "n_lines": size(lines).cast("bigint"),
            "n_dropped": coalesce(array_size(dropped["positions"]), lit(0)).cast(
                "bigint"
            ),
        }

    return join_derived_columns(
        docs, _find_positions_to_drop(hashed, min_documents), results
    )
