"""Queries that run each operator over a stored corpus and return one summary row per document.

Where DuckDB can express the result, the reference SQL follows the query. Tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from footfall.llm.contamination import flag_contaminated
from footfall.llm.corpus import read_table, sanitized_text
from footfall.llm.credentials import find_secrets
from footfall.llm.lines import drop_repeated_lines
from footfall.llm.near_duplicates import group_near_duplicates
from footfall.llm.pieces import encode_pieces
from footfall.llm.quality import fit_quality, score_quality
from footfall.llm.substrings import remove_repeated_passages
from footfall.llm.token_counts import count_prefix_tokens, longest_prefix, tokens_up_to
from footfall.llm.toxicity import fit_from_labels, score_toxicity

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 512


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and hash the remaining text."""
    deduped_df = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), repeated AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position)
                       FILTER (keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM keyed LEFT JOIN repeated USING (line_key)
GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the corpus and return each document's score and keep flag."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_quality(docs, fit_quality(docs))
    return scored_df.select("doc_id", col("quality_score").alias("score"), "keep")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and the code points that fit within ``TOKEN_LIMIT`` tokens."""
    docs = read_table(spark, data_dir, "documents")
    prefix_counts = col("prefix_tokens")
    return count_prefix_tokens(docs, tokenizer_path(BYTE_TOKENIZER)).select(
        "doc_id",
        octet_length(sanitized_text()).cast("bigint").alias("n_bytes"),
        tokens_up_to(prefix_counts).alias("n_tokens"),
        (tokens_up_to(prefix_counts) > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix(prefix_counts, TOKEN_LIMIT).alias("chars_within_limit"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte matches with earlier documents; return counts and the kept bytes' hash."""
    n_bytes = octet_length(sanitized_text()).cast("bigint")
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with parity and round-trip checks."""
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL)
    )
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "token_ids", n_tokens, "parity", "round_trip")


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, by four-word shingles and a similarity of 0.8."""
    grouped_df = group_near_duplicates(
        read_table(spark, data_dir, "documents"), width=4
    )
    return grouped_df.select("doc_id", "n_shingles", "component_id", "kept")


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the 20% held-out test split."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without held-out texts or labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_from_labels(docs.filter(~is_held_out()), labels.filter(~is_held_out()))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        col("is_toxic").cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and maximum containment."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged_df = flag_contaminated(docs, benchmark)
    return flagged_df.select("doc_id", "contaminated", "n_items", "containment")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's high-confidence secrets, plus all spans."""

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda span: span["kind"] == kind)
        return size(matches).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(format_spans(F.filter("secrets", lambda s: ~s["weak"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )
