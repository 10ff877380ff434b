"""Filter toxic, duplicate and benchmark-contaminated documents, then tokenize the corpus.

Each stage consumes the previous stage's output. All but the last return only the columns of
``documents``. See each operator for how it handles nulls, empty text and duplicate rows; no stage
drops a document for a missing text or id. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from footfall.llm.contamination import flag_contaminated
from footfall.llm.corpus import DOCUMENT_COLUMNS, read_table
from footfall.llm.lines import drop_repeated_lines
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.pieces import encode_pieces
from footfall.llm.queries import PIECE_MODEL, tokenizer_path
from footfall.llm.toxicity import fit_from_labels, score_toxicity
from footfall.session import build_session
from footfall.sources.folders import IterationCheckpointer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents and the ``labels`` table, and drop toxic documents."""
    model = fit_from_labels(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).filter("NOT is_toxic").select(*DOCUMENT_COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines repeated across many documents and recompute ``n_chars``."""
    cleaned = drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    return cleaned.select(*DOCUMENT_COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    flagged = flag_contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, with parity and round-trip checks."""
    encoded = encode_pieces(docs, tokenizer_path(PIECE_MODEL))
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select(
        "doc_id", "lang", "source", "token_ids", n_tokens, "parity", "round_trip"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("minhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing after each stage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark, "pipeline")
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    with build_session() as session:
        run(session, args.data_dir).write.parquet(args.output)
