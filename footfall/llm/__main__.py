"""Apply one corpus operator to a Parquet table of ``doc_id`` and ``text``."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.contamination import flag_contaminated
from footfall.llm.credentials import find_secrets
from footfall.llm.fingerprints import fingerprint_documents
from footfall.llm.lines import drop_repeated_lines
from footfall.llm.near_duplicates import group_near_duplicates
from footfall.llm.pieces import decode_pieces, encode_pieces
from footfall.llm.quality import fit_quality, score_quality
from footfall.llm.substrings import remove_repeated_passages
from footfall.llm.token_counts import count_prefix_tokens
from footfall.llm.toxicity import fit_from_labels, score_toxicity
from footfall.session import build_session


def _fit_and_score_quality(docs: DataFrame, **options: int) -> DataFrame:
    """Fit a quality model on the corpus itself and add ``quality_score`` and ``keep``."""
    return score_quality(docs, fit_quality(docs, **options))


def _fit_and_score_toxicity(
    docs: DataFrame, labels: DataFrame, **options: int
) -> DataFrame:
    """Fit a model on labels (``doc_id``, ``toxic``) and add ``toxicity`` and ``is_toxic``."""
    return score_toxicity(docs, fit_from_labels(docs, labels, **options))


# Maps each command to its operator and option types. String options are required paths.
COMMANDS: dict[str, tuple[Callable[..., DataFrame], dict[str, type]]] = {
    "lines": (drop_repeated_lines, {"min_length": int, "min_documents": int}),
    "passages": (remove_repeated_passages, {"length": int}),
    "near-duplicates": (
        group_near_duplicates,
        {"width": int, "threshold": float, "bands": int, "rows": int},
    ),
    "fingerprints": (fingerprint_documents, {"k": int, "selected": int, "slots": int}),
    "quality": (_fit_and_score_quality, {"max_examples": int}),
    "toxicity": (
        _fit_and_score_toxicity,
        {"labels": str, "max_toxic": int, "max_unlabelled": int},
    ),
    "contamination": (
        flag_contaminated,
        {"benchmark": str, "width": int, "threshold": float},
    ),
    "secrets": (find_secrets, {"reach": int}),
    "token-counts": (count_prefix_tokens, {"tokenizer_path": str}),
    "encode": (encode_pieces, {"model_path": str, "threads": int}),
    "decode": (decode_pieces, {"model_path": str}),
}
_TABLES = ("labels", "benchmark")


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments. Omitted options fall back to the operator's defaults."""
    parser = ArgumentParser("python -m footfall.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (operator, options) in COMMANDS.items():
        docstring = operator.__doc__
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("input", help="Parquet table to read")
        subparser.add_argument(
            "output", help="new Parquet folder for its rows with the results"
        )
        for option, arg_type in options.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", type=arg_type, required=arg_type is str
            )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command."""

    def resolve_option(option: str) -> Any:
        value = vars(args)[option]
        return spark.read.parquet(value) if option in _TABLES else value

    operator, options = COMMANDS[args.command]
    kwargs = {
        option: resolve_option(option)
        for option in options
        if vars(args)[option] is not None
    }
    operator(spark.read.parquet(args.input), **kwargs).write.parquet(args.output)


if __name__ == "__main__":
    arguments = parse_args()
    with build_session() as session:
        run(session, arguments)
