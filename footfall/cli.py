"""The ``footfall`` command-line interface."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

import footfall
from footfall.commands import batch, streams
from footfall.commands.arguments import Command
from footfall.session import build_session


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse CLI arguments without starting Spark, so help and usage errors print immediately."""
    parser = ArgumentParser("footfall", description=footfall.__doc__)
    parser.add_argument("--master", help="Spark master; default: that of spark-submit")
    parser.add_argument(
        "--hive", action="store_true", help="keep tables in the Hive metastore"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for member in (*vars(batch).values(), *vars(streams).values()):
        if isinstance(member, Command):
            help_text = member.action.__doc__
            subparser = subparsers.add_parser(
                member.name, help=help_text, description=help_text
            )
            subparser.set_defaults(action=member.action)
            for name, options in member.arguments:
                subparser.add_argument(name, **options)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command to completion."""
    result = args.action(spark, args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.rows, truncate=100)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse CLI arguments and run the command in a new Spark session."""
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(footfall.__name__).setLevel(logging.INFO)
    with build_session(args.master, args.hive) as spark:
        run(spark, args)
