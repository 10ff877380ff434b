"""Helpers for declaring CLI commands, and their shared arguments."""

from __future__ import annotations

import re
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.windows import DEFAULT_WINDOWS, SlidingWindows
from footfall.sources.folders import read_folder
from footfall.sources.log_files import stream_log_files
from footfall.sources.tables import SCHEMAS, default_categories
from footfall.sources.topics import open_topic

Argument = tuple[str, dict[str, Any]]
Action = Callable[[SparkSession, Namespace], DataFrame | StreamingQuery | None]

_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


@dataclass(frozen=True)
class Command:
    """A CLI action and its arguments. It may return a DataFrame to output or a query to await."""

    action: Action
    arguments: tuple[Argument, ...]

    @property
    def name(self) -> str:
        """The subcommand name: the action's function name in kebab-case."""
        return self.action.__name__.replace("_", "-")


def command(*arguments: Argument) -> Callable[[Action], Command]:
    """Decorate a function as a CLI command. Its docstring becomes the help text."""
    return lambda action: Command(action, arguments)


def argument(name: str, text: str, **options: Any) -> Argument:
    """Define an argument with help text and additional ``argparse`` options."""
    return name, {"help": text, **options}


def flag(name: str, text: str) -> Argument:
    """Define a boolean flag."""
    return argument(name, text, action="store_true")


def topic(name: str, text: str) -> Argument:
    """Define a topic argument that accepts a directory or a Kafka URL."""
    return argument(
        name, f"{text}: a folder, or kafka://host:port/name", type=open_topic
    )


def duration(text: str) -> timedelta:
    """Parse a duration like ``30s`` or ``10m``."""
    match = re.fullmatch(rf"(\d+)({'|'.join(_DURATION_UNITS)})", text)
    if not match:
        raise ArgumentTypeError(f"expected a duration like 30s or 10m, got {text}")
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def positive(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise ArgumentTypeError(f"expected at least 1, got {text}")
    return int(text)


EVENTS_ARG = argument("events", "Parquet folder of typed access events")
CATEGORIES_ARG = argument(
    "--categories", "Parquet table of endpoint and category; default: built in"
)
CHECKPOINT_ARG = argument(
    "--checkpoint", "folder in which the job keeps its progress", required=True
)
TRIGGER_INTERVAL_ARG = argument(
    "--every", "keep running, a batch this often; default: catch up", type=duration
)
LOG_FILE_ARGS = (
    argument("logs", "folder in which rotated log files appear"),
    argument("--pattern", "names of the files that are complete", default="*"),
    argument("--max-files", "ship at most this many files in one batch", type=positive),
    argument(
        "--max-age",
        "forget and skip files this much older than the newest",
        type=duration,
    ),
)
OUTPUT_ARGS = (
    argument(
        "--output", "write all rows to this new Parquet folder instead of printing some"
    ),
    argument(
        "--rows", "rows to print (default: %(default)s)", type=positive, default=40
    ),
)
WINDOW_ARGS = (
    argument(
        "--size",
        "window length (default: 10m)",
        type=duration,
        default=DEFAULT_WINDOWS.size,
    ),
    argument(
        "--slide",
        "window step (default: 1m)",
        type=duration,
        default=DEFAULT_WINDOWS.slide,
    ),
    argument(
        "--delay",
        "grace time (default: 30s)",
        type=duration,
        default=DEFAULT_WINDOWS.delay,
    ),
)


def categories_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the endpoint dimension table given by ``CATEGORIES_ARG``, or the built-in default."""
    if args.categories is None:
        return default_categories(spark)
    return read_folder(spark, args.categories, SCHEMAS["endpoint_categories"])


def log_stream_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    """Open the stream of log lines configured by ``LOG_FILE_ARGS``."""
    return stream_log_files(
        spark, args.logs, args.pattern, args.max_files, args.max_age
    )


def windows_from_args(args: Namespace) -> SlidingWindows:
    """Build the sliding window configuration from ``WINDOW_ARGS``."""
    return SlidingWindows(args.size, args.slide, args.delay)
