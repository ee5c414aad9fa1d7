"""Helpers for registering subcommands and parsing their arguments."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

TOPIC = "kafka://<servers>/<topic>, or a Parquet file or folder"
DATA = "folder with the stored tables, one <name>.parquet each"


def add_command(
    subparsers, handler: Callable[[SparkSession, Namespace], None], **required: str
) -> ArgumentParser:
    """Register ``handler`` as a subcommand, using its name as the command name and its docstring as the help text.

    ``required`` maps the names of required options to their help text.
    """
    parser = subparsers.add_parser(
        handler.__name__.replace("_", "-"),
        help=handler.__doc__,
        description=handler.__doc__,
    )
    parser.set_defaults(run=handler)
    for name, help_text in required.items():
        parser.add_argument(f"--{name}", required=True, help=help_text)
    return parser


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
