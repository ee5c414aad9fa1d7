"""Command-line interface, with one subcommand per manual or scheduled job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from postlytics.cli import batch, live
from postlytics.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected subcommand."""
    parser = ArgumentParser(
        prog="postlytics",
        description="Analytics for streams and archives of short posts.",
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    live.add_commands(subparsers)
    batch.add_commands(subparsers)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("postlytics").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    options.run(
        build_session(f"postlytics-{options.command}", options.master, spark_conf),
        options,
    )
