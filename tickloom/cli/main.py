"""Command-line argument parsing and command dispatch."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom import __version__
from tickloom.cli import batch, explore, streams
from tickloom.session import build_session, scratch_scope


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "tickloom", description="Market-data ingestion, analytics and monitoring."
    )
    parser.add_argument("--version", action="version", version=__version__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (streams, batch, explore):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command using ``spark``, or a session with the platform defaults if omitted. Exceptions propagate."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    if options.needs_spark:
        with scratch_scope():
            options.run(spark or build_session(master=options.master), options)
    else:
        options.run()
