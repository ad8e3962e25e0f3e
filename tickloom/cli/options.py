"""CLI options shared across commands."""

import argparse
import inspect
from collections.abc import Callable

# Help text for each path or topic option, keyed by option name.
LOCATION_OPTIONS = {
    "data": "folder with one <table>.parquet file or folder per table",
    "feed_frames": "Parquet file or folder of raw feed frames",
    "ticker_topic": "kafka://host:port/topic, or a folder standing in for it",
    "kline_topic": "kafka://host:port/topic, or a folder standing in for it",
    "topic": "kafka://host:port/topic, or a folder standing in for it",
    "ticker_history": "the stored ticks",
    "kline_history": "the stored candles",
    "history": "the dataset's stored rows",
    "metric_samples": "Parquet file or folder of metric samples",
    "log_offsets": "Parquet file or folder of the broker's polled offsets",
    "group_commits": "Parquet file or folder of the consumer groups' commits",
    "send_log": "Parquet file or folder of the producer's attempts to publish",
    "metrics_output": "folder under which several ingests publish to one metric_samples",
    "output": "folder to write to",
    "quarantine": "folder for unusable records",
    "checkpoint": "folder for the streams' progress; give the same one to resume",
}


def add_command(
    subparsers, name: str, handler: Callable, *locations: str
) -> argparse.ArgumentParser:
    """Add a subcommand with ``locations`` as required options, using the docstring of ``handler`` as its help text."""
    description = inspect.getdoc(handler) or name
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(run=handler, needs_spark=True, usage_error=parser.error)
    add_location_options(parser, *locations, required=True)
    return parser


def add_location_options(
    parser: argparse.ArgumentParser, *names: str, required: bool = False
) -> None:
    """Add the named options from ``LOCATION_OPTIONS`` to ``parser``."""
    for name in names:
        parser.add_argument(
            to_cli_flag(name),
            required=required,
            metavar="PATH",
            help=LOCATION_OPTIONS[name],
        )


def to_cli_flag(name: str) -> str:
    """Convert a snake_case option name to its ``--kebab-case`` flag."""
    return "--" + name.replace("_", "-")
