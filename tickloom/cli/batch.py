"""Commands that run batch jobs."""

import datetime
from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from tickloom.cli.options import add_command, add_location_options
from tickloom.datasets import CANDLES, DATASETS, TICKS
from tickloom.jobs import dashboards, feed
from tickloom.jobs.jump_model import train_jump_model
from tickloom.jobs.maintenance import backfill_history, compact_history
from tickloom.jobs.regimes import learn_regimes
from tickloom.jobs.reports import check_quality, write_reports
from tickloom.operators.panels import LEAD_PAIRS
from tickloom.operators.series import get_latest_samples
from tickloom.operators.unions import stack
from tickloom.operators.watchlists import parse_watchlist
from tickloom.schemas import FEED_FRAME, METRIC_SAMPLE
from tickloom.sinks.folders import publish_snapshot
from tickloom.sinks.tables import read_validated
from tickloom.sources.catalog import register_history
from tickloom.sources.history import DateRange, read_history
from tickloom.sources.scrapes import write_sample_text
from tickloom.sources.topics import topic_at


def reports(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the seven standard reports, each in its own directory under OUTPUT."""
    write_reports(
        spark,
        options.ticker_history,
        options.kline_history,
        options.output,
        _get_date_range(options),
    )


def quality(spark: SparkSession, options: Namespace) -> None:
    """Validate both histories, write the invalid rows and print the counts per rule."""
    counts = check_quality(
        spark,
        options.ticker_history,
        options.kline_history,
        options.output,
        _get_date_range(options),
    )
    stack(counts, "dataset").show(truncate=False)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact and deduplicate the date partitions of a tick or candle history in place.

    Run this between ingest runs. Replaced files are kept under HISTORY/_replaced; see the 'unreferenced' command.
    """
    compact_history(
        spark,
        options.history,
        DATASETS[options.dataset],
        options.quarantine,
        _get_date_range(options),
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """After an outage, insert the events that are still in the topic but missing from the ingested history."""
    records = topic_at(options.topic).read(spark)
    inserted_df = backfill_history(
        records, DATASETS[options.dataset], options.history, options.quarantine
    )
    print(f"inserted {inserted_df.count()} rows")


def republish(spark: SparkSession, options: Namespace) -> None:
    """Replay a history into a topic for a new consumer."""
    feed.republish(
        _history(spark, options), DATASETS[options.dataset], topic_at(options.topic)
    )


def reprocess(spark: SparkSession, options: Namespace) -> None:
    """Parse archived feed frames into typed ticks or candles and write them to OUTPUT/DATASET."""
    archive = read_validated(spark, options.feed_frames, FEED_FRAME)
    feed.reprocess_frames(archive, DATASETS[options.dataset], options.output)


def register(spark: SparkSession, options: Namespace) -> None:
    """Create an external table over an ingested history if it does not exist, and discover new partitions."""
    register_history(
        spark, options.table, options.history, DATASETS[options.dataset].ingested
    )


def market_dashboard(spark: SparkSession, options: Namespace) -> None:
    """Run a one-off refresh of the market dashboard's serving table for the last 30 minutes.

    Indicators are computed from the topics if both are given, and read from their gauges otherwise.
    """
    addresses = options.ticker_topic, options.kline_topic
    topics = tuple(map(topic_at, addresses)) if all(addresses) else None
    pairs = {pair: pair for pair in parse_watchlist(options.pairs)} or LEAD_PAIRS
    dashboard = dashboards.refresh_market(
        _read_samples(spark, options), topics, options.now, pairs
    )
    publish_snapshot(dashboard, options.output, ["panel"])


def infrastructure_dashboard(spark: SparkSession, options: Namespace) -> None:
    """Run a one-off refresh of the infrastructure dashboard's serving table for the last hour."""
    dashboard = dashboards.refresh_infrastructure(
        _read_samples(spark, options), options.now
    )
    publish_snapshot(dashboard, options.output, ["panel"])


def export_metrics(spark: SparkSession, options: Namespace) -> None:
    """Write the latest value of each series to a new directory in the Prometheus text format."""
    write_sample_text(get_latest_samples(_read_samples(spark, options)), options.output)


def train_jumps(spark: SparkSession, options: Namespace) -> None:
    """Train the price jump prediction model and save it with its evaluation metrics and scores to a new directory."""
    candles = read_history(
        spark, options.kline_history, CANDLES, _get_date_range(options)
    )
    publish_snapshot(
        train_jump_model(candles, options.output), f"{options.output}/scores", ["split"]
    )


def train_regimes(spark: SparkSession, options: Namespace) -> None:
    """Train the market regime model and save its scaling parameters, cluster centres and hourly regimes per pair."""
    ticks = read_history(spark, options.ticker_history, TICKS, _get_date_range(options))
    publish_snapshot(learn_regimes(ticks, options.output), f"{options.output}/hours")


def add_commands(subparsers) -> None:
    """Register the batch commands with ``subparsers``."""
    histories = ("ticker_history", "kline_history")
    topics = ("ticker_topic", "kline_topic")
    _add_date_options(add_command(subparsers, "reports", reports, *histories, "output"))
    _add_date_options(add_command(subparsers, "quality", quality, *histories, "output"))
    _add_date_options(
        _add_dataset_option(
            add_command(subparsers, "compact", compact, "history", "quarantine")
        )
    )
    _add_date_options(
        _add_dataset_option(
            add_command(subparsers, "republish", republish, "history", "topic")
        )
    )
    _add_dataset_option(
        add_command(subparsers, "reprocess", reprocess, "feed_frames", "output")
    )
    _add_dataset_option(
        add_command(subparsers, "backfill", backfill, "topic", "history", "quarantine")
    )

    parser = _add_dataset_option(
        add_command(subparsers, "register", register, "history")
    )
    parser.add_argument(
        "--table", required=True, help="the table's name in the session's catalog"
    )

    parser = _add_now_option(
        add_command(
            subparsers, "market-dashboard", market_dashboard, "metric_samples", "output"
        )
    )
    add_location_options(parser, *topics)
    parser.add_argument(
        "--pairs",
        default="",
        metavar="LIST",
        help="pairs to follow; default: the two lead pairs",
    )
    _add_now_option(
        add_command(
            subparsers,
            "infra-dashboard",
            infrastructure_dashboard,
            "metric_samples",
            "output",
        )
    )
    add_command(
        subparsers, "export-metrics", export_metrics, "metric_samples", "output"
    )

    _add_date_options(
        add_command(subparsers, "train-jumps", train_jumps, "kline_history", "output")
    )
    _add_date_options(
        add_command(
            subparsers, "train-regimes", train_regimes, "ticker_history", "output"
        )
    )


def iso_time(text: str) -> datetime.datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=datetime.UTC)


def _add_dataset_option(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("dataset", choices=DATASETS)
    return parser


def _add_date_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--since",
        type=datetime.date.fromisoformat,
        metavar="DATE",
        help="first stored date to read",
    )
    parser.add_argument(
        "--until",
        type=datetime.date.fromisoformat,
        metavar="DATE",
        help="last stored date to read",
    )
    return parser


def _add_now_option(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--now",
        type=iso_time,
        metavar="TIME",
        help="end of the span; default: the newest data",
    )
    return parser


def _get_date_range(options: Namespace) -> DateRange:
    return DateRange(options.since, options.until)


def _history(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_history(
        spark, options.history, DATASETS[options.dataset], _get_date_range(options)
    )


def _read_samples(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_validated(spark, options.metric_samples, METRIC_SAMPLE)
