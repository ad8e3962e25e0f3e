"""CLI commands for running streaming jobs."""

import inspect
from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from tickloom.cli.options import add_command, add_location_options, to_cli_flag
from tickloom.datasets import CANDLES, TICKS
from tickloom.jobs.maintenance import RETENTION_HOURS
from tickloom.metrics import OWN_PROJECT, PRODUCER_TARGET, STREAMING_TARGET
from tickloom.sources.history import read_history
from tickloom.sources.scrapes import stream_sample_text
from tickloom.sources.tables import TABLE_SCHEMAS, stream_parquet, table_path
from tickloom.sources.topics import topic_at
from tickloom.streaming.alerting import AlertService
from tickloom.streaming.batch_metrics import JobMetrics
from tickloom.streaming.candle_averages import CandleAverages
from tickloom.streaming.delivery_monitor import DeliveryMonitor
from tickloom.streaming.finalized import (
    FinalizedMovingAverages,
    FinalizedRsi,
    FinalizedWindows,
)
from tickloom.streaming.first_copies import ClosedCandleDeduplicator, TickDeduplicator
from tickloom.streaming.gauges import IndicatorGauges, IndicatorPanels
from tickloom.streaming.ingest import IngestSettings, run_ingest_service
from tickloom.streaming.job import StreamJob, supervise_queries
from tickloom.streaming.live_dashboards import run_dashboard_service
from tickloom.streaming.metric_ingest import MetricIngest
from tickloom.streaming.producer import Producer
from tickloom.streaming.producer_metrics import ProducerMetrics
from tickloom.streaming.progress import BatchLog
from tickloom.streaming.range_check import CandleRangeCheck
from tickloom.streaming.silence import TickGapDetector
from tickloom.streaming.ticks import LateTicks, PumpDumpAlerts
from tickloom.streaming.upserts import (
    AlertCounts,
    CurrentCandles,
    DailyStatistics,
    SlidingAverages,
    SlidingRsi,
)

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "job_metrics": JobMetrics,
    "alert_lines": PumpDumpAlerts,
    "alert_counts": AlertCounts,
    "sma": SlidingAverages,
    "rsi": SlidingRsi,
    "final_sma": FinalizedMovingAverages,
    "final_rsi": FinalizedRsi,
    "candle_sma": CandleAverages,
    "gauges": IndicatorGauges,
    "indicator_panels": IndicatorPanels,
    "daily_stats": DailyStatistics,
    "candles": CurrentCandles,
    "closed_candles": ClosedCandleDeduplicator,
    "distinct_ticks": TickDeduplicator,
    "late_ticks": LateTicks,
    "silences": TickGapDetector,
    "range_check": CandleRangeCheck,
    "alerts": AlertService,
    "delivery": DeliveryMonitor,
}

_TOPICS = ("ticker_topic", "kline_topic")


def produce(spark: SparkSession, options: Namespace) -> None:
    """Publish raw feed frames as keyed messages to both topics and quarantine invalid frames.

    Producer metrics are written to OUTPUT/metric_samples.
    """
    topics = {
        name: topic_at(address)
        for name in _TOPICS
        if (address := getattr(options, name))
    }
    metrics_options = {
        "heartbeat": True,
        "target": _get_target_labels(options, PRODUCER_TARGET),
    }
    jobs = [
        Producer(
            spark,
            options.output,
            f"{options.checkpoint}/messages",
            watchlist=options.pairs,
            **topics,
        ),
        ProducerMetrics(
            spark,
            options.output,
            f"{options.checkpoint}/metrics",
            options.pairs,
            **metrics_options,
        ),
    ]
    _run_jobs_concurrently(spark, options, jobs)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Append both topics to their history tables, OUTPUT/ticker and OUTPUT/kline.

    Streaming progress reports are written to OUTPUT/batch_log.parquet for the microbatch_health query.
    Ticker ingestion metrics are written to metric_samples under METRICS_OUTPUT, which defaults to OUTPUT.
    """
    topics = [topic_at(getattr(options, name), options.batch_limit) for name in _TOPICS]
    batch_log = BatchLog(
        spark, table_path(options.output, "batch_log"), options.site_id
    )
    metrics_args = _get_target_labels(options, STREAMING_TARGET), options.metrics_output
    settings = IngestSettings(
        *topics, options.output, options.checkpoint, options.live, *metrics_args
    )
    run_ingest_service(spark, settings, batch_log)


def dashboards(spark: SparkSession, options: Namespace) -> None:
    """Refresh OUTPUT/market and OUTPUT/infra from streamed metric samples, tracking data freshness per panel.

    With --live, they refresh every 5 and 10 seconds up to the current time. Each mode needs its own checkpoint.
    """
    run_dashboard_service(
        _source(spark, options, "metric_samples"),
        options.output,
        options.checkpoint,
        options.live,
    )


def ingest_metrics(spark: SparkSession, options: Namespace) -> None:
    """Upsert scraped samples into the metric store, OUTPUT/metric_store, and enforce its retention."""
    if options.text:
        samples_df = stream_sample_text(spark, options.metric_samples)
    else:
        samples_df = _source(spark, options, "metric_samples")
    job = MetricIngest(
        spark,
        options.output,
        options.checkpoint,
        options.projects,
        keep_hours=options.keep_hours,
    )
    job.run(samples_df, live=options.live)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run indicator, validation and alerting jobs concurrently, each writing to its own directory under OUTPUT.

    The daily_stats and candles jobs are seeded from a history table if one is provided.
    """
    job_classes = {name: STREAM_JOBS[name] for name in options.jobs}
    missing_flags = {
        to_cli_flag(table)
        for cls in job_classes.values()
        for table in cls.reads
        if not getattr(options, table)
    }
    if missing_flags:
        options.usage_error(f"these jobs need {', '.join(sorted(missing_flags))}")
    jobs = [_create_stream_job(spark, options, name) for name in job_classes]
    for job in jobs:
        if isinstance(job, DailyStatistics) and options.ticker_history:
            job.seed(read_history(spark, options.ticker_history, TICKS))
        if isinstance(job, CurrentCandles) and options.kline_history:
            job.seed(read_history(spark, options.kline_history, CANDLES))
    _run_jobs_concurrently(spark, options, jobs)
    for job in jobs:
        if isinstance(job, FinalizedWindows) and options.end_of_log:
            (table,) = job.reads
            job.end_log(
                topic_at(getattr(options, table)).read(spark),
                _source(spark, options, table),
            )


def add_commands(subparsers) -> None:
    """Register the streaming commands with ``subparsers``."""
    parser = _add_target_options(
        _add_stream_command(subparsers, "produce", produce, "feed_frames")
    )
    add_location_options(parser, *_TOPICS)
    parser.add_argument(
        "--pairs",
        metavar="LIST",
        help="comma-separated pairs to publish; all by default",
    )

    parser = _add_target_options(
        _add_stream_command(subparsers, "ingest", ingest, *_TOPICS)
    )
    add_location_options(parser, "metrics_output")
    parser.add_argument(
        "--site-id",
        type=int,
        default=1,
        metavar="N",
        help="this deployment, in the progress reports",
    )

    parser = _add_stream_command(
        subparsers, "ingest-metrics", ingest_metrics, "metric_samples"
    )
    parser.add_argument(
        "--text",
        action="store_true",
        help="the samples are files in the Prometheus text format",
    )
    parser.add_argument(
        "--projects",
        default=OWN_PROJECT,
        metavar="REGEX",
        help="whose containers to keep",
    )
    parser.add_argument(
        "--keep-hours",
        type=int,
        default=RETENTION_HOURS,
        metavar="N",
        help="default: %(default)s",
    )

    _add_stream_command(subparsers, "dashboards", dashboards, "metric_samples")

    parser = _add_target_options(_add_stream_command(subparsers, "stream", stream))
    parser.add_argument(
        "--end-of-log",
        action="store_true",
        help="no more input: release the last final windows",
    )
    parser.add_argument(
        "jobs", nargs="+", choices=STREAM_JOBS, metavar="JOB", help="see below"
    )
    job_descriptions = (
        f"  {name:18}{cls.__doc__.splitlines()[0]}" for name, cls in STREAM_JOBS.items()
    )
    parser.epilog = "\n".join(["jobs:", *job_descriptions])
    add_location_options(
        parser, *_TOPICS, "metric_samples", "log_offsets", "group_commits", "send_log"
    )
    add_location_options(parser, "ticker_history", "kline_history")


def _add_stream_command(subparsers, name: str, run, *inputs: str) -> ArgumentParser:
    parser = add_command(subparsers, name, run, *inputs, "output", "checkpoint")
    parser.add_argument(
        "--live",
        action="store_true",
        help="keep running; otherwise end when the input is used up",
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        metavar="N",
        help="records (broker) or files (folder) per batch",
    )
    return parser


def _add_target_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--job", metavar="NAME", help="the label job of published samples"
    )
    parser.add_argument(
        "--instance",
        metavar="NAME",
        help="their label instance; give each deployment its own",
    )
    return parser


def _get_target_labels(options: Namespace, default: dict[str, str]) -> dict[str, str]:
    return {name: getattr(options, name) or value for name, value in default.items()}


def _create_stream_job(spark: SparkSession, options: Namespace, name: str) -> StreamJob:
    target_param = inspect.signature(STREAM_JOBS[name]).parameters.get("target")
    job_kwargs = (
        {"target": _get_target_labels(options, target_param.default)}
        if target_param
        else {}
    )
    return STREAM_JOBS[name](
        spark, f"{options.output}/{name}", f"{options.checkpoint}/{name}", **job_kwargs
    )


def _run_jobs_concurrently(
    spark: SparkSession, options: Namespace, jobs: list[StreamJob]
) -> None:
    supervise_queries(
        query
        for job in jobs
        for query in job.queries(
            *[_source(spark, options, table) for table in job.reads], live=options.live
        )
    )


def _source(spark: SparkSession, options: Namespace, table: str) -> DataFrame:
    address = getattr(options, table)
    if table in _TOPICS:
        return topic_at(address, options.batch_limit).stream(spark)
    return stream_parquet(spark, address, TABLE_SCHEMAS[table], options.batch_limit)
