"""Ingestion of the ticker and kline topics into their history tables."""

import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.datasets import CANDLES, TICKS, Dataset
from tickloom.metrics import STREAMING_TARGET
from tickloom.operators import messages
from tickloom.session import cached, run_concurrently
from tickloom.sinks.append import Commit, append_once, read_parquet_or_empty
from tickloom.sinks.history import append_batch, decode_for_history
from tickloom.sinks.journal import get_metrics_journal
from tickloom.sources.history import read_partitions
from tickloom.sources.topics import Topic
from tickloom.streaming.batch_metrics import BatchMetrics
from tickloom.streaming.job import StreamJob, supervise_queries
from tickloom.streaming.progress import BatchLog


class HistoryIngest(StreamJob):
    """Writes each record and its topic position exactly once, to either the history table or quarantine."""

    dataset: Dataset
    metrics: BatchMetrics | None = None

    # For small batches, the cost is in writing one file per pair, not in data volume, so use many tasks.
    batch_settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        self.history_path = f"{output}/{self.dataset.name}"
        self.quarantine_path = f"{output}/quarantine/{self.dataset.name}"

    def prepare(self, topic: DataFrame) -> DataFrame:
        return decode_for_history(topic, self.dataset)

    def store(self, batch: DataFrame, commit: Commit) -> None:
        start_time = time.monotonic()
        with cached(batch):
            total_count, invalid_count = batch.select(
                F.count("*"), F.count("reason")
            ).first()
            valid_messages = messages.filter_valid_messages(batch).select(
                *self.dataset.ingested.names
            )
            writes = []
            if total_count > invalid_count:
                writes.append(
                    partial(append_batch, valid_messages, self.history_path, commit)
                )
            if invalid_count:
                writes.append(
                    partial(
                        append_once,
                        messages.rejected(batch),
                        self.quarantine_path,
                        commit,
                        ["reason"],
                    )
                )
            run_concurrently(self.spark, writes)
            if self.metrics and total_count > invalid_count:
                self.metrics.record(valid_messages, commit, start_time)

    def history(self) -> DataFrame:
        """Return the messages stored in the history table."""
        return read_partitions(self.spark, self.history_path, self.dataset.ingested)

    def quarantine(self) -> DataFrame:
        """Return the quarantined records with their position, raw value and rejection reason."""
        return read_parquet_or_empty(
            self.spark, self.quarantine_path, messages.QUARANTINED_RECORD
        )


class TickerIngest(HistoryIngest):
    """Stores ticks with their event time, date and pump or dump flag.

    If ``target`` labels are given, each batch with valid ticks also publishes ``BatchMetrics`` to ``metric_samples``
    under ``metrics_output``, which multiple instances may share. The batch duration includes the history write.
    """

    dataset = TICKS

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        target: Mapping[str, str] | None = None,
        metrics_output: str | None = None,
    ):
        super().__init__(spark, output, checkpoint)
        if target:
            samples = get_metrics_journal(spark, metrics_output or output)
            self.metrics = BatchMetrics(spark, f"{output}/pair_totals", samples, target)


class KlineIngest(HistoryIngest):
    """Stores open and closed candles, partitioned by event date."""

    dataset = CANDLES
    reads = ("kline_topic",)
    trigger_seconds = CANDLES.trigger_seconds


@dataclass(frozen=True)
class IngestSettings:
    """Source and sink settings for the ingest service. Unless ``live``, it stops once both topics are drained."""

    ticker_topic: Topic
    kline_topic: Topic
    output: str
    checkpoint: str
    live: bool = False
    target: Mapping[str, str] = field(default_factory=STREAMING_TARGET.copy)
    metrics_output: str | None = None


def run_ingest_service(
    spark: SparkSession, settings: IngestSettings, batch_log: BatchLog | None = None
) -> list[HistoryIngest]:
    """Run both ingest jobs concurrently. If either fails, stop the other and raise the error."""
    metrics_args = settings.target, settings.metrics_output
    topics_by_job = {
        TickerIngest(
            spark, settings.output, f"{settings.checkpoint}/ticker", *metrics_args
        ): settings.ticker_topic,
        KlineIngest(
            spark, settings.output, f"{settings.checkpoint}/kline"
        ): settings.kline_topic,
    }
    started_queries: dict[str, StreamingQuery] = {}

    def start_queries() -> Iterator[StreamingQuery]:
        for job, topic in topics_by_job.items():
            started_queries[job.dataset.name] = next(
                job.queries(topic.stream(spark), live=settings.live)
            )
            yield started_queries[job.dataset.name]

    try:
        supervise_queries(
            start_queries(),
            partial(batch_log.flush_if_due, started_queries) if batch_log else None,
        )
    finally:
        if batch_log:
            batch_log.flush(started_queries)
    return list(topics_by_job)
