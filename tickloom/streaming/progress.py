"""Persist streaming query progress reports, which are used to compute stream health."""

import datetime
import time
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.schemas import BATCH_LOG
from tickloom.session import create_literal_df
from tickloom.sinks.append import append_once


class BatchLog:
    """Appends a ``schemas.BATCH_LOG`` row for every completed micro-batch to a Parquet folder.

    Rows are flushed every ``flush_s`` seconds, before Spark can evict their reports, and at shutdown. Unflushed
    rows are lost if the process is killed.
    """

    def __init__(
        self, spark: SparkSession, path: str, site_id: int, flush_s: float = 300
    ):
        self.spark = spark
        self.path = path
        self.site_id = site_id
        self.flush_s = flush_s
        self._flushed_at = time.monotonic()
        self._last_batch: dict[str, int] = {}

    def flush_if_due(self, queries: Mapping[str, StreamingQuery]) -> None:
        """Flush on a time or backlog threshold. Call often: by default Spark retains only 100 reports per query."""
        max_retained = int(
            self.spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
        )
        reports = {name: query.lastProgress for name, query in queries.items()}
        backlogs = (
            report.batchId - self._last_batch.get(name, -1)
            for name, report in reports.items()
            if report
        )
        if (
            time.monotonic() - self._flushed_at >= self.flush_s
            or 4 * max(backlogs, default=0) >= max_retained
        ):
            self.flush(queries)

    def flush(self, queries: Mapping[str, StreamingQuery]) -> None:
        """Write a row for each batch that the queries have completed since the last flush."""
        rows = []
        for name, query in queries.items():
            for report in query.recentProgress:
                # An idle query also reports progress, using the ID of a batch that has not run yet.
                if (
                    "addBatch" in report.durationMs
                    and report.batchId > self._last_batch.get(name, -1)
                ):
                    started_at = datetime.datetime.fromisoformat(report.timestamp)
                    duration_s = report.batchDuration / 1000
                    rows.append(
                        (
                            self.site_id,
                            name,
                            report.batchId,
                            started_at,
                            report.numInputRows,
                            duration_s,
                        )
                    )
                    self._last_batch[name] = report.batchId
        if rows:
            append_once(
                create_literal_df(self.spark, BATCH_LOG, rows), self.path, commit=None
            )
        self._flushed_at = time.monotonic()
