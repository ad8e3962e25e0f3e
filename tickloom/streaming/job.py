"""Base class and helpers for streaming jobs: output and checkpoint paths, triggers and query lifecycle."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.datasets import TICKS
from tickloom.functions.clock import is_valid_epoch_ms
from tickloom.session import cached, new_scratch_path, scratch_scope
from tickloom.sinks.append import Commit, append_once
from tickloom.sinks.journal import Journal
from tickloom.sources.storage import Location

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.2


class StreamJob(ABC):
    """Base class for jobs that build a streaming DataFrame (``prepare``) and write each micro-batch (``store``).

    ``store`` must be idempotent for a given commit. ``reads`` lists the source tables (see ``sources.tables``)
    whose streams are passed to ``prepare``, in argument order. ``batch_settings`` are applied to the session
    that Spark creates for the stream, not to the caller's session.

    ``event_times`` lists the job's event-time columns, in epoch milliseconds. Rows with an out-of-range value, such
    as a timestamp sent in microseconds, go to ``output/quarantine/bad_time`` instead of to ``store``.
    """

    reads: tuple[str, ...] = ("ticker_topic",)
    trigger_seconds = TICKS.trigger_seconds
    output_mode = "append"
    event_times: tuple[str, ...] = ()
    batch_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        self.spark = spark
        self.output = output
        self.checkpoint = checkpoint

    @classmethod
    def in_workspace(cls, spark: SparkSession, **settings) -> Self:
        """Create the job with fresh output and checkpoint paths under the session's shared scratch directory."""
        root = new_scratch_path(spark, cls.__name__)
        return cls(spark, f"{root}/output", f"{root}/checkpoint", **settings)

    @abstractmethod
    def prepare(self, *sources: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``store``."""

    @abstractmethod
    def store(self, batch: DataFrame, commit: Commit) -> None:
        """Apply one micro-batch to the job's outputs."""

    def queries(
        self, *sources: DataFrame, live: bool = False
    ) -> Iterator[StreamingQuery]:
        """Lazily start and yield the job's streaming queries."""
        yield self._store_batches(self.prepare(*sources), self.checkpoint, live)

    def run(self, *sources: DataFrame, live: bool = False) -> Self:
        """Resume from the checkpoint and run indefinitely if ``live``, otherwise until available input is processed."""
        supervise_queries(self.queries(*sources, live=live))
        return self

    def _store_batches(
        self, stream: DataFrame, checkpoint: str, live: bool
    ) -> StreamingQuery:
        previous_commit: Commit | None = None

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            nonlocal previous_commit
            if previous_commit:
                # Spark starts a batch only after the previous one has been committed.
                previous_commit.retire()
            for name, value in self.batch_settings.items():
                batch.sparkSession.conf.set(name, value)
            # The query ID is tied to the checkpoint, so it has the same lifetime as the batch IDs.
            commit = Commit(
                batch.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                batch_id,
            )
            start_time = time.monotonic()
            with scratch_scope():
                self._store_datable(batch, commit)
            previous_commit = commit
            log.info(
                "%s stored batch %d in %.1f s",
                type(self).__name__,
                batch_id,
                time.monotonic() - start_time,
            )

        return self._launch(
            stream.writeStream.outputMode(self.output_mode).foreachBatch(process_batch),
            checkpoint,
            live,
        )

    def _store_datable(self, batch: DataFrame, commit: Commit) -> None:
        if not self.event_times:
            self.store(batch, commit)
            return
        has_invalid_time = F.greatest(
            F.lit(False), *(~is_valid_epoch_ms(name) for name in self.event_times)
        )
        with cached(batch):
            if batch.filter(has_invalid_time).count():
                append_once(
                    batch.filter(has_invalid_time),
                    f"{self.output}/quarantine/bad_time",
                    commit,
                )
            self.store(batch.filter(~has_invalid_time), commit)

    def _launch(
        self, writer: DataStreamWriter, checkpoint: str, live: bool
    ) -> StreamingQuery:
        Location(self.spark, self.output).make_folder()
        trigger = (
            {"processingTime": f"{self.trigger_seconds} seconds"}
            if live
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Add an all-null heartbeat row on every trigger, because Spark does not run a batch without input."""
    heartbeats = (
        stream.sparkSession.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return stream.unionByName(heartbeats.select(), allowMissingColumns=True)


def append_stateful(batch: DataFrame, journal: Journal, commit: Commit) -> None:
    """Materialize a stateful query's micro-batch and append it to ``journal``.

    Spark commits state only if the whole batch is evaluated, which a replayed append alone would skip.
    """
    with cached(batch):
        if batch.count():
            journal.append(batch, commit)


def supervise_queries(
    queries: Iterable[StreamingQuery], on_poll: Callable[[], None] | None = None
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    ``queries`` may be a generator that starts them lazily; a startup failure also stops those already running.
    ``on_poll`` is called on each polling iteration while the queries run.
    """
    running: list[StreamingQuery] = []
    try:
        for query in queries:
            running.append(query)
        while running:
            if on_poll:
                on_poll()
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()
