"""Per-batch metrics published by a ticker stream."""

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import metrics
from tickloom.functions.columns import sum_columns
from tickloom.functions.labels import sample, with_default_labels
from tickloom.functions.market import PUMP_DUMP_PCT
from tickloom.operators import messages
from tickloom.operators.series import format_bucket_bound
from tickloom.schemas import DOUBLE, LONG, POSITION, STRING, record
from tickloom.session import cached
from tickloom.sinks.append import Commit
from tickloom.sinks.journal import Journal, get_metrics_journal
from tickloom.sinks.tables import SnapshotTable
from tickloom.streaming.job import StreamJob

_COUNTERS = record(registros=LONG, alertas_pump=LONG, alertas_dump=LONG)
_QUOTE = record(record(timestamp=LONG), POSITION, precio=DOUBLE)
_TOTALS = record(record(par=STRING, precio_actual=DOUBLE), _COUNTERS, quote=_QUOTE)


class BatchMetrics:
    """Tracks the latest price, record count and alert counts per pair, and the count and duration of non-empty batches.

    Like a scrape, each batch emits samples for all pairs, so rates can still be computed for idle pairs. Every
    sample carries the ``target`` labels, which distinguish the series of instances that share a metric store.
    """

    def __init__(
        self,
        spark: SparkSession,
        totals_path: str,
        samples: Journal,
        target: Mapping[str, str],
    ):
        self.spark = spark
        self.samples = samples
        self.target = target
        self._totals = SnapshotTable(spark, totals_path, _TOTALS)

    def record(self, ticks: DataFrame, commit: Commit, start_time: float) -> None:
        """Idempotently add a batch to the totals and publish the metric samples.

        Batch duration is measured from ``start_time`` (monotonic clock) until the totals have been computed.
        """
        increments = ticks.select(
            "par",
            F.lit(1).alias("registros"),
            F.when(F.col("cambio_pct") > PUMP_DUMP_PCT, 1)
            .otherwise(0)
            .alias("alertas_pump"),
            F.when(F.col("cambio_pct") < -PUMP_DUMP_PCT, 1)
            .otherwise(0)
            .alias("alertas_dump"),
            F.when(F.col("precio").isNotNull(), F.struct(*_QUOTE.names)).alias("quote"),
        )
        by_pair = (
            self._totals.read()
            .drop("precio_actual")
            .unionByName(increments)
            .groupBy("par")
        )
        totals = by_pair.agg(
            F.max("quote")["precio"].alias("precio_actual"),
            *sum_columns(*_COUNTERS.names),
            F.max("quote"),
        )
        previous_histogram = self._totals.manifest().notes
        self._totals.replace(
            totals.toDF(*_TOTALS.names),
            commit,
            lambda: _update_duration_histogram(
                previous_histogram, time.monotonic() - start_time
            ),
        )
        self.samples.append(
            self._scrape().withColumn("labels", with_default_labels(self.target)),
            commit,
        )

    def totals(self) -> DataFrame:
        """Return the latest price and the counters for each pair."""
        return self._totals.read().drop("quote")

    def _scrape(self) -> DataFrame:
        now = F.current_timestamp()
        pair = F.col("par")
        histogram = self._totals.manifest().notes
        pair_metrics = F.array(
            sample(metrics.STREAM_PRICE, now, "precio_actual", par=pair),
            sample(metrics.RECORDS, now, "registros", par=pair),
            sample(
                metrics.PUMP_DUMP_ALERTS,
                now,
                "alertas_pump",
                par=pair,
                tipo=F.lit("pump"),
            ),
            sample(
                metrics.PUMP_DUMP_ALERTS,
                now,
                "alertas_dump",
                par=pair,
                tipo=F.lit("dump"),
            ),
        )
        buckets = histogram["buckets"]
        job_metrics = F.array(
            sample(metrics.BATCHES, now, F.lit(buckets["+Inf"])),
            sample(f"{metrics.BATCH_DURATION}_count", now, F.lit(buckets["+Inf"])),
            sample(f"{metrics.BATCH_DURATION}_sum", now, F.lit(histogram["seconds"])),
            *[
                sample(f"{metrics.BATCH_DURATION}_bucket", now, F.lit(n), le=F.lit(le))
                for le, n in buckets.items()
            ],
        )
        pair_samples = (
            self.totals().select(F.inline(pair_metrics)).dropna(subset="value")
        )
        return pair_samples.unionByName(
            self.spark.range(1, numPartitions=1).select(F.inline(job_metrics))
        )


class JobMetrics(StreamJob):
    """Publishes the latest price, record count and alert counts per pair for a topic ingested by another job."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        target: Mapping[str, str] = metrics.STREAMING_TARGET,
    ):
        super().__init__(spark, output, checkpoint)
        self.samples = get_metrics_journal(spark, output)
        self.metrics = BatchMetrics(
            spark, f"{output}/pair_totals", self.samples, target
        )

    def prepare(self, ticker_topic: DataFrame) -> DataFrame:
        return messages.ticks(
            ticker_topic, "precio", "cambio_pct", need_timestamp=False
        )

    def store(self, batch: DataFrame, commit: Commit) -> None:
        start_time = time.monotonic()
        with cached(batch):
            if batch.count():
                self.metrics.record(batch, commit, start_time)


def _update_duration_histogram(histogram: dict, seconds: float) -> dict:
    """Return a copy of ``histogram`` with one more batch duration recorded."""
    counts = histogram.get("buckets", {})
    bounds = (*metrics.BATCH_DURATION_BOUNDS, float("inf"))
    buckets = {
        format_bucket_bound(bound): counts.get(format_bucket_bound(bound), 0)
        + int(seconds <= bound)
        for bound in bounds
    }
    return {"buckets": buckets, "seconds": histogram.get("seconds", 0.0) + seconds}
