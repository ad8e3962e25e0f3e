"""Ingest scraped samples into a validated, deduplicated metric store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import metrics
from tickloom.functions.clock import MINUTE_MS, utc_date
from tickloom.functions.columns import is_finite
from tickloom.functions.labels import label, label_matches, series_name
from tickloom.jobs.maintenance import expire_samples
from tickloom.schemas import METRIC_SAMPLE, STRING, record
from tickloom.session import cached, run_concurrently
from tickloom.sinks.append import Commit
from tickloom.sinks.journal import Journal
from tickloom.sinks.merges import greatest_samples
from tickloom.sinks.tables import SlicedTable
from tickloom.streaming.job import StreamJob


class MetricIngest(StreamJob):
    """Upserts samples, keeping the maximum value per series and timestamp regardless of arrival order.

    Container samples are kept only if their project label fully matches ``projects``.
    Samples without a finite value are quarantined. With ``keep_hours``, the job also enforces the store's
    retention, which no other process may do while the job is running.
    """

    reads = ("metric_samples",)
    trigger_seconds = metrics.DEFAULT_SCRAPE_INTERVAL_S

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        projects: str = metrics.OWN_PROJECT,
        slice_ms: int = 15 * MINUTE_MS,
        keep_hours: int | None = None,
    ):
        super().__init__(spark, output, checkpoint)
        self.projects = projects
        self.keep_hours = keep_hours
        schema = record(METRIC_SAMPLE, series=STRING)
        sampled_ms = F.unix_millis("ts")
        path = f"{output}/metric_store"
        self.table = SlicedTable(
            spark, path, schema, sampled_ms, slice_ms, ["metric"], greatest_samples
        )
        self.quarantine = Journal(
            spark, f"{output}/quarantine/samples", METRIC_SAMPLE, sampled_ms
        )

    def prepare(self, metric_samples: DataFrame) -> DataFrame:
        is_in_scope = (label("job") != "containers") | label_matches(
            metrics.PROJECT_LABEL, self.projects
        )
        return metric_samples.filter(is_in_scope).select(*METRIC_SAMPLE.names)

    def store(self, batch: DataFrame, commit: Commit) -> None:
        is_valid = is_finite("value").eqNullSafe(True)
        with cached(batch):
            samples = greatest_samples(
                batch.filter(is_valid).withColumn("series", series_name())
            )
            writes = (self.table.append, samples), (
                self.quarantine.append,
                batch.filter(~is_valid),
            )
            run_concurrently(
                self.spark, [partial(append, df, commit) for append, df in writes]
            )
        if self.keep_hours is not None:
            expire_samples(self.table, self.keep_hours, now=F.current_timestamp())

    def daily_inventory(self) -> DataFrame:
        """Return the sample count, time range and last value per series and day."""
        sample_date = utc_date(F.unix_millis("ts")).alias("fecha")
        return (
            self.table.read()
            .groupBy("metric", "series", sample_date)
            .agg(
                F.count("*").alias("num_samples"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.max_by("value", "ts").alias("last_value"),
            )
        )
