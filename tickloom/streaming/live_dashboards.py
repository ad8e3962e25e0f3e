"""Dashboards that refresh continuously from the stream of metric samples."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE_MS
from tickloom.jobs.dashboards import (
    INFRASTRUCTURE,
    STATUS_COLUMNS,
    Dashboard,
    Span,
    market_dashboard,
    filter_valid_samples,
)
from tickloom.schemas import METRIC_SAMPLE
from tickloom.sinks.append import Commit
from tickloom.sinks.folders import ReplaceableFolder
from tickloom.sinks.tables import SlicedTable
from tickloom.streaming.job import StreamJob, supervise_queries, with_heartbeat


class LiveDashboard(StreamJob):
    """Refreshes ``output/<dashboard>`` after every batch, from the recent samples that its panels need.

    The time range ends at the latest sample. With ``follow_clock`` it ends at wall-clock time and refreshes even
    without input, so panels become stale when all samples stop. This setting must not change for a checkpoint.
    """

    reads = ("metric_samples",)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        dashboard: Dashboard,
        follow_clock: bool = False,
    ):
        super().__init__(spark, output, checkpoint)
        self.dashboard = dashboard
        self.follow_clock = follow_clock
        self.trigger_seconds = dashboard.refresh_s
        path = f"{output}/recent_samples/{dashboard.name}"
        self.samples = SlicedTable(
            spark, path, METRIC_SAMPLE, F.unix_millis("ts"), 10 * MINUTE_MS, ["metric"]
        )
        self.serving = ReplaceableFolder(spark, f"{output}/{dashboard.name}")

    def prepare(self, metric_samples: DataFrame) -> DataFrame:
        return with_heartbeat(metric_samples) if self.follow_clock else metric_samples

    def store(self, batch: DataFrame, commit: Commit) -> None:
        """Store the batch and refresh. Samples are not cached, as materializing their labels multiplies their size."""
        if not self.samples.has_applied(commit):
            self._keep(filter_valid_samples(batch), commit)
        metadata = self.samples.manifest().notes
        span = Span(
            time.time_ns() // 1000 if self.follow_clock else metadata["newest_us"],
            self.dashboard.span_s,
        )
        recent_samples = self.samples.read(self.samples.slices_in(span.needed()))
        self.serving.replace(
            self.dashboard.draw(recent_samples, span, metadata["as_of_us"]), ["panel"]
        )

    def status(self) -> DataFrame:
        """Return each panel's status as of the last refresh."""
        panels = self.spark.read.parquet(self.serving.location.path)
        return panels.select(
            F.lit(self.dashboard.name).alias("dashboard"), *STATUS_COLUMNS
        ).distinct()

    def _keep(self, new_samples: DataFrame, commit: Commit) -> None:
        """Record the latest timestamps and retain only the samples still needed. The range never moves backwards."""
        metadata = self.samples.manifest().notes
        latest_us, as_of_us = self.dashboard.newest(new_samples)
        latest_us = _max_timestamp(latest_us, metadata.get("newest_us"))
        as_of_us = {
            name: _max_timestamp(ts, metadata.get("as_of_us", {}).get(name))
            for name, ts in as_of_us.items()
        }

        required_ranges = Span(latest_us, self.dashboard.span_s).needed()
        if expired_slices := set(self.samples.slices()) - set(
            self.samples.slices_in(required_ranges)
        ):
            self.samples.replace(expired_slices, self.samples.read(()))
        is_panel_source = F.greatest(
            F.lit(False), *(panel.sources for panel in self.dashboard.panels())
        )
        metadata = {"newest_us": latest_us, "as_of_us": as_of_us}
        self.samples.append(
            new_samples.filter(is_panel_source & required_ranges.hold_instant("ts")),
            commit,
            metadata,
        )


def run_dashboard_service(
    samples: DataFrame, output: str, checkpoint: str, live: bool = False
) -> list[LiveDashboard]:
    """Refresh both dashboards from a sample stream, each at its own interval. If ``live``, use wall-clock time."""
    jobs = [
        LiveDashboard(
            samples.sparkSession,
            output,
            f"{checkpoint}/{dashboard.name}",
            dashboard,
            follow_clock=live,
        )
        for dashboard in (market_dashboard(), INFRASTRUCTURE)
    ]
    supervise_queries(
        query for job in jobs for query in job.queries(samples, live=live)
    )
    return jobs


def _max_timestamp(*timestamps: int | None) -> int | None:
    return max((ts for ts in timestamps if ts is not None), default=None)
