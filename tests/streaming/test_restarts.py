"""Verify that each streaming job matches its plan's reference SQL regardless of batching or crashes.

The input arrives in three micro-batches. The first run fails after the second batch is written but
before it is committed. The second run is a new job instance that recovers using only the output
and checkpoint directories.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass, field

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.support import make_arrow_table, assert_results_equal, expected
from tickloom.functions.clock import utc_date
from tickloom.functions.labels import label
from tickloom.jobs.dashboards import INFRASTRUCTURE, refresh_infrastructure
from tickloom.operators import alerts
from tickloom.operators.series import get_latest_samples
from tickloom.sources.tables import TABLE_SCHEMAS, read_table, stream_parquet
from tickloom.streaming.alerting import AlertService, AlertTracker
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
from tickloom.streaming.ingest import KlineIngest, TickerIngest
from tickloom.streaming.job import StreamJob
from tickloom.streaming.live_dashboards import LiveDashboard
from tickloom.streaming.metric_ingest import MetricIngest
from tickloom.streaming.producer_metrics import ProducerMetrics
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

BATCHES = 3


@dataclass(frozen=True)
class RestartCase:
    job: type[StreamJob]
    result: Callable[[StreamJob], DataFrame]
    settings: dict = field(default_factory=dict)
    seed: str | None = None
    needs_log_order: bool = False

    @property
    def arrivals(self) -> list[str]:
        return ["in_order"] if self.needs_log_order else ["in_order", "interleaved"]


def last_published(job: ProducerMetrics) -> DataFrame:
    return get_latest_samples(job.samples.read()).withColumns(
        {"topic": label("topic"), "par": label("par")}
    )


CASES = {
    "alert_rules_service": RestartCase(AlertService, AlertService.alerts),
    "producer_delivery_monitor": RestartCase(
        DeliveryMonitor, lambda job: job.samples.read()
    ),
    "stream_indicator_panels": RestartCase(IndicatorPanels, IndicatorPanels.panels),
    "ticker_stream_to_history": RestartCase(TickerIngest, TickerIngest.history),
    "kline_stream_to_history": RestartCase(KlineIngest, KlineIngest.history),
    "stream_producer_metrics": RestartCase(ProducerMetrics, last_published),
    "stream_job_metrics": RestartCase(JobMetrics, lambda job: job.metrics.totals()),
    "stream_sma_5m": RestartCase(SlidingAverages, SlidingAverages.figures),
    "stream_rsi_14": RestartCase(SlidingRsi, SlidingRsi.figures),
    "stream_pump_dump_alerts": RestartCase(PumpDumpAlerts, lambda job: job.log.read()),
    "stream_alert_counts": RestartCase(AlertCounts, AlertCounts.counts),
    "stream_pair_silence": RestartCase(TickGapDetector, TickGapDetector.silences),
    "stream_candle_sma20": RestartCase(CandleAverages, CandleAverages.averages),
    "stream_tick_candle_join": RestartCase(CandleRangeCheck, CandleRangeCheck.checks),
    "stream_indicator_gauges": RestartCase(IndicatorGauges, IndicatorGauges.gauges),
    "stream_alert_states": RestartCase(
        AlertTracker, AlertTracker.state_changes, {"rules": [alerts.PRODUCER_SILENT]}
    ),
    "metric_ingest": RestartCase(MetricIngest, MetricIngest.daily_inventory),
    "candle_upsert": RestartCase(
        CurrentCandles, lambda job: job.table.read(), seed="kline_history"
    ),
    "daily_stats_incremental": RestartCase(
        DailyStatistics, DailyStatistics.figures, seed="ticker_history"
    ),
    "stream_closed_candles": RestartCase(
        ClosedCandleDeduplicator, lambda job: job.passed.read()
    ),
    "stream_late_ticks": RestartCase(LateTicks, LateTicks.late, needs_log_order=True),
    "stream_tick_dedup": RestartCase(
        TickDeduplicator,
        lambda job: job.passed.read().withColumn("fecha", utc_date("timestamp")),
        needs_log_order=True,
    ),
    "stream_sma_finalized": RestartCase(
        FinalizedMovingAverages, lambda job: job.windows.read(), needs_log_order=True
    ),
    "stream_rsi_finalized": RestartCase(
        FinalizedRsi, lambda job: job.windows.read(), needs_log_order=True
    ),
}


def cut(rows: list[dict], arrival: str) -> list[list[dict]]:
    """Split ``rows`` into contiguous batches, or interleaved batches that span the full time range to simulate late data."""
    if arrival == "interleaved":
        return [rows[batch_index::BATCHES] for batch_index in range(BATCHES)]
    batch_size = len(rows) // BATCHES + 1
    return [
        rows[batch_index * batch_size : (batch_index + 1) * batch_size]
        for batch_index in range(BATCHES)
    ]


@pytest.fixture(scope="module")
def sources(spark, rough, tmp_path_factory):
    root = tmp_path_factory.mktemp("batches")
    for arrival in ("in_order", "interleaved"):
        for table, rows in rough.items():
            (root / arrival / table).mkdir(parents=True)
            for batch_index, batch in enumerate(cut(rows, arrival)):
                path = root / arrival / table / f"{batch_index}.parquet"
                pq.write_table(make_arrow_table(TABLE_SCHEMAS[table], batch), path)
                os.utime(path, (0, path.stat().st_mtime - BATCHES + batch_index))

    def read_streams(job: StreamJob, arrival: str) -> list[DataFrame]:
        return [
            stream_parquet(spark, str(root / arrival / table), TABLE_SCHEMAS[table], 1)
            for table in job.reads
        ]

    return read_streams


@pytest.fixture(scope="module")
def crash_and_resume(spark, rough_dir, sources):
    def run(case: RestartCase, arrival: str) -> StreamJob:
        class Crashing(case.job):
            def store(self, batch, commit):
                super().store(batch, commit)
                if commit.batch == 1:
                    raise InterruptedError("planned crash")

        def run_job(job: StreamJob) -> StreamJob:
            if case.seed:
                job.seed(read_table(spark, rough_dir, case.seed))
            if isinstance(job, FinalizedWindows):
                return job.end_log(
                    read_table(spark, rough_dir, *job.reads), *sources(job, arrival)
                )
            return job.run(*sources(job, arrival))

        failing_job = Crashing.in_workspace(spark, **case.settings)
        with pytest.raises(StreamingQueryException, match="planned crash"):
            run_job(failing_job)
        return run_job(
            case.job(spark, failing_job.output, failing_job.checkpoint, **case.settings)
        )

    return run


@pytest.fixture(scope="module")
def resumed(crash_and_resume, run_ahead):
    return run_ahead(
        test_result_survives,
        lambda name, arrival: crash_and_resume(CASES[name], arrival),
    )


@pytest.mark.parametrize(
    ("name", "arrival"),
    [(name, arrival) for name in CASES for arrival in CASES[name].arrivals],
)
def test_result_survives(resumed, rough_dir, name, arrival):
    expected_table = expected(rough_dir, name)
    assert_results_equal(
        CASES[name]
        .result(resumed(name=name, arrival=arrival))
        .select(*expected_table.column_names),
        expected_table,
    )


def test_live_dashboard_matches_full_refresh_after_restart(
    spark, rough_dir, crash_and_resume
):
    job = crash_and_resume(
        RestartCase(LiveDashboard, LiveDashboard.status, {"dashboard": INFRASTRUCTURE}),
        "interleaved",
    )
    expected_df = refresh_infrastructure(read_table(spark, rough_dir, "metric_samples"))
    assert_results_equal(
        spark.read.parquet(f"{job.output}/infra").select(*expected_df.columns),
        expected_df,
    )
