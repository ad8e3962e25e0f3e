"""Tests for the cost of incremental batches on populated tables and the handling of late or anomalous records."""

import time

import pytest
from pyspark.sql import functions as F

from tests.support import (
    MIDNIGHT_MS,
    candle,
    make_df,
    timestamp_at,
    get_physical_plan,
    make_metric_samples,
    collect_sorted_tuples,
    make_tick,
    collect_tuples,
)
from tickloom import metrics
from tickloom.functions.labels import label, selector
from tickloom.jobs.dashboards import INFRASTRUCTURE
from tickloom.sinks.tables import read_table_or_parquet
from tickloom.sources.tables import TABLE_SCHEMAS, stream_parquet
from tickloom.sources.topics import ParquetTopic
from tickloom.streaming import alerting, candle_averages, ingest
from tickloom.streaming.alerting import AlertService
from tickloom.streaming.candle_averages import CandleAverages
from tickloom.streaming.delivery_monitor import DeliveryMonitor
from tickloom.streaming.finalized import FinalizedMovingAverages
from tickloom.streaming.first_copies import ClosedCandleDeduplicator
from tickloom.streaming.gauges import IndicatorGauges, IndicatorPanels
from tickloom.streaming.ingest import IngestSettings, TickerIngest, run_ingest_service
from tickloom.streaming.live_dashboards import LiveDashboard
from tickloom.streaming.progress import BatchLog
from tickloom.streaming.range_check import CandleRangeCheck
from tickloom.streaming.silence import TickGapDetector
from tickloom.streaming.upserts import AlertCounts, SlidingAverages

DAY_S = 86_400


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to a job's input tables and processes them as one batch."""

    def run_batch(job, **rows_by_table):
        for name in job.reads:
            df = make_df(spark, TABLE_SCHEMAS[name], rows_by_table.get(name, []))
            df.coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        return job.run(
            *(
                stream_parquet(spark, str(tmp_path / name), TABLE_SCHEMAS[name])
                for name in job.reads
            )
        )

    return run_batch


def counter(values: dict, pair: str) -> list[dict]:
    return make_metric_samples(metrics.MESSAGES_SENT, values, par=pair)


def test_single_tick_writes_ten_windows_regardless_of_stored_pair_count(spark, feed):
    job = SlidingAverages.in_workspace(spark).run(
        feed.publish(*(make_tick(0, par=f"P{n}") for n in range(200)))
    )
    job.run(feed.publish(make_tick(1, 3.0, "P7")))
    assert job.table.read_last_written().count() == 10
    stored_df = read_table_or_parquet(spark, job.table.location.path)
    assert dict(collect_tuples(stored_df.groupBy("sma_5m").count())) == {
        1.0: 1990,
        2.0: 10,
    }


def test_corrected_candle_updates_only_twenty_averages_for_its_pair(
    spark, candle_feed, monkeypatch
):
    history = (candle(minute * 7, par=pair) for minute in range(200) for pair in "ABC")
    job = CandleAverages.in_workspace(spark).run(candle_feed.publish(*history))
    input_counts = []
    original_revised = candle_averages._revised
    monkeypatch.setattr(
        candle_averages,
        "_revised",
        lambda *args: input_counts.append(args[0].count()) or original_revised(*args),
    )
    job.run(candle_feed.publish(candle(700, 21.0)))
    assert input_counts == [39]
    retracted, inserted = (
        collect_tuples(df.select("par", "sma_20")) for df in job.table.last_revision()
    )
    assert (retracted, inserted) == ([("A", 1.0)] * 20, [("A", 2.0)] * 20)


def test_very_late_candle_is_emitted_exactly_once(spark, candle_feed):
    job = ClosedCandleDeduplicator.in_workspace(spark).run(
        candle_feed.publish(candle(1500), appended_s=25 * 3600)
    )
    job.run(candle_feed.publish(candle(0), appended_s=0))
    job.run(candle_feed.publish(candle(0), candle(1500), appended_s=9 * DAY_S))
    assert collect_sorted_tuples(job.passed.read().select("open_time")) == [
        (MIDNIGHT_MS,),
        (MIDNIGHT_MS + 1500 * 60_000,),
    ]


def test_finalized_windows_of_complete_log_are_independent_of_batch_size(spark, feed):
    feed.publish(make_tick(1, 1.0), make_tick(90.5, par="B"), appended_s=30)
    feed.publish(make_tick(40, par="B"), appended_s=40)
    feed.publish(make_tick(29, 3.0), appended_s=89)
    for files_per_batch in (None, 1):
        stream_df = ParquetTopic(feed.topic.path, files_per_batch).stream(spark)
        job = FinalizedMovingAverages.in_workspace(spark).end_log(
            feed.topic.read(spark), stream_df
        )
        assert collect_tuples(
            job.windows.read().select("par", "window_end", "sma_5m")
        ) == [("A", timestamp_at(30), 2.0)]


@pytest.mark.parametrize(
    "kind",
    [
        SlidingAverages,
        AlertCounts,
        IndicatorGauges,
        IndicatorPanels,
        CandleRangeCheck,
        TickGapDetector,
    ],
)
def test_microsecond_timestamp_is_quarantined(spark, feed, candle_feed, kind):
    ticks_df = feed.publish(
        make_tick(0, cambio_pct=4.0),
        make_tick(0, cambio_pct=4.0, timestamp=MIDNIGHT_MS * 1000),
    )
    job = kind.in_workspace(spark).run(
        *[ticks_df, candle_feed.publish()][: len(kind.reads)]
    )
    quarantined_df = spark.read.parquet(f"{job.output}/quarantine/bad_time")
    assert collect_tuples(quarantined_df.select("log_offset", "timestamp")) == [
        (1, MIDNIGHT_MS * 1000)
    ]


def test_alert_keeps_firing_when_other_inputs_have_later_timestamps(spark, deliver):
    job = AlertService.in_workspace(spark, now=timestamp_at(2 * DAY_S))
    deliver(job, metric_samples=counter(dict.fromkeys(range(0, 301, 15), 5), "A"))
    poll = {
        "site_id": 1,
        "topic": "t",
        "partition_id": 0,
        "polled_at": timestamp_at(DAY_S),
        "end_offset": 9,
    }
    later_samples = [
        *make_metric_samples("unrelated", {DAY_S: 1}),
        *make_metric_samples(metrics.CONTAINER_CPU, {DAY_S: 1}),
    ]
    later_samples += counter({3 * DAY_S: 1}, "B")
    deliver(job, metric_samples=later_samples, log_offsets=[poll])
    assert collect_tuples(job.alerts().select("rule", "state")) == [
        ("producer_silent", "firing")
    ]
    assert collect_tuples(spark.read.parquet(job.future_path).select("ts")) == [
        (timestamp_at(3 * DAY_S),)
    ]


def test_late_sample_splits_alert_and_reevaluates_only_affected_series_and_time_range(
    spark, deliver, monkeypatch
):
    job = alerting.AlertTracker.in_workspace(spark)
    evaluated_rows = []
    original_breach_runs = alerting.breach_runs
    deliver(
        job,
        metric_samples=[
            row
            for pair in "AB"
            for row in counter(dict.fromkeys(range(0, 7201, 15), 5), pair)
        ],
    )
    monkeypatch.setattr(
        alerting,
        "breach_runs",
        lambda df: evaluated_rows.extend(df.collect()) or original_breach_runs(df),
    )
    deliver(job, metric_samples=counter({1000: 6}, "A"))
    assert collect_sorted_tuples(
        job.alerts().select("series", "active_since", "ended_at")
    ) == [
        ("par=A", timestamp_at(15), timestamp_at(1005)),
        ("par=A", timestamp_at(1125), None),
        ("par=B", timestamp_at(15), None),
    ]
    assert [(row.label_set, row.t // 1000 - MIDNIGHT_MS) for row in evaluated_rows] == [
        ('{"par":"A"}', 990_000)
    ]


def test_send_timeouts_fire_silence_alert_and_acknowledged_sends_populate_panels(
    spark, deliver
):
    sends = [
        {
            "send_id": second,
            "topic": "t",
            "par": "A",
            "sent_at": timestamp_at(second),
            "latency_s": 0.03 if second < 100 else 5.0,
        }
        | {"send_error": None if second < 100 else "timed out"}
        for second in range(400)
    ]
    job = deliver(DeliveryMonitor.in_workspace(spark), send_log=sends[:100])
    p95_df = spark.read.parquet(job.panels.location.path).filter(
        "panel = 'send_latency_p95'"
    )
    assert collect_tuples(p95_df.select("value", "stale")) == [
        (pytest.approx(0.048), False)
    ]
    deliver(job, send_log=sends[100:])
    assert collect_tuples(
        spark.read.parquet(job.alerts.location.path).select("fired_at")
    ) == [(timestamp_at(345),)]


def test_ingest_metrics_include_history_write_time_and_count_replayed_batch_once(
    spark, feed, monkeypatch
):
    class CrashingIngest(TickerIngest):
        def store(self, batch_df, commit):
            super().store(batch_df, commit)
            raise InterruptedError("planned crash")

    original_append = ingest.append_batch
    original_monotonic = time.monotonic
    delays = []
    monkeypatch.setattr(
        ingest,
        "append_batch",
        lambda *args: delays.append(100) or original_append(*args),
    )
    monkeypatch.setattr(time, "monotonic", lambda: original_monotonic() + sum(delays))
    crashing_job = CrashingIngest.in_workspace(spark, target={"instance": "a"})
    with pytest.raises(Exception, match="planned crash"):
        crashing_job.run(feed.publish(make_tick(0), make_tick(1)))
    job = TickerIngest(
        spark, crashing_job.output, crashing_job.checkpoint, {"instance": "a"}
    ).run(feed.topic.stream(spark))
    samples_df = job.metrics.samples.read().filter(label("instance") == "a")
    assert collect_tuples(
        samples_df.filter(selector(metrics.RECORDS)).select("value")
    ) == [(2.0,)]
    assert (
        100
        < samples_df.filter(selector(f"{metrics.BATCH_DURATION}_sum")).first().value
        < 200
    )


def test_batch_log_records_all_batches_beyond_recent_progress_limit(
    spark, feed, candle_feed, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.numRecentProgressUpdates", "8")
    for minute in range(10):
        candle_feed.publish(candle(minute))
    job_dirs = str(tmp_path / "output"), str(tmp_path / "checkpoint")
    settings = IngestSettings(
        feed.topic,
        ParquetTopic(candle_feed.topic.path, max_files_per_batch=1),
        *job_dirs,
    )
    run_ingest_service(
        session, settings, BatchLog(session, str(tmp_path / "log"), site_id=1)
    )
    batch_log_df = spark.read.parquet(str(tmp_path / "log")).filter(
        F.col("query_name") == "kline"
    )
    assert collect_sorted_tuples(batch_log_df.select("batch_id")) == [
        (batch_id,) for batch_id in range(10)
    ]


def test_live_dashboard_processes_backlog_without_caching_samples(
    spark, deliver, monkeypatch
):
    job = LiveDashboard.in_workspace(spark, dashboard=INFRASTRUCTURE)
    plans = []

    def capture_plan(write_fn):
        return lambda df, *args: plans.append(get_physical_plan(df)) or write_fn(
            df, *args
        )

    monkeypatch.setattr(job.samples, "append", capture_plan(job.samples.append))
    monkeypatch.setattr(job.serving, "replace", capture_plan(job.serving.replace))
    backlog = make_metric_samples(
        metrics.BATCHES, dict.fromkeys(range(-DAY_S, 1, 60), 1.0), instance="a"
    )
    deliver(
        job,
        metric_samples=backlog
        + make_metric_samples(metrics.SOCKET_ERRORS, {-DAY_S: 1.0}, instance="a"),
    )

    status_df = (
        job.status()
        .dropna(subset="as_of")
        .select("num_samples", F.unix_millis("as_of") - MIDNIGHT_MS, "stale")
    )
    assert collect_sorted_tuples(status_df) == [
        (0, -1000 * DAY_S, True),
        (61, 0, False),
    ]
    assert job.samples.read().count() == 66
    assert ["InMemoryRelation" in plan for plan in plans] == [False, False]
