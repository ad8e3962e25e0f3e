"""Tests for the side outputs and termination behaviour of the streaming jobs."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tests.support import (
    MIDNIGHT_MS,
    assert_results_equal,
    candle,
    list_data_files,
    timestamp_at,
    make_metric_samples,
    collect_sorted_tuples,
    make_tick,
    collect_tuples,
    write_tables,
)
from tickloom import metrics
from tickloom.datasets import DATASETS
from tickloom.functions.labels import label, selector, series_name
from tickloom.operators import panels, series
from tickloom.operators.alerts import PRODUCER_SILENT
from tickloom.sources.storage import Location
from tickloom.sources.tables import read_table, stream_table
from tickloom.sources.topics import ParquetTopic
from tickloom.streaming.batch_metrics import JobMetrics
from tickloom.streaming.finalized import FinalizedMovingAverages
from tickloom.streaming.gauges import IndicatorGauges
from tickloom.streaming.ingest import (
    IngestSettings,
    KlineIngest,
    TickerIngest,
    run_ingest_service,
)
from tickloom.streaming.metric_ingest import MetricIngest
from tickloom.streaming.producer import Producer
from tickloom.streaming.producer_metrics import ProducerMetrics
from tickloom.streaming.silence import TickGapDetector
from tickloom.streaming.ticks import LateTicks
from tickloom.streaming.upserts import AlertCounts


def get_current_values(samples) -> dict:
    """Return the latest values keyed by metric and labels, excluding the required job and instance labels."""
    assert samples.filter((label("job") == "") | (label("instance") == "")).isEmpty()
    samples = samples.withColumn(
        "labels", F.map_filter("labels", lambda name, _: ~name.isin("job", "instance"))
    )
    return {
        (metric, name): value
        for metric, name, _, value, *_ in collect_tuples(
            panels.get_latest_values(samples)
        )
    }


def test_ingest_quarantines_invalid_records_and_accepts_any_pair_name(spark, feed):
    pairs = ["/" * 84, "A\0", "B" * 251]
    # The first record is deliberately truncated.
    records = (
        b'{"par": "A"',
        make_tick(0, par=""),
        *(make_tick(0, par=pair) for pair in pairs),
    )
    job = TickerIngest.in_workspace(spark).run(feed.publish(*records))
    reasons = collect_sorted_tuples(
        job.quarantine().select("log_offset", "reason", F.col("msg_value").isNotNull())
    )
    assert reasons == [(0, "bad_json", True), (1, "no_pair", True)]
    assert collect_sorted_tuples(job.history().select("par")) == [
        (pair,) for pair in pairs
    ]
    assert {file.parts[-3] for file in list_data_files(job.history_path)} == {
        f"par={'B' * 251}",
        "par=__OVERFLOW__",
    }


def test_empty_batch_writes_nothing(spark, feed):
    job = TickerIngest.in_workspace(spark).run(feed.publish())
    assert (Path(job.checkpoint) / "commits" / "0").exists()
    assert not any(Path(job.output).iterdir())


def test_run_retains_only_last_batch_commit_marker(spark, feed):
    for second in range(3):
        feed.publish(make_tick(second))
    job = TickerIngest.in_workspace(spark).run(
        ParquetTopic(feed.topic.path, max_files_per_batch=1).stream(spark)
    )
    assert job.history().count() == 3
    assert len(Location(spark, f"{job.history_path}/_receipts").children()) == 1


def test_live_service_stops_when_one_stream_fails(
    spark, feed, candle_feed, tmp_path, monkeypatch
):
    def failing_store(job, batch, commit):
        raise OSError("planned failure")

    triggers = []
    original_trigger = DataStreamWriter.trigger
    monkeypatch.setattr(
        DataStreamWriter,
        "trigger",
        lambda self, **kwargs: triggers.append(kwargs)
        or original_trigger(self, **kwargs),
    )
    monkeypatch.setattr(KlineIngest, "store", failing_store)
    candle_feed.publish(candle(0))
    paths = str(tmp_path / "output"), str(tmp_path / "checkpoint")
    with pytest.raises(StreamingQueryException, match="planned failure"):
        run_ingest_service(
            spark, IngestSettings(feed.topic, candle_feed.topic, *paths, live=True)
        )
    assert not spark.streams.active
    assert triggers == [
        {"processingTime": "10 seconds"},
        {"processingTime": "30 seconds"},
    ]


def test_restarted_producer_publishes_no_duplicates(spark, rough_dir):
    class CrashingProducer(Producer):
        def store(self, batch, commit):
            super().store(batch, commit)
            raise InterruptedError("planned crash")

    crashing_job = CrashingProducer.in_workspace(spark)
    with pytest.raises(StreamingQueryException, match="planned crash"):
        crashing_job.run(stream_table(spark, rough_dir, "feed_frames"))
    job = Producer(spark, crashing_job.output, crashing_job.checkpoint).run(
        stream_table(spark, rough_dir, "feed_frames")
    )
    published_df = job.ticker_topic.read(spark).union(job.kline_topic.read(spark))
    processed_ids_df = (
        job.quarantine().select("frame_id").union(published_df.select("log_offset"))
    )
    assert_results_equal(
        processed_ids_df,
        read_table(spark, rough_dir, "feed_frames")
        .dropna(subset="payload")
        .select("frame_id"),
    )
    for topic, key, value in collect_tuples(
        published_df.select("topic", "msg_key", "msg_value")
    ):
        message = json.loads(value)
        dataset = DATASETS[message["tipo"]]
        assert (topic, key.decode(), list(message)) == (
            dataset.topic,
            message["par"],
            dataset.message.names,
        )


def test_heartbeat_reports_constant_counter_when_feed_stops(spark, tmp_path):
    class CrashingProducerMetrics(ProducerMetrics):
        trigger_seconds = 1

        def store(self, batch, commit):
            super().store(batch, commit)
            if commit.batch == 2:
                raise InterruptedError("planned crash")

    frames = [
        {
            "frame_id": 1,
            "received_at": timestamp_at(0),
            "payload": '{"e": "kline", "s": "A"}',
        }
    ]
    stream = stream_table(
        spark, write_tables(tmp_path, feed_frames=frames), "feed_frames"
    )
    crashing_job = CrashingProducerMetrics.in_workspace(spark, heartbeat=True)
    with pytest.raises(StreamingQueryException, match="planned crash"):
        crashing_job.run(stream, live=True)
    job = (
        ProducerMetrics(
            spark, crashing_job.output, crashing_job.checkpoint, heartbeat=True
        )
        .run(stream)
        .run(stream)
    )
    counter_values = collect_tuples(
        job.samples.read().filter(selector(metrics.MESSAGES_SENT)).select("value")
    )
    assert len(counter_values) > 3 and set(counter_values) == {(1.0,)}
    assert not PRODUCER_SILENT.breaches(job.samples.read()).isEmpty()
    assert get_current_values(job.samples.read())[metrics.SOCKET_ERRORS, ""] == 0


def test_job_metrics_are_sampled_after_each_non_empty_batch(spark, feed):
    job = JobMetrics.in_workspace(spark).run(
        feed.publish(make_tick(9, 5.0, cambio_pct=4.0))
    )
    job.run(feed.publish(make_tick(10, par="")))
    job.run(feed.publish(make_tick(1, 7.0, cambio_pct=3.5)))
    values = get_current_values(job.samples.read())
    assert values[metrics.STREAM_PRICE, "par=A"] == 5
    assert (
        values[metrics.PUMP_DUMP_ALERTS, "par=A,tipo=pump"]
        == values[metrics.RECORDS, "par=A"]
        == 2
    )
    assert (
        values[metrics.BATCHES, ""]
        == values[f"{metrics.BATCH_DURATION}_bucket", "le=+Inf"]
        == 2
    )


def test_only_changed_gauges_are_published(spark, feed, candle_feed):
    candles = candle_feed.publish(candle(0, 2.0, open=3.0))
    job = IndicatorGauges.in_workspace(spark).run(
        feed.publish(make_tick(0, 1.0), make_tick(0, 8.0, "B")), candles
    )
    job.run(feed.publish(make_tick(1, 3.0)), candles)
    assert collect_sorted_tuples(
        job.samples.read().select("metric", label("par"), "value")
    ) == [
        (metrics.STRENGTH_INDEX, "A", 0.0),
        (metrics.MOVING_AVERAGE, "A", 1.0),
        (metrics.MOVING_AVERAGE, "A", 2.0),
        (metrics.MOVING_AVERAGE, "B", 8.0),
    ]


def test_late_alert_increments_published_count_for_its_minute(spark, feed):
    job = AlertCounts.in_workspace(spark).run(
        feed.publish(make_tick(1, cambio_pct=-4.0), make_tick(61, cambio_pct=4.0))
    )
    job.run(feed.publish(make_tick(2, cambio_pct=-5.0)))
    assert job.samples.read().count() == 3
    counts = series.deduplicate_samples(job.samples.read(), series=series_name())
    series_prefix = "instance=streaming:8001,job=streaming,par=A,tipo="
    assert collect_sorted_tuples(counts) == [
        (f"{series_prefix}dump", timestamp_at(0), 2.0),
        (f"{series_prefix}pump", timestamp_at(60), 1.0),
    ]


def test_late_ticks_are_identified_by_partition_high_watermark(spark, feed):
    job = LateTicks.in_workspace(spark).run(feed.publish(make_tick(100)))
    job.run(feed.publish(make_tick(40, par="B"), make_tick(39.999)))
    assert collect_sorted_tuples(job.on_time().select("log_offset")) == [(0,), (1,)]
    assert collect_tuples(job.late().select("log_offset", "behind_ms")) == [(2, 60_001)]


def test_ongoing_gap_is_reported_then_retracted_by_late_tick(spark, feed):
    job = TickGapDetector.in_workspace(spark).run(
        feed.publish(make_tick(0), make_tick(200, par="B"))
    )
    assert collect_tuples(job.silences()) == [("A", MIDNIGHT_MS, None, 200_000)]
    assert job.run(feed.publish(make_tick(100))).silences().isEmpty()


def test_future_timestamp_does_not_close_windows_early(spark, feed):
    job = FinalizedMovingAverages.in_workspace(spark).run(
        feed.publish(make_tick(1, 1.0), make_tick(9000, par="B"), appended_s=1)
    )
    job.run(feed.publish(make_tick(2, 3.0), make_tick(1.999, 50.0), appended_s=62))
    assert job.windows.read().isEmpty()
    job.run(feed.publish(make_tick(95, par="B"), appended_s=95))
    assert collect_tuples(job.windows.read().select("par", "window_end", "sma_5m")) == [
        ("A", timestamp_at(30), 2.0)
    ]
    assert collect_tuples(job.late().select("precio")) == [(50.0,)]


def test_metric_ingest_filters_quarantines_and_expires_samples(spark, tmp_path):
    rows = [
        *make_metric_samples(
            "kept", {-3601: 1, -3600: 2, 0: 3, 1: None, 2: float("inf")}
        ),
        *make_metric_samples("foreign", {0: 1, 1: None}, job="containers"),
    ]
    samples = stream_table(
        spark, write_tables(tmp_path, metric_samples=rows), "metric_samples"
    )
    job = MetricIngest.in_workspace(spark, keep_hours=1).run(samples)
    assert collect_sorted_tuples(job.table.read().select("metric", "value")) == [
        ("kept", 2.0),
        ("kept", 3.0),
    ]
    assert collect_sorted_tuples(job.quarantine.read().select("ts")) == [
        (timestamp_at(1),),
        (timestamp_at(2),),
    ]
