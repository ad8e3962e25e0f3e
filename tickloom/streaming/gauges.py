"""Streaming jobs that publish the moving average and relative strength index (RSI) as metric samples."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import metrics
from tickloom.functions.clock import SECOND_MS, floor_to, instant
from tickloom.functions.columns import (
    explode_structs,
    map_lookup,
    to_map_column,
    sum_columns,
)
from tickloom.functions.labels import sample, series_name
from tickloom.operators import panels
from tickloom.operators.gauges import (
    GAUGE_MEASURES,
    WINDOWS,
    build_gauge_inputs,
    gauge_value,
)
from tickloom.operators.stretches import Stretches
from tickloom.operators.unions import stack
from tickloom.schemas import LONG, METRIC_SAMPLE, STRING, record
from tickloom.session import cached, create_empty_df
from tickloom.sinks import merges
from tickloom.sinks.append import Commit, read_parquet_or_empty
from tickloom.sinks.folders import ReplaceableFolder
from tickloom.sinks.journal import get_metrics_journal
from tickloom.sinks.tables import SlicedTable, SnapshotTable
from tickloom.streaming.job import StreamJob


class _GaugeJob(StreamJob):
    """Base class for jobs that read the ticker and kline topics and add the ``target`` labels to their samples."""

    reads = ("ticker_topic", "kline_topic")
    event_times = ("timestamp",)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        target: Mapping[str, str],
    ):
        super().__init__(spark, output, checkpoint)
        self.labels = {
            "par": F.col("par"),
            **{name: F.lit(value) for name, value in target.items()},
        }

    def prepare(self, ticker_topic: DataFrame, kline_topic: DataFrame) -> DataFrame:
        return build_gauge_inputs(ticker_topic, kline_topic)


class IndicatorGauges(_GaugeJob):
    """Publishes each pair's moving average and RSI over the window containing its latest record.

    The window only moves forward, so only its 10 or 14 panes are retained per pair and gauge.
    """

    _SERIES = ("metric", "par")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        target: Mapping[str, str] = metrics.STREAMING_TARGET,
    ):
        super().__init__(spark, output, checkpoint, target)
        schema = record(
            record(metric=STRING, par=STRING, end_ms=LONG), GAUGE_MEASURES, version=LONG
        )
        self.panes = SnapshotTable(spark, f"{output}/gauge_panes", schema)
        self.samples = get_metrics_journal(spark, output)

    def store(self, batch: DataFrame, commit: Commit) -> None:
        slide = map_lookup(
            {metric: windows.slide_ms for metric, windows in WINDOWS.items()},
            F.col("metric"),
        )
        size = map_lookup(
            {metric: windows.size_ms for metric, windows in WINDOWS.items()},
            F.col("metric"),
        )
        pane_columns = {
            "end_ms": floor_to("timestamp", slide) + slide,
            "version": F.lit(self.panes.manifest().number + 1),
        }
        combined = self.panes.read().unionByName(
            batch.withColumns(pane_columns).select(*self.panes.schema.names)
        )
        with cached(
            combined.groupBy(*self._SERIES, "end_ms").agg(*self._merged())
        ) as panes:
            windows = panes.groupBy(*self._SERIES).agg(
                F.max(F.col("end_ms") - size).alias("start_ms")
            )
            current_panes = panes.join(windows, list(self._SERIES)).filter(
                F.col("end_ms") > F.col("start_ms")
            )
            self.panes.replace(current_panes.drop("start_ms").hint("rebalance"), commit)
        updated_gauges = self._gauges().filter(
            F.col("version") == self.panes.manifest().number
        )
        gauge_sample = sample(
            F.col("metric"), F.current_timestamp(), "value", **self.labels
        )
        self.samples.append(
            updated_gauges.select(explode_structs(gauge_sample)), commit
        )

    def gauges(self) -> DataFrame:
        """Return the current ``value`` and window end for each gauge and pair."""
        return self._gauges().drop("version")

    def _merged(self) -> list[Column]:
        return [*sum_columns(*GAUGE_MEASURES.names), F.max("version").alias("version")]

    def _gauges(self) -> DataFrame:
        windows = (
            self.panes.read()
            .groupBy(*self._SERIES)
            .agg(F.max("end_ms").alias("end_ms"), *self._merged())
        )
        output_columns = instant("end_ms").alias("window_end"), gauge_value().alias(
            "value"
        )
        return windows.select(*self._SERIES, *output_columns, "version")


class IndicatorPanels(_GaugeJob):
    """Stores both gauges as time series sampled at each window end, and refreshes their two dashboard panels.

    Late records update existing samples. The panels end at the latest record, using the earlier of its event time
    and broker time. A refresh reads only the 30 minutes of stored samples that the panels display.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        target: Mapping[str, str] = metrics.STREAMING_TARGET,
    ):
        super().__init__(spark, output, checkpoint, target)
        schema = record(METRIC_SAMPLE, GAUGE_MEASURES, series=STRING)
        timestamp_ms = F.unix_millis("ts")
        self.samples = SlicedTable(
            spark,
            f"{output}/gauge_samples",
            schema,
            timestamp_ms,
            merge=merges.gauge_samples,
        )
        self.serving = ReplaceableFolder(spark, f"{output}/indicator_panels")

    def store(self, batch: DataFrame, commit: Commit) -> None:
        latest_us = batch.select(
            F.unix_micros(F.max(F.least(instant("timestamp"), "appended_at")))
        ).first()[0]
        if latest_us is None:
            return
        now_us = max(latest_us, self.samples.manifest().notes.get("now_us", latest_us))
        self.samples.append(self._window_samples(batch), commit, {"now_us": now_us})

        time_range = Stretches(
            [(now_us // 1000 - panels.MARKET_SPAN_S * SECOND_MS, now_us // 1000 + 1)]
        )
        recent_samples = self.samples.read(self.samples.slices_in(time_range))
        trends = panels.get_indicator_trends(
            recent_samples, F.timestamp_micros(F.lit(now_us))
        )
        self.serving.replace(trends, ["metric"])

    def panels(self) -> DataFrame:
        """Return the serving tables as of the last refresh."""
        schema = panels.get_indicator_trends(
            create_empty_df(self.spark, METRIC_SAMPLE)
        ).schema
        return read_parquet_or_empty(self.spark, self.serving.location.path, schema)

    def _window_samples(self, batch: DataFrame) -> DataFrame:
        def aggregate_windows(metric: str) -> DataFrame:
            windows = WINDOWS[metric]
            sum_exprs = sum_columns(*GAUGE_MEASURES.names)
            panes = (
                batch.filter(F.col("metric") == metric)
                .groupBy("par", windows.pane())
                .agg(*sum_exprs)
            )
            window_end = instant(F.col("start_ms") + windows.size_ms)
            return windows.combine(panes, ["par"], sum_exprs).withColumn(
                "ts", window_end
            )

        windows = stack(
            {metric: aggregate_windows(metric) for metric in WINDOWS}, "metric"
        )
        samples = windows.withColumn("labels", to_map_column(self.labels))
        return samples.withColumns({"series": series_name(), "value": gauge_value()})
