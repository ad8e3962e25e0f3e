"""Streaming jobs that upsert into keyed tables.

Results must include arbitrarily late records, so these jobs cannot drop state at a watermark.
Instead, each batch is reduced to one row per key and appended, and the table merges each key's rows on read.
"""

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom import metrics
from tickloom.datasets import CANDLES
from tickloom.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    floor_to,
    instant,
    utc_date,
)
from tickloom.functions.columns import explode_structs
from tickloom.functions.labels import sample, with_default_labels
from tickloom.functions.market import has_pair, is_pump_or_dump, classify_move
from tickloom.functions.moments import PRICE_SUMMARY, summarise_prices
from tickloom.operators import candles, indicators, messages
from tickloom.operators.reports import price_report_columns
from tickloom.operators.stretches import Stretches
from tickloom.schemas import DOUBLE, KLINE, LONG, STRING, record, select_fields
from tickloom.session import create_empty_df
from tickloom.sinks import merges
from tickloom.sinks.append import Commit
from tickloom.sinks.journal import get_metrics_journal
from tickloom.sinks.tables import SlicedTable
from tickloom.streaming.job import StreamJob

SEED_COMMIT = Commit("seed", 0)


class PeriodSummaries(StreamJob):
    """Maintains a mergeable ``summary`` per pair and period, where each period starts at ``start_ms``.

    The table is named after its merge function in ``sinks.merges`` and stores both the summary and output columns.
    """

    folder: str
    summary: StructType
    slice_ms = HOUR_MS
    event_times = ("timestamp",)

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        self._columns = self._figures()
        schema = create_empty_df(spark, self.summary).withColumns(self._columns).schema
        path = f"{output}/{self.folder}"
        merge_fn = merges.MERGE_FUNCTIONS[self.folder]
        self.table = SlicedTable(
            spark, path, schema, F.col("start_ms"), self.slice_ms, merge=merge_fn
        )

    @abstractmethod
    def _summaries(self, batch: DataFrame) -> DataFrame:
        """Return partial aggregates for the periods affected by a batch."""

    @abstractmethod
    def _figures(self) -> dict[str, Column]:
        """Return the output columns derived from a summary."""

    def store(self, batch: DataFrame, commit: Commit) -> None:
        self.table.append(self._summaries(batch).withColumns(self._columns), commit)

    def figures(self) -> DataFrame:
        """Return the output columns for every pair and period so far, including incomplete periods."""
        return self.table.read().select("par", *self._columns)


class SlidingAverages(PeriodSummaries):
    """Computes the five-minute moving average, range, mean volume and volatility for each pair."""

    folder = "sma_windows"
    summary = indicators.SMA_SUMMARY

    def prepare(self, ticker_topic: DataFrame) -> DataFrame:
        return messages.ticks(ticker_topic, "precio", "volumen")

    def _summaries(self, batch: DataFrame) -> DataFrame:
        return indicators.compute_sma_summaries(batch)

    def _figures(self) -> dict[str, Column]:
        return indicators.sma_output_columns()


class SlidingRsi(PeriodSummaries):
    """Computes the 14-minute relative strength index for each pair."""

    reads = ("kline_topic",)
    trigger_seconds = CANDLES.trigger_seconds
    folder = "rsi_windows"
    summary = indicators.RSI_SUMMARY

    def prepare(self, kline_topic: DataFrame) -> DataFrame:
        return messages.candles(kline_topic, "cerrada", "open", "close")

    def _summaries(self, batch: DataFrame) -> DataFrame:
        return indicators.compute_rsi_summaries(batch)

    def _figures(self) -> dict[str, Column]:
        return indicators.rsi_output_columns()


class DailyStatistics(PeriodSummaries):
    """Updates the daily price report incrementally, without rereading ticks."""

    folder = "daily_statistics"
    summary = record(indicators.WINDOW_KEY, PRICE_SUMMARY, num_ticks=LONG)
    slice_ms = DAY_MS

    def seed(self, history: DataFrame) -> None:
        """Backfill from stored ticks. Reseeding is a no-op, but ticks the stream also delivers are counted twice."""
        self.store(
            history.filter(has_pair() & F.col("timestamp").isNotNull()), SEED_COMMIT
        )

    def prepare(self, ticker_topic: DataFrame) -> DataFrame:
        return messages.ticks(ticker_topic, "precio")

    def _summaries(self, batch: DataFrame) -> DataFrame:
        daily_groups = batch.groupBy(
            "par", floor_to("timestamp", DAY_MS).alias("start_ms")
        )
        return daily_groups.agg(*summarise_prices(), F.count("*").alias("num_ticks"))

    def _figures(self) -> dict[str, Column]:
        return {"fecha": utc_date("start_ms"), **price_report_columns()}


class CurrentCandles(StreamJob):
    """Maintains the current version of each candle. An open-candle update never overwrites a closed candle."""

    reads = ("kline_topic",)
    trigger_seconds = CANDLES.trigger_seconds
    columns = (
        *candles.CANDLE_KEY,
        *candles.OHLCV_COLUMNS,
        "timestamp",
        "cerrada",
        "ts_iso",
    )

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        schema = select_fields(KLINE, *self.columns)
        self.table = SlicedTable(
            spark,
            f"{output}/candles",
            schema,
            F.col("open_time"),
            merge=candles.current_candles,
        )

    def seed(self, history: DataFrame) -> None:
        """Backfill from stored candles. Reseeding is a no-op."""
        self.store(history, SEED_COMMIT)

    def prepare(self, kline_topic: DataFrame) -> DataFrame:
        return messages.candles(kline_topic, *self.columns, need_timestamp=False)

    def store(self, batch: DataFrame, commit: Commit) -> None:
        self.table.append(candles.current_candles(batch), commit)


class AlertCounts(StreamJob):
    """Counts pump and dump alerts per pair and minute, and publishes the counts as metric samples.

    When a late tick increases a count, it is republished with the same timestamp; the sample with the
    maximum value takes precedence.
    """

    event_times = ("timestamp",)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        target: Mapping[str, str] = metrics.STREAMING_TARGET,
    ):
        super().__init__(spark, output, checkpoint)
        self.target = target
        schema = record(
            par=STRING,
            tipo=STRING,
            start_ms=LONG,
            num_alerts=LONG,
            max_variacion_abs=DOUBLE,
        )
        self.table = SlicedTable(
            spark,
            f"{output}/alert_counts",
            schema,
            F.col("start_ms"),
            merge=merges.alert_counts,
        )
        self.samples = get_metrics_journal(spark, output)

    def prepare(self, ticker_topic: DataFrame) -> DataFrame:
        return messages.ticks(ticker_topic, "cambio_pct").filter(is_pump_or_dump())

    def store(self, batch: DataFrame, commit: Commit) -> None:
        alerts = batch.select(
            "par",
            classify_move().alias("tipo"),
            floor_to("timestamp", MINUTE_MS).alias("start_ms"),
            F.lit(1).alias("num_alerts"),
            F.abs("cambio_pct").alias("max_variacion_abs"),
        )
        if not (affected_ranges := Stretches.of(alerts, "start_ms")):
            return
        self.table.append(merges.alert_counts(alerts), commit)
        totals = self.table.read(
            self.table.slices_in(affected_ranges), affected_ranges.hold("start_ms")
        )
        updated_totals = totals.join(
            self.table.read_last_written(), ["par", "tipo", "start_ms"], "left_semi"
        )
        labels = {"par": F.col("par"), "tipo": F.col("tipo")}
        count_sample = sample(
            metrics.PUMP_DUMP_ALERTS_PER_MINUTE,
            instant("start_ms"),
            "num_alerts",
            **labels,
        )
        self.samples.append(
            updated_totals.select(explode_structs(count_sample)).withColumn(
                "labels", with_default_labels(self.target)
            ),
            commit,
        )

    def counts(self) -> DataFrame:
        """Return the alert count and maximum absolute change per pair, alert type and minute."""
        window_start = instant("start_ms").alias("window_start")
        return self.table.read().select(
            "par", "tipo", window_start, "num_alerts", "max_variacion_abs"
        )
