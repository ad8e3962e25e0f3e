"""Plans that compute streaming indicators and alerts from the topics."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.tables import read_table, stream_table
from tickloom.streaming.batch_metrics import JobMetrics
from tickloom.streaming.candle_averages import CandleAverages
from tickloom.streaming.finalized import FinalizedMovingAverages, FinalizedRsi
from tickloom.streaming.gauges import IndicatorGauges, IndicatorPanels
from tickloom.streaming.range_check import CandleRangeCheck
from tickloom.streaming.silence import TickGapDetector
from tickloom.streaming.ticks import PumpDumpAlerts
from tickloom.streaming.upserts import AlertCounts, SlidingAverages, SlidingRsi


def _stream_ticker_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "ticker_topic")


def _stream_kline_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "kline_topic")


def stream_job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's current price, processed record count, and pump and dump alert counts."""
    return (
        JobMetrics.in_workspace(spark)
        .run(_stream_ticker_topic(spark, data_dir))
        .metrics.totals()
    )


def stream_sma_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SMA, range, mean volume and volatility per pair over five-minute windows sliding every 30 seconds."""
    return (
        SlidingAverages.in_workspace(spark)
        .run(_stream_ticker_topic(spark, data_dir))
        .figures()
    )


def stream_rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-minute RSI per pair from closed candles, with overbought and oversold flags."""
    return (
        SlidingRsi.in_workspace(spark)
        .run(_stream_kline_topic(spark, data_dir))
        .figures()
    )


def stream_pump_dump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log an alert for each tick whose 24-hour change exceeds 3% in either direction."""
    return (
        PumpDumpAlerts.in_workspace(spark)
        .run(_stream_ticker_topic(spark, data_dir))
        .log.read()
    )


def stream_sma_finalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each finalized five-minute SMA window once, with one minute of allowed lateness."""
    records_df = read_table(spark, data_dir, "ticker_topic")
    windows_df = (
        FinalizedMovingAverages.in_workspace(spark)
        .end_log(records_df, _stream_ticker_topic(spark, data_dir))
        .windows.read()
    )
    return windows_df.select("par", "window_start", "window_end", "sma_5m", "num_ticks")


def stream_rsi_finalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each finalized RSI window once, with one minute of allowed lateness."""
    records_df = read_table(spark, data_dir, "kline_topic")
    return (
        FinalizedRsi.in_workspace(spark)
        .end_log(records_df, _stream_kline_topic(spark, data_dir))
        .windows.read()
    )


def stream_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pump and dump alerts per pair and minute, and report the largest change among them."""
    return (
        AlertCounts.in_workspace(spark)
        .run(_stream_ticker_topic(spark, data_dir))
        .counts()
    )


def stream_pair_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of over two minutes in each pair's ticks, including ongoing gaps."""
    return (
        TickGapDetector.in_workspace(spark)
        .run(_stream_ticker_topic(spark, data_dir))
        .silences()
    )


def stream_candle_sma20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-candle SMA at each closed candle, updating it for late and corrected candles."""
    return (
        CandleAverages.in_workspace(spark)
        .run(_stream_kline_topic(spark, data_dir))
        .averages()
    )


def stream_tick_candle_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the ticks in each closed candle's minute fall within that candle's price range."""
    return (
        CandleRangeCheck.in_workspace(spark)
        .run(
            _stream_ticker_topic(spark, data_dir), _stream_kline_topic(spark, data_dir)
        )
        .checks()
    )


def stream_indicator_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's current SMA and RSI, as shown on the dashboard gauges."""
    return (
        IndicatorGauges.in_workspace(spark)
        .run(
            _stream_ticker_topic(spark, data_dir), _stream_kline_topic(spark, data_dir)
        )
        .gauges()
    )


def stream_indicator_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SMA and RSI gauges as time series and return the last 30 minutes of panel data for the main pairs."""
    job = IndicatorPanels.in_workspace(spark).run(
        _stream_ticker_topic(spark, data_dir), _stream_kline_topic(spark, data_dir)
    )
    return job.panels().drop("series")
