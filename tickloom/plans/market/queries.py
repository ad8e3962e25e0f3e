"""Query plans for indicators, signals and models over the ticker and kline history tables."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.market import has_pair
from tickloom.jobs.jump_model import train_jump_model
from tickloom.jobs.regimes import learn_regimes
from tickloom.operators import backtest, candles, correlation, indicators, moves, ticks
from tickloom.session import new_scratch_path
from tickloom.sources.tables import read_table


def _read_ticker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticker_history")


def _read_kline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kline_history")


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price, 24-hour volume, 24-hour change and quote age for each pair."""
    return ticks.latest_quotes(_read_ticker_history(spark, data_dir))


def tick_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's percent change from the previous tick of the same pair."""
    return ticks.tick_changes(_read_ticker_history(spark, data_dir))


def ticks_to_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into one-minute price candles, as a fallback for gaps in the candle feed."""
    return ticks.ticks_to_candles(_read_ticker_history(spark, data_dir))


def candles_filled_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed one-minute candles, filling feed gaps with candles built from ticks."""
    return candles.fill_gaps_from_ticks(
        _read_kline_history(spark, data_dir), _read_ticker_history(spark, data_dir)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pair's daily median price and percentile range, which are more robust to bad ticks than min/max."""
    return ticks.compute_daily_price_percentiles(_read_ticker_history(spark, data_dir))


def candle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up closed one-minute candles into five-minute, hourly and daily candles."""
    return candles.roll_up(_read_kline_history(spark, data_dir))


def rolling_24h_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour range, volume and change at each candle, to validate the feed's reported values."""
    return candles.compute_trailing_stats(_read_kline_history(spark, data_dir))


def sma_5m_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the sliding five-minute SMA, range, mean volume and volatility over the full tick history."""
    return indicators.sliding_average(_read_ticker_history(spark, data_dir))


def rsi_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sliding 14-minute RSI and its colour bands over the full candle history."""
    return indicators.sliding_strength(_read_kline_history(spark, data_dir)).drop("rs")


def rsi_extreme_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each pair's per-window RSI flags into overbought and oversold periods with their durations."""
    return indicators.find_rsi_extremes(_read_kline_history(spark, data_dir))


def rsi_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying when oversold and selling when overbought, reporting each trade and the compounded return."""
    return backtest.backtest_signals(_read_kline_history(spark, data_dir))


def rsi_wilder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard 14-period RSI from close-to-close changes with Wilder's smoothing."""
    return indicators.compute_wilder_rsi(_read_kline_history(spark, data_dir))


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the candles where a pair's close crosses its 20-period SMA."""
    return indicators.find_sma_crossovers(_read_kline_history(spark, data_dir))


def pump_dump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the alert log from the tick history, with one message per pump or dump tick."""
    alerts_df = moves.alert_lines(
        _read_ticker_history(spark, data_dir).filter(has_pair())
    )
    return alerts_df.select(
        "par", "timestamp", "precio", "cambio_pct", "tipo", "message"
    )


def missed_pump_dump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pumps and dumps that raised no alert because the feed omitted the 24-hour change."""
    return moves.missed_alerts(_read_ticker_history(spark, data_dir))


def window_pump_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five-minute windows in which a pair's price changed by more than 3 percent."""
    return moves.detect_sudden_moves(_read_ticker_history(spark, data_dir))


def pump_dump_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flagged ticks into pump and dump episodes, each with its start, end and peak."""
    return moves.find_pump_dump_episodes(_read_ticker_history(spark, data_dir))


def pump_volume_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify sharp price moves by whether they were confirmed by rising volume."""
    return moves.confirm_moves_by_volume(_read_kline_history(spark, data_dir))


def alerts_with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each pump or dump tick with the last candle closed before it and that candle's 20-period SMA."""
    return moves.enrich_alerts_with_candles(
        _read_ticker_history(spark, data_dir), _read_kline_history(spark, data_dir)
    )


def pair_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate one-minute returns between pairs, to distinguish market-wide moves from isolated ones."""
    return correlation.compute_return_correlations(_read_kline_history(spark, data_dir))


def correlated_pair_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily groups of pairs linked by correlation, directly or transitively (connected components)."""
    return correlation.find_correlated_groups(_read_kline_history(spark, data_dir))


def price_jump_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and predict, per candle, the probability of a move over 3 percent in the next five minutes."""
    return train_jump_model(
        _read_kline_history(spark, data_dir), new_scratch_path(spark, "jump_model")
    )


def market_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each pair and hour into one of four market regimes by volatility and price change."""
    return learn_regimes(
        _read_ticker_history(spark, data_dir), new_scratch_path(spark, "regimes")
    )
