"""Jobs that write the standard reports and the data quality report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.datasets import CANDLES, TICKS
from tickloom.operators import quality, reports
from tickloom.session import cached, run_concurrently
from tickloom.sinks.folders import publish_snapshot
from tickloom.sources.history import ALL_DATES, DateRange, read_history


def write_reports(
    spark: SparkSession,
    ticker_path: str,
    kline_path: str,
    output: str,
    dates: DateRange = ALL_DATES,
) -> dict[str, DataFrame]:
    """Overwrite the seven reports, each in its own folder under ``output``, and return the published DataFrames."""
    ticks = read_history(spark, ticker_path, TICKS, dates)
    candles = read_history(spark, kline_path, CANDLES, dates)
    with cached(reports.compute_daily_stats(ticks)) as daily_stats:
        results = {
            "daily_price_stats": reports.daily_price_stats(daily_stats),
            "daily_volume": reports.daily_volume(daily_stats),
            "price_volume_correlation": reports.price_volume_correlation(daily_stats),
            "hourly_change": reports.hourly_change(ticks),
            "latest_pump_dump_events": reports.latest_pump_dump_events(ticks),
            "busiest_candles": reports.busiest_candles(candles),
            "candle_sma20": reports.compute_candle_moving_average(candles),
        }
        return _publish_all(spark, results, output)


def check_quality(
    spark: SparkSession,
    ticker_path: str,
    kline_path: str,
    output: str,
    dates: DateRange = ALL_DATES,
) -> dict[str, DataFrame]:
    """Write each history's failing rows under ``output`` and return its failure counts per rule."""
    ticks = read_history(spark, ticker_path, TICKS, dates)
    candles = read_history(spark, kline_path, CANDLES, dates)
    failures = {
        "ticker": quality.failing_rows(ticks, "precio"),
        "kline": quality.failing_rows(candles, "close"),
    }
    published = _publish_all(spark, failures, output)
    histories = {"ticker": ticks, "kline": candles}
    return {
        name: quality.count_rule_failures(history, published[name])
        for name, history in histories.items()
    }


def _publish_all(
    spark: SparkSession, results: dict[str, DataFrame], output: str
) -> dict[str, DataFrame]:
    writes = [
        partial(publish_snapshot, df, f"{output}/{name}")
        for name, df in results.items()
    ]
    return dict(zip(results, run_concurrently(spark, writes)))
