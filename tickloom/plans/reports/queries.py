"""Query plans for the standard reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.reports import write_reports
from tickloom.operators import reports
from tickloom.operators.unions import stack
from tickloom.session import new_scratch_path
from tickloom.sources.tables import read_table, table_path


def _compute_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.compute_daily_stats(read_table(spark, data_dir, "ticker_history"))


def daily_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max and mean price, volatility and tick count per pair and day."""
    return reports.daily_price_stats(_compute_daily_stats(spark, data_dir))


def hourly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum absolute 24-hour change per pair, day and hour."""
    return reports.hourly_change(read_table(spark, data_dir, "ticker_history"))


def latest_pump_dump_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest ticks whose absolute 24-hour change exceeds 3 percent."""
    return reports.latest_pump_dump_events(
        read_table(spark, data_dir, "ticker_history")
    )


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the reported base and quote volumes per pair and day."""
    return reports.daily_volume(_compute_daily_stats(spark, data_dir))


def price_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate price and volume per pair and day; a price rise on low volume suggests manipulation."""
    return reports.price_volume_correlation(_compute_daily_stats(spark, data_dir))


def busiest_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 closed candles by trade count."""
    return reports.busiest_candles(read_table(spark, data_dir, "kline_history"))


def candle_sma20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's close-price SMA over a rolling window of 20 stored closed candles."""
    return reports.compute_candle_moving_average(
        read_table(spark, data_dir, "kline_history")
    )


def history_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all seven reports and return the row count of each."""
    history_paths = (
        table_path(data_dir, "ticker_history"),
        table_path(data_dir, "kline_history"),
    )
    report_dfs = write_reports(
        spark, *history_paths, new_scratch_path(spark, "reports")
    )
    return stack(
        {
            name: df.select(F.count("*").alias("num_rows"))
            for name, df in report_dfs.items()
        },
        "report",
    )
