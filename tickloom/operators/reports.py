"""The seven standard reports over the history tables.

Inputs are not cleaned: duplicate rows are counted and null keys form their own groups.
The three daily reports are projections of ``compute_daily_stats``, so a job that writes all three
aggregates once, and Spark prunes the unused aggregates when only one is needed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_hour, utc_text
from tickloom.functions.columns import named
from tickloom.functions.market import PUMP_DUMP_PCT, is_pump_or_dump
from tickloom.functions.moments import population_stddev, summarise_prices
from tickloom.operators.blocks import BLOCK, replicate_to_blocks
from tickloom.operators.candles import is_closed
from tickloom.operators.indicators import SMA_CANDLES
from tickloom.operators.timeline import with_row_position

PAIR_DAY_KEY = ("par", "fecha")


def price_report_columns() -> dict[str, Column]:
    """Build the price report columns from a price summary (see ``functions.moments``) and ``num_ticks``."""
    return {
        "precio_min": F.col("lowest"),
        "precio_max": F.col("highest"),
        "precio_medio": F.col("mean"),
        "volatilidad": population_stddev(),
        "num_ticks": F.col("num_ticks"),
    }


def compute_daily_stats(ticks: DataFrame) -> DataFrame:
    """Compute all aggregates used by the daily reports, per pair and day."""
    has_price_and_volume = F.col("precio").isNotNull() & F.col("volumen").isNotNull()
    price = F.when(has_price_and_volume, F.col("precio"))
    volume = F.when(has_price_and_volume, F.col("volumen"))
    has_variance = (F.min(price) < F.max(price)) & (F.min(volume) < F.max(volume))
    correlation = F.try_divide(
        F.covar_pop(price, volume), F.stddev_pop(price) * F.stddev_pop(volume)
    )
    return ticks.groupBy(*PAIR_DAY_KEY).agg(
        *summarise_prices(),
        F.count("*").alias("num_ticks"),
        F.count_if(is_pump_or_dump()).alias("num_alerts"),
        F.sum("volumen").alias("volumen_total"),
        F.sum("volumen_q").alias("volumen_usdt_total"),
        F.when(has_variance & ~F.isnan(correlation), correlation).alias(
            "correlacion_precio_volumen"
        ),
    )


def daily_price_stats(daily_stats: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the daily min, max and mean price, population standard deviation, tick count and ``extra_cols``."""
    return daily_stats.select(
        *PAIR_DAY_KEY, *named(price_report_columns()), *extra_cols
    ).orderBy("par", F.desc("fecha"))


def daily_volume(daily_stats: DataFrame) -> DataFrame:
    """Return the sums of the reported volumes per pair and day.

    Every tick reports a rolling 24-hour volume, so the sums measure activity, not traded volume.
    """
    return daily_stats.select(
        *PAIR_DAY_KEY, "volumen_total", "volumen_usdt_total"
    ).orderBy(F.desc("fecha"), "par")


def price_volume_correlation(daily_stats: DataFrame) -> DataFrame:
    """Return the daily Pearson correlation of price and volume; null if either is constant."""
    return daily_stats.select(*PAIR_DAY_KEY, "correlacion_precio_volumen").orderBy(
        F.desc("fecha"), "par"
    )


def hourly_change(ticks: DataFrame) -> DataFrame:
    """Compute the mean and the maximum absolute 24-hour change per pair, day and UTC hour."""
    return (
        ticks.groupBy(*PAIR_DAY_KEY, utc_hour("timestamp").alias("hora"))
        .agg(
            F.avg("cambio_pct").alias("cambio_pct_medio"),
            F.max(F.abs("cambio_pct")).alias("max_variacion_abs"),
        )
        .orderBy(*PAIR_DAY_KEY, "hora")
    )


def latest_pump_dump_events(
    ticks: DataFrame, limit: int = 50, threshold: float = PUMP_DUMP_PCT
) -> DataFrame:
    """Return the latest ticks whose absolute 24-hour change exceeds ``threshold``."""
    output_cols = ("par", "ts_iso", "precio", "cambio_pct")
    return (
        ticks.filter(is_pump_or_dump(threshold=threshold))
        .orderBy(F.desc("timestamp"), *output_cols)
        .limit(limit)
        .select(
            *output_cols,
            F.when(F.col("cambio_pct") > 0, "PUMP").otherwise("DUMP").alias("evento"),
        )
    )


def busiest_candles(candles: DataFrame, limit: int = 20) -> DataFrame:
    """Return the closed candles with the most trades."""
    ohlcv_cols = ("open", "high", "low", "close", "volumen")
    return (
        candles.filter(is_closed())
        .orderBy(F.desc("num_trades"), "par", "open_time", "fecha", *ohlcv_cols)
        .limit(limit)
        .select(
            *PAIR_DAY_KEY,
            utc_text("open_time").alias("apertura"),
            *ohlcv_cols,
            "num_trades",
        )
    )


def compute_candle_moving_average(
    candles: DataFrame, window_size: int = SMA_CANDLES, chunk_rows: int = 8192
) -> DataFrame:
    """Compute the moving average of the close price over each pair's last ``window_size`` closed candles.

    Duplicates and corrected versions all count, so any number of rows can share an open time and partitioning
    by time would not bound task size. Instead, rows are numbered and split into overlapping blocks by row number.
    A single range partitioning by block serves both the window and the final sort.
    """
    closed_candles = with_row_position(
        candles.filter(is_closed()).select(
            "par", "open_time", "timestamp", "close", "fecha"
        )
    )
    position = F.col("position")
    sma_window = (
        Window.partitionBy(BLOCK, "par")
        .orderBy(position)
        .rowsBetween(1 - window_size, 0)
    )
    return (
        replicate_to_blocks(
            closed_candles, position, position + (window_size - 1), chunk_rows
        )
        .repartitionByRange(BLOCK)
        .withColumn(f"sma_{window_size}", F.avg("close").over(sma_window))
        .filter(position >= F.col(BLOCK))
        .orderBy(BLOCK, "par", position)
        .select(
            *PAIR_DAY_KEY,
            utc_text("open_time").alias("tiempo"),
            "close",
            f"sma_{window_size}",
        )
    )
