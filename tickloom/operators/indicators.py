"""Simple moving average (SMA) and relative strength index (RSI) indicators.

Both time-window indicators are split into three steps so that streams can update them incrementally:
computing partial aggregates, merging them, and deriving the output columns.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.bands import RSI_THRESHOLDS
from tickloom.functions.clock import (
    DAY_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_to,
    instant,
    is_valid_epoch_ms,
)
from tickloom.functions.columns import named, sum_columns
from tickloom.functions.market import (
    OVERBOUGHT,
    OVERSOLD,
    relative_strength,
    rise,
    relative_strength_index,
)
from tickloom.functions.moments import (
    PRICE_SUMMARY,
    merge_price_summaries,
    sample_stddev,
    summarise_prices,
)
from tickloom.operators.blocks import SlidingWindows
from tickloom.operators.candles import (
    candle_timeline,
    get_final_minute_candles,
    is_closed,
)
from tickloom.operators.timeline import Timeline
from tickloom.schemas import DOUBLE, LONG, STRING, record

SMA_CANDLES = 20
RSI_PERIOD = 14
SMA_WINDOWS = SlidingWindows(size_ms=5 * MINUTE_MS, slide_ms=30 * SECOND_MS)
RSI_WINDOWS = SlidingWindows(size_ms=RSI_PERIOD * MINUTE_MS, slide_ms=MINUTE_MS)

WINDOW_KEY = record(par=STRING, start_ms=LONG)
SMA_SUMMARY = record(
    WINDOW_KEY, PRICE_SUMMARY, volume_sum=DOUBLE, volumes=LONG, num_ticks=LONG
)
RSI_SUMMARY = record(
    WINDOW_KEY,
    gains=DOUBLE,
    losses=DOUBLE,
    num_candles=LONG,
    close_sum=DOUBLE,
    closes=LONG,
)

# A close within this relative tolerance of its SMA counts as neither above nor below it.
_CROSSOVER_TOLERANCE = 1e-9


def _filter_valid_timestamps(df: DataFrame) -> DataFrame:
    """Keep rows with a pair and a valid timestamp.

    Out-of-range timestamps have no window. Streams quarantine such rows, and the quality report stores them.
    """
    return df.filter(F.col("par").isNotNull() & is_valid_epoch_ms("timestamp"))


def summarise_ticks() -> list[Column]:
    """Return aggregate expressions that compute the ``SMA_SUMMARY`` measures from ticks."""
    volume_aggs = (
        F.sum("volumen").alias("volume_sum"),
        F.count("volumen").alias("volumes"),
    )
    return [*summarise_prices(), *volume_aggs, F.count("*").alias("num_ticks")]


def merge_sma_summaries() -> list[Column]:
    """Return aggregate expressions that merge partial SMA summaries."""
    return [
        *merge_price_summaries(),
        *sum_columns("volume_sum", "volumes", "num_ticks"),
    ]


def compute_sma_summaries(
    ticks: DataFrame, windows: SlidingWindows = SMA_WINDOWS
) -> DataFrame:
    """Compute an ``SMA_SUMMARY`` row for every pair and window that contains a tick."""
    panes = (
        _filter_valid_timestamps(ticks)
        .groupBy("par", windows.pane())
        .agg(*summarise_ticks())
    )
    return windows.combine(panes, ["par"], merge_sma_summaries())


def sma_output_columns(windows: SlidingWindows = SMA_WINDOWS) -> dict[str, Column]:
    """Return the output columns derived from an ``SMA_SUMMARY`` row."""
    return {
        "window_start": instant("start_ms"),
        "window_end": instant(F.col("start_ms") + windows.size_ms),
        "sma_5m": F.col("mean"),
        "max_5m": F.col("highest"),
        "min_5m": F.col("lowest"),
        "avg_vol_5m": F.try_divide("volume_sum", "volumes"),
        "num_ticks": F.col("num_ticks"),
        "volatilidad_5m": sample_stddev(),
    }


def sliding_average(
    ticks: DataFrame, windows: SlidingWindows = SMA_WINDOWS
) -> DataFrame:
    """Compute the price mean, range and sample standard deviation, and the mean volume, per pair and window."""
    return compute_sma_summaries(ticks, windows).select(
        "par", *named(sma_output_columns(windows))
    )


def summarise_candles() -> list[Column]:
    """Return aggregate expressions that compute the ``RSI_SUMMARY`` measures from closed candles."""
    return [
        F.sum(rise("open", "close")).alias("gains"),
        F.sum(rise("close", "open")).alias("losses"),
        F.count("*").alias("num_candles"),
        F.sum("close").alias("close_sum"),
        F.count("close").alias("closes"),
    ]


def merge_rsi_summaries() -> list[Column]:
    """Return aggregate expressions that merge partial RSI summaries."""
    return sum_columns("gains", "losses", "num_candles", "close_sum", "closes")


def compute_rsi_summaries(
    candles: DataFrame, windows: SlidingWindows = RSI_WINDOWS
) -> DataFrame:
    """Compute an ``RSI_SUMMARY`` row for every pair and window that contains a closed candle's event time."""
    panes = (
        _filter_valid_timestamps(candles)
        .filter(is_closed())
        .groupBy("par", windows.pane())
        .agg(*summarise_candles())
    )
    return windows.combine(panes, ["par"], merge_rsi_summaries())


def rsi_output_columns() -> dict[str, Column]:
    """Return the output columns derived from an ``RSI_SUMMARY`` row."""
    avg_gain = F.col("gains") / F.col("num_candles")
    avg_loss = F.col("losses") / F.col("num_candles")
    rsi = relative_strength_index(avg_gain, avg_loss)
    return {
        "window_start": instant("start_ms"),
        "avg_ganancia": avg_gain,
        "avg_perdida": avg_loss,
        "precio_medio": F.try_divide("close_sum", "closes"),
        "rs": relative_strength(avg_gain, avg_loss),
        "rsi": rsi,
        "sobrecompra": rsi > OVERBOUGHT,
        "sobreventa": rsi < OVERSOLD,
    }


def sliding_strength(
    candles: DataFrame, windows: SlidingWindows = RSI_WINDOWS
) -> DataFrame:
    """Compute the simplified RSI and its colour band per pair and window.

    Uses simple means of each candle's open-to-close change; see ``compute_wilder_rsi`` for the
    standard RSI.
    """
    rsi_df = compute_rsi_summaries(candles, windows).select(
        "par", *named(rsi_output_columns())
    )
    return rsi_df.withColumn("band", RSI_THRESHOLDS.colour(F.col("rsi")))


def find_rsi_extremes(
    candles: DataFrame, windows: SlidingWindows = RSI_WINDOWS
) -> DataFrame:
    """Find runs of consecutive overbought or oversold windows per pair, with their minimum and maximum RSI."""
    zone = F.when(F.col("sobrecompra"), "overbought").when(
        F.col("sobreventa"), "oversold"
    )
    extreme_windows = (
        sliding_strength(candles, windows)
        .select(
            "par",
            F.unix_millis("window_start").alias("start_ms"),
            "rsi",
            zone.alias("zone"),
        )
        .dropna(subset="zone")
    )
    aggs = {
        "num_windows": (F.sum, F.lit(1)),
        "min_rsi": (F.min, F.col("rsi")),
        "max_rsi": (F.max, F.col("rsi")),
    }
    runs = Timeline.of(["par", "zone"], "start_ms", DAY_MS).runs(
        extreme_windows, aggs, max_gap=windows.slide_ms
    )
    window_starts = (
        instant("run_first").alias("first_window_start"),
        instant("run_last").alias("last_window_start"),
    )
    return runs.select("par", "zone", *window_starts, *aggs)


def candle_average_columns(window: WindowSpec) -> dict[str, Column]:
    """Return the mean close and candle count over the current candle and up to 19 preceding ones."""
    frame = window.rowsBetween(1 - SMA_CANDLES, 0)
    return {
        "sma_20": F.avg("close").over(frame),
        "num_candles": F.count("*").over(frame),
    }


def get_candles_with_sma(candles: DataFrame) -> DataFrame:
    """Return the final one-minute candles with ``candle_average_columns`` added."""
    closes = get_final_minute_candles(candles).select("par", "open_time", "close")
    return candle_timeline().sliding(
        closes, candle_average_columns, behind=SMA_CANDLES - 1
    )


def find_sma_crossovers(candles: DataFrame) -> DataFrame:
    """Find candles whose close crosses the 20-candle SMA, using full windows only."""
    close, sma = F.col("close"), F.col("sma_20")
    direction = F.when(close > sma * (1 + _CROSSOVER_TOLERANCE), "up").when(
        close < sma * (1 - _CROSSOVER_TOLERANCE), "down"
    )
    labelled = (
        get_candles_with_sma(candles)
        .filter(F.col("num_candles") == SMA_CANDLES)
        .select("par", "open_time", "close", "sma_20", direction.alias("direction"))
        .dropna(subset="direction")
    )
    lagged = candle_timeline().sliding(
        labelled, lambda window: {"before": F.lag("direction").over(window)}, behind=1
    )
    return lagged.filter(F.col("direction") != F.col("before")).drop("before")


def compute_wilder_rsi(candles: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Compute the standard RSI from close-to-close changes, using Wilder's recursive smoothing.

    The averages are seeded with the simple means of the first ``period`` changes and are never reset.
    """
    closes = get_final_minute_candles(candles).select("par", "open_time", "close")
    indexed = candle_timeline().running(
        closes,
        {
            "step": (F.sum, F.lit(1)),
            "previous": (F.max, F.struct("open_time", "close")),
        },
        include_current=False,
    )
    price_changes = indexed.filter(F.col("step").isNotNull()).select(
        "par",
        "open_time",
        "step",
        rise("previous.close", "close").alias("avg_gain"),
        rise("close", "previous.close").alias("avg_loss"),
    )
    return _apply_wilder_smoothing(
        price_changes, ["avg_gain", "avg_loss"], period
    ).select(
        "par",
        "open_time",
        "avg_gain",
        "avg_loss",
        relative_strength_index("avg_gain", "avg_loss").alias("rsi"),
    )


def _apply_wilder_smoothing(
    df: DataFrame, columns: list[str], period: int
) -> DataFrame:
    """Replace the non-negative ``columns`` with their Wilder averages, keeping rows with ``step >= period``.

    Unrolling the recurrence, the average at step n is the sum of ``x[i] / period * decay ** (n - max(i, period))``.
    Within a block of steps, this is a running sum. Each block's total is carried forward to all later blocks
    until its weight underflows to zero as a double, so blocks can be processed in parallel.
    """
    if period < 2:
        raise ValueError("the period must be at least 2")
    decay = 1 - 1 / period
    block_size = 64 * period
    carry_blocks = (
        math.ceil(math.log(math.ulp(0.0)) / (block_size * math.log(decay))) + 1
    )

    def decay_factor(steps: Column) -> Column:
        return F.pow(F.lit(decay), steps)

    weight = decay_factor(F.col("block") - F.greatest("step", F.lit(period))) / period
    terms = df.withColumn("block", floor_to("step", block_size)).withColumns(
        {c: F.col(c) * weight for c in columns}
    )
    carried_totals = (
        terms.groupBy("par", "block")
        .agg(*sum_columns(*columns))
        .withColumn(
            "ahead",
            F.explode(
                F.sequence(
                    F.lit(block_size),
                    F.lit(carry_blocks * block_size),
                    F.lit(block_size),
                )
            ),
        )
        .select(
            "par",
            (F.col("block") + F.col("ahead")).alias("block"),
            *[(F.col(c) * decay_factor(F.col("ahead"))).alias(c) for c in columns],
        )
    )
    running_window = (
        Window.partitionBy("par", "block")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        terms.unionByName(carried_totals, allowMissingColumns=True)
        .withColumns(
            {
                c: F.sum(c).over(running_window)
                * decay_factor(F.col("step") - F.col("block"))
                for c in columns
            }
        )
        .filter(F.col("step") >= period)
    )
