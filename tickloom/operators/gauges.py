"""SMA and RSI gauges, built from additive measures that can be summed over any time range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import metrics
from tickloom.functions.market import rise, relative_strength_index
from tickloom.operators import messages
from tickloom.operators.candles import is_closed
from tickloom.operators.indicators import RSI_WINDOWS, SMA_WINDOWS
from tickloom.schemas import DOUBLE, LONG, POSITION, record

WINDOWS = {metrics.MOVING_AVERAGE: SMA_WINDOWS, metrics.STRENGTH_INDEX: RSI_WINDOWS}
GAUGE_MEASURES = record(records=LONG, prices=DOUBLE, gains=DOUBLE, losses=DOUBLE)


def build_gauge_inputs(ticker_topic: DataFrame, kline_topic: DataFrame) -> DataFrame:
    """Return every priced tick and closed candle with its target ``metric`` and ``GAUGE_MEASURES`` columns."""

    def select_inputs(df: DataFrame, metric: str, *measures: Column) -> DataFrame:
        metadata = *POSITION.names, "appended_at", "par", "timestamp"
        return df.select(
            *metadata,
            F.lit(metric).alias("metric"),
            F.lit(1).cast("long").alias("records"),
            *measures
        )

    ticks = messages.ticks(ticker_topic, "precio").filter(F.col("precio").isNotNull())
    candles = messages.candles(kline_topic, "cerrada", "open", "close").filter(
        is_closed()
    )
    gain_loss = rise("open", "close").alias("gains"), rise("close", "open").alias(
        "losses"
    )
    sma_inputs = select_inputs(
        ticks, metrics.MOVING_AVERAGE, F.col("precio").alias("prices")
    )
    return sma_inputs.unionByName(
        select_inputs(candles, metrics.STRENGTH_INDEX, *gain_loss),
        allowMissingColumns=True,
    )


def gauge_value() -> Column:
    """Compute the value of ``metric`` from a window's summed ``GAUGE_MEASURES``."""
    price, gain, loss = (
        F.col(name) / F.col("records") for name in ("prices", "gains", "losses")
    )
    return F.when(F.col("metric") == metrics.MOVING_AVERAGE, price).otherwise(
        relative_strength_index(gain, loss)
    )
