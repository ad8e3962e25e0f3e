"""Backtest of a trading strategy based on RSI overbought and oversold signals."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY_MS, MINUTE_MS
from tickloom.functions.columns import is_finite
from tickloom.functions.market import (
    OVERBOUGHT,
    OVERSOLD,
    rise,
    relative_strength_index,
)
from tickloom.operators.blocks import with_time_frames
from tickloom.operators.candles import candle_timeline, get_final_minute_candles
from tickloom.operators.indicators import RSI_PERIOD
from tickloom.operators.timeline import Timeline
from tickloom.session import cut_lineage


def backtest_signals(
    candles: DataFrame,
    buy_below: float = OVERSOLD,
    sell_above: float = OVERBOUGHT,
    period: int = RSI_PERIOD,
) -> DataFrame:
    """Return one row per trade, buying at the close when oversold and selling when overbought or at the last candle.

    ``equity`` compounds the pair's trades to date. A position is open exactly while the latest signal is a buy, so
    candles need no sequential processing and each pair's history can be partitioned by day.
    """
    lookback_ms = period * MINUTE_MS

    def compute_rsi(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(1 - lookback_ms, 0)
        rsi = relative_strength_index(
            F.avg(rise("open", "close")).over(frame),
            F.avg(rise("close", "open")).over(frame),
        )
        return {"rsi": F.when(F.count("*").over(frame) >= period, F.round(rsi, 6))}

    valid_df = get_final_minute_candles(
        candles.filter(is_finite("close") & is_finite("open") & (F.col("open") > 0)),
        "open",
    )
    rsi_df = with_time_frames(
        valid_df, ["par"], "open_time", compute_rsi, DAY_MS, behind=lookback_ms
    )
    is_buy = F.when(F.col("rsi") < buy_below, True).when(
        F.col("rsi") > sell_above, False
    )
    signal = F.when(is_buy.isNotNull(), F.struct("open_time", is_buy.alias("buys")))
    signals_df = rsi_df.select("par", "open_time", "close", signal.alias("signal"))
    latest_signals_df = candle_timeline().running(
        signals_df, {"signal": (F.max, F.col("signal"))}
    )

    candle = F.struct("open_time", "close")
    aggregations = {
        "first": (F.min, candle),
        "last": (F.max, candle),
        "lowest": (F.min, F.col("close")),
    }
    positions_df = latest_signals_df.withColumn(
        "held", F.col("signal.buys").eqNullSafe(True)
    )
    position_runs_df = cut_lineage(
        candle_timeline().runs(positions_df, aggregations, same=["held"])
    )
    return _with_compounded_equity(_build_trades(position_runs_df))


def _build_trades(position_runs_df: DataFrame) -> DataFrame:
    """Build one trade per holding period, exiting at the next run's first candle, or the last candle if still open."""
    timeline = Timeline.of(["par"], "run_first", 30 * DAY_MS)
    with_exit_df = timeline.sliding(
        position_runs_df, lambda window: {"sale": F.lead("first").over(window)}, ahead=1
    )
    exit_candle = F.coalesce("sale", "last")
    return with_exit_df.filter("held").select(
        "par",
        F.col("run_first").alias("entry_time"),
        exit_candle["open_time"].alias("exit_time"),
        F.col("first.close").alias("entry_price"),
        exit_candle["close"].alias("exit_price"),
        F.col("sale").isNull().alias("still_open"),
        F.least("lowest", exit_candle["close"]).alias("lowest_close"),
    )


def _with_compounded_equity(trades_df: DataFrame) -> DataFrame:
    gross_return = F.col("exit_price") / F.col("entry_price")
    return Timeline.of(["par"], "entry_time", 30 * DAY_MS).running(
        trades_df, {"equity": (F.product, gross_return)}
    )
