"""Reconciliation of each minute's ticks against the price range of its candle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.datasets import TICKS
from tickloom.functions.clock import MINUTE_MS, floor_to, is_valid_epoch_ms
from tickloom.functions.columns import (
    explode_structs,
    repartition_for_reuse,
    sum_columns,
)
from tickloom.operators.blocks import BLOCK, replicate_to_blocks

MINUTE = ("par", "open_time")
CANDLE_RANGE = (*MINUTE, "low", "high")

# Tie-break order for equal prices: low, then ticks, then high. This makes both bounds inclusive.
_LOW, _TICKS, _HIGH = -1, 0, 1


def compare_ticks_to_ranges(candles: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute ``num_ticks``, ``tick_low``, ``tick_high`` and ``ticks_outside`` per distinct ``CANDLE_RANGE``.

    A minute can have many candle versions and many ticks. To avoid a many-to-many join, the bounds
    are sorted together with the minute's distinct prices, and a running count gives the number of ticks
    outside each bound. A null bound is treated as unbounded. Ranges without ticks are omitted.
    """
    ranges = repartition_for_reuse(
        candles.filter(is_valid_epoch_ms("open_time")).select(*CANDLE_RANGE).distinct()
    )
    bounds = [
        F.struct(
            F.coalesce(bound, F.lit(side * float("inf"))).alias("precio"),
            F.lit(side).alias("side"),
        )
        for bound, side in (("low", _LOW), ("high", _HIGH))
    ]
    price_counts = _count_prices_by_minute(
        ranges.select(*MINUTE).distinct(), ticks
    ).withColumn("side", F.lit(_TICKS))

    minute_window = Window.partitionBy(*MINUTE)
    side = F.col("side")
    total = F.sum("count").over(minute_window)
    tick_price = F.when(side == _TICKS, F.col("precio"))
    running_count = F.zeroifnull(
        F.sum("count").over(minute_window.orderBy("precio", "side"))
    )
    tick_stats = {
        "num_ticks": total,
        "tick_low": F.min(tick_price).over(minute_window),
        "tick_high": F.max(tick_price).over(minute_window),
    }
    return (
        ranges.select("*", explode_structs(*bounds))
        .unionByName(price_counts, allowMissingColumns=True)
        .withColumns(
            {
                **tick_stats,
                "beyond": F.when(side == _LOW, running_count).otherwise(
                    total - running_count
                ),
            }
        )
        .filter((side != _TICKS) & F.col("num_ticks").isNotNull())
        .groupBy(*CANDLE_RANGE, *tick_stats)
        # If high and low are swapped, a tick between them violates both bounds; cap to avoid double counting.
        .agg(F.least(F.sum("beyond"), "num_ticks").alias("ticks_outside"))
    )


def _count_prices_by_minute(minutes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count the ticks per price in each of ``minutes``, which need not start on a minute boundary."""
    first_ms = F.col("open_time")
    last_ms = F.col("open_time") + (MINUTE_MS - 1)
    tick_counts = (
        ticks.groupBy(*TICKS.key, "precio")
        .count()
        .withColumn(BLOCK, floor_to("timestamp", MINUTE_MS))
    )
    return (
        replicate_to_blocks(minutes, first_ms, last_ms, MINUTE_MS)
        .join(tick_counts, ["par", BLOCK])
        .filter(F.col("timestamp").between(first_ms, last_ms))
        .groupBy(*MINUTE, "precio")
        .agg(*sum_columns("count"))
    )
