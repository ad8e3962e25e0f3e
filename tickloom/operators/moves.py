"""Detect pumps and dumps and enrich them with market context."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, instant, utc_date
from tickloom.functions.columns import repartition_for_reuse
from tickloom.functions.market import (
    PUMP_DUMP_PCT,
    is_pump_or_dump,
    is_sharp_move,
    classify_move,
    percent_change,
)
from tickloom.operators.asof import asof_join
from tickloom.operators.blocks import SlidingWindows, with_time_frames
from tickloom.operators.candles import get_final_minute_candles
from tickloom.operators.indicators import SMA_WINDOWS, get_candles_with_sma
from tickloom.operators.ticks import (
    TICK_KEY,
    deduplicate_priced_ticks,
    has_tick_key,
    is_priced_tick,
    tick_timeline,
)

MOVE_SPAN_MS = 5 * MINUTE_MS


def alert_lines(ticks: DataFrame, threshold: float = PUMP_DUMP_PCT) -> DataFrame:
    """Return ticks exceeding the threshold, with ``tipo`` and a message like ``ALERTA DUMP en AB: -3.20%``."""
    alert_type = F.when(F.col("cambio_pct") > 0, "PUMP").otherwise("DUMP")
    message = F.format_string(
        "ALERTA %s en %s: %.2f%%", alert_type, "par", "cambio_pct"
    )
    return ticks.filter(is_pump_or_dump(threshold=threshold)).withColumns(
        {"tipo": classify_move(), "message": message}
    )


def missed_alerts(ticks: DataFrame, threshold: float = PUMP_DUMP_PCT) -> DataFrame:
    """Count pump and dump alerts missed because the feed omitted the percent change, per pair and UTC day.

    A missing change is stored as 0 or null, so it is derived here from the 24-hour open and the price.
    Rows are not deduplicated, since each would have raised an alert.
    """
    is_change_missing = F.col("cambio_pct").isNull() | (F.col("cambio_pct") == 0)
    change_pct = percent_change("open", "precio")
    return (
        ticks.filter(
            is_priced_tick()
            & (F.col("open") > 0)
            & is_change_missing
            & is_sharp_move(change_pct, threshold)
        )
        .groupBy(
            "par",
            utc_date("timestamp").alias("fecha"),
            classify_move(change_pct).alias("tipo"),
        )
        .agg(
            F.count("*").alias("missed_alerts"),
            F.min("timestamp").alias("first_timestamp"),
            F.max(F.abs(change_pct)).alias("max_variacion_abs"),
        )
    )


def detect_sudden_moves(
    ticks: DataFrame,
    windows: SlidingWindows = SMA_WINDOWS,
    threshold: float = PUMP_DUMP_PCT,
) -> DataFrame:
    """Find sliding windows whose first-to-last price change exceeds the threshold in either direction."""
    panes = (
        deduplicate_priced_ticks(ticks)
        .groupBy("par", windows.pane())
        .agg(
            F.min_by("precio", "timestamp").alias("first_precio"),
            F.max_by("precio", "timestamp").alias("last_precio"),
            F.count("*").alias("num_ticks"),
        )
    )
    merge_aggs = [
        F.min_by("first_precio", "pane").alias("first_precio"),
        F.max_by("last_precio", "pane").alias("last_precio"),
        F.sum("num_ticks").alias("num_ticks"),
    ]
    return (
        windows.combine(panes, ["par"], merge_aggs)
        .withColumn("change_pct", percent_change("first_precio", "last_precio"))
        .filter(is_sharp_move("change_pct", threshold))
        .withColumns(
            {"window_start": instant("start_ms"), "tipo": classify_move("change_pct")}
        )
        .select(
            "par",
            "window_start",
            "first_precio",
            "last_precio",
            "change_pct",
            "tipo",
            "num_ticks",
        )
    )


def find_pump_dump_episodes(
    ticks: DataFrame, max_gap_ms: int = MOVE_SPAN_MS, threshold: float = PUMP_DUMP_PCT
) -> DataFrame:
    """Find runs of consecutive pump ticks or dump ticks, with their peak change.

    A run ends on a change of direction, a tick within the threshold or a gap longer than ``max_gap_ms``.
    """
    labelled = (
        deduplicate_priced_ticks(ticks, "cambio_pct")
        .dropna(subset="cambio_pct")
        .withColumn(
            "tipo", F.when(is_pump_or_dump(threshold=threshold), classify_move())
        )
    )
    peak_sort_key = F.struct(-F.abs("cambio_pct"), "timestamp", "cambio_pct")
    aggs = {"num_ticks": (F.sum, F.lit(1)), "peak": (F.min, peak_sort_key)}
    runs = tick_timeline().runs(labelled, aggs, same=["tipo"], max_gap=max_gap_ms)
    return runs.dropna(subset="tipo").select(
        "par",
        F.col("run_first").alias("start_ms"),
        F.col("run_last").alias("end_ms"),
        "tipo",
        "num_ticks",
        F.col("peak.cambio_pct").alias("peak_pct"),
        F.col("peak.timestamp").alias("peak_ms"),
    )


def confirm_moves_by_volume(
    candles: DataFrame, span_ms: int = MOVE_SPAN_MS, threshold: float = PUMP_DUMP_PCT
) -> DataFrame:
    """Find sharp moves over exactly ``span_ms`` and flag those with higher volume than the preceding span."""

    def window_columns(window: WindowSpec) -> dict[str, Column]:
        def sum_volume(start_ms: int, end_ms: int) -> Column:
            return F.coalesce(
                F.sum("volumen").over(window.rangeBetween(start_ms + 1, end_ms)),
                F.lit(0.0),
            )

        return {
            "base": F.max("close").over(window.rangeBetween(-span_ms, -span_ms)),
            "volume_during": sum_volume(-span_ms, 0),
            "volume_before": sum_volume(-2 * span_ms, -span_ms),
        }

    minute_candles = get_final_minute_candles(candles, "volumen")
    is_confirmed = F.col("volume_during") > F.col("volume_before") * (1 + 1e-9)
    return (
        with_time_frames(
            minute_candles,
            ["par"],
            "open_time",
            window_columns,
            DAY_MS,
            behind=2 * span_ms,
        )
        .withColumn("change_pct", percent_change("base", "close"))
        .filter(is_sharp_move("change_pct", threshold))
        .withColumns({"tipo": classify_move("change_pct"), "confirmed": is_confirmed})
        .select(
            "par",
            "open_time",
            "change_pct",
            "tipo",
            "volume_during",
            "volume_before",
            "confirmed",
        )
    )


def enrich_alerts_with_candles(
    ticks: DataFrame, candles: DataFrame, threshold: float = PUMP_DUMP_PCT
) -> DataFrame:
    """Enrich each pump or dump tick with the latest candle completed by its timestamp and that candle's SMA-20.

    Only distinct keys go through the as-of join; the ticks are then attached with an equi-join. The input
    partition ID serves as a salt, avoiding skew when many ticks share a timestamp.
    """
    join_keys = [*TICK_KEY, "salt"]
    alerts = repartition_for_reuse(
        ticks.filter(has_tick_key() & is_pump_or_dump(threshold=threshold))
        .select(*TICK_KEY, "precio", "cambio_pct", F.spark_partition_id().alias("salt"))
        .repartition(*join_keys),
        partitioned_by=join_keys,
    )
    sma_df = get_candles_with_sma(candles).select(
        "par",
        F.col("open_time").alias("candle_open_time"),
        F.col("close").alias("candle_close"),
        "sma_20",
    )
    candle_end = F.col("candle_open_time") + MINUTE_MS
    matched = asof_join(
        alerts.select(*join_keys).distinct(),
        sma_df,
        ["par"],
        F.col("timestamp"),
        candle_end,
        HOUR_MS,
    )
    return alerts.join(matched, join_keys).drop("salt")
