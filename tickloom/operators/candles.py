"""Candle deduplication, gap detection and filling, rollups and trailing statistics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.datasets import CANDLES
from tickloom.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, floor_to, instant
from tickloom.functions.columns import explode_structs
from tickloom.functions.market import has_pair, percent_change
from tickloom.operators.ticks import ticks_to_candles
from tickloom.operators.timeline import Timeline
from tickloom.operators.versions import greatest_version

CANDLE_KEY = CANDLES.key
OHLCV_COLUMNS = ("open", "high", "low", "close", "volumen", "num_trades")

# A later message supersedes an earlier one; the value columns are only tie-breakers.
RECENCY_COLUMNS = ("timestamp", "ts_iso", "close")
OTHER_VALUE_COLUMNS = ("volumen", "open", "high", "low", "num_trades")

ROLLUP_PERIODS = {"5m": 5 * MINUTE_MS, "1h": HOUR_MS, "1d": DAY_MS}


def is_closed() -> Column:
    """Check whether a candle is closed, using an explicit comparison to allow predicate pushdown."""
    return F.col("cerrada") == F.lit(True)


def is_minute_candle() -> Column:
    """Check whether a row is a one-minute candle with a non-null pair and open time."""
    return (
        (F.col("intervalo") == "1m")
        & F.col("par").isNotNull()
        & F.col("open_time").isNotNull()
    )


def candle_timeline() -> Timeline:
    """Return a timeline for deduplicated one-minute candles, keyed by pair, ordered by time and chunked by day."""
    return Timeline.of(["par"], "open_time", DAY_MS)


def get_final_minute_candles(candles: DataFrame, *value_cols: str) -> DataFrame:
    """Return the latest version of each closed one-minute candle with a positive ``close``, plus ``value_cols``."""
    valid_df = candles.filter(is_closed() & is_minute_candle() & (F.col("close") > 0))
    return greatest_version(
        valid_df, ["par", "open_time"], [*RECENCY_COLUMNS, *value_cols]
    )


def closed_candles(candles: DataFrame) -> DataFrame:
    """Return the latest version of each closed candle, with its version count and whether its close was corrected."""
    latest_df = greatest_version(
        candles.filter(is_closed()).dropna(subset=CANDLE_KEY),
        CANDLE_KEY,
        [*RECENCY_COLUMNS, *OTHER_VALUE_COLUMNS],
        versions=F.count("*"),
        corrected=F.coalesce(F.min("close") != F.max("close"), F.lit(False)),
    )
    return latest_df.select(
        *CANDLE_KEY, *OHLCV_COLUMNS, "timestamp", "versions", "corrected"
    )


def current_candles(candles: DataFrame) -> DataFrame:
    """Return the latest closed version of each candle, or its latest update if it has not closed."""
    valid_df = (
        candles.filter(has_pair()).dropna(subset=CANDLE_KEY).fillna(False, ["cerrada"])
    )
    return greatest_version(valid_df, CANDLE_KEY, CANDLES.ranking)


def find_candle_gaps(candles: DataFrame) -> DataFrame:
    """Find the runs of missing minutes between each pair's closed one-minute candles."""
    minutes_df = (
        candles.filter(is_minute_candle())
        .groupBy("par", floor_to("open_time", MINUTE_MS).alias("minute"))
        .agg((F.count_if("cerrada") > 0).alias("covered"))
    )
    covered_minute = F.when(F.col("covered"), F.col("minute"))
    with_gap_start_df = Timeline.of(["par"], "minute", DAY_MS).running(
        minutes_df,
        {"start_ms": (F.max, covered_minute + MINUTE_MS)},
        include_current=False,
    )
    gaps_df = (
        with_gap_start_df.filter(
            F.col("start_ms").isNotNull()
            & ~covered_minute.eqNullSafe(F.col("start_ms"))
        )
        .groupBy("par", "start_ms")
        .agg(
            F.max(covered_minute).alias("end_ms"),
            F.count_if(~F.col("covered")).alias("open_only_minutes"),
        )
        .filter(F.col("end_ms").isNotNull())
    )
    return gaps_df.select(
        "par",
        instant("start_ms").alias("gap_start"),
        instant("end_ms").alias("gap_end"),
        ((F.col("end_ms") - F.col("start_ms")) / MINUTE_MS)
        .cast("long")
        .alias("missing_minutes"),
        "open_only_minutes",
    )


def fill_gaps_from_ticks(candles: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the final one-minute candles, filling missing minutes with candles built from ticks.

    ``source`` is ``feed`` or ``ticks``. Ticks carry no traded volume, so tick-derived candles have a null volume.
    """
    join_keys = ["par", "open_time"]
    price_cols = ("open", "high", "low", "close")
    feed_df = get_final_minute_candles(candles, *OTHER_VALUE_COLUMNS).select(
        *join_keys, "volumen", F.struct(*price_cols).alias("feed")
    )
    tick_candles_df = ticks_to_candles(ticks).select(
        *join_keys, F.struct(*price_cols).alias("ticks")
    )
    return (
        feed_df.join(tick_candles_df, join_keys, "full")
        .withColumn("chosen", F.coalesce("feed", "ticks"))
        .withColumn(
            "source", F.when(F.col("feed").isNotNull(), "feed").otherwise("ticks")
        )
        .select(*join_keys, "chosen.*", "volumen", "source")
    )


def roll_up(
    candles: DataFrame, periods: Mapping[str, int] = ROLLUP_PERIODS
) -> DataFrame:
    """Aggregate one-minute candles into longer periods, each of which must evenly divide the longest.

    The candles are shuffled once, by the longest period, and only then exploded to one row per period.
    """
    max_period_ms = max(periods.values())
    if any(
        max_period_ms % period_ms or period_ms % MINUTE_MS
        for period_ms in periods.values()
    ):
        raise ValueError("periods must be whole minutes and divide the longest of them")
    period_structs = [
        F.struct(F.lit(name).alias("intervalo"), F.lit(ms).alias("length"))
        for name, ms in periods.items()
    ]
    return (
        get_final_minute_candles(candles, *OTHER_VALUE_COLUMNS)
        .withColumnRenamed("open_time", "minute")
        .withColumn("span", floor_to("minute", max_period_ms))
        .repartition("par", "span")
        .select("*", explode_structs(*period_structs))
        .groupBy(
            "par",
            "span",
            "intervalo",
            "length",
            floor_to("minute", F.col("length")).alias("open_time"),
        )
        .agg(
            F.min_by("open", "minute").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "minute").alias("close"),
            F.sum("volumen").alias("volumen"),
            F.sum("num_trades").alias("num_trades"),
            F.count("*").alias("num_candles"),
        )
        .withColumn("complete", F.col("num_candles") * MINUTE_MS == F.col("length"))
        .drop("span", "length")
    )


def compute_trailing_stats(candles: DataFrame, window_ms: int = DAY_MS) -> DataFrame:
    """Compute the price range, volume and percent change over a trailing ``window_ms`` per closed one-minute candle.

    Spark recomputes a sliding frame for every row, which means 1,440 candles for a one-day window. Instead,
    split the window into a prefix of the current day and a suffix of the previous day, computed as forward and
    backward running aggregates. To do so, each candle is replicated to the next day at the same time of day.
    """
    replicated_df = (
        get_final_minute_candles(candles, "volumen")
        .select(
            "par",
            "open_time",
            "close",
            "volumen",
            F.explode(F.lit([False, True])).alias("is_own"),
        )
        .withColumn(
            "at", F.col("open_time") + F.when(F.col("is_own"), 0).otherwise(window_ms)
        )
        .withColumn("span", floor_to("at", window_ms))
    )
    base_window = Window.partitionBy("par", "span").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = base_window.orderBy("at")
    suffix_window = base_window.orderBy(F.desc("at"), F.desc("is_own"))

    def current_period_col(name: str) -> Column:
        return F.when(F.col("is_own"), F.col(name))

    def prev_period_col(name: str) -> Column:
        return F.when(~F.col("is_own"), F.col(name))

    def compute_partial_aggs(agg_fn, name: str) -> tuple[Column, Column]:
        return agg_fn(current_period_col(name)).over(prefix_window), agg_fn(
            prev_period_col(name)
        ).over(suffix_window)

    first_close = F.coalesce(
        F.last(prev_period_col("close"), ignorenulls=True).over(suffix_window),
        F.first(current_period_col("close"), ignorenulls=True).over(prefix_window),
    )
    stats_df = replicated_df.select(
        "par",
        "open_time",
        "is_own",
        sum(compute_partial_aggs(F.count, "close")).alias("num_candles"),
        F.greatest(*compute_partial_aggs(F.max, "close")).alias("max_close"),
        F.least(*compute_partial_aggs(F.min, "close")).alias("min_close"),
        sum(
            F.coalesce(subtotal, F.lit(0.0))
            for subtotal in compute_partial_aggs(F.sum, "volumen")
        ).alias("volumen_24h"),
        percent_change(first_close, "close").alias("change_pct"),
    )
    return stats_df.filter("is_own").drop("is_own")
