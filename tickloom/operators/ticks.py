"""Cleaning and summarising ticks."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.datasets import TICKS
from tickloom.functions.clock import HOUR_MS, MINUTE_MS, floor_to, instant, utc_date
from tickloom.functions.columns import is_finite
from tickloom.functions.market import PUMP_DUMP_PCT, is_pump_or_dump, percent_change
from tickloom.operators.timeline import Timeline
from tickloom.operators.versions import greatest_version

TICK_KEY = TICKS.key


def has_tick_key() -> Column:
    """Check that a tick's pair and timestamp are both non-null."""
    return F.col("par").isNotNull() & F.col("timestamp").isNotNull()


def is_priced_tick() -> Column:
    """Check that a tick has a key and a positive price; missing numeric values in the feed are stored as 0."""
    return has_tick_key() & (F.col("precio") > 0)


def tick_timeline() -> Timeline:
    """Return a timeline that orders each pair's deduplicated ticks by event time, in one-hour chunks."""
    return Timeline.of(["par"], "timestamp", HOUR_MS)


def deduplicate_priced_ticks(ticks: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the key, ``precio`` and ``extra_cols`` of the most recently received version of each priced tick."""
    order_cols = ["ts_iso", "precio", *extra_cols]
    return greatest_version(ticks.filter(is_priced_tick()), TICK_KEY, order_cols).drop(
        "ts_iso"
    )


def enrich_ticks(ticks: DataFrame, threshold: float = PUMP_DUMP_PCT) -> DataFrame:
    """Add the derived columns stored in the tick history: event time, UTC date and the pump or dump flag."""
    return ticks.withColumns(
        {
            "event_time": instant("timestamp"),
            "fecha": utc_date("timestamp"),
            "alerta_pump_dump": F.coalesce(
                is_pump_or_dump(threshold=threshold), F.lit(False)
            ),
        }
    )


def latest_quotes(ticks: DataFrame) -> DataFrame:
    """Return the latest priced tick per pair, with its age relative to the latest across all pairs."""
    order_cols = ["timestamp", "ts_iso", "precio", "cambio_pct", "volumen"]
    quotes = greatest_version(ticks.filter(is_priced_tick()), ["par"], order_cols)
    max_timestamp = quotes.select(F.max("timestamp")).scalar()
    return quotes.select(
        *TICK_KEY,
        "precio",
        "volumen",
        "cambio_pct",
        (max_timestamp - F.col("timestamp")).alias("age_ms")
    )


def tick_changes(ticks: DataFrame) -> DataFrame:
    """Compute the time gap and percentage price change between consecutive ticks of each pair."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "prev_precio": F.lag("precio").over(window),
            "gap_ms": F.col("timestamp") - F.lag("timestamp").over(window),
        }

    lagged_df = tick_timeline().sliding(
        deduplicate_priced_ticks(ticks), build_lag_columns, behind=1
    )
    return lagged_df.withColumn("change_pct", percent_change("prev_precio", "precio"))


def ticks_to_candles(ticks: DataFrame, interval_ms: int = MINUTE_MS) -> DataFrame:
    """Aggregate ticks into OHLC candles; intervals without ticks are omitted."""
    return (
        deduplicate_priced_ticks(ticks)
        .groupBy(floor_to("timestamp", interval_ms).alias("open_time"), "par")
        .agg(
            F.min_by("precio", "timestamp").alias("open"),
            F.max("precio").alias("high"),
            F.min("precio").alias("low"),
            F.max_by("precio", "timestamp").alias("close"),
            F.count("*").alias("num_ticks"),
        )
        .withColumn("close_time", F.col("open_time") + (interval_ms - 1))
        .select(
            "par",
            "open_time",
            "close_time",
            "open",
            "high",
            "low",
            "close",
            "num_ticks",
        )
    )


def compute_daily_price_percentiles(
    ticks: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate the p5, p50 and p95 price per pair and day, with a relative rank error of ``1 / accuracy``."""
    percentiles = (
        ticks.filter(
            F.col("par").isNotNull() & F.col("fecha").isNotNull() & is_finite("precio")
        )
        .groupBy("par", "fecha")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("precio", [0.05, 0.5, 0.95], accuracy).alias("band"),
        )
    )
    percentile_cols = [
        F.col("band")[index].alias(name)
        for index, name in enumerate(("p05", "p50", "p95"))
    ]
    return percentiles.select("par", "fecha", "n", *percentile_cols)
