"""Reconcile the live tick and candle feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE_MS
from tickloom.operators import messages
from tickloom.operators.candles import is_closed
from tickloom.operators.ranges import CANDLE_RANGE, compare_ticks_to_ranges
from tickloom.operators.stretches import Stretches
from tickloom.schemas import (
    DOUBLE,
    KLINE,
    LONG,
    POSITION,
    TICKER,
    record,
    select_fields,
)
from tickloom.sinks.append import Commit
from tickloom.sinks.tables import RevisedTable, SlicedTable
from tickloom.streaming.job import StreamJob

_TICK = select_fields(TICKER, "par", "timestamp", "precio")
_CANDLE = record(POSITION, select_fields(KLINE, *CANDLE_RANGE))
_TICK_STATS = record(
    num_ticks=LONG, tick_low=DOUBLE, tick_high=DOUBLE, ticks_outside=LONG
)
_CHECK_RESULT = record(_CANDLE, _TICK_STATS)


class CandleRangeCheck(StreamJob):
    """Counts the ticks in each closed candle's minute, and how many are priced outside its range.

    Either side can be arbitrarily late, so both are stored in tables rather than in stream-stream join state.
    A tick and a candle are compared once, when the later one arrives; each batch reads only the minutes it affects.
    """

    reads = ("ticker_topic", "kline_topic")
    event_times = ("timestamp",)

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        self.ticks = SlicedTable(
            spark,
            f"{output}/ticks",
            _TICK,
            F.col("timestamp"),
            10 * MINUTE_MS,
            ["timestamp"],
        )
        self.table = RevisedTable(
            spark, f"{output}/range_checks", _CHECK_RESULT, F.col("open_time")
        )

    def prepare(self, ticker_topic: DataFrame, kline_topic: DataFrame) -> DataFrame:
        ticks = (
            messages.ticks(ticker_topic, "precio")
            .filter(F.col("precio").isNotNull())
            .drop("appended_at")
        )
        candles = (
            messages.candles(kline_topic, "cerrada", *CANDLE_RANGE)
            .filter(is_closed())
            .dropna(subset="open_time")
        )
        return ticks.unionByName(
            candles.select(*_CANDLE.names), allowMissingColumns=True
        )

    def store(self, batch: DataFrame, commit: Commit) -> None:
        ticks = batch.filter(F.col("open_time").isNull()).select(*_TICK.names)
        if not self.table.has_applied(commit):
            self._check(ticks, batch.filter(F.col("open_time").isNotNull()), commit)
        # Append the ticks last so that a replayed batch cannot read them back and count them twice.
        self.ticks.append(ticks, commit)

    def checks(self) -> DataFrame:
        """Return one row per closed candle record, keyed by its topic partition and offset."""
        return self.table.rows().drop("low", "high")

    def _check(self, ticks: DataFrame, candles: DataFrame, commit: Commit) -> None:
        zero = F.lit(0).cast("long")
        null_price = F.lit(None).cast("double")
        new_checks = candles.select(
            *_CANDLE.names, zero, null_price, null_price, zero
        ).toDF(*_CHECK_RESULT.names)
        tick_time_ranges = Stretches.of(
            candles, "open_time", F.try_add("open_time", F.lit(MINUTE_MS - 1))
        )
        new_checks = _update_tick_stats(
            new_checks,
            self.ticks.read(
                self.ticks.slices_in(tick_time_ranges),
                tick_time_ranges.hold("timestamp"),
            ),
        )

        open_time_ranges = Stretches.of(
            ticks, F.col("timestamp") - (MINUTE_MS - 1), "timestamp"
        )
        stored_checks = self.table.rows(
            self.table.slices_in(open_time_ranges), open_time_ranges.hold("open_time")
        )
        self.table.revise(
            stored_checks,
            _update_tick_stats(stored_checks.unionByName(new_checks), ticks),
            commit,
        )


def _update_tick_stats(checks: DataFrame, ticks: DataFrame) -> DataFrame:
    """Merge ``ticks`` into the running statistics of ``checks``."""
    # A struct join key still matches when a range bound is null.
    join_key = F.struct(*CANDLE_RANGE).alias("range")
    tick_stats = compare_ticks_to_ranges(checks, ticks).select(
        join_key, F.struct(*_TICK_STATS.names).alias("found")
    )
    totals = {
        "num_ticks": F.col("num_ticks") + F.zeroifnull("found.num_ticks"),
        "tick_low": F.least("tick_low", "found.tick_low"),
        "tick_high": F.greatest("tick_high", "found.tick_high"),
        "ticks_outside": F.col("ticks_outside") + F.zeroifnull("found.ticks_outside"),
    }
    return (
        checks.select("*", join_key)
        .join(tick_stats, "range", "left")
        .withColumns(totals)
        .select(*_CHECK_RESULT.names)
    )
