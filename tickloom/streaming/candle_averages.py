"""Incremental 20-candle moving average over a stream with late and corrected candles."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tickloom.datasets import CANDLES
from tickloom.functions.clock import HOUR_MS, floor_to
from tickloom.operators import messages
from tickloom.operators.candles import (
    RECENCY_COLUMNS,
    candle_timeline,
    get_final_minute_candles,
)
from tickloom.operators.indicators import SMA_CANDLES, candle_average_columns
from tickloom.operators.stretches import Stretches
from tickloom.operators.versions import greatest_version
from tickloom.schemas import DOUBLE, KLINE, LONG, record, select_fields
from tickloom.session import cached
from tickloom.sinks.append import Commit
from tickloom.sinks.tables import RevisedTable
from tickloom.streaming.job import StreamJob

_KEY = ("par", "open_time")
_LOOKBACK_CANDLES = SMA_CANDLES - 1
_LOOKBACK_FIELDS = record(sma_20=DOUBLE, num_candles=LONG, needs_from=LONG)
_DERIVED_FIELDS = record(_LOOKBACK_FIELDS, needed_until=LONG)


class CandleAverages(StreamJob):
    """Stores each closed one-minute candle with the average close of its pair's last 20 candles.

    Each row holds the open times of the 19th preceding (``needs_from``) and following (``needed_until``) candles, or
    null if there is none. These bounds locate the 19 candles on either side of a late or corrected candle, even
    across long trading halts, so only those rows are recomputed.
    """

    reads = ("kline_topic",)
    trigger_seconds = CANDLES.trigger_seconds

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        schema = record(select_fields(KLINE, *_KEY, *RECENCY_COLUMNS), _DERIVED_FIELDS)
        self.table = RevisedTable(
            spark, f"{output}/candle_averages", schema, F.col("needed_until")
        )

    def prepare(self, kline_topic: DataFrame) -> DataFrame:
        return messages.candles(
            kline_topic, "cerrada", "intervalo", "open_time", *RECENCY_COLUMNS
        )

    def store(self, batch: DataFrame, commit: Commit) -> None:
        if self.table.has_applied(commit):
            return
        with cached(get_final_minute_candles(batch)) as arrived:
            if time_ranges := Stretches.of(arrived, "open_time"):
                with cached(self._neighbours(arrived, time_ranges)) as stored:
                    self.table.revise(stored, _revised(stored, arrived), commit)

    def averages(self) -> DataFrame:
        """Return each candle with its current moving average and the number of candles averaged."""
        return self.table.rows().select(*_KEY, "close", "sma_20", "num_candles")

    def _neighbours(self, arrived: DataFrame, time_ranges: Stretches) -> DataFrame:
        candidates = self.table.rows(
            self.table.slices(time_ranges.start), time_ranges.any(_is_within_sma_range)
        )
        by_pair_hour = arrived.groupBy(
            F.col("par").alias("pair"), floor_to("open_time", HOUR_MS)
        )
        hourly_bounds = by_pair_hour.agg(
            F.min("open_time").alias("first"), F.max("open_time").alias("last")
        )
        join_condition = (F.col("par") == F.col("pair")) & _is_within_sma_range(
            F.col("first"), F.col("last")
        )
        return candidates.join(hourly_bounds, join_condition, "left_semi")


def _is_within_sma_range(first: Column | int, last: Column | int) -> Column:
    """Return whether a stored candle is within 19 candles of the time range from ``first`` to ``last``."""
    lower_bound = F.col("needs_from")
    upper_bound = F.col("needed_until")
    return (lower_bound.isNull() | (lower_bound <= last)) & (
        upper_bound.isNull() | (upper_bound >= first)
    )


def _revised(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge in the incoming candles and recompute each derived value whose window frame contains one.

    The other candles keep their stored values and only supply close prices and open times to the window functions.
    """
    versions = stored.unionByName(arrived, allowMissingColumns=True)
    is_new = F.col("num_candles").isNull()
    previous_values = F.max(F.when(~is_new, F.struct(*_DERIVED_FIELDS.names)))
    candles = greatest_version(
        versions, _KEY, RECENCY_COLUMNS, is_new=F.max(is_new), before=previous_values
    )

    def build_derived_columns(window: WindowSpec) -> dict[str, Column]:
        def recompute_if_changed(
            columns: dict[str, Column], *frame: int
        ) -> dict[str, Column]:
            frame_changed = F.max("is_new").over(window.rowsBetween(*frame))
            return {
                name: F.when(frame_changed, value).otherwise(F.col("before")[name])
                for name, value in columns.items()
            }

        lookback_columns = {
            **candle_average_columns(window),
            "needs_from": F.lag("open_time", _LOOKBACK_CANDLES).over(window),
        }
        lookahead_columns = {
            "needed_until": F.lead("open_time", _LOOKBACK_CANDLES).over(window)
        }
        return recompute_if_changed(
            lookback_columns, -_LOOKBACK_CANDLES, 0
        ) | recompute_if_changed(lookahead_columns, 0, _LOOKBACK_CANDLES)

    return candle_timeline().sliding(
        candles,
        build_derived_columns,
        behind=_LOOKBACK_CANDLES,
        ahead=_LOOKBACK_CANDLES,
    )
