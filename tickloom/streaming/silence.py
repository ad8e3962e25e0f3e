"""Detect gaps in each pair's tick stream."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY_MS, MINUTE_MS, floor_to
from tickloom.functions.columns import explode_structs
from tickloom.operators import messages
from tickloom.operators.timeline import Timeline
from tickloom.schemas import LONG, STRING, record
from tickloom.session import cached
from tickloom.sinks.append import Commit
from tickloom.sinks.tables import RevisedTable
from tickloom.streaming.job import StreamJob

GAP_THRESHOLD_MS = 2 * MINUTE_MS

# Sentinels for the unbounded gaps before a pair's first tick and after its last; their difference fits in a bigint.
_EVER_SINCE, _FOR_NOW = -(2**61), 2**61


class TickGapDetector(StreamJob):
    """Tracks intervals in which a pair had no ticks for longer than a threshold (two minutes by default).

    The table stores only these gaps, plus the unbounded ones before and after each pair's ticks.
    The gaps in the union of two tick sets are the intersections of their gaps, so a batch is merged
    without rereading earlier ticks, and a late tick splits, shortens or removes the gap that contains it.
    """

    event_times = ("timestamp",)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        limit_ms: int = GAP_THRESHOLD_MS,
    ):
        super().__init__(spark, output, checkpoint)
        self.limit_ms = limit_ms
        schema = record(par=STRING, since=LONG, until=LONG)
        self.gaps = RevisedTable(
            spark, f"{output}/silences", schema, _gap_end_time(), DAY_MS
        )

    def prepare(self, ticker_topic: DataFrame) -> DataFrame:
        return messages.ticks(ticker_topic)

    def store(self, batch: DataFrame, commit: Commit) -> None:
        # A gap within one time bucket cannot exceed the threshold, so only its first and last ticks are needed.
        buckets = batch.groupBy(
            "par", floor_to("timestamp", self.limit_ms).alias("period")
        ).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        with cached(buckets):
            earliest_ms = buckets.select(F.min("first")).first()[0]
            if earliest_ms is not None:
                pairs = buckets.select("par").distinct()
                stored_gaps = self.gaps.rows(
                    self.gaps.slices(since_ms=earliest_ms)
                ).join(pairs, "par", "left_semi")
                self.gaps.revise(
                    stored_gaps,
                    self._overlaps(stored_gaps, self._gaps_around(buckets)),
                    commit,
                )

    def silences(self) -> DataFrame:
        """Return the gaps detected so far. An open gap is measured up to the latest tick across all pairs."""
        gaps = self.gaps.rows().filter(F.col("since") != _EVER_SINCE)
        gap_ms = F.coalesce(
            _gap_end_time(), gaps.select(F.max("since")).scalar()
        ) - F.col("since")
        return gaps.select(
            "par",
            F.col("since").alias("last_seen_ms"),
            _gap_end_time().alias("resumed_ms"),
            gap_ms.alias("silent_ms"),
        ).filter(F.col("silent_ms") > self.limit_ms)

    def _is_long(self) -> Column:
        return F.col("until") - F.col("since") > self.limit_ms

    def _gaps_around(self, buckets: DataFrame) -> DataFrame:
        def get_adjacent_times(window: WindowSpec) -> dict[str, Column]:
            return {
                "before": F.lag("last", 1, _EVER_SINCE).over(window),
                "after": F.lead("first").over(window),
            }

        with_adjacent = Timeline.of(["par"], "period", DAY_MS).sliding(
            buckets, get_adjacent_times, behind=1, ahead=1
        )
        preceding_gap = F.struct(
            F.col("before").alias("since"), F.col("first").alias("until")
        )
        trailing_gap = F.struct(
            F.col("last").alias("since"),
            F.when(F.col("after").isNull(), _FOR_NOW).alias("until"),
        )
        return with_adjacent.select(
            "par", explode_structs(preceding_gap, trailing_gap)
        ).filter(self._is_long())

    def _overlaps(self, stored_gaps: DataFrame, batch_gaps: DataFrame) -> DataFrame:
        """Intersect stored and batch gaps, from each gap start to the earlier end of the two sides' current gaps.

        A side with no rows for a pair is ignored. Each stored pair gets a zero-length leading gap, because its
        actual one may be in a slice that was not read.
        """
        empty_bounds = {"since": F.lit(_EVER_SINCE), "until": F.lit(_EVER_SINCE)}
        placeholder_gaps = stored_gaps.filter(F.col("until") == _FOR_NOW).withColumns(
            empty_bounds
        )
        stored_bounds = stored_gaps.unionByName(placeholder_gaps).withColumnRenamed(
            "until", "stored"
        )
        gap_starts = (
            stored_bounds.unionByName(
                batch_gaps.withColumnRenamed("until", "fresh"), allowMissingColumns=True
            )
            .groupBy("par", "since")
            .agg(F.max("stored").alias("stored"), F.max("fresh").alias("fresh"))
        )
        running_aggs = {side: (F.max, F.col(side)) for side in ("stored", "fresh")}
        gap_ends = Timeline.of(["par"], "since", DAY_MS).running(
            gap_starts, running_aggs
        )
        return gap_ends.select(
            "par", "since", F.least("stored", "fresh").alias("until")
        ).filter(self._is_long())


def _gap_end_time() -> Column:
    return F.nullif("until", F.lit(_FOR_NOW))
