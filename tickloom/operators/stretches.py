"""Time ranges covered by a micro-batch, used to look up stored rows."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR_MS, MINUTE_MS, floor_to, instant

_MAX_TIME_RANGES = 32
_MAX_HOURS = 1024


class Stretches:
    """Disjoint [start, end) ranges, in epoch milliseconds, that cover the input ranges.

    To keep filter predicates short, the closest ranges are merged so that at most ``_MAX_TIME_RANGES`` remain.
    """

    def __init__(self, ranges: Iterable[tuple[int, int]]):
        sorted_ranges = sorted(ranges)
        gaps, max_end = [], None
        for start, end in sorted_ranges:
            if max_end is not None and start > max_end:
                gaps.append((max_end, start))
            max_end = end if max_end is None else max(max_end, end)
        largest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1]
        )
        bounds = (
            [
                sorted_ranges[0][0],
                *(bound for gap in largest_gaps for bound in gap),
                max_end,
            ]
            if sorted_ranges
            else []
        )
        self.ranges = list(zip(bounds[::2], bounds[1::2]))

    @classmethod
    def of(
        cls, df: DataFrame, first_ms: Column | str, last_ms: Column | str | None = None
    ) -> "Stretches":
        """Build minute-aligned ranges covering each row's ``first_ms`` to ``last_ms`` (default: ``first_ms``).

        Collects one range per hour for the latest ``_MAX_HOURS`` hours with data, plus one for any older rows.
        """
        bounds = first_ms, first_ms if last_ms is None else last_ms
        minutes = (
            df.select(*(floor_to(bound, MINUTE_MS) for bound in bounds))
            .toDF("first", "last")
            .dropna()
        )
        range_aggs = F.min("first").alias("start"), F.max("last") + MINUTE_MS
        hourly_ranges = (
            minutes.groupBy(floor_to("first", HOUR_MS).alias("hour"))
            .agg(*range_aggs)
            .drop("hour")
        )
        ranges = hourly_ranges.orderBy(F.desc("start")).take(_MAX_HOURS)
        if len(ranges) == _MAX_HOURS:
            ranges.append(
                minutes.filter(F.col("first") <= ranges[-1].start)
                .select(*range_aggs)
                .first()
            )
        return cls(ranges)

    def __bool__(self) -> bool:
        return bool(self.ranges)

    @property
    def start(self) -> int:
        return self.ranges[0][0]

    def overlap(self, start: int, end: int) -> bool:
        """Return whether any range overlaps [start, end)."""
        return any(
            range_start < end and start < range_end
            for range_start, range_end in self.ranges
        )

    def any(self, condition: Callable[[int, int], Column]) -> Column:
        """Build a predicate that is true if ``condition(start, end)`` is true for any range."""
        return reduce(
            or_, (condition(start, end) for start, end in self.ranges), F.lit(False)
        )

    def hold(self, time_ms_col: str) -> Column:
        """Check whether an epoch-millisecond column is in any range, using comparisons that allow predicate pushdown."""
        return self.any(lambda start, end: F.col(time_ms_col).between(start, end - 1))

    def hold_instant(self, timestamp_col: str) -> Column:
        """Like ``hold``, but for a timestamp column."""
        timestamp = F.col(timestamp_col)
        return self.any(
            lambda start, end: (timestamp >= instant(F.lit(start)))
            & (timestamp < instant(F.lit(end)))
        )
