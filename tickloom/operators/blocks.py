"""Time-bounded windows, evaluated in overlapping time blocks.

When a result depends only on rows within a fixed time range, each key's history can be split into
blocks, with the few rows near a boundary replicated to the neighbouring block. Downstream steps then
share one shuffle by key and block, and a skewed key's partitions are no larger than its busiest block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import floor_to

BLOCK = "block_start"


def block_width(overlap: int, step: int) -> int:
    """Return a block width, as a multiple of ``step``, that replicates about one row in twelve to a second block."""
    return -(-12 * overlap // step) * step


def replicate_to_blocks(
    df: DataFrame, first: Column, last: Column, width: int
) -> DataFrame:
    """Replicate each row to every block that overlaps ``[first, last]``, storing the block start in ``BLOCK``."""
    block_starts = F.sequence(
        floor_to(first, width), floor_to(last, width), F.lit(width).cast("long")
    )
    return df.withColumn(BLOCK, F.explode(block_starts))


def steps_in_block(first: Column, last: Column, step: int, width: int) -> Column:
    """Generate one row per ``step`` from ``first`` to ``last`` inclusive, clipped to the row's ``BLOCK``."""
    start = F.greatest(first, F.col(BLOCK))
    stop = F.least(last, F.col(BLOCK) + (width - 1))
    return F.explode(
        F.when(start <= stop, F.sequence(start, stop, F.lit(step).cast("long")))
    )


def with_time_frames(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    width: int,
    behind: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add window columns whose range frames look back at most ``behind`` and forward at most ``ahead``.

    The result stays partitioned by ``keys`` and ``BLOCK``, so a downstream aggregation can reuse the partitioning.
    """
    replicated_df = replicate_to_blocks(
        df, F.col(time_col) - ahead, F.col(time_col) + behind, width
    )
    windowed_df = replicated_df.withColumns(
        build_columns(Window.partitionBy(*keys, BLOCK).orderBy(time_col))
    )
    return windowed_df.filter(floor_to(time_col, width) == F.col(BLOCK))


@dataclass(frozen=True)
class SlidingWindows:
    """Epoch-aligned sliding windows of length ``size_ms`` that start every ``slide_ms``.

    Rows are pre-aggregated into panes one slide long, and panes are exploded into their windows only
    after the last shuffle. Spark's built-in ``window`` expands every input row before its shuffle.
    """

    size_ms: int
    slide_ms: int

    def __post_init__(self) -> None:
        if self.slide_ms <= 0 or self.size_ms <= 0 or self.size_ms % self.slide_ms:
            raise ValueError("a window's size must be a positive multiple of its slide")

    def pane(self, time_col: str = "timestamp") -> Column:
        """Return the start time of a row's pane, for use as a grouping key."""
        return floor_to(time_col, self.slide_ms).alias("pane")

    def combine(
        self, panes_df: DataFrame, keys: Sequence[str], aggregations: Sequence[Column]
    ) -> DataFrame:
        """Apply ``aggregations`` to the panes of each window, returning the window start as ``start_ms``."""
        width = block_width(self.size_ms, self.slide_ms)
        first_start = F.col("pane") - (self.size_ms - self.slide_ms)
        last_start = F.col("pane")
        return (
            replicate_to_blocks(panes_df, first_start, last_start, width)
            .repartition(*keys, BLOCK)
            .withColumn(
                "start_ms",
                steps_in_block(first_start, last_start, self.slide_ms, width),
            )
            .groupBy(*keys, BLOCK, "start_ms")
            .agg(*aggregations)
            .drop(BLOCK)
        )
