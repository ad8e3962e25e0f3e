"""Skew-resistant window operations that never sort all of a key's rows in one task.

``Window.partitionBy("par")`` sends a pair's entire history to one task, and one pair can hold a
third of a table. These operators split each key's rows into ordered chunks, process the chunks in
parallel, and pass only a few rows per chunk through a second window that handles chunk
boundaries. The results match those of a plain window for any chunk width.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import floor_to
from tickloom.functions.columns import repartition_for_reuse, named
from tickloom.session import cut_lineage

# An aggregate function that can merge its own partial results (sum, product, min or max), and its input column.
Fold = tuple[Callable[[str], Column], Column]

# For each aggregate, a function that merges two partial results, either of which may be null.
_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.product: lambda left, right: F.coalesce(left * right, left, right),
    F.min: F.least,
    F.max: F.greatest,
}

# monotonically_increasing_id() stores the row index in this many low bits, and the partition ID in the upper bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys``, sorted by ``order`` and split into chunks by ``chunk``.

    ``chunk`` must be non-decreasing in the sort order, and rows that tie on ``order`` must be identical.
    """

    keys: Sequence[str]
    order: Sequence[str]
    chunk: Column

    @classmethod
    def of(
        cls,
        keys: Sequence[str],
        position_col: str,
        chunk_width: int,
        then: Sequence[str] = (),
    ) -> "Timeline":
        """Order by the integer ``position_col``, breaking ties by ``then``, in chunks of ``chunk_width``."""
        return cls(keys, [position_col, *then], floor_to(position_col, chunk_width))

    def _within_chunk(self, *leading_cols: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_chunk").orderBy(
            *leading_cols, *self.order
        )

    def sliding(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        behind: int = 0,
        ahead: int = 0,
    ) -> DataFrame:
        """Add window columns that use at most ``behind`` preceding and ``ahead`` following rows.

        Rows whose frame fits in their chunk are computed within it. The rest are computed in a second
        window over the rows near chunk boundaries. Both branches reuse the same shuffle.
        """
        chunk_window = self._within_chunk()
        position = F.row_number().over(chunk_window)

        def is_near_boundary(head_rows: int, tail_rows: int) -> Column:
            near_start = position <= head_rows
            return (
                near_start | F.lead(F.lit(True), tail_rows).over(chunk_window).isNull()
                if tail_rows
                else near_start
            )

        span = behind + ahead
        chunked_df = df.withColumn("_chunk", self.chunk).withColumns(
            {
                "_position": position,
                "_crosses": is_near_boundary(behind, ahead),
                "_edge": is_near_boundary(span, span),
            }
        )
        cross_chunk_window = Window.partitionBy(*self.keys).orderBy(
            "_chunk", "_position"
        )
        interior_df = chunked_df.withColumns(build_columns(chunk_window)).filter(
            ~F.col("_crosses")
        )
        boundary_df = (
            chunked_df.filter("_edge")
            .withColumns(build_columns(cross_chunk_window))
            .filter("_crosses")
        )
        return interior_df.unionByName(boundary_df).drop(
            "_chunk", "_position", "_crosses", "_edge"
        )

    def running(
        self, df: DataFrame, folds: Mapping[str, Fold], include_current: bool = True
    ) -> DataFrame:
        """Add a cumulative aggregate per key for each entry in ``folds``.

        Each chunk is aggregated to one row, and a window over those rows gives each chunk its initial
        value: the aggregate of the key's preceding chunks. The input is computed and shuffled once, and
        the initial values are joined back to it.
        """
        # A struct join key matches null keys and lets the join reuse the existing partitioning.
        partition_key = F.struct(*self.keys, self.chunk.alias("_chunk"))
        input_df = df.withColumns({"_part": partition_key, **_fold_inputs(folds)})
        chunked_df = repartition_for_reuse(
            input_df.repartition("_part"), partitioned_by=["_part"]
        )

        def build_running_aggs(window: WindowSpec, frame_end: int) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return {
                name: agg_fn(name).over(frame) for name, (agg_fn, _) in folds.items()
            }

        cross_chunk_window = Window.partitionBy(
            *(F.col("_part")[key] for key in self.keys)
        ).orderBy("_part._chunk")
        totals_df = chunked_df.groupBy("_part").agg(*_fold_aggregates(folds))
        initial_df = totals_df.select(
            "_part",
            F.struct(*named(build_running_aggs(cross_chunk_window, -1))).alias("_seed"),
        )
        chunk_aggs = build_running_aggs(
            Window.partitionBy("_part").orderBy(*self.order),
            0 if include_current else -1,
        )
        merged_aggs = {
            name: _MERGE_FUNCTIONS[agg_fn](F.col("_seed")[name], F.col(name))
            for name, (agg_fn, _) in folds.items()
        }
        return (
            chunked_df.withColumns(chunk_aggs)
            .join(initial_df, "_part", "left")
            .withColumns(merged_aggs)
            .drop("_part", "_seed")
        )

    def runs(
        self,
        df: DataFrame,
        folds: Mapping[str, Fold],
        same: Sequence[str] = (),
        max_gap: int | None = None,
    ) -> DataFrame:
        """Return one row per maximal run of consecutive rows that match on ``same`` and are at most ``max_gap`` apart.

        The result has the keys, ``same``, the aggregates, and the run's bounds ``run_first`` and
        ``run_last``. Positions (the first order column) must be unique within a key. Runs are detected
        per chunk (gaps and islands), and only those at a chunk boundary are compared across chunks.
        """
        position = F.col(self.order[0])

        def continues_run(window: WindowSpec, start: Column, end: Column) -> Column:
            gap = start - F.lag(end).over(window)
            is_same_run = gap.isNotNull() if max_gap is None else gap <= max_gap
            for name in same:
                is_same_run &= F.lag(name).over(window).eqNullSafe(F.col(name))
            return is_same_run

        def get_run_start(window: WindowSpec) -> Column:
            return F.max("_opens").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )

        chunk_window = self._within_chunk()
        partial_runs_df = (
            df.withColumns({"_chunk": self.chunk, **_fold_inputs(folds)})
            .withColumns(
                {
                    "_opens": F.when(
                        continues_run(chunk_window, position, position), None
                    ).otherwise(position),
                    "_edge": F.lag(position).over(chunk_window).isNull()
                    | F.lead(position).over(chunk_window).isNull(),
                }
            )
            .withColumn("run_first", get_run_start(chunk_window))
            .groupBy(*self.keys, "_chunk", "run_first", *same)
            .agg(
                F.max(position).alias("run_last"),
                F.max("_edge").alias("_edge"),
                *_fold_aggregates(folds)
            )
            .withColumn("_lane", F.when(~F.col("_edge"), F.col("run_first")))
        )
        cross_chunk_window = Window.partitionBy(*self.keys, "_lane").orderBy(
            "run_first"
        )
        continues_across_chunks = continues_run(
            cross_chunk_window, F.col("run_first"), F.col("run_last")
        ) & (F.lag("_chunk").over(cross_chunk_window) != F.col("_chunk"))
        return (
            partial_runs_df.withColumn(
                "_opens",
                F.when(continues_across_chunks, None).otherwise(F.col("run_first")),
            )
            .withColumn("run_first", get_run_start(cross_chunk_window))
            .groupBy(*self.keys, "_lane", "run_first", *same)
            .agg(F.max("run_last").alias("run_last"), *_fold_aggregates(folds))
            .drop("_lane")
        )


def with_row_position(df: DataFrame) -> DataFrame:
    """Add a zero-based row index, ``position``, ordered by all columns.

    Range partitioning balances any distribution, and a unique ID as tiebreaker lets it split even duplicate
    rows. The range bounds are sampled, so the result is materialised eagerly to keep it consistent for
    all readers. Only the row count of each partition is collected to the driver.
    """
    row_id = F.monotonically_increasing_id()
    sorted_df = df.withColumn("position", row_id).orderBy(*df.columns, "position")
    materialised_df = cut_lineage(sorted_df.withColumn("position", row_id))

    partition_id = F.shiftright("position", _ROW_BITS).cast("int")
    row_counts = dict(materialised_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=0,
        )
    )
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<long>"), partition_id)
    return materialised_df.withColumn(
        "position", offset + F.col("position") % (1 << _ROW_BITS)
    )


def _fold_inputs(folds: Mapping[str, Fold]) -> dict[str, Column]:
    return {name: input_col for name, (_, input_col) in folds.items()}


def _fold_aggregates(folds: Mapping[str, Fold]) -> list[Column]:
    return [agg_fn(name).alias(name) for name, (agg_fn, _) in folds.items()]
