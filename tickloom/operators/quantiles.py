"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import repartition_for_reuse, named


def compute_value_ranks(
    rows: DataFrame, keys: Sequence[str], value: str, band: Column, **extra: Column
) -> DataFrame:
    """Return one row per group and distinct ``value``, ranked among the group's non-null values.

    ``occurrences`` is the value's count, ``rank`` the cumulative count and ``total`` the group's count.
    ``extra`` defines additional aggregates per value. ``band`` buckets the values and must not decrease as
    ``value`` increases. Each band is sorted separately and only the band counts are shuffled to a single
    task, whereas Spark's ``percentile`` holds a whole group in memory.
    """
    counts = rows.groupBy(*keys, value).agg(
        F.count(value).alias("occurrences"), *named(extra)
    )
    counts = repartition_for_reuse(counts).withColumn("_band", band)
    group_window = Window.partitionBy(*keys)
    band_size = F.sum("occurrences")
    band_offsets = counts.groupBy(*keys, "_band").agg(
        (F.sum(band_size).over(group_window.orderBy("_band")) - band_size).alias(
            "_below"
        ),
        F.sum(band_size).over(group_window).alias("total"),
    )
    # Sort each band's offset row first, so the running sum starts from the count of values in lower bands.
    running_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(F.asc_nulls_last("_below"), value)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank_cols = {
        "rank": F.sum(F.coalesce("_below", "occurrences")).over(running_window),
        "total": F.max("total").over(running_window),
    }
    ranked_df = counts.unionByName(band_offsets, allowMissingColumns=True).withColumns(
        rank_cols
    )
    return ranked_df.filter(F.col("_below").isNull()).drop("_band", "_below")


def nearest_rank(value: str, percent: int) -> Column:
    """Aggregate ``compute_value_ranks`` output to the ``ceil(percent / 100 * total)``-th smallest value."""
    return F.min(F.when(F.col("rank") * 100 >= F.col("total") * percent, F.col(value)))
