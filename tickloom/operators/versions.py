"""Deduplication of repeated and versioned rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import named


def greatest_version(
    rows: DataFrame, keys: Sequence[str], ranking: Sequence[str], **extra: Column
) -> DataFrame:
    """Return each key with the ``ranking`` columns of its highest-ranked row. Nulls rank lowest.

    All ``ranking`` values come from the same row. Partial aggregation reduces duplicates before the shuffle,
    however many a key has. ``extra`` adds named aggregates over all of a key's rows.
    """
    # Spark uses a sort aggregate here. The last key is the most granular, so putting it first short-circuits most comparisons.
    top_ranked_df = rows.groupBy(*reversed(keys)).agg(
        F.max(F.struct(*ranking)).alias("_winner"), *named(extra)
    )
    return top_ranked_df.select(*keys, "_winner.*", *extra)


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Return the distinct rows, with each row's occurrence count in ``copies``."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
