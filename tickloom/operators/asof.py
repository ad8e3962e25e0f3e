"""As-of join: match each row to the nearest preceding or following row of another table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.timeline import Timeline


def asof_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    left_time: Column,
    right_time: Column,
    chunk_width: int,
    forward: bool = False,
) -> DataFrame:
    """Add the non-key columns of the latest ``right`` row at or before each ``left`` row's time.

    With ``forward``, match the earliest row at or after that time instead. Unmatched rows get nulls
    in the added columns. Times must be integers, and ``right`` must be unique by join keys and time.
    The two sides are unioned on one chunked timeline, which avoids a range join and puts no limit
    on the time between matched rows.
    """
    value_cols = [name for name in right.columns if name not in join_keys]
    direction = -1 if forward else 1
    probe_df = left.withColumns(
        {"_at": left_time * direction, "_is_probe": F.lit(True)}
    )
    lookup_df = right.select(
        *join_keys,
        (right_time * direction).alias("_at"),
        F.lit(False).alias("_is_probe"),
        F.struct((right_time * direction).alias("_at"), *value_cols).alias("_fact"),
    )
    merged_df = Timeline.of(join_keys, "_at", chunk_width, then=["_is_probe"]).running(
        probe_df.unionByName(lookup_df, allowMissingColumns=True),
        {"_fact": (F.max, F.col("_fact"))},
    )
    return merged_df.filter("_is_probe").select(
        *left.columns, *[F.col("_fact")[c].alias(c) for c in value_cols]
    )
