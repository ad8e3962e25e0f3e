"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_SETTING = "spark.tickloom.lookup.broadcastBytes"
BROADCAST_BYTES = 16 << 20
SALT_BUCKETS = 4096


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str | Column] = (),
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup``, which has a flat schema and one or a few rows per join key.

    The lookup table is broadcast if its measured size fits ``spark.tickloom.lookup.broadcastBytes``. Otherwise ``df``
    is salted on ``spread``, columns that vary within a key, and each lookup row is replicated to the salts that occur
    for its key. Both inputs are read twice, so they should be stored tables or one transformation away from them.

    Omit ``spread`` if each key has few rows, or only identical rows that salting cannot split. ``df`` is then read once.
    """
    if _measure_uncompressed_bytes(lookup) <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
    ):
        return df.join(F.broadcast(lookup), list(keys), how)
    if not spread:
        return df.join(lookup, list(keys), how)
    salt_column = unique_column_name(df, "lookup_salt")
    salted = df.withColumn(
        salt_column, F.pmod(F.xxhash64(*spread), F.lit(SALT_BUCKETS))
    )
    salted_lookup = (
        salted.select(*keys, salt_column).distinct().join(lookup, list(keys))
    )
    return salted.join(salted_lookup, [*keys, salt_column], how).drop(salt_column)


def _measure_uncompressed_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size of ``df`` in bytes, which can exceed its size on disk."""
    varlen_columns = [
        name for name, data_type in df.dtypes if data_type in ("string", "binary")
    ]
    row_bytes = sum(
        (F.coalesce(F.octet_length(c), F.lit(0)) for c in varlen_columns),
        F.lit(16 + 8 * len(df.columns)),
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0
