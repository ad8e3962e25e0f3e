"""History datasets, stored as plain Parquet partitioned by ``par=<pair>/fecha=<date>``.

A pair that is not a valid partition value is stored under ``par=__OVERFLOW__``, with its original name in the
``overflow_par`` column. Any Parquet reader therefore sees every row, and the readers here also restore the name.
"""

import datetime
import re
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.datasets import Dataset
from tickloom.schemas import STRING, enforce_schema, record, select_fields
from tickloom.session import create_empty_df
from tickloom.sources.storage import Location

HISTORY_PARTITION_COLS = ("par", "fecha")
HISTORY_SORT_COLS = ("timestamp",)
OVERFLOW = "__OVERFLOW__"
OVERFLOW_PAIR = "overflow_par"

# Spark's partition directory naming: the null placeholder, and what it percent-encodes besides control characters.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_CHARS = "\"#%'*/:=?[\\]^{\x7f"
_MAX_DIR_NAME_LENGTH = 255


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of partition dates; an omitted bound leaves that side unbounded."""

    since: datetime.date | None = None
    until: datetime.date | None = None

    def select(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this date range."""
        df = df.filter(F.col("fecha") >= self.since) if self.since else df
        return df.filter(F.col("fecha") <= self.until) if self.until else df


ALL_DATES = DateRange()


def get_storage_schema(schema: StructType) -> StructType:
    """Return the storage schema of a history dataset, including its partition and overflow columns."""
    return record(schema, **{OVERFLOW_PAIR: STRING})


def encode_partition_pairs(df: DataFrame) -> DataFrame:
    """Make ``par`` a valid partition value, routing invalid pairs to the overflow partition."""
    pair = F.col("par")
    is_valid = _is_valid_partition_value(pair)
    return df.withColumns(
        {
            OVERFLOW_PAIR: F.when(~is_valid, pair),
            "par": F.when(~is_valid, OVERFLOW).otherwise(pair),
        }
    )


def decode_partition_pairs(stored_df: DataFrame, path: str) -> DataFrame:
    """Reverse ``encode_partition_pairs`` for rows read from ``path``, preserving partition pruning on the pair."""
    if not Location(stored_df.sparkSession, f"{path}/par={OVERFLOW}").exists():
        return stored_df.drop(OVERFLOW_PAIR)
    is_overflow = F.col("par").eqNullSafe(OVERFLOW)
    restored_df = stored_df.filter(is_overflow).withColumn("par", F.col(OVERFLOW_PAIR))
    return stored_df.filter(~is_overflow).unionByName(restored_df).drop(OVERFLOW_PAIR)


def read_history(
    spark: SparkSession, path: str, dataset: Dataset, date_range: DateRange = ALL_DATES
) -> DataFrame:
    """Read a history dataset in any layout and validate its schema. Columns added only at ingestion may be null.

    Files outside ``date_range`` are not opened.
    """
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"there is no history at {path}")
    df = date_range.select(
        read_partitions(spark, path, dataset.ingested, None, source_file())
    )
    if not Location(spark, path).last_child("par=*"):
        enforce_schema(spark.read.parquet(path), dataset.history, path)
    elif sample_row := df.select("source_file").first():
        # Validate a single file: inferring the schema of the whole dataset would list every partition again.
        file_schema = select_fields(
            dataset.history,
            *(
                name
                for name in dataset.history.names
                if name not in HISTORY_PARTITION_COLS
            ),
        )
        enforce_schema(
            spark.read.parquet(unquote(sample_row.source_file)), file_schema, path
        )
    return df.drop("source_file")


def source_file() -> Column:
    """Return a column with the URI of each row's source file."""
    return F.col("_metadata.file_path").alias("source_file")


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partitions: Iterable[tuple] | None = None,
    *extra_cols: Column,
) -> DataFrame:
    """Read a history dataset with an explicit schema, or return an empty DataFrame if it does not exist yet.

    ``partitions`` holds (pair,) or (pair, date) tuples of stored partition values. Only those directories are
    listed, whereas filtering the whole dataset would read the same files but list every directory first.
    """
    root = Location(spark, path)
    locations = (
        [root]
        if partitions is None
        else (root / _build_partition_path(values) for values in partitions)
    )
    paths = [location.path for location in locations if location.exists()]
    if not paths:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(get_storage_schema(schema))
    stored_df = (
        reader if partitions is None else reader.option("basePath", path)
    ).parquet(*paths)
    return decode_partition_pairs(
        stored_df.select(*schema.names, OVERFLOW_PAIR, *extra_cols), path
    )


def read_matching_partitions(
    df: DataFrame, path: str, schema: StructType, *partition_cols: str
) -> DataFrame:
    """Read the history partitions that the rows of ``df`` map to, by ``par`` or by ``par`` and ``fecha``."""
    return read_partitions(
        df.sparkSession,
        path,
        schema,
        encode_partition_pairs(df).select(*partition_cols).distinct().collect(),
    )


def read_pair_day(
    spark: SparkSession, path: str, schema: StructType, pair: str, day: datetime.date
) -> DataFrame:
    """Read the rows for one pair and day directly from their partition directory."""
    is_valid_name = (
        len(_build_partition_path((pair,)).encode()) <= _MAX_DIR_NAME_LENGTH
        and "\0" not in pair
    )
    partition_value = (
        pair if is_valid_name and pair != _HIVE_DEFAULT_PARTITION else OVERFLOW
    )
    return read_partitions(spark, path, schema, [(partition_value, day)]).filter(
        F.col("par") == pair
    )


def _is_valid_partition_value(pair: Column) -> Column:
    max_bytes = _MAX_DIR_NAME_LENGTH - len("par=")
    escape_count = F.regexp_count(
        pair, F.lit(f"[\\x01-\\x1f{re.escape(_PARTITION_ESCAPE_CHARS)}]")
    )
    byte_length = F.octet_length(pair)
    is_allowed = ~pair.contains("\0") & ~pair.isin(OVERFLOW, _HIVE_DEFAULT_PARTITION)
    return (
        (3 * byte_length <= max_bytes) | (byte_length + 2 * escape_count <= max_bytes)
    ) & is_allowed


def _build_partition_path(values: tuple) -> str:
    def escape(value: object) -> str:
        return "".join(
            f"%{ord(c):02X}" if c < " " or c in _PARTITION_ESCAPE_CHARS else c
            for c in str(value)
        )

    return "/".join(
        f"{name}={escape(value or _HIVE_DEFAULT_PARTITION)}"
        for name, value in zip(HISTORY_PARTITION_COLS, values)
    )
