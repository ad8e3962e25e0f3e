"""Appends and file archiving for history tables (see ``sources.history``).

Each table supports one writer at a time, because Spark appends to the same path share a temporary directory.
"""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.datasets import TICKS, Dataset
from tickloom.functions.clock import utc_date
from tickloom.operators import messages
from tickloom.operators.ticks import enrich_ticks
from tickloom.schemas import POSITION
from tickloom.sinks.append import Commit, partitioned_writer
from tickloom.sinks.folders import REPLACED_DIR
from tickloom.sources.history import (
    HISTORY_PARTITION_COLS,
    HISTORY_SORT_COLS,
    encode_partition_pairs,
    read_matching_partitions,
)
from tickloom.sources.storage import Location

_MAX_PARALLEL_MOVES = 16


def decode_for_history(
    records: DataFrame, dataset: Dataset, **error_conditions: Column
) -> DataFrame:
    """Decode records with ``messages.decode`` and add the history table's derived columns."""
    decoded_df = messages.decode(records, dataset.message, **error_conditions)
    return (
        enrich_ticks(decoded_df)
        if dataset == TICKS
        else decoded_df.withColumn("fecha", utc_date("timestamp"))
    )


def append_history(rows: DataFrame, path: str) -> None:
    """Write ``rows`` using Spark's standard append mode. Partitions with no new rows are left untouched."""
    partitioned_writer(
        encode_partition_pairs(rows), HISTORY_PARTITION_COLS, HISTORY_SORT_COLS
    ).mode("append").parquet(path)


def append_batch(rows: DataFrame, path: str, commit: Commit) -> None:
    """Append a micro-batch exactly once. Rows must include their topic partition and offset.

    A commit marker is written before the append. A replay detects the marker and appends only the rows
    that the interrupted attempt did not write.
    """
    target_dir = Location(rows.sparkSession, path)
    if commit.receipt_in(target_dir).exists():
        recover_interrupted_append(rows, path)
        rows = _filter_new_rows(rows, path)
    else:
        commit.leave_receipt(target_dir)
    append_history(rows, path)


def recover_interrupted_append(template_df: DataFrame, path: str) -> None:
    """Commit an empty append to publish pending files from a killed job's completed tasks; call before reading."""
    if Location(template_df.sparkSession, f"{path}/_temporary").exists():
        append_history(template_df.limit(0), path)


def archive_files(spark: SparkSession, path: str, file_uris: Iterable[str]) -> None:
    """Move files from the history table at ``path`` to a new directory under ``_replaced``, hidden from readers."""
    table_dir = Location(spark, path)
    archive_dir = (table_dir / REPLACED_DIR).new_folder("compacted")

    def archive_file(uri: str) -> None:
        pair, date, name = map(unquote, uri.split("/")[-3:])
        (archive_dir / f"{pair}/{date}").make_folder()
        (table_dir / f"{pair}/{date}/{name}").move_to(
            archive_dir / f"{pair}/{date}/{name}"
        )

    with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
        list(pool.map(archive_file, file_uris))


def _filter_new_rows(rows: DataFrame, path: str) -> DataFrame:
    """Return rows not yet in the history table, listing only their partitions and reading only their offset range."""
    min_offset, max_offset = rows.select(
        F.min("log_offset"), F.max("log_offset")
    ).first()
    join_key = F.struct(*POSITION.names, "timestamp").alias("identity")
    existing_df = read_matching_partitions(
        rows, path, rows.schema, *HISTORY_PARTITION_COLS
    ).filter(F.col("log_offset").between(min_offset, max_offset))
    return (
        rows.select("*", join_key)
        .join(existing_df.select(join_key), "identity", "left_anti")
        .drop("identity")
    )
