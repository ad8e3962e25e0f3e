"""Exactly-once appends to a plain Parquet directory.

``write.mode("append")`` duplicates rows when a micro-batch is replayed. Spark's streaming file sink
avoids that, but only for readers that use its metadata log, and only for one output per query. This
module writes plain Parquet directories that catalogs and other engines can read directly.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.session import create_empty_df
from tickloom.sources.storage import Location, OwnLocation

_COMMIT_MARKERS_DIR = "_receipts"
_STAGING_DIR = "_staged"


@dataclass(frozen=True)
class Commit:
    """Identifies a write by its streaming query ID and batch ID."""

    writer: str
    batch: int
    receipts: list[OwnLocation] = field(default_factory=list, compare=False)

    def receipt_in(self, target_dir: Location) -> Location:
        """Return the location of this write's commit marker under ``target_dir``."""
        return target_dir / _COMMIT_MARKERS_DIR / f"{self.writer}-{self.batch}"

    def leave_receipt(self, target_dir: Location, text: str = "") -> None:
        """Create the commit marker, so a replay can detect that the write reached this point."""
        self.receipts.append(
            (target_dir / _COMMIT_MARKERS_DIR).create_file(
                self.receipt_in(target_dir).name, text
            )
        )

    def retire(self) -> None:
        """Delete the commit markers created by this instance; call once its batch can no longer be replayed."""
        while self.receipts:
            self.receipts.pop().remove()


def partitioned_writer(
    rows: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that produces few files per partition and splits oversized partitions across tasks.

    Each file is sorted by ``sort_by`` to enable data skipping for filters on those columns.
    """
    if partition_by:
        # Empty strings and nulls share a partition directory, so they must sort together.
        string_cols = [
            name
            for name, dtype in rows.dtypes
            if name in partition_by and dtype == "string"
        ]
        rows = rows.withColumns(
            {name: F.nullif(name, F.lit("")) for name in string_cols}
        ).hint("rebalance", *partition_by)
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    return rows.write.partitionBy(*partition_by)


@contextmanager
def staging_folder(parent: Location) -> Iterator[OwnLocation]:
    """Yield a new hidden staging directory under ``parent``, deleting it if the block raises."""
    staging_dir = parent.new_folder(_STAGING_DIR)
    try:
        yield staging_dir
    except Exception:
        staging_dir.remove()
        raise


def append_once(
    rows: DataFrame,
    path: str,
    commit: Commit | None,
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Append ``rows`` to ``path`` unless ``commit`` has already been applied.

    Writes the rows to a staging directory, records its name in a commit marker, then moves the files
    into place. If the marker exists, a retry only completes the moves; otherwise nothing is visible to
    readers yet and it starts over. Moving takes several file system calls per file, so streams that write
    thousands of files use ``sinks.history.append_batch`` instead. Non-streaming writes have no commit
    and are never replayed, so they use Spark's standard append mode.
    """
    writer = partitioned_writer(rows, partition_by).options(**options)
    if commit is None:
        writer.mode("append").parquet(path)
        return
    target_dir = Location(rows.sparkSession, path)
    if (commit_marker := commit.receipt_in(target_dir)).exists():
        _publish(target_dir / commit_marker.read_text(), target_dir)
        return
    with staging_folder(target_dir) as staging_dir:
        writer.parquet(staging_dir.path)
    commit.leave_receipt(target_dir, staging_dir.name)
    _publish(staging_dir, target_dir)
    staging_dir.remove()


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist.

    The explicit schema stops partition type inference from turning a string like ``007`` into a number.
    """
    if not Location(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def abandoned_writes(spark: SparkSession, path: str) -> list[str]:
    """List staging directories orphaned by appends killed before writing a commit marker; no replay needs them."""
    target_dir = Location(spark, path)
    markers_dir = target_dir / _COMMIT_MARKERS_DIR
    referenced_names = {
        (markers_dir / name).read_text() for name in markers_dir.children()
    }
    staging_names = (
        name
        for name in target_dir.children(hidden=True)
        if name.startswith(_STAGING_DIR)
    )
    return [
        (target_dir / name).path
        for name in staging_names
        if name not in referenced_names
    ]


def _publish(staging_dir: Location, target_dir: Location) -> None:
    """Move staged files individually, so multiple streams can append to the same partition concurrently."""
    for name in staging_dir.children():
        if (staging_dir / name).is_folder():
            (target_dir / name).make_folder()
            _publish(staging_dir / name, target_dir / name)
        else:
            (staging_dir / name).move_to(target_dir / name)
