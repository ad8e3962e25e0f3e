"""Full overwrites of plain Parquet directories, such as reports and serving tables.

Spark's overwrite mode deletes before writing, so an interrupted write loses data. This module stages the new
snapshot next to the target and renames it into place. Snapshots from earlier runs are never deleted: they are
archived under ``_replaced``, hidden from readers, until removed manually.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.sinks.append import (
    partitioned_writer,
    read_parquet_or_empty,
    staging_folder,
)
from tickloom.sources.storage import Location

REPLACED_DIR = "_replaced"
_WRITTEN_AS = "_written_as"


class ReplaceableFolder:
    """A single-writer snapshot directory. A long-running writer deletes its own superseded snapshots."""

    def __init__(self, spark: SparkSession, path: str):
        self.location = Location(spark, Location(spark, path).absolute())
        self._own_copy = None

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the directory with ``rows`` and read them back. Raise if it contains unmanaged data."""
        target_dir = self.location
        parent_dir = self.location.parent()
        marker = target_dir / _WRITTEN_AS
        if not marker.exists() and (
            target_dir.children() or target_dir.children(hidden=True)
        ):
            raise FileExistsError(
                f"{target_dir.path} holds other data; name a new folder"
            )
        with staging_folder(parent_dir) as staging_dir:
            partitioned_writer(rows, partition_by).parquet(staging_dir.path)
            staging_dir.create_file(_WRITTEN_AS, staging_dir.name)

        owns_snapshot = (
            self._own_copy
            and marker.exists()
            and marker.read_text() == self._own_copy.name
        )
        if owns_snapshot:
            target_dir.move_to(self._own_copy)
        elif target_dir.exists():
            (parent_dir / REPLACED_DIR).make_folder()
            target_dir.move_to((parent_dir / REPLACED_DIR).new_folder(target_dir.name))
        staging_dir.move_to(target_dir)
        if owns_snapshot:
            self._own_copy.remove()
        self._own_copy = staging_dir
        return read_parquet_or_empty(rows.sparkSession, target_dir.path, rows.schema)


def publish_snapshot(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the directory at ``path`` with ``rows`` and return the published snapshot."""
    return ReplaceableFolder(rows.sparkSession, path).replace(rows, partition_by)


def replaced_copies(spark: SparkSession, path: str) -> list[str]:
    """List the archived copies of the directory at ``path`` and of its direct children."""
    target_dir = Location(spark, Location(spark, path).absolute())
    child_archive = target_dir / REPLACED_DIR
    sibling_archive = target_dir.parent() / REPLACED_DIR
    snapshots = [
        sibling_archive / name
        for name in sibling_archive.children()
        if name.rpartition("-")[0] == target_dir.name
    ]
    return [
        copy.path
        for copy in (
            *snapshots,
            *(child_archive / name for name in child_archive.children()),
        )
    ]
