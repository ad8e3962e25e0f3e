"""Versioned tables that streaming jobs upsert into.

Each batch writes only its own rows to a new directory, and they become visible once a small manifest referencing
that directory is published. The manifest also records the last committed batch of each stream, so replaying a
batch is a no-op. Concurrent writers are not supported.
"""

import time
from collections import deque
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.clock import HOUR_MS, floor_to, is_valid_epoch_ms, utc_date
from tickloom.operators.stretches import Stretches
from tickloom.schemas import LONG, enforce_schema, record
from tickloom.session import create_empty_df
from tickloom.sinks.append import Commit, partitioned_writer
from tickloom.sinks.manifests import Manifest, ManifestLog
from tickloom.sinks.merges import (
    COPY_COUNT_COL,
    MERGE_FUNCTIONS,
    MergeFunction,
    all_rows,
    revisions,
)
from tickloom.sources.storage import Location, OwnLocation

# How long replaced files are retained, so that in-flight readers can finish.
GRACE_PERIOD_CONF_KEY = "spark.tickloom.tables.graceSeconds"
DEFAULT_GRACE_SECONDS = 6 * 3600

# Readers open a manifest immediately after listing it, so only the latest few need to be retained.
_MAX_RETAINED_MANIFESTS = 16

# Once any slice has this many directories, every multi-directory slice is compacted into a single directory.
FOLD_AT = 48

# Sentinel slice for rows with a null or out-of-range timestamp; it sorts after all other slices.
OPEN_SLICE = 2**63 - 1


class _VersionedTable:
    """Base class that handles version publishing, replay detection and cleanup of replaced data."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.location = Location(spark, path)
        self._manifests = ManifestLog(self.location)
        self._own_manifests: deque[OwnLocation] = deque()
        self._own_parts: dict[str, OwnLocation] = {}
        self._replaced: deque[tuple[float, set[str]]] = deque()

    def manifest(self) -> Manifest:
        """Return the manifest of the current version."""
        return self._manifests.current()

    def has_applied(self, commit: Commit | None) -> bool:
        """Return whether this micro-batch has already been committed to the table."""
        return (
            commit is not None
            and self.manifest().batches.get(commit.writer, -1) >= commit.batch
        )

    def reclaim(self, grace_s: float = 0) -> None:
        """Delete files written by this instance: old manifests and data replaced at least ``grace_s`` seconds ago."""
        while len(self._own_manifests) > (_MAX_RETAINED_MANIFESTS if grace_s else 1):
            self._own_manifests.popleft().remove()
        while self._replaced and time.monotonic() - self._replaced[0][0] >= grace_s:
            for part in self._replaced.popleft()[1] & self._own_parts.keys():
                data_dir = self._own_parts.pop(part)
                data_dir.remove(
                    part.partition("/")[2]
                    if data_dir in self._own_parts.values()
                    else ""
                )

    def _write(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> OwnLocation:
        data_dir = self.location.new_folder("data")
        partitioned_writer(rows, partition_by, sort_by).parquet(data_dir.path)
        return data_dir

    def _scan(self, parts: Collection[str]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, self.schema)
        paths = [f"{self.location.path}/{part}" for part in sorted(parts)]
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def _publish(
        self,
        base: Manifest,
        data_dir: OwnLocation,
        parts: dict[str, list[str]],
        commit: Commit | None,
        notes: dict,
    ) -> None:
        manifest = Manifest(
            number=base.number + 1,
            schema=self.schema.jsonValue(),
            parts=parts,
            batches=(
                {**base.batches, commit.writer: commit.batch}
                if commit
                else base.batches
            ),
            notes={**base.notes, **notes},
            last_written=data_dir.name,
        )
        self._own_manifests.append(self._manifests.add(manifest))
        old_parts = base.folders()
        new_parts = manifest.folders()
        if new_parts <= old_parts:
            data_dir.remove()
        self._own_parts.update(dict.fromkeys(new_parts - old_parts, data_dir))
        self._replaced.append((time.monotonic(), old_parts - new_parts))
        self.reclaim(
            float(
                self.spark.conf.get(GRACE_PERIOD_CONF_KEY, str(DEFAULT_GRACE_SECONDS))
            )
        )


class SnapshotTable(_VersionedTable):
    """A table of running aggregates, with one or a few rows per key, that each batch fully overwrites."""

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first write."""
        return self._scan(self.manifest().folders())

    def replace(
        self, rows: DataFrame, commit: Commit, notes: Callable[[], dict] = dict
    ) -> None:
        """Overwrite the table with ``rows``. ``notes`` is called after the write and committed with the data."""
        if not self.has_applied(commit):
            base = self.manifest()
            data_dir = self._write(rows)
            self._publish(base, data_dir, {"all": [data_dir.name]}, commit, notes())


class SlicedTable(_VersionedTable):
    """A table partitioned by date and ``time_ms`` slice that applies ``merge`` to appended rows at read time.

    Write cost depends on the batch size rather than the table size. Unlike with watermark-evicted state,
    arbitrarily late records are still included. Rows that merge together must have the same ``time_ms``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_ms: Column,
        slice_ms: int = HOUR_MS,
        sort_by: Sequence[str] = (),
        merge: MergeFunction = all_rows,
    ):
        super().__init__(spark, path, schema)
        self.slice_ms = slice_ms
        self.sort_by = sort_by
        self.merge = merge
        self._slice = F.when(
            is_valid_epoch_ms(time_ms), floor_to(time_ms, slice_ms)
        ).otherwise(OPEN_SLICE)
        if (
            stored_slice_ms := self.manifest().notes.get("slice_ms", slice_ms)
        ) != slice_ms:
            raise ValueError(
                f"{path} is cut into slices of {stored_slice_ms} ms, not {slice_ms} ms"
            )

    def slices(self, since_ms: int | None = None) -> list[int]:
        """Return the start times of the stored slices, optionally only those that end after ``since_ms``."""
        starts = sorted(int(start) for start in self.manifest().parts)
        return [
            start
            for start in starts
            if since_ms is None or start + self.slice_ms > since_ms
        ]

    def slices_in(self, time_ranges: Stretches) -> list[int]:
        """Return the start times of the stored slices that overlap ``time_ranges``."""
        return [
            start
            for start in self.slices()
            if time_ranges.overlap(start, start + self.slice_ms)
        ]

    def read(
        self, slices: Iterable[int] | None = None, predicate: Column | None = None
    ) -> DataFrame:
        """Read the given slices (all by default) without listing any other directories.

        ``predicate`` is pushed down to the scan, so it must give the same result for rows that merge together.
        """
        parts = self.manifest().parts
        slice_keys = parts.keys() if slices is None else parts.keys() & map(str, slices)
        dirs = {directory for start in slice_keys for directory in parts[start]}
        merged_dirs = (
            dirs
            if self.merge is all_rows
            else {parts[s][0] for s in slice_keys if len(parts[s]) == 1}
        )

        def scan(paths: set[str]) -> DataFrame:
            return (
                self._scan(paths)
                if predicate is None
                else self._scan(paths).filter(predicate)
            )

        if merged_dirs == dirs:
            return scan(dirs)
        return scan(merged_dirs).unionByName(self.merge(scan(dirs - merged_dirs)))

    def read_last_written(self) -> DataFrame:
        """Read the rows added by the latest version."""
        manifest = self.manifest()
        return self._scan(
            [
                part
                for part in manifest.folders()
                if part.startswith(manifest.last_written)
            ]
        )

    def append(
        self, rows: DataFrame, commit: Commit | None = None, notes: dict | None = None
    ) -> None:
        """Append ``rows`` unless ``commit`` was already applied. The rows must be pre-merged within the batch."""
        if self.has_applied(commit):
            return
        dir_counts = {
            int(start): len(dirs) for start, dirs in self.manifest().parts.items()
        }
        if max(dir_counts.values(), default=0) >= FOLD_AT:
            slices_to_compact = {
                start for start, count in dir_counts.items() if count > 1
            }
            self.replace(slices_to_compact, self.read(slices_to_compact))
        self.replace((), rows, commit, notes)

    def replace(
        self,
        slices: Collection[int],
        rows: DataFrame,
        commit: Commit | None = None,
        notes: dict | None = None,
    ) -> None:
        """Atomically drop ``slices`` and add ``rows``."""
        base = self.manifest()
        sliced_df = rows.select(*self.schema.names).withColumn("slice", self._slice)
        date_col = "slice_fecha" if "fecha" in self.schema.names else "fecha"
        data_dir = self._write(
            sliced_df.withColumn(date_col, utc_date("slice")),
            (date_col, "slice"),
            self.sort_by,
        )
        parts = {
            start: list(dirs)
            for start, dirs in base.parts.items()
            if int(start) not in slices
        }
        for date_dir in data_dir.children():
            for slice_dir in (data_dir / date_dir).children():
                parts.setdefault(slice_dir.partition("=")[2], []).append(
                    f"{data_dir.name}/{date_dir}/{slice_dir}"
                )
        layout = {"slice_ms": self.slice_ms, "merge": self.merge.__name__}
        self._publish(base, data_dir, parts, commit, layout | (notes or {}))


class RevisedTable(SlicedTable):
    """A time-sliced table that supports retractions, so rows can be updated or moved to another slice.

    ``time_ms`` should be the latest event time at which an incoming record can still affect a row, or null if
    unbounded. Every row that a record can change is then in the slices from that record's event time onward.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_ms: Column,
        slice_ms: int = HOUR_MS,
    ):
        super().__init__(
            spark,
            path,
            record(schema, **{COPY_COUNT_COL: LONG}),
            time_ms,
            slice_ms,
            merge=revisions,
        )
        self.columns = schema.names

    def rows(
        self, slices: Iterable[int] | None = None, predicate: Column | None = None
    ) -> DataFrame:
        """Return the current rows with retractions applied; see ``read``."""
        return _explode_copies(self.read(slices, predicate))

    def revise(
        self,
        before: DataFrame,
        after: DataFrame,
        commit: Commit,
        notes: dict | None = None,
    ) -> None:
        """Replace the stored rows ``before`` with ``after``, writing only the delta."""
        retractions_df = before.select(
            *self.columns, F.lit(-1).cast("long").alias(COPY_COUNT_COL)
        )
        self.append(
            revisions(retractions_df.union(after.select(*self.columns, F.lit(1)))),
            commit,
            notes,
        )

    def last_revision(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows retracted and the rows added by the latest version."""
        delta_df = self.read_last_written()
        return _explode_copies(
            delta_df.withColumn(COPY_COUNT_COL, -F.col(COPY_COUNT_COL))
        ), _explode_copies(delta_df)


def _explode_copies(df: DataFrame) -> DataFrame:
    return df.withColumn(
        COPY_COUNT_COL,
        F.explode(F.array_repeat(COPY_COUNT_COL, F.col(COPY_COUNT_COL).cast("int"))),
    ).drop(COPY_COUNT_COL)


def read_table_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a versioned table or plain Parquet dataset at ``path``, using its stored schema."""
    location = Location(spark, path)
    manifest = ManifestLog(location).current() if location.is_folder() else Manifest()
    if not manifest.number:
        return spark.read.parquet(path)
    schema = StructType.fromJson(manifest.schema)
    notes = manifest.notes
    if "merge" not in notes:
        return SnapshotTable(spark, path, schema).read()
    df = SlicedTable(
        spark,
        path,
        schema,
        F.lit(None),
        notes["slice_ms"],
        merge=MERGE_FUNCTIONS[notes["merge"]],
    ).read()
    return _explode_copies(df) if COPY_COUNT_COL in schema.names else df


def read_validated(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns via ``read_table_or_parquet``, failing fast on a missing column or type mismatch."""
    return enforce_schema(read_table_or_parquet(spark, path), schema, path)


def unreferenced_folders(spark: SparkSession, path: str) -> list[str]:
    """List the directories that the table's current version does not reference.

    A job run only cleans up the files it wrote. This lists orphaned directories from earlier runs, which an
    operator can delete while no job is writing to the table.
    """
    table_dir = Location(spark, path)
    manifest = ManifestLog(table_dir).current()
    if not manifest.number:
        raise FileNotFoundError(f"no table was published at {path}")
    referenced_paths = {f"{table_dir.path}/{part}" for part in manifest.folders()}

    def find_unreferenced(directory: Location) -> Iterator[str]:
        for child in (directory / name for name in directory.children()):
            if any(part.startswith(f"{child.path}/") for part in referenced_paths):
                yield from find_unreferenced(child)
            elif child.path not in referenced_paths:
                yield child.path

    return list(find_unreferenced(table_dir))
