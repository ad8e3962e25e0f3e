"""Session defaults, shared scratch space, scoped caching and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.sources.storage import Location, OwnLocation

Result = TypeVar("Result")

_scratch_tables: ContextVar[list[OwnLocation]] = ContextVar("scratch_tables")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this encoding has statistics that enable data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.minBatchesToRetain": "5",
    # Concurrent streams exceed the default of 100 entries, forcing recompilation in every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing a Python call site for every expression makes micro-batch plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tickloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the platform defaults, none of which affect query results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tickloom-")
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to the shared directory and reading them back.

    The table survives executor loss and, unlike a checkpoint, gives the optimizer accurate size statistics.
    It is deleted when the enclosing ``scratch_scope`` exits, or left in place if no scope is active.
    """
    spark = rows.sparkSession
    scratch_dir = Location(spark, get_shared_dir(spark)).new_folder("step")
    _scratch_tables.get([]).append(scratch_dir)
    rows.write.parquet(scratch_dir.path)
    return spark.read.schema(rows.schema).parquet(scratch_dir.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables written by ``cut_lineage`` in this scope on exit; write the job's output before exiting."""
    tables: list[OwnLocation] = []
    token = _scratch_tables.set(tables)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for table in tables:
            table.remove()


def materialize_result(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` to truncate its lineage, then delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(cut_lineage, build_df())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit; lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so one action's small final stages don't leave the cluster idle.

    Waits for all actions to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(1)
        .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small single-partition DataFrame from literals; ``createDataFrame`` would start Python workers."""
    if not rows:
        return create_empty_df(spark, schema)
    structs = [F.struct(*[F.lit(value) for value in row]).cast(schema) for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
