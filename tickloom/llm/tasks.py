"""Helpers for running this package's Python code in Spark tasks on size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickloom.session import get_shared_dir
from tickloom.sources.storage import Location

SLICE_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors, even where it is not installed.

    Arrow batches are limited to ``BATCH_BYTES`` unless the session already sets a limit, because several copies of
    each text batch are held outside the Spark-managed heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    with _prepare_lock:
        if spark.sparkContext in _prepared_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(files("tickloom"), "tickloom"):
                archive.writestr(name, source)
        library_dir = Location(spark, get_shared_dir(spark)).new_folder("library")
        spark.sparkContext.addPyFile(
            library_dir.create_file(
                f"{library_dir.name}.zip", buffer.getvalue()
            ).absolute()
        )
        _prepared_contexts.add(spark.sparkContext)


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def to_utf8(text_col: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text_col, F.lit("")).cast("binary")


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split an array into slices of whole texts, each at most ``target_bytes`` plus one text in size."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    split_indices = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // target_bytes)) + 1
    ).tolist()
    return map(slice, [0, *split_indices], [*split_indices, len(texts)])


def map_texts(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    text_col: str | Column,
    *extra_cols: str | Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing it a list of UTF-8 texts and an Arrow array for each of ``extra_cols``.

    Only these columns are serialised to Python. The UDF is marked non-deterministic so that the optimizer does not
    evaluate it a second time for a filter.
    """
    prepare_workers(spark)

    def process_batch(*columns: pa.Array) -> pa.Array:
        texts, *extras = columns
        results = (
            func(texts[rows].to_pylist(), *(array[rows] for array in extras))
            for rows in iter_text_slices(texts)
        )
        return pa.concat_arrays(list(results))

    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        to_utf8(text_col), *extra_cols
    )
