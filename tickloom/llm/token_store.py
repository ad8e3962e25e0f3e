"""Write a corpus as entropy-coded token files and read it back in parallel.

A store is a directory containing ``files/*.rans`` (see ``token_format``) and the Parquet table ``index``, which lists
each file's ``name``, ``n_documents``, ``n_tokens`` and ``start`` offset in the global token stream. Each task attempt
writes unique file names and readers only open indexed files, so orphaned files from a lost executor are ignored.
"""

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm import ragged
from tickloom.llm.tasks import prepare_workers, iter_text_slices, to_utf8
from tickloom.llm.token_format import DOCUMENT, TokenFile, write_file
from tickloom.llm.tokens import TOKENIZE_BYTES, DocumentTokenizer
from tickloom.session import cut_lineage, scratch_scope
from tickloom.sources.storage import Location

_WRITTEN_FILES_SCHEMA = (
    "part long, name string, n_documents long, n_tokens long, start_in_part long"
)
_INDEX_SCHEMA = "name string, n_documents long, n_tokens long, start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_tokens(
    documents_df: DataFrame,
    tokenizer: DocumentTokenizer,
    path: str,
    file_tokens: int = 1 << 22,
    block_tokens: int = 1 << 15,
) -> None:
    """Tokenise ``text`` and write the token ids to a new store at ``path``, in ascending ``doc_id`` order.

    The texts are shuffled once. Each task rolls over to a new file after reaching ``file_tokens`` tokens, which bounds
    its memory use. The blocks of a file share one frequency table computed over the whole file.

    A null or empty text is encoded as just the end-of-document id. Rows with a null ``doc_id`` sort first, and rows
    with a duplicate ``doc_id`` are all written, ordered by text hash. Other columns are dropped, and empty input
    produces an empty index. Tasks access ``path`` through ``pyarrow.fs``.
    """
    store = Location(documents_df.sparkSession, path)
    if (store / "index").exists():
        raise FileExistsError(f"{path} already holds a token store")
    (store / "files").make_folder()
    files_uri = (store / "files").absolute()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_file_system(files_uri)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        tokens_written = 0
        for file_index, (entries, ids) in enumerate(
            _iter_file_contents(batches, tokenizer, file_tokens)
        ):
            file_name = f"tokens-{partition_id:07d}-{file_index:05d}-{attempt_id}.rans"
            with fs.open_output_stream(f"{root}/{file_name}") as output:
                write_file(output, entries, ids, block_tokens)
            row = {
                "part": partition_id,
                "name": file_name,
                "n_documents": len(entries),
                "n_tokens": len(ids),
            }
            yield pa.RecordBatch.from_pylist([row | {"start_in_part": tokens_written}])
            tokens_written += len(ids)

    texts_df = documents_df.select(
        F.col("doc_id").cast("long"), to_utf8("text").alias("text")
    )
    sort_keys = "doc_id", F.xxhash64("text")
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with scratch_scope():
        _with_start_offsets(
            cut_lineage(sorted_df.mapInArrow(write_partition, _WRITTEN_FILES_SCHEMA))
        ).write.parquet((store / "index").path)


def read_tokens(
    spark: SparkSession, path: str, split_tokens: int = 1 << 22
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32).

    Files are read in splits of about ``split_tokens`` tokens, and each split seeks to the blocks it needs. A corrupt
    file fails the job with ``CorruptTokensError``.
    """
    prepare_workers(spark)
    store = Location(spark, path)
    files_uri = (store / "files").absolute()

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_file_system(files_uri)
        for split in (row for batch in batches for row in batch.to_pylist()):
            start_doc, end_doc = (
                (split["split"] + step) * split["n_documents"] // split["splits"]
                for step in (0, 1)
            )
            with fs.open_input_file(f"{root}/{split['name']}") as source:
                token_file = TokenFile(source)
                entries, offsets = (
                    token_file.documents[start_doc:end_doc],
                    token_file.bounds[start_doc : end_doc + 1],
                )
                ids = token_file.read(offsets[0], offsets[-1])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=~entries["has_id"]
                    ),
                    "start": split["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ragged.to_binary_array(ids, offsets - offsets[0]),
                }
            )

    index_df = spark.read.schema(_INDEX_SCHEMA).parquet((store / "index").path)
    split_counts_df = index_df.withColumn(
        "splits", F.least("n_documents", F.ceil(F.col("n_tokens") / split_tokens))
    )
    splits_df = split_counts_df.withColumn(
        "split", F.explode(F.sequence(F.lit(0), F.col("splits") - 1))
    )
    # Each row is tiny but expensive to process, so set the partition count explicitly to prevent AQE coalescing.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return splits_df.repartition(n_partitions, "start", "split").mapInArrow(
        read_splits, _DOCUMENTS_SCHEMA
    )


def _iter_file_contents(
    batches: Iterator[pa.RecordBatch], tokenizer: DocumentTokenizer, file_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    entry_buffer, id_buffer = [], []
    for batch in batches:
        for rows in iter_text_slices(batch["text"], min(TOKENIZE_BYTES, file_tokens)):
            ids, offsets = tokenizer.encode(batch["text"][rows].to_pylist())
            entries = np.zeros(len(offsets) - 1, DOCUMENT)
            entries["doc_id"] = batch["doc_id"][rows].fill_null(0)
            entries["has_id"] = batch["doc_id"][rows].is_valid()
            entries["n_tokens"] = np.diff(offsets)
            entry_buffer.append(entries)
            id_buffer.append(ids)
            if sum(map(len, id_buffer)) >= file_tokens:
                entries = np.concatenate(entry_buffer)
                ids = np.concatenate(id_buffer)
                entry_buffer = []
                id_buffer = []
                yield entries, ids
    if sum(map(len, id_buffer)):
        yield np.concatenate(entry_buffer), np.concatenate(id_buffer)


def _with_start_offsets(files_df: DataFrame) -> DataFrame:
    """Compute each file's global token offset. The unpartitioned window only processes one row per write task."""
    totals_df = files_df.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    offsets_df = totals_df.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"),
    )
    start_offset = F.col("before") + F.col("start_in_part")
    return files_df.join(offsets_df, "part").select(
        "name", "n_documents", "n_tokens", start_offset.alias("start")
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), os.path.normpath(path)
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
