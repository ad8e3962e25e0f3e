"""Pack tokenised documents into training sequences and report lower bounds on the sequence count.

Pieces are hashed into partitions of bounded size, and each partition is bin-packed using best-fit decreasing. A
partition whose bin count equals its lower bound is certified optimal. Otherwise, the pieces in all its underfilled
sequences are reshuffled and repacked with pieces from other partitions. Packing uses only lengths, not token ids.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import ragged
from tickloom.llm.bins import best_fit_decreasing, bin_count_lower_bound
from tickloom.llm.tasks import prepare_workers, iter_text_slices, to_utf8
from tickloom.llm.tokens import TOKENIZE_BYTES, DocumentTokenizer
from tickloom.operators.lookups import unique_column_name
from tickloom.session import cut_lineage

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "item long, length long, sequence_id long, offset long, part long, bins long, bound long, offered boolean"


@dataclass(frozen=True)
class PackingResult:
    """Packed pieces, plus the ``bins``, lower ``bound`` and ``certified`` flag for each ``exchange`` and ``part``."""

    pieces: DataFrame
    certificates: DataFrame


def tokenise_and_split(
    documents: DataFrame, tokenizer: DocumentTokenizer, capacity: int
) -> DataFrame:
    """Tokenise ``text`` and split documents longer than ``capacity`` into full pieces and a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian 32-bit). Null or empty text produces one piece containing the end token. Each row is treated as a
    separate document, even if its ``doc_id`` is null or duplicated. Other columns are dropped.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], TOKENIZE_BYTES):
                token_ids, doc_offsets = tokenizer.encode(
                    batch["text"][row_slice].to_pylist()
                )
                piece_counts = (np.diff(doc_offsets) + capacity - 1) // capacity
                doc_indices = ragged.parent_indices(piece_counts)
                piece_indices = ragged.ranges(0, piece_counts)
                piece_offsets = np.append(
                    doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": np.diff(piece_offsets),
                        "ids": ragged.to_binary_array(token_ids, piece_offsets),
                    }
                )

    return documents.select(
        F.col("doc_id").cast("long"), to_utf8("text").alias("text")
    ).mapInArrow(split_batches, _PIECE_SCHEMA)


def pack(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 20_000,
    max_exchanges: int = 3,
) -> PackingResult:
    """Pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset`` (contiguous from 0).

    Every row is packed, including each duplicate. A null or negative length counts as 0, and a length above
    ``capacity`` raises an error. Repacking stops when all pending pieces fit in one partition, when a round does not
    reduce the sequence count, or after ``max_exchanges`` extra rounds. It never increases the sequence count. Empty
    input produces no sequences or certificates.
    """
    prepare_workers(pieces.sparkSession)
    item_col = unique_column_name(pieces, "packing_item")
    indexed = cut_lineage(
        pieces.drop("sequence_id", "offset").withColumn(
            item_col, F.monotonically_increasing_id()
        )
    )
    pending = indexed.select(
        F.col(item_col).alias("item"),
        F.greatest("length", F.lit(0)).cast("long").alias("length"),
        F.col(item_col).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    completed, certificates = [], []
    n_pending = n_sequences = pending.count()
    for exchange in range(max_exchanges + 1):
        n_partitions = max(1, math.ceil(n_pending / partition_pieces))
        partitioned = pending.withColumn(
            "part",
            F.pmod(F.xxhash64("sequence_id", F.lit(exchange)), F.lit(n_partitions)),
        )
        packed = cut_lineage(
            partitioned.groupBy("part").applyInArrow(
                _make_repacker(capacity), _PLACEMENT_SCHEMA
            )
        )
        completed.append(packed.filter(~F.col("offered")).select(*pending.columns))
        certificates.append(
            packed.select(
                F.lit(exchange).alias("exchange"), "part", "bins", "bound"
            ).distinct()
        )
        pending = packed.filter("offered").select(*pending.columns)
        if n_partitions == 1:
            break
        is_first = F.col("item") == F.col("sequence_id")
        is_pending = F.col("offered")
        n_bins, n_pending, n_open_bins = packed.agg(
            *map(F.count_if, (is_first, is_pending, is_first & is_pending))
        ).first()
        if n_bins == n_sequences or not n_pending:
            break
        n_sequences = n_open_bins

    placements = reduce(DataFrame.union, [*completed, pending]).select(
        F.col("item").alias(item_col), "sequence_id", "offset"
    )
    return PackingResult(
        # Use a shuffle hash join to avoid sorting the pieces, which may include their token ids.
        pieces=indexed.join(placements.hint("shuffle_hash"), item_col).drop(item_col),
        certificates=reduce(DataFrame.union, certificates).withColumn(
            "certified", F.col("bins") == F.col("bound")
        ),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with ``ids`` and ``length``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _make_repacker(capacity: int):
    def repack(items: pa.Table) -> pa.Table:
        """Repack whole sequences unless that would increase their count. Each sequence takes its first item's id."""
        items = items.sort_by("item")
        item_ids, lengths, sequence_ids, offsets, _ = (
            column.to_numpy() for column in items.columns
        )
        if lengths.max() > capacity:
            raise ValueError(
                f"a piece of length {lengths.max()} fits no sequence of {capacity}"
            )
        bin_indices, new_offsets = best_fit_decreasing(lengths, capacity)
        if bin_indices.max() < len(np.unique(sequence_ids)):
            sequence_ids = item_ids[np.unique(bin_indices, return_index=True)[1]][
                bin_indices
            ]
            offsets = new_offsets

        bin_indices = np.unique(sequence_ids, return_inverse=True)[1]
        bin_loads = np.bincount(bin_indices, lengths)
        lower_bound = max(1, bin_count_lower_bound(lengths, capacity))
        needs_repack = bin_loads < capacity
        if len(bin_loads) == lower_bound:
            # Each partition's bound is rounded up, so the least-filled sequences can still be merged across partitions.
            needs_repack &= np.arange(len(bin_loads)) == bin_loads.argmin()
        return pa.table(
            {
                "item": item_ids,
                "length": lengths,
                "sequence_id": sequence_ids,
                "offset": offsets,
                "part": items["part"],
                "bins": np.full(len(item_ids), len(bin_loads)),
                "bound": np.full(len(item_ids), lower_bound),
                "offered": needs_repack[bin_indices],
            }
        )

    return repack
