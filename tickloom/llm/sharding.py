"""Byte-balanced sharding with a k-d tree over document metadata, using only built-in Spark functions.

Each node is split along its widest dimension at the byte-weighted median, so that a shard holds similar documents.
All medians of a level are found together by iterative histogram refinement: rows are scanned but not shuffled, and
only the tree and one histogram at a time are collected to the driver.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tickloom.operators.lookups import lookup_join, unique_column_name
from tickloom.session import cut_lineage

# Rows are ordered along a dimension by a bit-packed sort key: coordinate, then text hash, then id hash.
_COORDINATE_BITS = 18
_TEXT_BITS = 28
_ID_BITS = 16
_MAX_KEY = (1 << _COORDINATE_BITS + _TEXT_BITS + _ID_BITS) - 1
_HISTOGRAM_CELLS, _LEAST_BINS = 8192, 16

# Allowed deviation from the median as a fraction of shard size: by default, and to keep duplicate texts together.
TOLERANCE, COPIES_TOLERANCE = 0.0005, 0.02

_SLOT_ROWS, _LEAST_SLOT_GROUPS = 200_000, 64


@dataclass(frozen=True)
class _Node:
    """A k-d tree node covering the shard ids in ``[first, first + shards)``."""

    first: int
    shards: int

    def halves(self) -> tuple["_Node", "_Node"]:
        left_shards = self.shards // 2
        return _Node(self.first, left_shards), _Node(
            self.first + left_shards, self.shards - left_shards
        )


@dataclass
class _Split:
    """Search state for a node's split point, which is ``missing`` bytes into the key range ``[low, high]``."""

    right: int
    axis: int
    origin: float
    width: float
    missing: float
    low: int = 0
    high: int = _MAX_KEY
    cut: int | None = None

    def narrow(self, histogram: list[Row], shard_bytes: float) -> None:
        """Narrow the key range to the median's bin, and split at its nearer edge if that is within tolerance."""
        *leading_bins, median_bin = sorted(histogram, key=lambda bin_row: bin_row.low)
        for bin_row in leading_bins:
            if self.missing < bin_row.bytes:
                median_bin = bin_row
                break
            self.missing -= bin_row.bytes
        self.low, self.high = median_bin.low, median_bin.high
        is_single_text = self.low >> _ID_BITS == self.high >> _ID_BITS
        error = min(self.missing, median_bin.bytes - self.missing) / shard_bytes
        if self.low == self.high or error <= (
            COPIES_TOLERANCE if is_single_text else TOLERANCE
        ):
            self.cut = (
                self.low if 2 * self.missing <= median_bin.bytes else self.high + 1
            )


def categorical_dimension(value: str | Column) -> Column:
    """Hash a categorical column to a numeric dimension, so that equal values share an arbitrary coordinate."""
    return F.xxhash64(value).cast("double")


def add_size_and_checksum(documents: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of ``text`` plus a separator) and ``text_crc32``. Null text is treated as empty."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return documents.withColumns(
        {"size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text)}
    )


def assign_shards(
    sized_df: DataFrame,
    dimensions: Sequence[Column],
    shards: int | None = None,
    target_bytes: int = 256 << 20,
) -> DataFrame:
    """Add ``shard`` and ``slot`` to the output of ``add_size_and_checksum``.

    Slots are contiguous from 0 within each shard, in a deterministic pseudo-random order. Nodes are split until they
    hold about ``target_bytes`` or less, or into exactly ``shards`` leaves. ``dimensions`` must be numeric, and a
    node's width is relative to the global range; null, NaN and infinity are treated as 0.

    Ties are broken by text and then by ``doc_id``, so hot values are spread across shards. Duplicate texts with the
    same coordinates stay together unless that skews a split by more than ``COPIES_TOLERANCE``. Rows with the same
    coordinates, text and id share a shard. With fewer rows than shards, some shards are empty. The result does not
    depend on the order or partitioning of the input, which is materialised once with all its columns.
    """
    point_col = unique_column_name(sized_df, "shard_point")
    split_col = unique_column_name(sized_df, "shard_split")
    coordinates = F.array(
        *(_finite_or_zero(dimension.cast("double")) for dimension in dimensions)
    )
    df = cut_lineage(
        sized_df.withColumn(point_col, coordinates).drop("shard", "slot")
    ).withColumn("shard", F.lit(0))
    boxes = _compute_bounding_boxes(df, point_col, len(dimensions))
    if not boxes:
        return df.drop(point_col).withColumn("slot", F.lit(0).cast("long"))

    root_box = boxes[0]
    shards = shards or math.ceil(root_box.bytes / target_bytes)
    level = [_Node(0, shards)] if shards > 1 else []
    while level:
        splits = {
            node.first: _split_widest_axis(node, boxes[node.first], root_box)
            for node in level
            if node.first in boxes
        }
        _find_medians(df, point_col, splits, root_box.bytes / shards)
        right_shard = F.when(
            _split_key(point_col, F.col(split_col)) >= F.col(split_col)["cut"],
            F.col(split_col)["right"],
        )
        df = (
            df.withColumn(split_col, _lookup_node_split(splits))
            .withColumn("shard", F.coalesce(right_shard, "shard"))
            .drop(split_col)
        )
        level = [
            child
            for node in level
            if node.first in splits
            for child in node.halves()
            if child.shards > 1
        ]
        boxes = _compute_bounding_boxes(df, point_col, len(dimensions)) if level else {}
    return _with_slots(
        df.drop(point_col),
        max(_LEAST_SLOT_GROUPS, math.ceil(root_box.rows / shards / _SLOT_ROWS)),
    )


def _finite_or_zero(value: Column) -> Column:
    return F.when(F.abs(value) < math.inf, value).otherwise(0.0)


def _compute_bounding_boxes(
    df: DataFrame, point_col: str, num_dimensions: int
) -> dict[int, Row]:
    """Collect each node's row count, total bytes and bounding box."""
    coordinates = [F.col(point_col)[axis] for axis in range(num_dimensions)]
    boxes_df = df.groupBy("shard").agg(
        F.count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        F.array(*map(F.min, coordinates)).alias("origins"),
        F.array(*(F.max(value) - F.min(value) for value in coordinates)).alias(
            "widths"
        ),
    )
    return {box.shard: box for box in boxes_df.collect()}


def _split_widest_axis(node: _Node, box: Row, root_box: Row) -> _Split:
    relative_widths = [
        width / root_width if root_width else 0
        for width, root_width in zip(box.widths, root_box.widths)
    ]
    axis = relative_widths.index(max(relative_widths))
    left, right = node.halves()
    return _Split(
        right.first,
        axis,
        box.origins[axis],
        box.widths[axis] or 1.0,
        box.bytes * left.shards / node.shards,
    )


def _find_medians(
    df: DataFrame, point_col: str, splits: dict[int, _Split], shard_bytes: float
) -> None:
    while pending := {
        node: split for node, split in splits.items() if split.cut is None
    }:
        num_bins = max(_LEAST_BINS, _HISTOGRAM_CELLS // len(pending))
        with_split_df = df.select(
            "shard",
            "size",
            "text_crc32",
            "doc_id",
            point_col,
            _lookup_node_split(pending).alias("split"),
        )
        keyed_df = with_split_df.select(
            "shard",
            "size",
            "split.low",
            "split.high",
            _split_key(point_col, F.col("split")).alias("key"),
        )
        # Out-of-range keys get a null bin: a filter would be pushed down through all earlier levels, growing at each.
        bin_index = F.expr(
            f"CASE WHEN key >= low AND key <= high THEN (key - low) DIV ((high - low) DIV {num_bins} + 1) END"
        )
        bins_df = keyed_df.groupBy("shard", bin_index.alias("bin")).agg(
            F.sum("size").alias("bytes"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
        )
        histograms = defaultdict(list)
        for bin_row in bins_df.collect():
            if bin_row.bin is not None:
                histograms[bin_row.shard].append(bin_row)
        for node, split in pending.items():
            split.narrow(histograms[node], shard_bytes)


def _lookup_node_split(splits: dict[int, _Split]) -> Column:
    """Look up the split for a row's node (null if none) in an array that the optimizer constant-folds."""
    lookup_table = [
        vars(splits[node]) if node in splits else None
        for node in range(max(splits, default=0) + 1)
    ]
    fields = "right: int, axis: int, origin: double, width: double, low: long, high: long, cut: long"
    return F.get(
        F.from_json(F.lit(json.dumps(lookup_table)), f"array<struct<{fields}>>"),
        "shard",
    )


def _split_key(point_col: str, split: Column) -> Column:
    normalised = (F.get(point_col, split["axis"]) - split["origin"]) / split["width"]
    coordinate = F.floor(normalised * ((1 << _COORDINATE_BITS) - 1))
    text_hash = F.shiftrightunsigned(F.xxhash64("text_crc32", "size"), 64 - _TEXT_BITS)
    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _ID_BITS)
    return (
        F.shiftleft(F.shiftleft(coordinate, _TEXT_BITS) + text_hash, _ID_BITS) + id_hash
    )


def _with_slots(df: DataFrame, num_buckets: int) -> DataFrame:
    """Assign slots per shard by numbering rows within hash buckets in parallel and adding each bucket's offset."""
    bucket_col = unique_column_name(df, "slot_group")
    offset_col = unique_column_name(df, "slots_before")
    row_hash = F.xxhash64("doc_id", "text_crc32", "size")
    bucketed_df = df.withColumn(bucket_col, F.pmod(row_hash, F.lit(num_buckets)))
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(bucket_col))
    counts_df = bucketed_df.groupBy("shard", bucket_col).count()
    offsets_df = cut_lineage(
        counts_df.select(
            "shard", bucket_col, (running_count - F.col("count")).alias(offset_col)
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", bucket_col).orderBy(row_hash, "doc_id")
    )
    joined_df = lookup_join(bucketed_df, offsets_df, ["shard", bucket_col])
    return joined_df.withColumn("slot", F.col(offset_col) + row_number - 1).drop(
        bucket_col, offset_col
    )
