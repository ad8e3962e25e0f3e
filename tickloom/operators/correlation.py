"""Correlations of one-minute returns between trading pairs.

A self-join on minute would emit one row per combination of pairs per minute. Instead, pairs are
hashed into buckets, and each task multiplies the return matrices of two buckets for one day (a tile).
This bounds the task size and emits at most one row per combination of pairs per day.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY_MS, MINUTE_MS, utc_date
from tickloom.functions.moments import weighted_comoment
from tickloom.operators.blocks import BLOCK, with_time_frames
from tickloom.operators.candles import get_final_minute_candles
from tickloom.operators.components import find_component_roots
from tickloom.session import cut_lineage

MIN_COMMON_MINUTES = 14
LINK_CORRELATION = 0.7
PAIRS_PER_BUCKET = 512

_MOMENTS = ("n", "mean_a", "mean_b", "squares_a", "squares_b", "products")
_RECOMPUTE_BATCH_SIZE = 2048

# Pickle the matrix helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_daily_returns(candles: DataFrame) -> DataFrame:
    """Collect one-minute returns into ``minutes`` and ``returns`` arrays, with one row per pair and ``day``.

    A return is only computed when the pair has a candle exactly one minute earlier.
    """

    def compute_return(window: WindowSpec) -> dict[str, Column]:
        return {
            "change": F.col("close")
            / F.max("close").over(window.rangeBetween(-MINUTE_MS, -MINUTE_MS))
            - 1
        }

    closes_df = get_final_minute_candles(candles).select("par", "open_time", "close")
    return (
        with_time_frames(
            closes_df, ["par"], "open_time", compute_return, DAY_MS, behind=MINUTE_MS
        )
        .where(F.col("change").isNotNull())
        .groupBy("par", F.col(BLOCK).alias("day"))
        .agg(F.collect_list(F.struct("open_time", "change")).alias("points"))
        .select(
            "par",
            "day",
            F.col("points.open_time").alias("minutes"),
            F.col("points.change").alias("returns"),
        )
    )


def compute_return_correlations(
    candles: DataFrame,
    min_minutes: int = MIN_COMMON_MINUTES,
    bundle_size: int = PAIRS_PER_BUCKET,
) -> DataFrame:
    """Compute the Pearson correlation between every two pairs over the minutes in which both have a return."""

    def compute_daily_moments(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        return _tile_moments(tile, key[1], key[2])

    def merge_comoments(name: str, x: str, y: str) -> Column:
        return F.sum(name) + weighted_comoment("n", f"mean_{x}", f"mean_{y}")

    def compute_centred_norm(side: str) -> Column:
        has_variance = (F.sum(f"squares_{side}") > 0) | (
            F.min(f"mean_{side}") < F.max(f"mean_{side}")
        )
        return F.when(
            has_variance, F.sqrt(merge_comoments(f"squares_{side}", side, side))
        )

    schema = "par_a string, par_b string, " + ", ".join(
        f"{name} double" for name in _MOMENTS
    )
    correlation = F.try_divide(
        merge_comoments("products", "a", "b"),
        compute_centred_norm("a") * compute_centred_norm("b"),
    )
    return (
        _group_into_tiles(cut_lineage(compute_daily_returns(candles)), bundle_size)
        .applyInPandas(compute_daily_moments, schema)
        .groupBy("par_a", "par_b")
        .agg(
            F.sum("n").cast("long").alias("num_minutes"),
            correlation.alias("correlation"),
        )
        .where(F.col("num_minutes") >= min_minutes)
    )


def find_correlated_groups(
    candles: DataFrame,
    threshold: float = LINK_CORRELATION,
    min_minutes: int = MIN_COMMON_MINUTES,
    bundle_size: int = PAIRS_PER_BUCKET,
) -> DataFrame:
    """Find each day's connected components of pairs, where an edge is a correlation of at least ``threshold``.

    Each group is identified by its minimum pair name. A pair with no edges forms a singleton group.
    """

    def compute_daily_edges(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        moments = _tile_moments(tile, key[1], key[2])
        moments = moments[
            (moments.n >= min_minutes)
            & (moments.squares_a > 0)
            & (moments.squares_b > 0)
        ]
        correlation = moments.products / np.sqrt(moments.squares_a * moments.squares_b)
        return _build_spanning_forest(
            moments[correlation.round(6) >= threshold]
        ).assign(day=key[0])

    returns_df = cut_lineage(compute_daily_returns(candles))
    edges_df = _group_into_tiles(returns_df, bundle_size).applyInPandas(
        compute_daily_edges, "day long, node string, parent string"
    )
    roots_df = find_component_roots(edges_df, ["day"]).withColumnsRenamed(
        {"node": "par", "parent": "group_par"}
    )
    sizes_df = roots_df.groupBy("day", "group_par").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        returns_df.join(roots_df, ["day", "par"], "left")
        .withColumn("group_par", F.coalesce("group_par", "par"))
        .join(sizes_df, ["day", "group_par"], "left")
        .fillna(1, ["group_size"])
        .select(utc_date("day").alias("fecha"), "par", "group_par", "group_size")
    )


def _group_into_tiles(returns_df: DataFrame, bundle_size: int) -> GroupedData:
    """Group the returns by day and by each combination of two buckets, including a bucket with itself."""
    num_pairs = returns_df.select(F.approx_count_distinct("par")).first()[0]
    num_buckets = max(1, math.ceil(num_pairs / bundle_size))
    return (
        returns_df.withColumn("bundle", F.pmod(F.xxhash64("par"), F.lit(num_buckets)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))))
        .withColumns(
            {
                "lower": F.least("bundle", "other"),
                "upper": F.greatest("bundle", "other"),
            }
        )
        .groupBy("day", "lower", "upper")
    )


def _tile_moments(
    tile: pd.DataFrame, lower_bucket: int, upper_bucket: int
) -> pd.DataFrame:
    """Compute ``_MOMENTS`` for every two pairs, one from each bucket, that share at least one minute."""
    bucket_pdfs = [
        tile[tile.bundle == bucket] for bucket in (lower_bucket, upper_bucket)
    ]
    minutes, counts = np.unique(
        np.concatenate(tile.minutes.to_list()), return_counts=True
    )
    moments = _pairwise_moments(
        *(
            _build_returns_matrix(bucket_pdf, minutes[counts > 1])
            for bucket_pdf in bucket_pdfs
        )
    )
    rows, columns = np.nonzero(
        np.triu(moments[0], 1) if lower_bucket == upper_bucket else moments[0]
    )
    a = bucket_pdfs[0].par.to_numpy()[rows]
    b = bucket_pdfs[1].par.to_numpy()[columns]
    is_ordered = a < b
    swapped_moments = moments[[0, 2, 1, 4, 3, 5]]
    values = np.where(
        is_ordered, moments[:, rows, columns], swapped_moments[:, rows, columns]
    )
    pair_names = {
        "par_a": np.where(is_ordered, a, b),
        "par_b": np.where(is_ordered, b, a),
    }
    return pd.DataFrame(pair_names | dict(zip(_MOMENTS, values)))


def _build_returns_matrix(bucket_pdf: pd.DataFrame, minutes: np.ndarray) -> np.ndarray:
    """Build a pair-by-minute matrix of returns, with NaN for missing values."""
    matrix = np.full((len(bucket_pdf), max(len(minutes), 1)), np.nan)
    for row, (pair_minutes, returns) in enumerate(
        zip(bucket_pdf.minutes, bucket_pdf.returns)
    ):
        is_shared = np.isin(pair_minutes, minutes, assume_unique=True)
        matrix[row, np.searchsorted(minutes, pair_minutes[is_shared])] = returns[
            is_shared
        ]
    return matrix


def _shift_by_first_value(
    values: np.ndarray, valid_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row minus its first valid value, along with those offsets. Constant rows become exact zeros."""
    offset = np.take_along_axis(values, valid_mask.argmax(axis=1)[:, None], axis=1)
    return np.where(valid_mask, values - offset, 0.0), offset


def _moments_from_sums(
    offset_a: np.ndarray, offset_b: np.ndarray, sums: list[np.ndarray]
) -> np.ndarray:
    n, a, b, aa, bb, ab = sums
    mean_a = a / np.maximum(n, 1)
    mean_b = b / np.maximum(n, 1)
    return np.stack(
        [
            n,
            offset_a + mean_a,
            offset_b + mean_b,
            aa - a * mean_a,
            bb - b * mean_b,
            ab - a * mean_b,
        ]
    )


def _pairwise_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``_MOMENTS`` for each row of ``left`` with each row of ``right``, over their shared non-NaN columns.

    When the shared minutes vary far less than the whole day, the matrix products suffer catastrophic cancellation.
    Those cells are recomputed directly to distinguish zero variance from low variance.
    """
    valid_a = ~np.isnan(left)
    valid_b = ~np.isnan(right)
    (a, offset_a), (b, offset_b) = _shift_by_first_value(
        left, valid_a
    ), _shift_by_first_value(right, valid_b)
    mask_a = valid_a.astype(float)
    mask_b = valid_b.astype(float)
    sums = [
        x @ y.T
        for x, y in (
            (mask_a, mask_b),
            (a, mask_b),
            (mask_a, b),
            (a * a, mask_b),
            (mask_a, b * b),
            (a, b),
        )
    ]
    moments = _moments_from_sums(offset_a, offset_b.T, sums)

    unstable_cells = np.argwhere(
        (moments[3] < 1e-4 * sums[3]) | (moments[4] < 1e-4 * sums[4])
    )
    for start in range(0, len(unstable_cells), _RECOMPUTE_BATCH_SIZE):
        rows, columns = unstable_cells[start : start + _RECOMPUTE_BATCH_SIZE].T
        both_valid = valid_a[rows] & valid_b[columns]
        (a, offset_a), (b, offset_b) = _shift_by_first_value(
            left[rows], both_valid
        ), _shift_by_first_value(right[columns], both_valid)
        sums = [term.sum(axis=1) for term in (both_valid, a, b, a * a, b * b, a * b)]
        moments[:, rows, columns] = _moments_from_sums(
            offset_a[:, 0], offset_b[:, 0], sums
        )
    return moments


def _build_spanning_forest(edges: pd.DataFrame) -> pd.DataFrame:
    """Reduce to at most one edge per pair, preserving components, so output stays small in a market-wide move."""
    endpoints, names = pd.factorize(
        np.concatenate([edges.par_a, edges.par_b]), sort=True
    )
    neighbours = np.roll(endpoints, len(edges))
    root = np.arange(len(names))
    while (root[endpoints] != root[neighbours]).any():
        np.minimum.at(root, endpoints, root[neighbours])
        root = root[root]
    return pd.DataFrame({"node": names, "parent": names[root]})[
        root != np.arange(len(names))
    ]
