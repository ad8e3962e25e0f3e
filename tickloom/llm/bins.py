"""Bin packing within one task: best-fit decreasing, and lower bounds from dual feasible functions."""

from bisect import bisect_left, insort

import numpy as np

_DUAL_FEASIBLE_STEPS = range(1, 21)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and offset in that bin. Ties in length are placed in input order."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = {}
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit = bisect_left(residuals, length)
        if best_fit == len(residuals):
            bin_id = n_bins
            residual = capacity
            n_bins = n_bins + 1
        else:
            residual = residuals[best_fit]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del bins_by_residual[residual], residuals[best_fit]
        bins[item], offsets[item] = bin_id, capacity - residual
        if residual - length not in bins_by_residual:
            insort(residuals, residual - length)
        bins_by_residual.setdefault(residual - length, []).append(bin_id)
    return bins, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function rescales lengths so that items that fit in one bin still do; the rescaled volume,
    rounded up, is then a bound. This is the best over two families from Fekete and Schepers, "New classes of fast
    lower bounds for bin packing problems" (2001), and their compositions: drop the items below a threshold and
    round those that leave less free space than the threshold up to a full bin; then, optionally, round down with
    a step function.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    full_bins = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def compute_best_bound(rescaled: np.ndarray, rescaled_capacity: int) -> int:
        cumulative_volume = np.concatenate([[0], np.cumsum(counts * rescaled)])
        medium_item_volume = (
            cumulative_volume[capacity - thresholds + 1] - cumulative_volume[thresholds]
        )
        return int(
            (
                full_bins
                + (medium_item_volume + rescaled_capacity - 1) // rescaled_capacity
            ).max()
        )

    bound = compute_best_bound(sizes, capacity)
    for steps in _DUAL_FEASIBLE_STEPS:
        level, remainder = np.divmod(sizes * (steps + 1), capacity)
        bound = max(
            bound,
            compute_best_bound(
                np.where(remainder, level * capacity, sizes * steps), steps * capacity
            ),
        )
    return bound
