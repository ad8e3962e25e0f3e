"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from tickloom.llm import ragged
from tickloom.llm.words import GOLDEN_RATIO, Words, mix64, generate_seeds

EMPTY = np.uint64(2**64 - 1)
_VALUE_BITS = 48


def build_shingle_sets(
    texts: Sequence[bytes], shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, along with the per-text offsets.

    A text with fewer than ``shingle_size`` words yields one shingle of all its words, or none if it has no words.
    """
    words = Words(texts)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], shingle_size), 0)
    window_hashes = sum(
        padded[i : i - shingle_size] * (seed | np.uint64(1))
        for i, seed in enumerate(generate_seeds(shingle_size))
    )
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    shingles = mix64(
        window_hashes[
            ragged.ranges(
                words.bounds[:-1] + shingle_size * np.arange(len(texts)), counts
            )
        ]
    )

    offsets = ragged.sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 128-bit fingerprint per set, as two 64-bit columns, for detecting identical sets."""
    return np.column_stack(
        [
            ragged.segment_sums(shingles, offsets),
            ragged.segment_sums(mix64(shingles + GOLDEN_RATIO), offsets),
        ]
    )


def compute_similarity_sketches(
    shingles: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute one sketch per set. Two sketches match in a bin with probability equal to the sets' Jaccard similarity.

    In each of ``num_bins`` rounds, every element is hashed to a bin and a value, and each bin keeps the minimum
    value from the earliest round that hit it. Another ``num_bins`` rounds target one bin each, so none stays empty.
    A set exits early once its bins are full, after about ``num_bins * log(num_bins) + len(set)`` updates instead of
    ``num_bins * len(set)``. The number of matching bins obeys the same Chernoff bounds as for independent hashes.
    """
    counts = np.diff(offsets)
    sketches = np.full((len(counts), num_bins), EMPTY)
    active_sets = np.flatnonzero(counts)
    row_offsets = ragged.parent_indices(counts) * num_bins
    for round_index, seed in enumerate(generate_seeds(2 * num_bins)):
        if not len(active_sets):
            break
        hashes = mix64(shingles ^ seed)
        bins = (
            ((hashes & np.uint64(0xFFFFFF)).view(np.int64) * num_bins) >> 24
            if round_index < num_bins
            else round_index - num_bins
        )
        values = hashes >> np.uint64(64 - _VALUE_BITS) | np.uint64(
            round_index << _VALUE_BITS
        )
        np.minimum.at(sketches.reshape(-1), row_offsets + bins, values)

        has_empty_bins = sketches[active_sets].max(axis=1) == EMPTY
        if not has_empty_bins.all():
            element_mask = np.repeat(has_empty_bins, counts[active_sets])
            active_sets = active_sets[has_empty_bins]
            shingles = shingles[element_mask]
            row_offsets = row_offsets[element_mask]
    return sketches


def compute_band_keys(sketches: np.ndarray, band_size: int) -> np.ndarray:
    """Compute one LSH key per band of ``band_size`` bins in each sketch. Bands are hashed independently."""
    num_sketches, num_bins = sketches.shape
    return (
        mix64(sketches + generate_seeds(num_bins))
        .reshape(num_sketches, num_bins // band_size, band_size)
        .sum(axis=2)
        .view(np.int64)
    )
