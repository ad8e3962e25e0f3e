"""Vectorised word splitting and hashing for batches of UTF-8 texts."""

from collections.abc import Sequence

import numpy as np

from tickloom.llm import ragged

SPACE = 0x20
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _build_normalization_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps ``separators`` to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


WHITESPACE_TABLE = _build_normalization_table(b"\t\n\x0b\x0c\r")
PUNCTUATION_TABLE = _build_normalization_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 that maps similar inputs to dissimilar outputs."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def generate_seeds(count: int) -> np.ndarray:
    """Generate ``count`` deterministic pseudorandom 64-bit seeds."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO)


class Words:
    """A batch of texts split into words.

    ``data`` holds the normalised texts, with text ``i`` starting at ``origins[i]``. Word ``j`` is
    ``data[starts[j]:ends[j]]``, and text ``i`` contains the words at indices ``[bounds[i], bounds[i + 1])``.
    """

    def __init__(
        self, texts: Sequence[bytes], normalization_table: bytes = WHITESPACE_TABLE
    ):
        self.data = np.frombuffer(
            b" ".join([b"", *texts, b" " * 8]).translate(normalization_table), np.uint8
        )
        self.origins = ragged.sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        is_word_byte = self.data != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over the whole word in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        hashes = (
            mix64(uint64_view[self.starts] & _LOW_BYTES[np.minimum(sizes, 8)])
            + sizes.view(np.uint64) * GOLDEN_RATIO
        )

        long_word_indices = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, n_extra_chunks)
        offsets = 8 * ragged.ranges(1, n_extra_chunks)
        chunks = (
            uint64_view[self.starts[word_indices] + offsets]
            & _LOW_BYTES[np.minimum(sizes[word_indices] - offsets, 8)]
        )
        chunk_hashes = mix64(mix64(chunks) + offsets.view(np.uint64) * GOLDEN_RATIO)
        hashes[long_word_indices] += ragged.segment_sums(
            chunk_hashes, ragged.sizes_to_offsets(n_extra_chunks)
        )
        return hashes
