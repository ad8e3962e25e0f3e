"""Document features for the quality classifier: hashed words, structural statistics and hashed metadata."""

from collections.abc import Sequence

import numpy as np

from tickloom.llm import ragged
from tickloom.llm.factorisation import SparseRows
from tickloom.llm.words import Words

WORD_BITS = 18
METADATA_BUCKETS = 1 << 12

# Byte classes: uppercase letters, digits, sentence punctuation, other ASCII punctuation, UTF-8 lead bytes.
_CHAR_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".,;:?",
    b"!\"#$%&'()*+-/<=>@[\\]^_`{|}~",
    bytes(range(0xC0, 0x100)),
)
_UNCLASSIFIED_BYTES = bytes(set(range(256)).difference(*_CHAR_CLASSES))
_CHAR_CLASS_TABLE = bytes.maketrans(
    b"".join(_CHAR_CLASSES),
    bytes(i for i, chars in enumerate(_CHAR_CLASSES) for _ in chars),
)
_NUM_STATISTICS = len(_CHAR_CLASSES) + 7
NUM_FEATURES = (1 << WORD_BITS) + _NUM_STATISTICS + METADATA_BUCKETS


def extract_text_features(
    texts: Sequence[bytes], metadata: Sequence[np.ndarray]
) -> SparseRows:
    """Return one sparse feature row per text.

    ``metadata`` holds one array of hashes per attribute. The only non-zero text feature of an empty text is the
    bias term.
    """
    words = Words(texts)
    buckets = (words.hashes() >> np.uint64(64 - WORD_BITS)).view(np.int64)
    keys, counts = np.unique(
        ragged.parent_indices(words.counts) << WORD_BITS | buckets, return_counts=True
    )
    doc_indices = keys >> WORD_BITS
    offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    term_freqs = counts / words.counts[doc_indices]

    statistics = _compute_text_statistics(texts, words, term_freqs, offsets)
    stat_indices = np.broadcast_to(np.arange(_NUM_STATISTICS), statistics.shape)
    dense_indices = np.column_stack(
        [
            stat_indices,
            *(_NUM_STATISTICS + hashes % METADATA_BUCKETS for hashes in metadata),
        ]
    )
    dense_values = np.column_stack([statistics, np.ones((len(texts), len(metadata)))])

    # The square roots of the term frequencies have unit L2 norm regardless of text length.
    row_ends = np.repeat(offsets[1:], dense_values.shape[1])
    return SparseRows(
        np.insert(
            (keys % (1 << WORD_BITS)).astype(np.int32),
            row_ends,
            dense_indices.ravel() + (1 << WORD_BITS),
        ),
        np.insert(
            np.sqrt(term_freqs).astype(np.float32), row_ends, dense_values.ravel()
        ),
        offsets + np.arange(len(offsets)) * dense_values.shape[1],
    )


def _compute_text_statistics(
    texts: Sequence[bytes], words: Words, term_freqs: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a bias term and structural statistics for each text, scaled by fixed factors to roughly unit range."""
    counts = np.array([_count_lines_and_chars(text) for text in texts], float).reshape(
        len(texts), len(_CHAR_CLASSES) + 3
    )
    n_bytes, n_lines, n_distinct_lines = np.maximum(counts[:, :3], 1).T
    n_words = np.maximum(words.counts, 1)
    entropy = -ragged.segment_sums(term_freqs * np.log(term_freqs), offsets)
    return np.column_stack(
        [
            np.ones(len(texts)),
            np.log(n_words) / 4,
            np.log(
                np.maximum(
                    ragged.segment_sums(words.ends - words.starts, words.bounds), 1
                )
                / n_words
            ),
            np.log1p(words.counts / n_lines) / 4,
            2 * (1 - n_distinct_lines / n_lines),
            2 * (words.counts - np.diff(offsets)) / n_words,
            4 * (np.log(n_words) - entropy) / np.log1p(n_words),
            4 * np.sqrt(counts[:, 3:] / n_bytes[:, None]),
        ]
    )


def _count_lines_and_chars(text: bytes) -> tuple[int, ...]:
    lines = list(filter(None, text.split(b"\n")))
    class_ids = text.translate(_CHAR_CLASS_TABLE, _UNCLASSIFIED_BYTES)
    return (
        len(text),
        len(lines),
        len(set(lines)),
        *map(class_ids.count, range(len(_CHAR_CLASSES))),
    )
