"""Tokenise text with a ``tokenizers`` file, calling the library only for fragments missing from a per-worker cache.

A byte-pair tokenizer never merges across pre-token boundaries, and most fragments between these boundaries
(a word with its leading space, a comma) repeat. Caching them gives the same token ids at a fraction of the cost.
"""

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickloom.llm import ragged
from tickloom.llm.tasks import prepare_workers

TOKEN_ID = np.dtype("<u4")
TOKENIZE_BYTES = 2 << 20
MEMORY_BYTES = 16 << 20
MAX_DEFINITION_BYTES = 64 << 20
_FRAGMENTS_PER_CALL = 256
_SEPARATOR = b" ~"

# The published split pattern for vocabularies with end-of-word suffixes. Like the byte-level pattern, it splits at
# every position marked by _safe_split_mask.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPLITTABLE_PRE_TOKENIZERS = [
    _BYTE_LEVEL | {"use_regex": True},
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
    },
]
_SPLITTABLE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class DocumentTokenizer:
    """A broadcast tokenizer definition and its end-of-document id, for use in Spark tasks."""

    definition: Broadcast
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "DocumentTokenizer":
        """Read a ``tokenizers`` JSON file on the driver and broadcast it, so executors need no local copy."""
        if os.path.getsize(path) > MAX_DEFINITION_BYTES:
            raise ValueError(f"{path} is too large to be a tokenizer")
        prepare_workers(spark)
        return cls(
            spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8")), end_id
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        ids, offsets = _get_cached_encoder(self.definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class FragmentEncoder:
    """Caching encoder that produces the same token ids as ``encode(text, add_special_tokens=False)``.

    A text is encoded without splitting if it contains an added token, or if the tokenizer may merge across
    fragment boundaries. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def __init__(self, definition: str, memory_bytes: int = MEMORY_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._cuttable = _is_splittable(json.loads(definition))
        self._separator_ids = self._encode_each([_SEPARATOR]).values.to_numpy()
        self._memory_bytes = memory_bytes
        self._fragments = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = ragged.sizes_to_offsets([len(text) for text in texts])
        is_boundary = _safe_split_mask(data)
        for i, text in enumerate(texts):
            if not self._cuttable or any(token in text for token in self._added):
                is_boundary[text_offsets[i] : text_offsets[i + 1]] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        fragments = ragged.to_binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        pa.default_memory_pool().release_unused()
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ].astype(np.int64)

    def _ids_of(self, unique_fragments: pa.Array) -> pa.Array:
        if self._fragments.nbytes + self._ids.nbytes > self._memory_bytes:
            self._forget_rare_half()
        input_indices = (
            pc.index_in(self._fragments, value_set=unique_fragments)
            .fill_null(-1)
            .to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        self._uses[cache_hits] += 1

        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._fragments) + np.arange(
            len(cache_misses)
        )
        new_fragments = unique_fragments.take(cache_misses)
        self._ids = pa.concat_arrays([self._ids, self._encode_new(new_fragments)])
        self._fragments = pa.concat_arrays([self._fragments, new_fragments])
        self._uses = np.concatenate([self._uses, np.ones(len(new_fragments), np.int32)])
        return self._ids.take(cache_indices)

    def _encode_new(self, fragments: pa.Array) -> pa.Array:
        """Encode uncached fragments, joining those that cannot merge with the separator to reduce per-call overhead."""
        sizes = pc.binary_length(fragments).to_numpy()
        ends = np.cumsum(sizes + len(_SEPARATOR))
        is_boundary = _safe_split_mask(
            np.frombuffer(b"".join([_SEPARATOR, *_join_fragments(fragments)]), np.uint8)
        )
        is_joinable = is_boundary[ends] & is_boundary[ends - sizes] & self._cuttable
        is_joinable &= ~pc.match_substring(fragments, _SEPARATOR.strip()).to_numpy(
            zero_copy_only=False
        )

        joinable = fragments.filter(is_joinable)
        standalone = fragments.filter(~is_joinable)
        ids = pa.concat_arrays(
            [self._encode_joined(joinable), self._encode_each(standalone.to_pylist())]
        )
        return ids.take(
            np.argsort(np.argsort(~is_joinable, kind="stable"), kind="stable")
        )

    def _encode_joined(self, fragments: pa.Array) -> pa.Array:
        ids = self._encode_each(_join_fragments(fragments)).values.to_numpy()
        sep_indices = np.flatnonzero(np.isin(ids, self._separator_ids))
        if len(sep_indices) != len(fragments):
            return self._encode_each(fragments.to_pylist())
        return ragged.to_lists(
            np.delete(ids, sep_indices),
            np.append(0, sep_indices - np.arange(len(sep_indices))),
        )

    def _encode_each(self, texts: list[bytes]) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [
            np.array(encode([text.decode(errors="replace")])[0].ids, TOKEN_ID)
            for text in texts
        ]
        return ragged.to_lists(
            np.concatenate([np.zeros(0, TOKEN_ID), *ids]),
            ragged.sizes_to_offsets(list(map(len, ids))),
        )

    def _forget_rare_half(self) -> None:
        most_used = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._fragments, self._ids, self._uses = (
            self._fragments.take(most_used),
            self._ids.take(most_used),
            self._uses[most_used] // 2,
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> FragmentEncoder:
    """Return this Python worker's shared encoder, so its fragment cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return FragmentEncoder(definition)


def _join_fragments(fragments: pa.Array) -> list[bytes]:
    """Concatenate fragments in batches of up to ``_FRAGMENTS_PER_CALL``, with the separator after each fragment."""
    batch_offsets = np.append(
        np.arange(0, len(fragments), _FRAGMENTS_PER_CALL), len(fragments)
    )
    delimited = pc.binary_join_element_wise(fragments, _SEPARATOR, b"")
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(batch_offsets, pa.int32()), delimited), b""
    ).to_pylist()


def _is_splittable(definition: dict) -> bool:
    normalizer = definition["normalizer"]
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    return (
        definition["pre_tokenizer"] in _SPLITTABLE_PRE_TOKENIZERS
        and all(step in _SPLITTABLE_NORMALIZERS for step in steps)
        and not (
            steps and any(token["normalized"] for token in definition["added_tokens"])
        )
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed pre-token boundaries over all byte positions, including the end position.

    A boundary lies between an ASCII letter and a printable ASCII non-letter, and between a non-whitespace character
    and a space or line feed. Non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    is_letter = (padded | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_printable = (padded > 0x20) & (padded < 0x7F)
    after_multibyte = (
        (padded[2:-1] >= 0x80)
        & (padded[1:-2] != 0xC2)
        & (padded[:-3] - np.uint8(0xE1) > 2)
    )
    is_space_or_lf = (padded[3:] == 0x20) | (padded[3:] == 0x0A)
    return (is_space_or_lf & (is_printable[2:-1] | after_multibyte)) | (
        is_letter[2:-1] & is_printable[3:] & ~is_letter[3:]
    )
