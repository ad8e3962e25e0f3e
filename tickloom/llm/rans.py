"""Static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol ``i`` of a block belongs to lane ``i % LANES``. Each lane has a 64-bit state, and all lanes of a block share
one stream of 32-bit words. Blocks depend only on the frequency table, so encoding and decoding are vectorised
across blocks.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from tickloom.llm import ragged

LANES = 32
PRECISION = 20
_TOTAL = 1 << PRECISION
_STATE_LOWER_BOUND = np.uint64(1 << 31)
_STATE_BYTES = 8 * LANES


class CorruptTokensError(ValueError):
    """Raised when stored token ids fail an integrity check."""


class FrequencyTable:
    """Symbol frequencies, quantised to a total of ``2 ** PRECISION`` slots."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalise the counts, giving every observed symbol at least one slot."""
        remaining_slots = _TOTAL - np.count_nonzero(counts)
        if remaining_slots < 0:
            raise ValueError(f"more than {_TOTAL} different symbols")
        frequencies = counts * remaining_slots // counts.sum() + (counts > 0)
        frequencies[counts.argmax()] += _TOTAL - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def slot_symbols(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))


def encode(blocks: np.ndarray, table: FrequencyTable) -> list[bytes]:
    """Encode each row as its final lane states, followed by the emitted words in decoding order."""
    num_blocks, size = blocks.shape
    padded = np.pad(
        blocks, ((0, 0), (0, -size % LANES)), constant_values=table.frequencies.argmax()
    )
    symbols = padded.reshape(num_blocks, -1, LANES)
    states = np.full((num_blocks, LANES), _STATE_LOWER_BOUND)
    words = np.empty(symbols.shape, "<u4")
    emitted = np.empty(symbols.shape, bool)
    for step in reversed(range(symbols.shape[1])):
        symbol = symbols[:, step].astype(np.intp)
        frequency = table.frequencies.take(symbol)
        emitted[:, step] = needs_renorm = states >= frequency << np.uint64(
            63 - PRECISION
        )
        words[:, step] = states
        quotient, remainder = np.divmod(
            states >> needs_renorm * np.uint64(32), frequency
        )
        states = (
            (quotient << np.uint64(PRECISION))
            + remainder
            + table.first_slots.take(symbol)
        )
    return [
        states[block].astype("<u8").tobytes() + words[block][emitted[block]].tobytes()
        for block in range(num_blocks)
    ]


def decode(payloads: Sequence[bytes], size: int, table: FrequencyTable) -> np.ndarray:
    """Decode each payload into a row of ``size`` symbols. Every lane must end in the encoder's initial state."""
    states = np.array([np.frombuffer(payload, "<u8", LANES) for payload in payloads])
    words = np.frombuffer(
        b"".join([*(payload[_STATE_BYTES:] for payload in payloads), bytes(4)]), "<u4"
    )
    offsets = ragged.sizes_to_offsets(
        [(len(payload) - _STATE_BYTES) // 4 for payload in payloads]
    )
    cursors = offsets[:-1].copy()
    symbols = np.empty((len(payloads), -(-size // LANES), LANES), "<u4")
    for step in range(symbols.shape[1]):
        slot = states & np.uint64(_TOTAL - 1)
        symbols[:, step] = symbol = table.slot_symbols.take(slot.view(np.int64)).astype(
            np.intp
        )
        states = (
            table.frequencies.take(symbol) * (states >> np.uint64(PRECISION)) + slot
        )
        states -= table.first_slots.take(symbol)

        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        words_to_read = np.bincount(renorm_lanes // LANES, minlength=len(payloads))
        next_words = words.take(ragged.ranges(cursors, words_to_read), mode="clip")
        states.put(
            renorm_lanes, states.take(renorm_lanes) << np.uint64(32) | next_words
        )
        cursors += words_to_read
    if (states != _STATE_LOWER_BOUND).any() or (cursors != offsets[1:]).any():
        raise CorruptTokensError("a block does not decode to its initial state")
    return symbols.reshape(len(payloads), -1)[:, :size]
