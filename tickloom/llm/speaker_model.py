"""A hidden Markov model that assigns a speaker role to each line of a plain-text transcript.

There are two states per role: starting a turn and continuing it. A state emits independent features of a line: the
name in its speaker marker, the marker's style, whether it follows a blank line, its length and its last character.
"""

import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tickloom.llm import ragged

# Speaker names that transcripts commonly use for each role.
ROLE_ALIASES = {
    "user": ("user", "human", "customer", "client", "question", "q", "you", "me"),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "answer",
        "a",
        "response",
    ),
    "system": ("system", "instruction", "instructions", "context"),
    "tool": ("tool", "function", "observation"),
}
ROLES = tuple(ROLE_ALIASES)
STATES = 2 * len(ROLES)
_START_STATE = STATES

_NAME = r"([^\W\d_][\w.-]{0,23}(?: \w{1,16})?)"
_MARKER = re.compile(
    r"(?:\[\d\d?:\d\d(?::\d\d)?\] ?)?"
    rf"(?:{_NAME}:(?=\s|$)|\[{_NAME}\](?!\():?|#{{1,4}} ?{_NAME}(?::|$)|\*\*{_NAME}(?::\*\*|\*\*:)|<\|?{_NAME}\|?>) ?"
)
_CODE_FENCE = "```"

_NO_MARKER, _USUAL_STYLE, _OTHER_STYLE, _IN_CODE = range(4)
_AFTER_TEXT, _AFTER_BLANK = range(2)
_NAME_BUCKETS = 1 << 14
_LENGTH_CLASSES = 12
_ENDINGS = ".?:!"
_FEATURE_SIZES = (_NAME_BUCKETS, 4, 2, _LENGTH_CLASSES, len(_ENDINGS) + 1)
_FEATURE_BOUNDS = ragged.sizes_to_offsets(_FEATURE_SIZES)
_NUM_SYMBOLS = int(_FEATURE_BOUNDS[-1])
NUM_EVENTS = (STATES + 1) * STATES + STATES * _NUM_SYMBOLS


class Line(NamedTuple):
    """A non-blank line: its index among all lines (``number``), its marker length and its emitted symbols."""

    number: int
    marker_size: int
    symbols: tuple[int, ...]


def extract_observations(lines: Sequence[str]) -> list[Line]:
    """Extract features from each non-blank line. Speaker markers inside fenced code blocks are ignored."""
    fences = [index for index, line in enumerate(lines) if line.count(_CODE_FENCE) % 2]
    code_lines = {
        index
        for start, end in zip(fences[::2], fences[1::2])
        for index in range(start + 1, end + 1)
    }
    markers = {
        i: None if i in code_lines else _MARKER.match(line)
        for i, line in enumerate(lines)
        if line.strip()
    }
    style_counts = Counter(marker.lastindex for marker in markers.values() if marker)
    dominant_style = max(style_counts, key=style_counts.get, default=None)

    observations = []
    for index, marker in markers.items():
        name_bucket = 0
        style = _IN_CODE if index in code_lines else _NO_MARKER
        marker_size = 0
        if marker:
            name_bucket = _name_bucket(marker[marker.lastindex])
            marker_size = marker.end()
            style = _USUAL_STYLE if marker.lastindex == dominant_style else _OTHER_STYLE
        body = lines[index][marker_size:].strip()
        gap = _AFTER_TEXT if index - 1 in markers else _AFTER_BLANK
        length_bucket = min(len(body).bit_length(), _LENGTH_CLASSES - 1)
        observations.append(
            Line(
                index,
                marker_size,
                (
                    name_bucket,
                    style,
                    gap,
                    length_bucket,
                    _ENDINGS.find(body[-1:] or " ") + 1,
                ),
            )
        )
    return observations


def encode_state(role: str, starts_turn: bool) -> int:
    return 2 * ROLES.index(role) + (not starts_turn)


def role_of(state: int) -> tuple[str, bool]:
    """Return the state's role and whether it starts a turn."""
    return ROLES[state // 2], state % 2 == 0


def encode_events(lines: Sequence[Line], states: Sequence[int]) -> np.ndarray:
    """Encode the transitions and emissions of a labelled transcript as event ids below ``NUM_EVENTS``."""
    path = np.array(states, np.int64)
    transitions = np.append(_START_STATE, path)[:-1] * STATES + path
    emissions = (STATES + 1) * STATES + path[:, None] * _NUM_SYMBOLS + _symbols(lines)
    return np.concatenate([transitions, emissions.ravel()])


@dataclass(frozen=True)
class SpeakerModel:
    """HMM log probabilities: ``transitions`` (last row is the start state) and ``emissions`` (by symbol and state)."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray | None = None) -> "SpeakerModel":
        """Build a model from ``encode_events`` counts plus a weak prior, which alone handles common transcripts."""
        transition_counts, emission_counts = np.split(
            np.zeros(NUM_EVENTS) if counts is None else counts, [(STATES + 1) * STATES]
        )
        transitions = _prior_transitions() + transition_counts.reshape(
            STATES + 1, STATES
        )
        features = np.split(
            _prior_emissions() + emission_counts.reshape(STATES, _NUM_SYMBOLS),
            _FEATURE_BOUNDS[1:-1],
            axis=1,
        )
        return cls(
            _log_probabilities(transitions),
            np.hstack([_log_probabilities(feature) for feature in features]).T.copy(),
        )

    def line_scores(self, lines: Sequence[Line]) -> np.ndarray:
        """Return the emission log probability of each line in each state."""
        return self.emissions[_symbols(lines)].sum(axis=1)

    def viterbi(self, lines: Sequence[Line]) -> list[int]:
        """Return the most likely state sequence, breaking ties by lowest state id."""
        if not lines:
            return []
        emission_scores = self.line_scores(lines)
        transitions = self.transitions[:STATES]
        backpointers = np.zeros(emission_scores.shape, np.int8)
        best_scores = self.transitions[_START_STATE] + emission_scores[0]
        for step in range(1, len(lines)):
            candidate_scores = best_scores[:, None] + transitions
            backpointers[step] = candidate_scores.argmax(axis=0)
            best_scores = candidate_scores.max(axis=0) + emission_scores[step]
        path = [int(best_scores.argmax())]
        for prev_states in backpointers[:0:-1].tolist():
            path.append(prev_states[path[-1]])
        return path[::-1]


def _name_bucket(name: str) -> int:
    return 1 + zlib.crc32(name.lower().encode()) % (_NAME_BUCKETS - 1)


def _symbols(lines: Sequence[Line]) -> np.ndarray:
    return (
        np.array([line.symbols for line in lines], np.int64).reshape(
            -1, len(_FEATURE_SIZES)
        )
        + _FEATURE_BOUNDS[:-1]
    )


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts / counts.sum(axis=1, keepdims=True))


def _prior_transitions() -> np.ndarray:
    """Return transition pseudocounts: a turn continues or any role starts the next, most likely the responding role."""
    counts = np.zeros((STATES + 1, STATES))
    counts[:, ::2] = 0.3
    counts[_START_STATE, encode_state("user", True)] = 5
    for role in ROLES:
        role_states = [encode_state(role, True), encode_state(role, False)]
        counts[role_states, encode_state(role, False)] = 8
        counts[
            role_states,
            encode_state("assistant" if role in ("user", "tool") else "user", True),
        ] = 5
    return counts


def _prior_emissions() -> np.ndarray:
    """Return emission pseudocounts: turns usually start with a dominant-style marker; other lines rarely have one."""
    counts = np.ones((STATES, _NUM_SYMBOLS))
    names, styles, gaps, *_ = np.split(counts, _FEATURE_BOUNDS[1:-1], axis=1)
    names[::2], names[1::2] = 4 / _NAME_BUCKETS, 2 / _NAME_BUCKETS
    names[::2, 0], names[1::2, 0] = 3, 20
    styles[::2], styles[1::2] = (3, 16, 0.5, 1e-6), (20, 1, 1, 1)
    gaps[::2], gaps[1::2] = (3, 7), (9, 1)
    for role, aliases in ROLE_ALIASES.items():
        names[encode_state(role, True), [_name_bucket(name) for name in aliases]] = (
            12 / len(aliases)
        )
    return counts
