"""Parse plain-text transcripts with inconsistent or missing speaker markers into canonical chat turns.

Each transcript is one row and is decoded independently, so only the model's fixed-size count table is shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import ragged
from tickloom.llm.speaker_model import (
    NUM_EVENTS,
    ROLES,
    SpeakerModel,
    encode_events,
    extract_observations,
    role_of,
    encode_state,
)
from tickloom.llm.tasks import map_texts
from tickloom.operators.lookups import unique_column_name

_CHAT_SCHEMA = (
    "struct<turns: array<struct<line: int, role: string, text: string>>, rendered: string, "
    "answer_spans: array<struct<start: long, end: long>>>"
)
_CHAT_ARROW_TYPE = pa.struct(
    {
        "turns": pa.list_(
            pa.struct({"line": pa.int32(), "role": pa.string(), "text": pa.string()})
        ),
        "rendered": pa.string(),
        "answer_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


@dataclass(frozen=True)
class ChatFormat:
    """Chat template, ChatML by default. A turn is ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def render(self, turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and the code point spans of the assistant's responses, including ``closing``."""
        parts, spans, offset = [], [], 0
        for turn in turns:
            header = f"{self.opening}{turn['role']}\n"
            body = self._defused(turn["text"]) + self.closing
            if turn["role"] == "assistant":
                spans.append((offset + len(header), offset + len(header) + len(body)))
            parts.append(f"{header}{body}\n")
            offset += len(parts[-1])
        return "".join(parts), spans

    def _defused(self, text: str) -> str:
        """Escape special tokens by inserting a space, so that message text cannot inject a turn."""
        for token in (self.opening, self.closing):
            text = text.replace(token, f"{token[0]} {token[1:]}")
        return text


def fit_speaker_model(labelled: DataFrame) -> SpeakerModel:
    """Fit the speaker model by counting transitions and emissions in labelled transcripts.

    ``labelled`` has ``text`` and ``openings``, an array with the zero-based ``line`` and ``role`` of each turn.
    Transcripts whose first line does not start a turn, or with a role outside ``ROLES``, are ignored, as are nulls.
    Returns the prior if there are no transcripts.
    """
    codes = map_texts(
        labelled.sparkSession,
        _encode_labelled_events,
        "array<long>",
        "text",
        "openings",
    )
    totals = (
        labelled.select(codes.alias("codes"))
        .select(F.explode("codes").alias("code"))
        .groupBy("code")
        .count()
    )
    counts = np.zeros(NUM_EVENTS)
    for code, count in totals.collect():
        counts[code] = count
    return SpeakerModel.from_counts(counts)


def parse_transcripts(
    transcripts: DataFrame,
    model: SpeakerModel | None = None,
    chat_format: ChatFormat = ChatFormat(),
) -> DataFrame:
    """Parse ``text`` and add ``turns`` (first ``line``, ``role``, ``text``), ``rendered`` and ``answer_spans``.

    Only the speaker markers that start turns and the whitespace around turns are stripped. A null or blank transcript
    has no turns and renders as an empty string. All rows are returned, including duplicates.
    """
    model = model or SpeakerModel.from_counts()

    def parse_batch(texts: list[bytes]) -> pa.Array:
        chats = (decode_turns(text.decode(errors="replace"), model) for text in texts)
        return pa.array(
            [(turns, *chat_format.render(turns)) for turns in chats], _CHAT_ARROW_TYPE
        )

    chat_col = unique_column_name(transcripts, "chat")
    parsed = transcripts.withColumn(
        chat_col, map_texts(transcripts.sparkSession, parse_batch, _CHAT_SCHEMA, "text")
    )
    return parsed.withColumns(
        {name: F.col(chat_col)[name] for name in _CHAT_ARROW_TYPE.names}
    ).drop(chat_col)


def decode_turns(transcript: str, model: SpeakerModel) -> list[dict]:
    """Return the most likely turns of a transcript using Viterbi decoding."""
    lines = _split_lines(transcript)
    observed = extract_observations(lines)
    starts = [
        (line, role)
        for line, (role, is_start) in zip(
            observed, map(role_of, model.viterbi(observed))
        )
        if is_start
    ]
    ends = [line.number for line, _ in starts[1:]] + [len(lines)]
    return [
        {
            "line": line.number,
            "role": role,
            "text": "\n".join(lines[line.number : end])[line.marker_size :].strip(),
        }
        for (line, role), end in zip(starts, ends)
    ]


def _split_lines(transcript: str) -> list[str]:
    return transcript.replace("\r\n", "\n").split("\n")


def _encode_labelled_events(texts: list[bytes], labels: pa.Array) -> pa.Array:
    encoded = []
    for text, turn_starts in zip(texts, labels.to_pylist()):
        roles = {start["line"]: start["role"] for start in turn_starts or () if start}
        lines = extract_observations(_split_lines(text.decode(errors="replace")))
        states = []
        if lines and lines[0].number in roles and set(roles.values()).issubset(ROLES):
            role = roles[lines[0].number]
            for line in lines:
                role = roles.get(line.number, role)
                states.append(encode_state(role, line.number in roles))
        encoded.append(encode_events(lines[: len(states)], states))
    return ragged.to_lists(
        np.concatenate(encoded),
        ragged.sizes_to_offsets([len(codes) for codes in encoded]),
    )
