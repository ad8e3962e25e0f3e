import json
import re
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import lower_ascii, random_text
from tickloom.llm.tokens import FragmentEncoder, get_tokenizer_path
from tickloom.llm.words import PUNCTUATION_TABLE, Words

EDGE_CASE_FRAGMENTS = [
    *"aZsJ'.,1 \n\r\t\x0b\x1c\x00\x85\xa0\u1680\u2003\u2028\u202f\u3000éßİΣ東🙂\u0301\u030c\u0338<=",
    *(
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "word",
        "longerthaneightbytes",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ),
]
texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
    | st.text(max_size=12),
    max_size=6,
)


def encode_to_lists(encoder: FragmentEncoder, batch: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode([text.encode() for text in batch])
    return [part.tolist() for part in np.split(ids, offsets)[1:-1]]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    """Return the reference tokenizer and an encoder with a cache small enough to force frequent eviction."""
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), FragmentEncoder(
        tokenizer_json, memory_bytes=2000
    )


@settings(max_examples=600, deadline=None)
@given(texts)
def test_fragment_encoder_matches_reference_tokenizer(both, batch):
    reference_tokenizer, encoder = both
    assert encode_to_lists(encoder, batch) == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in batch
    ]


def test_preserves_order_of_uncached_fragments_across_tokenizer_calls(both):
    reference_tokenizer, encoder = both
    batch = [
        random_text(1, 3000),
        f"a~b  {random_text(2, 900)} ~",
        "",
        random_text(3, 256),
    ]
    assert encode_to_lists(encoder, batch) == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in batch
    ]


def test_falls_back_to_whole_texts_when_tokenizer_can_merge_across_words():
    config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"] |= {"add_prefix_space": True, "use_regex": False}
    text = random_text(1) + ", and so.\nOn"
    expected = (
        Tokenizer.from_str(json.dumps(config))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert encode_to_lists(FragmentEncoder(json.dumps(config)), [text]) == [expected]


@settings(deadline=None)
@given(texts)
def test_words_and_hashes_match_regex_reference(batch):
    actual = Words([text.encode() for text in batch], PUNCTUATION_TABLE)
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        for text in batch
    ]
    all_words = [word for words in expected for word in words]
    assert actual.counts.tolist() == list(map(len, expected))
    assert [
        actual.data[start:end].tobytes().decode()
        for start, end in zip(actual.starts, actual.ends)
    ] == all_words
    hashes = actual.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))
