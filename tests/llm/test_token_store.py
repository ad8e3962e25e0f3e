import io
import shutil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    in_order,
    random_text,
    table,
    with_extra_columns,
)
from tickloom.llm.rans import CorruptTokensError
from tickloom.llm.token_format import DOCUMENT, TokenFile, write_file
from tickloom.llm.token_store import read_tokens, write_tokens
from tickloom.llm.tokens import DocumentTokenizer, get_tokenizer_path


def make_token_file_bytes(ids, block_tokens: int) -> bytes:
    output = io.BytesIO()
    write_file(
        output,
        np.array([(7, True, len(ids))], DOCUMENT),
        np.array(ids, "<u4"),
        block_tokens,
    )
    return output.getvalue()


@pytest.fixture(scope="module")
def tokenizer(spark):
    return DocumentTokenizer.load(
        spark, get_tokenizer_path("byte_bpe_50k.json"), end_id=2
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=300),
    st.integers(1, 100),
    st.data(),
)
def test_any_token_range_round_trips(ids, block_tokens, data):
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    assert (
        TokenFile(io.BytesIO(make_token_file_bytes(ids, block_tokens)))
        .read(start, end)
        .tolist()
        == ids[start:end]
    )


def test_file_size_is_close_to_entropy_bound():
    ids = np.minimum(np.random.default_rng(1).zipf(1.3, 600_000), 2000)
    counts = np.unique(ids, return_counts=True)[1]
    entropy_bytes = -(counts * np.log2(counts / len(ids))).sum() / 8
    content = make_token_file_bytes(ids, 1 << 15)
    assert entropy_bytes < len(content) < 1.02 * entropy_bytes
    assert np.array_equal(TokenFile(io.BytesIO(content)).read(0, len(ids)), ids)


def test_corruption_is_detected_and_other_blocks_remain_readable():
    ids = np.random.default_rng(2).integers(0, 50, 3000)
    content = make_token_file_bytes(ids, 1000)
    # Simulate corruption with single-bit flips and truncated files.
    flipped = [
        content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        for offset in (0, 9, 40, 900, len(content) - 1)
    ]
    for corrupted in [*flipped, content[:20], content[:-4]]:
        with pytest.raises(CorruptTokensError):
            TokenFile(io.BytesIO(corrupted)).read(0, 3000)
    assert np.array_equal(
        TokenFile(io.BytesIO(flipped[-1])).read(500, 2000), ids[500:2000]
    )


def test_store_round_trips_all_documents_in_order(spark, tmp_path, tokenizer):
    rows = [(-7 * n % 101, random_text(n, n)) for n in range(60)] + [
        (200 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, "no id"),
        (-5, random_text(1, 30_000)),
        (300, "twice"),
        (300, "twice"),
        (300, "other"),
    ]
    store_path = str(tmp_path / "a store")
    documents = with_extra_columns(table(spark, rows, partitions=3), "start", "ids")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_tokens(
            documents, tokenizer, store_path, file_tokens=400, block_tokens=128
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    files = sorted((tmp_path / "a store" / "files").iterdir())
    assert len(files) > 8
    shutil.copy(files[0], files[0].with_name("left-by-a-lost-executor.rans"))

    actual = sorted(
        read_tokens(spark, store_path, split_tokens=150).collect(),
        key=lambda row: row.start,
    )
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    expected = [
        (
            doc_id,
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
        )
        for doc_id, text in rows
    ]
    assert in_order(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == in_order(expected)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0] + [row.n_tokens for row in actual]
    )[:-1].tolist()

    with pytest.raises(FileExistsError):
        write_tokens(documents, tokenizer, store_path)


def test_empty_input_round_trips(spark, tmp_path, tokenizer):
    write_tokens(table(spark, []), tokenizer, str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).collect() == []
