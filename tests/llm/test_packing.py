import random
from collections import defaultdict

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
    collect_sorted_tuples,
    with_extra_columns,
)
from tickloom.llm.bins import best_fit_decreasing, bin_count_lower_bound
from tickloom.llm.packing import assemble_sequences, pack, tokenise_and_split
from tickloom.llm.tokens import DocumentTokenizer, get_tokenizer_path


def brute_force_min_bins(
    lengths: list[int], capacity: int, free_space: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    options = {
        (*free_space[:n], free - first, *free_space[n + 1 :])
        for n, free in enumerate(free_space)
        if free >= first
    }
    return min(
        brute_force_min_bins(rest, capacity, option)
        for option in {*options, (*free_space, capacity - first)}
    )


def get_sequence_lengths(pieces) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.offset, piece.length or 0)):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length or 0
    return list(lengths.values())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8), st.integers(20, 25))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins, _ = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    assert (
        sum(lengths) / capacity
        <= bin_count_lower_bound(np.array(lengths), capacity)
        <= brute_force_min_bins(lengths, capacity)
    )
    assert brute_force_min_bins(lengths, capacity) <= bins.max() + 1


@pytest.mark.parametrize(
    ("lengths", "bound"), [([34] * 10, 5), ([51] * 6, 6), ([70] * 4 + [35] * 4, 6)]
)
def test_lower_bound_is_tighter_than_volume_bound(lengths, bound):
    assert (
        bin_count_lower_bound(np.array(lengths), 100) == bound > -(-sum(lengths) // 100)
    )


def test_best_fit_assigns_item_to_tightest_bin():
    bins, offsets = best_fit_decreasing(np.array([1, 7, 5, 4]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 0, 1, 1], [9, 0, 0, 5])


def test_exchange_rounds_reduce_sequence_count(spark):
    rng = random.Random(5)
    lengths = [rng.randint(15, 70) for _ in range(900)]
    packing = pack(
        table(spark, enumerate(lengths), "doc_id long, length long"),
        100,
        partition_pieces=60,
    )
    pieces = packing.pieces.collect()
    initial_certificates = packing.certificates.filter("exchange = 0").collect()
    assert sorted((piece.doc_id, piece.length) for piece in pieces) == list(
        enumerate(lengths)
    )
    assert max(get_sequence_lengths(pieces)) <= 100
    assert {row.certified for row in initial_certificates} == {True, False}
    assert (
        bin_count_lower_bound(np.array(lengths), 100)
        <= len(get_sequence_lengths(pieces))
        < sum(row.bins for row in initial_certificates)
    )


def test_sequences_preserve_all_document_token_ids(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, random_text(1, 3000)),
        (21, "same"),
        (21, "same"),
        (None, "a " * 63),
        (22, "a " * 64),
    ]
    path = get_tokenizer_path("word_bpe_49k.json")
    documents = with_extra_columns(table(spark, rows), "length", "ids")
    packed_df = pack(
        tokenise_and_split(
            documents, DocumentTokenizer.load(spark, path, end_id=1), 64
        ),
        64,
    ).pieces

    reference_tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64].tobytes())
            for start in range(0, len(ids), 64)
        ]
    assert collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "ids"
    ) == in_order(expected)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert max(get_sequence_lengths(pieces)) == 64
    assert all(
        sequences[p.sequence_id][4 * p.offset :][: 4 * p.length] == p.ids
        for p in pieces
    )


def test_pack_handles_null_lengths_and_column_name_collisions(spark):
    pieces = with_extra_columns(
        table(spark, [(None,), (0,), (4,), (4,)], "length int"),
        "offset",
        "item",
        "packing_item",
    )
    packed_pieces = pack(pieces, 8).pieces.collect()
    assert get_sequence_lengths(packed_pieces) == [8]
    assert [(piece.item, piece.packing_item) for piece in packed_pieces] == [
        ("item", "packing_item")
    ] * 4


def test_pack_accepts_empty_input_and_rejects_oversized_pieces(spark):
    packing = pack(table(spark, [], "length long"), 8)
    assert packing.pieces.isEmpty() and packing.certificates.isEmpty()
    with pytest.raises(Exception, match="fits no sequence"):
        pack(table(spark, [(9,)], "length long"), 8)
