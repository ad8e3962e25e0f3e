import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    in_order,
    lower_ascii,
    random_text,
    table,
    collect_sorted_tuples,
    with_extra_columns,
    random_words,
)
from tickloom.llm.decontamination import decontaminate, find_overlaps
from tickloom.llm.suffix_automaton import SuffixAutomaton, WindowMatcher

ITEM_SCHEMA = "item_id long, text string"
symbols = st.lists(st.integers(0, 2), max_size=12)


def brute_force_overlaps(
    document: list, items: list[list], window_size: int
) -> tuple[set[int], set[int]]:
    """Return the document positions covered by matching n-grams and the indices of the matching items."""
    matched_positions, matched_items = set(), set()
    for item_index, item in enumerate(items):
        size = min(window_size, len(item))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(document) - size + 1):
            if tuple(document[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_items.add(item_index)
    return matched_positions, matched_items


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


@settings(max_examples=300, deadline=None)
@given(st.lists(symbols, max_size=4), symbols)
def test_automaton_tracks_longest_match(items, document):
    ngrams = {
        tuple(item[a:b])
        for item in items
        for b in range(len(item) + 1)
        for a in range(b)
    } | {()}
    expected = [
        max(b - a for a in range(b + 1) if tuple(document[a:b]) in ngrams)
        for b in range(1, len(document) + 1)
    ]
    automaton = SuffixAutomaton(items)
    assert [length for _, length in automaton.walk(document)] == expected
    assert len(automaton.link) <= 2 * sum(map(len, items)) + 1


@settings(max_examples=800, deadline=None)
@given(st.lists(symbols, max_size=5), symbols, st.integers(1, 5))
def test_window_matcher_matches_brute_force(items, document, window):
    spans, matched_items, _ = WindowMatcher(items, window).match(document)
    expected_positions, expected_items = brute_force_overlaps(document, items, window)
    assert [position for span in spans for position in range(*span)] == sorted(
        expected_positions
    )
    assert matched_items == expected_items


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 20, 200], ids=["one automaton", "several"]
)
def test_overlaps_match_brute_force(spark, automaton_bytes):
    passage = random_words(1, 30)
    extra_words = random_words(2, 14)
    items = [
        (9, " ".join(passage)),
        (10, " ".join(passage[5:18] + extra_words)),
        (11, "Red FOX"),
        (11, "Red FOX"),
        (11, "東京"),
    ]
    items += [(12, None), (13, "?!"), (None, "no name")]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{random_text(3)} {', '.join(passage[4:20]).upper()}. {random_text(4)}"),
        (21, " ".join(passage[:9])),
        (22, " ".join(passage[9:])),
        (23, f"{random_text(5, 40_000)} {' '.join(passage[:18] + extra_words)}"),
        (24, "a red"),
        (25, "fox: red_fox, no name"),
        *[(None, "red fox")] * 2,
    ]
    documents_df = with_extra_columns(
        table(spark, rows), "n_hit", "overlap", "text_digest"
    )
    result_df = find_overlaps(
        documents_df, table(spark, items, ITEM_SCHEMA), automaton_bytes=automaton_bytes
    )

    expected = []
    for doc_id, text in rows:
        matched_positions, matched_items = brute_force_overlaps(
            split(text), [split(item) for _, item in items], 10
        )
        item_ids = sorted(
            {str(items[item_index][0]) for item_index in matched_items} - {"None"}
        )
        clean_words = [
            word
            for position, word in enumerate(split(text))
            if position not in matched_positions
        ]
        expected.append(
            (
                doc_id,
                len(split(text)),
                len(matched_positions),
                item_ids,
                clean_words,
                "overlap",
            )
        )
    actual = [
        (r.doc_id, r.n_words, r.n_hit, r.item_ids, split(r.clean_text), r.overlap)
        for r in result_df.collect()
    ]
    assert in_order(actual) == in_order(expected)


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    passage = random_text(1, 12)
    rows = [
        (1, f"É {random_text(2, 11)}, {passage}. End", 0),
        (2, f"{random_text(2, 11)} {passage}", 0),
    ]
    rows += [(3, "clean", 77), (4, None, 5)]
    documents_df = with_extra_columns(
        table(spark, rows, "doc_id long, text string, size long"), "n_words", "row"
    )
    cleaned_df = decontaminate(
        documents_df, table(spark, [(1, passage)], ITEM_SCHEMA), length="size"
    )
    clean_text = f"É {random_text(2, 11)}, \n. End"
    assert cleaned_df.dtypes == documents_df.dtypes
    assert collect_sorted_tuples(cleaned_df) == [
        (*row, "n_words", "row", "odd.name")
        for row in [(1, clean_text, len(clean_text)), *rows[2:]]
    ]


def test_empty_tables(spark):
    assert collect_sorted_tuples(
        decontaminate(table(spark, [(1, "a b")]), table(spark, [], ITEM_SCHEMA))
    ) == [(1, "a b")]
    assert find_overlaps(
        table(spark, []), table(spark, [(1, "a b")], ITEM_SCHEMA)
    ).isEmpty()
