import random
import re
from contextlib import nullcontext
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    in_order,
    lower_ascii,
    random_text,
    table,
    collect_sorted_tuples,
    with_extra_columns,
    without_broadcasts,
    random_words,
)
from tickloom.llm import near_duplicates, ragged
from tickloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from tickloom.llm.sketches import EMPTY, compute_similarity_sketches


def shingles(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return {
        tuple(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
    } - {()}


def brute_force_groups(rows: list[tuple], percent: int, size: int = 5) -> list[tuple]:
    sets = [shingles(text, size) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    min_ids = [min(rows[member][0] for member in group) for group in groups]
    return in_order(
        (row[0], len(shingle_set), min_id, row[0] == min_id)
        for row, shingle_set, min_id in zip(rows, sets, min_ids)
    )


def apply_random_edits(
    original: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    edited = list(original)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"edit{rng.randrange(10**6)}"
    return edited


def compute_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    return compute_similarity_sketches(
        np.concatenate(sets),
        ragged.sizes_to_offsets([len(elements) for elements in sets]),
        size,
    )


def test_sketch_fills_all_bins_and_union_is_elementwise_minimum():
    elements = np.random.default_rng(1).integers(0, 2**63, 900, np.uint64)
    singleton, rest, union, empty = compute_sketches(
        [elements[:1], elements[1:], elements, elements[:0]], 96
    )
    assert (singleton != EMPTY).all() and (empty == EMPTY).all()
    assert np.array_equal(union, np.minimum(singleton, rest))


@pytest.mark.parametrize("union", [5, 50, 2000])
def test_jaccard_estimate_is_unbiased_with_variance_comparable_to_minhash(union):
    samples = np.random.default_rng(union).integers(0, 2**63, (400, union), np.uint64)
    estimates = (
        compute_sketches(list(samples), 128)
        == compute_sketches(list(samples[:, : union * 4 // 5]), 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.006)
    assert estimates.var() <= 1.15 * 0.8 * 0.2 / 128


def test_groups_match_brute_force_for_clusters_chains_and_boilerplate(spark):
    rng = random.Random(7)
    original = random_words(1, 130)
    boilerplate = random_words(2, 110)
    word_lists = [original] * 20 + [
        apply_random_edits(original, 1 + n % 4, rng) for n in range(200)
    ]
    word_lists += [boilerplate + random_words(100 + n, 4 + n % 40) for n in range(90)]
    word_lists.append(random_words(3, 150))
    for _ in range(30):
        word_lists.append(apply_random_edits(word_lists[-1], 2, rng))
    word_lists += [
        random_words(4, 104),
        random_words(4, 89),
        random_words(5, 104),
        random_words(5, 88),
        random_words(6, 20_000),
        random_words(6, 19_000),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b\tC",
        "a b c",
        "a b c d",
        "É",
        "é",
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    documents = with_extra_columns(
        table(spark, rows, partitions=3), "node", "kept", "row_key"
    )
    assert collect_sorted_tuples(
        find_duplicate_groups(documents, SimilarityConfig(85))
    ) == brute_force_groups(rows, 85)


def test_large_buckets_match_brute_force_without_broadcasts(spark, monkeypatch):
    """With a small vocabulary, sets collide in LSH buckets but have no cluster centre and rarely meet the threshold."""
    monkeypatch.setattr(near_duplicates, "TILE_SETS", 6)
    rng = random.Random(8)
    rows = [
        (n, " ".join(f"w{word}" for word in rng.sample(range(21), rng.randint(12, 14))))
        for n in range(160)
    ]
    expected = brute_force_groups(rows, 76, size=1)
    assert 10 < sum(not is_kept for *_, is_kept in expected) < 100
    with without_broadcasts(spark):
        assert (
            collect_sorted_tuples(
                find_duplicate_groups(
                    table(spark, rows),
                    SimilarityConfig(76, shingle_words=1, band_size=2),
                )
            )
            == expected
        )


@pytest.mark.parametrize("joins", [nullcontext, without_broadcasts])
def test_drop_near_duplicates_keeps_one_row_per_group(spark, joins):
    expected_rows = [
        (1, random_text(1)),
        (1, random_text(2)),
        (None, random_text(3)),
        (7, random_text(4, 200)),
        (8, None),
        (8, None),
        (9, ""),
    ]
    duplicate_rows = [
        (1, random_text(1)),
        (2, random_text(1).replace(" ", "\n")),
        (None, random_text(2)),
        (None, random_text(3)),
        (30, random_text(4, 190)),
    ]
    documents = with_extra_columns(
        table(spark, duplicate_rows + expected_rows), "row_key", "is_first"
    )
    with joins(spark):
        deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert collect_sorted_tuples(deduplicated_df) == in_order(
        (*row, "row_key", "is_first", "odd.name") for row in expected_rows
    )


def test_empty_input_has_no_groups(spark):
    assert find_duplicate_groups(table(spark, [])).isEmpty()
