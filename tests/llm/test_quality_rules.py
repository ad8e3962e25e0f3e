import random
import re
from collections import Counter
from contextlib import nullcontext

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    in_order,
    random_text,
    table,
    collect_sorted_tuples,
    with_extra_columns,
    without_broadcasts,
)
from tickloom.llm.quality_rules import (
    MEASURES,
    WEAKEST_PRIOR,
    apply_rules,
    fit_prior,
    add_host_verdicts,
    measure,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def brute_force_measures(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_measures_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "<é>\t", " \n"], [9, 3, 2, 1, 1], k=n))
        for n in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *("w " * n for n in (7, 8, 9)),
        random_text(1, 19),
        random_text(1, 20),
        random_text(1, 20),
    ]
    texts += [
        f"{random_text(2, 9)} {random_text(3, gap_words)} {random_text(2, 9)}"
        for gap_words in (41, 42)
    ]
    texts.append(f"{random_text(4, 60_000)}\n{random_text(4, 5000)}")
    measures_df = measure(
        with_extra_columns(table(spark, enumerate(texts)), "n_words", "measures")
    )
    expected = [
        (n, *brute_force_measures(text), "measures") for n, text in enumerate(texts)
    ]
    assert collect_sorted_tuples(
        measures_df, "doc_id", *MEASURES, "base_failed", "measures"
    ) == in_order(expected)
    assert [row[-2] for row in expected[-3:-1]] == [True, False]


def test_fit_prior_recovers_beta_distribution(spark):
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 200, 4000)
    hosts = zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, 4000)).tolist())
    prior = fit_prior(table(spark, hosts, "documents long, failures long"))
    assert (prior.mean, prior.strength) == (
        pytest.approx(0.2, abs=0.01),
        pytest.approx(10, rel=0.15),
    )


@pytest.mark.parametrize(
    "hosts", [[], [(5, 1)], [(1, 0), (1, 1)], [(4, 0), (9, 0)], [(4, 4), (9, 9)]]
)
def test_uninformative_hosts_fall_back_to_weakest_prior(spark, hosts):
    assert (
        fit_prior(table(spark, hosts, "documents long, failures long")).strength
        == WEAKEST_PRIOR
    )


def test_rejects_large_failing_host_but_not_small_one(spark):
    host_counts = {f"fine{n}": (60, 2 + n % 9) for n in range(40)} | {
        "farm": (90, 60),
        "tiny": (3, 2),
        None: (50, 45),
    }
    rows = [
        (n, host, n < failures)
        for host, (size, failures) in host_counts.items()
        for n in range(size)
    ]
    measures_df = with_extra_columns(
        table(spark, rows, "doc_id long, source string, base_failed boolean"),
        "kept",
        "host_key",
    )
    actual = collect_sorted_tuples(
        add_host_verdicts(measures_df), "doc_id", "source", "kept", "host_key"
    )
    assert actual == in_order(
        (n, host, not failed and host != "farm", "host_key") for n, host, failed in rows
    )
    with without_broadcasts(spark):
        assert (
            collect_sorted_tuples(
                add_host_verdicts(measures_df), "doc_id", "source", "kept", "host_key"
            )
            == actual
        )


@pytest.mark.parametrize("joins", [nullcontext, without_broadcasts])
def test_apply_rules_returns_valid_rows_unchanged(spark, joins):
    valid_rows = [
        (1, random_text(1), "a"),
        (1, random_text(1), "a"),
        (None, random_text(2), None),
        (5, random_text(3), "a"),
    ]
    documents = with_extra_columns(
        table(
            spark, [*valid_rows, (2, None, "a"), (3, "w " * 50, None)], DOCUMENT_SCHEMA
        ),
        "kept",
        "document",
    )
    with joins(spark):
        filtered_df = apply_rules(documents)
    assert filtered_df.columns == documents.columns
    assert collect_sorted_tuples(filtered_df) == in_order(
        (*row, "kept", "document", "odd.name") for row in valid_rows
    )
    assert apply_rules(table(spark, [], DOCUMENT_SCHEMA)).isEmpty()
