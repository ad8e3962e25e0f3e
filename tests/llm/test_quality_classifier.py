from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    collect_sorted_tuples,
    with_extra_columns,
    random_words,
)
from tickloom.llm.factorisation import FactorisationMachine, SparseRows
from tickloom.llm.quality_classifier import fit, filter_by_quality, score

LABEL_SCHEMA = "doc_id long, label int"
SPARSE_ROWS = SparseRows(
    np.array([0, 2, 3, 5, 1, 2, 4]), np.linspace(-1, 2, 7), np.array([0, 4, 4, 5, 7])
)


def random_spam(seed: int) -> str:
    """Generate one of three kinds of synthetic spam, chosen by the seed."""
    words = random_words(seed, 50)
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:3] * 20)][
        seed % 3
    ]


def random_fm_model() -> tuple[FactorisationMachine, np.ndarray]:
    parameters = np.random.default_rng(1).normal(size=(6, 4))
    return FactorisationMachine(parameters[:, 0], parameters[:, 1:]), parameters


def test_linear_time_logits_match_pairwise_sum():
    model, _ = random_fm_model()
    expected = []
    for start, end in zip(SPARSE_ROWS.bounds, SPARSE_ROWS.bounds[1:]):
        entries = list(
            zip(SPARSE_ROWS.features[start:end], SPARSE_ROWS.values[start:end])
        )
        interactions = sum(
            model.factors[i] @ model.factors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        expected.append(sum(model.weights[i] * x for i, x in entries) + interactions)
    assert model.logits(SPARSE_ROWS) == pytest.approx(expected)


def test_gradient_matches_finite_differences_of_logistic_loss():
    model, parameters = random_fm_model()
    labels = np.array([1, 0, 0, 1])

    def compute_loss() -> float:
        return np.logaddexp(0, (1 - 2 * labels) * model.logits(SPARSE_ROWS)).sum()

    base_loss, (_, gradient) = compute_loss(), model.gradient(SPARSE_ROWS, labels)
    for index in np.ndindex(parameters.shape):
        parameters[index] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            gradient[index], abs=1e-3
        )
        parameters[index] -= 1e-6


def test_learns_word_and_metadata_interactions(spark):
    """The label depends on the XOR of a word and an attribute, which no linear model can learn."""
    rows = [
        (n, ["tea", "coal"][n % 2], ["shop", "mine"][n // 2 % 2]) for n in range(200)
    ]
    documents = table(spark, rows, "doc_id long, text string, kind string")
    model = fit(
        documents,
        table(spark, [(n, int(n % 2 == n // 2 % 2)) for n in range(160)], LABEL_SCHEMA),
        ["kind"],
    )
    accepted_ids = {
        row.doc_id for row in filter_by_quality(documents, model, 0.5).collect()
    }
    assert accepted_ids == {n for n in range(200) if n % 4 in (0, 3)}


def test_held_out_accuracy_and_edge_case_rows(spark):
    rows = [
        (n, random_spam(n) if n % 4 == 0 else random_text(n, 20 + n))
        for n in range(400)
    ]
    edge_case_rows = [
        *((500 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        (None, random_text(1, 80_000)),
        rows[1],
        rows[1],
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 0),
        (500, 1),
        (999, 0),
    ]
    documents = with_extra_columns(
        table(spark, rows + edge_case_rows), "score", "label", "entries"
    )
    model = fit(
        documents,
        table(spark, labels, LABEL_SCHEMA),
        sample_rows=200,
        sample_bytes=150_000,
    )

    scored_rows = score(documents, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows + edge_case_rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert all((scores[n] >= 0.3) == (n % 4 > 0) for n in range(300, 400))
    assert (
        scores[500] == scores[501]
        and len({row.score for row in scored_rows if row.doc_id == 1}) == 1
    )

    refitted_model = fit(
        documents.repartition(5),
        table(spark, labels[::-1], LABEL_SCHEMA),
        sample_rows=200,
        sample_bytes=150_000,
    )
    assert np.array_equal(refitted_model.machine.factors, model.machine.factors)


def test_handles_empty_labels_or_documents(spark):
    documents = with_extra_columns(table(spark, [(1, "a b")]), "score")
    model = fit(documents, table(spark, [], LABEL_SCHEMA))
    assert collect_sorted_tuples(score(documents, model), "score") == [(0.5,)]
    assert collect_sorted_tuples(
        filter_by_quality(documents, model, 0.5)
    ) == collect_sorted_tuples(documents)
    assert score(
        table(spark, []), fit(table(spark, []), table(spark, [(1, 1)], LABEL_SCHEMA))
    ).isEmpty()
