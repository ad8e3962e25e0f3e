"""A second-order factorisation machine (Rendle, 2010) for binary classification."""

from dataclasses import dataclass

import numpy as np

from tickloom.llm import ragged

_BATCH_ROWS = 32
_MIN_STEPS = 400
_WEIGHT_RATE = 0.2
_FACTOR_RATE = 0.02
_DECAY = 1e-4


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``i`` stores its distinct ``features`` and their ``values`` at ``bounds[i]:bounds[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        sizes = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = ragged.ranges(self.bounds[row_indices], sizes)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            ragged.sizes_to_offsets(sizes),
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with a weight and a latent vector per feature. Pairwise interactions are the vectors' dot products."""

    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        epochs: int,
    ) -> "FactorisationMachine":
        """Minimise logistic loss using AdaGrad with a fixed seed. With no training rows, the model predicts 0.5."""
        rng = np.random.default_rng(0)
        parameters = np.zeros((n_features, 1 + rank), np.float32)
        seen_features = np.flatnonzero(np.bincount(rows.features, minlength=n_features))
        parameters[seen_features, 1:] = rng.normal(0, 0.01, (len(seen_features), rank))
        model = cls(parameters[:, 0], parameters[:, 1:])
        learning_rates = np.array([_WEIGHT_RATE] + [_FACTOR_RATE] * rank, np.float32)
        squared_grad_sums = np.ones_like(parameters)

        n_batches = -(-len(labels) // _BATCH_ROWS)
        for _ in range(max(epochs, _MIN_STEPS // n_batches) if n_batches else 0):
            for batch_indices in np.array_split(
                rng.permutation(len(labels)), n_batches
            ):
                active_features, gradient = model.gradient(
                    rows.take(batch_indices), labels[batch_indices]
                )
                gradient += _DECAY * parameters[active_features]
                squared_grad_sums[active_features] += gradient**2
                parameters[active_features] -= (
                    learning_rates
                    * gradient
                    / np.sqrt(squared_grad_sums[active_features])
                )
        return cls(model.weights.copy(), model.factors.copy())

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the linear term plus the pairwise interactions, computed as (square of sum - sum of squares) / 2."""
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.logits(rows))

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features in ``rows`` and the gradient of the summed loss for each one's weight and factors."""
        logits, factor_terms, factor_sums = self._forward(rows)
        row_indices = ragged.parent_indices(np.diff(rows.bounds))
        weight_grads = (
            (_sigmoid(logits) - labels).astype(np.float32)[row_indices] * rows.values
        )[:, None]
        entry_grads = np.hstack(
            [weight_grads, weight_grads * (factor_sums[row_indices] - factor_terms)]
        )
        order = np.argsort(rows.features)
        active_features, counts = np.unique(rows.features, return_counts=True)
        return active_features, ragged.segment_sums(
            entry_grads[order], ragged.sizes_to_offsets(counts)
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors[rows.features] * rows.values[:, None]
        sums = ragged.segment_sums(terms, rows.bounds)
        unary_terms = (
            self.weights[rows.features] * rows.values
            - np.einsum("ij,ij->i", terms, terms) / 2
        )
        return (
            ragged.segment_sums(unary_terms, rows.bounds, np.float64)
            + (sums**2).sum(axis=1) / 2,
            terms,
            sums,
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
