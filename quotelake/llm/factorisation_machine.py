"""A second-order factorisation machine for binary classification (Rendle, "Factorization Machines", 2010).

Each pairwise feature interaction is the inner product of two latent factor vectors. The sum over
all pairs equals half of ``|sum x v|^2 - sum x^2 |v|^2``, so scoring a row takes linear time.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from quotelake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)


class SparseRows(NamedTuple):
    """A sparse feature matrix in CSR format: row ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the rows at ``indices``, in the given order."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        positions = concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.features[positions],
            self.values[positions],
        )

    def centred(self, centres: tuple[float, ...]) -> SparseRows:
        """Return the rows with ``centres`` subtracted from the first ``len(centres)`` features."""
        shifts = np.array([*centres, 0], np.float32)
        return self._replace(
            values=self.values - shifts.take(self.features, mode="clip")
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch Adagrad on the logistic loss.

    Factors are regularised more strongly than weights, so the model learns an interaction only
    where linear terms are not enough.
    """

    rank: int = 8
    steps: int = 400
    batch_rows: int = 64
    learning_rate: float = 0.2
    weight_decay: float = 1e-3
    factor_decay: float = 1e-2
    seed: int = 0


@dataclass
class FactorisationMachine:
    """A binary classifier with a bias, plus a linear weight and a latent factor vector per feature.

    The leading features may be dense (present in every row). These are mean-centred using
    ``centres``; otherwise they would absorb the bias and extrapolate poorly outside the training range.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    centres: tuple[float, ...] = ()

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of class 1 for each row."""
        return self._forward(rows.centred(self.centres))[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        sums = segment_sums(scaled, rows.offsets)
        unary_terms = (
            self.weights[rows.features] * rows.values - _squared_norms(scaled) / 2
        )
        logits = (
            self.bias
            + segment_sums(unary_terms, rows.offsets, np.float64)
            + _squared_norms(sums) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, scaled, sums

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        n_dense: int = 0,
        config: TrainingConfig = TrainingConfig(),
    ) -> FactorisationMachine:
        """Train a model on ``n_features`` features, mean-centring the first ``n_dense``.

        Features absent from the training data do not affect predictions.
        """
        is_dense = rows.features < n_dense
        dense_sums = np.bincount(
            rows.features[is_dense], rows.values[is_dense], n_dense
        )
        centres = tuple(dense_sums / max(len(labels), 1))
        rng = np.random.default_rng(config.seed)
        parameters = np.zeros((n_features, 1 + config.rank), np.float32)
        seen = np.zeros(n_features, bool)
        seen[rows.features] = True
        parameters[seen, 1:] = rng.normal(0, 0.01, (seen.sum(), config.rank))
        model = cls(0.0, parameters[:, 0], parameters[:, 1:].copy())
        # A non-zero initial Adagrad accumulator damps the first update to a rare feature.
        sq_grad_sums = np.full_like(parameters, 1e-3)
        bias_sq_grad_sum = 1e-3
        decay = np.array([config.weight_decay, *[config.factor_decay] * config.rank])
        for _ in range(config.steps if len(labels) else 0):
            batch_indices = rng.integers(len(labels), size=config.batch_rows)
            batch = rows.take(batch_indices).centred(centres)
            bias_grad, active_ids, grads = model._gradient(batch, labels[batch_indices])
            grads += decay * parameters[active_ids]
            sq_grad_sums[active_ids] += grads**2
            parameters[active_ids] -= (
                config.learning_rate * grads / np.sqrt(sq_grad_sums[active_ids])
            )
            model.factors[active_ids] = parameters[active_ids, 1:]
            bias_sq_grad_sum += bias_grad**2
            model.bias -= config.learning_rate * bias_grad / bias_sq_grad_sum**0.5
        return cls(model.bias, model.weights.copy(), model.factors, centres)

    def _gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the bias gradient, the active feature ids and their gradients for the mean loss."""
        predicted, scaled, sums = self._forward(rows)
        errors = ((predicted - labels) / len(labels)).astype(np.float32)
        row_ids = offsets_to_segment_ids(rows.offsets)
        weight_grads = errors[row_ids] * rows.values
        active_ids, inverse = np.unique(rows.features, return_inverse=True)
        entry_grads = [weight_grads, *(weight_grads * (sums[row_ids] - scaled).T)]
        grads = np.column_stack(
            [np.bincount(inverse, grad, len(active_ids)) for grad in entry_grads]
        )
        return float(errors.sum()), active_ids, grads


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
