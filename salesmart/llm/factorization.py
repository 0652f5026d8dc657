"""A second-order factorization machine for binary features (Rendle, 2010)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Features per block in the final regularization pass, to keep temporary copies small.
_BLOCK_FEATURES = 2**16


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with proximal AdaGrad on the logistic loss.

    Regularization is scaled by the inverse of the dataset size, so it weakens with more examples.
    The sparsity penalties shrink a feature's weight and its factor vector to exactly zero.
    """

    factors: int = 8
    steps: int = 500
    batch: int = 256
    rate: float = 0.5
    sparsity: float = 0.05
    factor_sparsity: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as the sum of a bias, feature weights and pairwise factor dot products.

    The interaction term is divided by the square root of the number of active features, so that it
    does not dominate in examples with many features.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @cached_property
    def self_products(self) -> np.ndarray:
        """The squared L2 norm of each feature's factor vector."""
        return (self.factors**2).sum(axis=0)

    def probabilities(self, examples: Sequence[np.ndarray]) -> np.ndarray:
        """Predict a probability for each example, given as an array of distinct feature indices."""
        return _Batch(self, examples).probabilities

    @classmethod
    def fit(
        cls,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        inverse_penalties: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> FactorizationMachine:
        """Train a model, dividing each weight's penalty by its positive ``inverse_penalties`` entry.

        A step updates only the features in its mini-batch. The others are regularized lazily when
        they next appear, which keeps a step cheap regardless of the number of rare features.
        """
        rng = np.random.default_rng(config.seed)
        prior = np.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9))
        factors = np.empty((config.factors, len(inverse_penalties)), np.float32)
        for row in factors:
            row[:] = rng.normal(0, 0.05, len(row))
        model = cls(np.array([prior]), np.zeros(len(inverse_penalties)), factors)
        grad_sq_sums = [
            np.full_like(param, 1e-4) for param in (model.bias, model.weights, factors)
        ]
        steps = config.steps if len(labels) else 0
        last_regularized = np.zeros(len(inverse_penalties), np.int32)

        def regularize(feature_ids: np.ndarray, step: int) -> FactorizationMachine:
            """Return the submodel for ``feature_ids``, regularized for all steps before ``step``."""
            submodel = cls(
                model.bias, model.weights[feature_ids], factors.take(feature_ids, 1)
            )
            penalty_scale = (
                (step - last_regularized[feature_ids]).astype(np.float32)
                * config.rate
                / max(len(labels), 1)
            )
            last_regularized[feature_ids] = step
            weight_threshold = (
                penalty_scale * config.sparsity / np.sqrt(grad_sq_sums[1][feature_ids])
            )
            factor_threshold = (
                penalty_scale
                / 2
                * config.factor_sparsity
                / np.sqrt(grad_sq_sums[2].take(feature_ids, 1))
            )
            _soft_threshold(submodel.weights, abs(submodel.weights), weight_threshold)
            _soft_threshold(
                submodel.factors,
                np.linalg.norm(submodel.factors, axis=0),
                factor_threshold,
            )
            return submodel

        for step in range(steps):
            batch_indices = rng.choice(
                len(labels), min(config.batch, len(labels)), replace=False
            )
            feature_ids, batch = reindex_features([examples[i] for i in batch_indices])
            submodel = regularize(feature_ids, step)
            grads = _Batch(submodel, batch).slopes(labels[batch_indices])
            rates = (
                config.rate,
                config.rate * inverse_penalties[feature_ids],
                config.rate / 2,
            )
            for param, indices, rate, grad_sq_sum, grad in zip(
                (submodel.bias, submodel.weights, submodel.factors),
                ([0], feature_ids, feature_ids),
                rates,
                grad_sq_sums,
                grads,
            ):
                grad = grad.astype(param.dtype)
                updated_sq_sum = grad_sq_sum.take(indices, -1) + grad**2
                param -= rate / np.sqrt(updated_sq_sum) * grad
                _assign_columns(grad_sq_sum, indices, updated_sq_sum)
            model.weights[feature_ids] = submodel.weights
            _assign_columns(factors, feature_ids, submodel.factors)
        for feature_ids in np.array_split(
            np.arange(len(inverse_penalties)),
            len(inverse_penalties) // _BLOCK_FEATURES + 1,
        ):
            submodel = regularize(feature_ids, steps)
            model.weights[feature_ids] = submodel.weights
            _assign_columns(factors, feature_ids, submodel.factors)
        return model


def reindex_features(
    examples: Sequence[np.ndarray],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct features, and the examples as indices into that array."""
    is_present = np.zeros(
        max((x.max(initial=0) for x in examples), default=0) + 1, bool
    )
    for example in examples:
        is_present[example] = True
    features = np.flatnonzero(is_present)
    index_map = np.empty(len(is_present), np.int32)
    index_map[features] = np.arange(len(features))
    return features, [index_map[example] for example in examples]


def _assign_columns(
    target: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> None:
    """Assign ``values`` to ``columns`` row by row, which is faster than assigning whole columns."""
    for row, row_values in zip(np.atleast_2d(target), np.atleast_2d(values)):
        row[columns] = row_values


def _soft_threshold(
    values: np.ndarray, norms: np.ndarray, threshold: np.ndarray
) -> None:
    values *= np.maximum(norms - threshold, 0) / np.maximum(norms, 1e-12)


class _Batch:
    """The forward pass over a batch, computed in time linear in the number of active features."""

    def __init__(self, model: FactorizationMachine, examples: Sequence[np.ndarray]):
        sizes = np.array([len(example) for example in examples])
        self._model = model
        self._features = np.concatenate(examples).astype(np.intp)
        self._sizes = sizes
        self._damping = 1 / np.sqrt(np.maximum(sizes, 1))
        offsets = (np.cumsum(sizes) - sizes)[sizes > 0]

        def sum_per_example(values: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(sizes))
            sums[sizes > 0] = np.add.reduceat(values.take(self._features), offsets)
            return sums

        self._sums = np.array([sum_per_example(row) for row in model.factors])
        interactions = (
            (self._sums**2).sum(axis=0) - sum_per_example(model.self_products)
        ) / 2
        log_odds = (
            model.bias + sum_per_example(model.weights) + interactions * self._damping
        )
        self.probabilities = (1 + np.tanh(log_odds / 2)) / 2

    def slopes(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the mean loss with respect to the bias, weights and factors."""

        def sum_per_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(
                self._features, values.repeat(self._sizes), len(self._model.weights)
            )

        errors = (self.probabilities - labels) / len(labels)
        scaled_errors = errors * self._damping
        factors = self._model.factors
        weighted_sums = np.reshape(
            [sum_per_feature(scaled_errors * sums) for sums in self._sums],
            factors.shape,
        )
        return (
            errors.sum(keepdims=True),
            sum_per_feature(errors),
            weighted_sums - factors * sum_per_feature(scaled_errors),
        )
