"""Sparse multinomial logistic regression: FTRL-Proximal training and temperature calibration.

See McMahan et al., "Ad click prediction: a view from the trenches" (2013), and Guo et al.,
"On calibration of modern neural networks" (2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_TEMPERATURES = np.geomspace(1 / 16, 16, 161)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with `n_rows` rows, stored in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class SparseWeights:
    """Per-class weights of the active features. `slots` maps each feature to its column, or -1 if it is inactive."""

    slots: np.ndarray
    by_class: np.ndarray

    def logits(self, examples: SparseMatrix) -> np.ndarray:
        """Compute logits with shape (n_examples, n_classes)."""
        slots = self.slots[examples.features]
        active_entries = np.flatnonzero(slots >= 0)
        slots, rows, values = (
            slots[active_entries],
            examples.rows[active_entries],
            examples.values[active_entries],
        )
        return np.stack(
            [
                np.bincount(rows, values * weights[slots], examples.n_rows)
                for weights in self.by_class
            ],
            axis=1,
        )


@dataclass(frozen=True)
class FtrlTrainer:
    """FTRL-Proximal trainer with elastic net regularisation: `l1` zeroes out small weights and `l2` shrinks the rest.

    The per-coordinate learning rate is `alpha` / (`beta` + sqrt(sum of squared gradients)).
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self,
        batches: Sequence[tuple[SparseMatrix, np.ndarray]],
        n_features: int,
        n_classes: int,
    ) -> SparseWeights:
        """Train on mini-batches of examples and class indices. Each step updates only the features in its batch."""
        z, sq_grad_sum = np.zeros((2, n_features, n_classes), np.float32)
        for examples, labels in list(batches) * self.epochs:
            batch_features, columns = np.unique(examples.features, return_inverse=True)
            inputs = np.zeros((examples.n_rows, len(batch_features)), np.float32)
            inputs[examples.rows, columns] = examples.values
            old_sq_sum = sq_grad_sum[batch_features]
            weights = self._leader(z[batch_features], old_sq_sum)
            errors = softmax(inputs @ weights)
            errors[np.arange(len(labels)), labels] -= 1
            gradient = inputs.T @ errors
            sq_grad_sum[batch_features] = new_sq_sum = old_sq_sum + gradient**2
            z[batch_features] += (
                gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
            )

        active_features = np.flatnonzero((np.abs(z) > self.l1).any(axis=1))
        slots = np.full(n_features, -1, np.int32)
        slots[active_features] = np.arange(len(active_features))
        return SparseWeights(
            slots,
            np.ascontiguousarray(
                self._leader(z[active_features], sq_grad_sum[active_features]).T
            ),
        )

    def _leader(self, z: np.ndarray, sq_grad_sum: np.ndarray) -> np.ndarray:
        """Solve for the weights that minimise the regularised cumulative linearised loss (`z` as in McMahan et al.)."""
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(sq_grad_sum)) / self.alpha + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out examples, or 1 if there are none.

    As in Platt scaling, targets are smoothed to allow for one unseen error, avoiding overconfidence on a few easy examples.
    """
    n_examples, n_classes = logits.shape
    if not n_examples:
        return 1.0
    smoothing = 1 / (n_examples + 2)
    targets = np.eye(n_classes)[labels] * (1 - smoothing) + smoothing / n_classes
    shifted_logits = logits - logits.max(axis=1, keepdims=True)
    target_logit_sum = (targets * shifted_logits).sum()
    losses = [
        np.log(np.exp(shifted_logits / t).sum(axis=1)).sum() - target_logit_sum / t
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
