"""Online logistic regression with FTRL-Proximal (McMahan et al., 2013) over sets of hashed features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal trainer with per-coordinate learning rate ``alpha / (beta + sqrt(sum of squared gradients))``.

    The ``l1`` and ``l2`` penalties scale with the epoch number, so more epochs refine the fit without reducing
    sparsity. Features that occur in fewer than ``min_examples`` examples are dropped. A feature's value is its
    log-count ratio (Wang and Manning, 2012), which lets a rare but predictive feature overcome the penalty before a
    frequent but uninformative one.

    Each step masks a ``dropout`` fraction of the example's features (Wager et al., 2013), so that every predictive
    feature gets a weight rather than only the first few. Weights are not rescaled after training: an unseen text
    contains only some of the learned features, just like a training example after dropout.
    """

    alpha: float = 0.6
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.001
    epochs: int = 10
    min_examples: int = 2
    smoothing: float = 2.0
    dropout: float = 0.5
    seed: int = 42

    def fit(
        self, examples: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Train and return the features with non-zero weights, their logit contributions and the unpenalised bias."""
        features = _frequent_features(examples, self.min_examples)
        coordinates = [
            np.append(_feature_indices(features, example), len(features))
            for example in examples
        ]
        feature_values = _log_count_ratios(
            coordinates, labels, len(features) + 1, self.smoothing
        )
        penalty_mask = np.ones(len(feature_values))
        feature_values[-1], penalty_mask[-1] = 1.0, 0.0
        z = np.zeros(len(feature_values))
        grad_norms = np.zeros(len(feature_values))

        def compute_weights(indices, epoch: int) -> np.ndarray:
            penalty_scale = epoch * penalty_mask[indices]
            z_values = z[indices]
            soft_thresholded = (
                np.clip(z_values, -self.l1 * penalty_scale, self.l1 * penalty_scale)
                - z_values
            )
            return soft_thresholded / (
                (self.beta + grad_norms[indices]) / self.alpha + self.l2 * penalty_scale
            )

        rng = np.random.default_rng(self.seed)
        for epoch in range(1, self.epochs + 1):
            for row in rng.permutation(len(examples)):
                indices = coordinates[row]
                indices = indices[
                    rng.random(len(indices)) >= self.dropout * penalty_mask[indices]
                ]
                inputs = feature_values[indices]
                weights = compute_weights(indices, epoch)
                old_norms = grad_norms[indices]
                gradient = (sigmoid((weights * inputs).sum()) - labels[row]) * inputs
                grad_norms[indices] = new_norms = np.sqrt(
                    old_norms * old_norms + gradient * gradient
                )
                z[indices] += gradient - (new_norms - old_norms) / self.alpha * weights

        coefficients = compute_weights(slice(None), self.epochs) * feature_values
        nonzero_indices = np.flatnonzero(coefficients[:-1])
        return (
            features[nonzero_indices],
            coefficients[nonzero_indices],
            float(coefficients[-1]),
        )


def _frequent_features(examples: Sequence[np.ndarray], min_examples: int) -> np.ndarray:
    """Return the sorted features that occur in at least ``min_examples`` examples."""
    all_features = np.concatenate(examples)
    all_features.sort()
    shifted = all_features[min_examples - 1 :]
    return np.unique(shifted[shifted == all_features[: len(shifted)]])


def _feature_indices(features: np.ndarray, example: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(features, example)
    in_bounds = indices < len(features)
    return indices[in_bounds][features[indices[in_bounds]] == example[in_bounds]]


def _log_count_ratios(
    coordinates: list[np.ndarray], labels: np.ndarray, n_features: int, smoothing: float
) -> np.ndarray:
    """Compute each feature's log-count ratio, adding ``smoothing`` pseudo-counts split by the class prior."""
    class_counts = np.bincount(labels.astype(int), minlength=2)[:, None] + 1.0
    feature_counts = np.zeros((2, n_features))
    for indices, label in zip(coordinates, labels):
        feature_counts[int(label), indices] += 1
    log_negative, log_positive = np.log(
        feature_counts / class_counts + smoothing / class_counts.sum()
    )
    return log_positive - log_negative
