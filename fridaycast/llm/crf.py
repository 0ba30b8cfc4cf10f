"""A linear-chain conditional random field (CRF) with forward-backward training and batched Viterbi decoding.

A batch consists of a flat token array and the sequence lengths. Each time step is vectorized across the sequences
that are still active, so no padding is needed.
"""

from dataclasses import dataclass

import numpy as np

FORBIDDEN_SCORE = -1e4


@dataclass(frozen=True)
class Crf:
    """CRF weights: ``emissions`` per feature and tag, and ``transitions`` per tag pair. Tag 0 is the start state."""

    emissions: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Compute emission scores per token and tag. ``features`` has shape (n_templates, n_tokens)."""
        scores = self.emissions.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.emissions.take(template, axis=0)
        return scores

    def decode(
        self, features: np.ndarray, lengths: np.ndarray, margin: float = 0.0
    ) -> np.ndarray:
        """Find the best tag sequences with the Viterbi algorithm, adding ``margin`` to tag 0's score at every token."""
        scores = self.scores(features)
        steps = _steps(lengths)
        scores[:, 0] += margin
        lattice = []
        for tokens in steps:
            if lattice:
                path_scores = (
                    lattice[-1][:, None, : len(tokens)] + self.transitions[:, :, None]
                ).max(axis=0)
            else:
                path_scores = self.transitions[0][:, None]
            lattice.append(np.add(path_scores, scores[tokens].T, order="C"))

        tags = np.zeros(len(scores), np.intp)
        next_tags = np.zeros(0, np.intp)
        for tokens, best_scores in zip(reversed(steps), reversed(lattice)):
            best_scores[:, : len(next_tags)] += self.transitions[:, next_tags]
            tags[tokens] = next_tags = best_scores.argmax(axis=0)
        return tags

    def expectations(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
        scores = self.scores(features)
        steps = _steps(lengths)
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        prev_forward = np.zeros_like(potentials)
        forward = np.zeros_like(potentials)
        backward = np.ones_like(potentials)
        scales = np.ones((len(potentials), 1))
        for step, tokens in enumerate(steps):
            prev_forward[tokens] = (
                forward[tokens - 1] if step else np.eye(len(exp_transitions))[0]
            )
            unnormalized = (prev_forward[tokens] @ exp_transitions) * potentials[tokens]
            scales[tokens] = unnormalized.sum(axis=1, keepdims=True)
            forward[tokens] = unnormalized / scales[tokens]
        for tokens in reversed(steps[1:]):
            backward[tokens - 1] = (
                potentials[tokens] * backward[tokens] / scales[tokens]
            ) @ exp_transitions.T
        return forward * backward, exp_transitions * (
            prev_forward.T @ (potentials * backward / scales)
        )


def train(
    features: np.ndarray,
    n_features: int,
    lengths: np.ndarray,
    tags: np.ndarray,
    transition_mask: np.ndarray,
    l2: float = 0.1,
    iterations: int = 60,
    learning_rate: float = 0.3,
) -> Crf:
    """Maximize the L2-regularized likelihood of ``tags`` with Adam. Decoding is restricted to ``transition_mask``."""
    n_tags = len(transition_mask)
    prev_tags = np.roll(tags, 1)
    prev_tags[np.cumsum(lengths) - lengths] = 0
    observed_counts = np.bincount(
        prev_tags * n_tags + tags, minlength=n_tags**2
    ).reshape(n_tags, n_tags)

    def build_model(weights: np.ndarray) -> Crf:
        return Crf(
            np.float32(weights[:n_features]),
            np.float32(
                np.where(transition_mask, weights[n_features:], FORBIDDEN_SCORE)
            ),
        )

    weights, first_moment, second_moment = (
        np.zeros((n_features + n_tags, n_tags)) for _ in range(3)
    )
    for iteration in range(1, iterations + 1):
        residuals, expected_counts = build_model(weights).expectations(
            features, lengths
        )
        residuals[np.arange(len(tags)), tags] -= 1
        emission_grads = [
            np.bincount(features.ravel(), np.tile(col, len(features)), n_features)
            for col in residuals.T
        ]
        gradient = (
            np.vstack(
                [np.column_stack(emission_grads), expected_counts - observed_counts]
            )
            + l2 * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        weights -= (
            learning_rate
            * (1 - iteration / (iterations + 1))
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
    return build_model(weights)


def _steps(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices of the active sequences at each time step, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    start_offsets = (np.cumsum(lengths) - lengths)[order]
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [start_offsets[:n] + position for position, n in enumerate(n_active)]
