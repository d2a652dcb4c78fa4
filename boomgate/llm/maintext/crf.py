"""A linear-chain conditional random field (CRF), vectorised across sequences at each timestep with NumPy."""

from dataclasses import dataclass

import numpy as np


def _rows_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the row indices of the active sequences at each timestep.

    Sequences are ordered longest first, so those active at a timestep are a prefix of those at the previous one.
    """
    order = np.argsort(-lengths, kind="stable")
    start_offsets = (np.cumsum(lengths) - lengths)[order]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [
        start_offsets[:batch_size] + timestep
        for timestep, batch_size in enumerate(batch_sizes)
    ]


@dataclass(frozen=True)
class LinearChainCRF:
    """A linear-chain CRF with emission (feature by state), transition and initial-state weights."""

    emission: np.ndarray
    transition: np.ndarray
    initial: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely states using Viterbi. ``features`` concatenates sequences of the given ``lengths``."""
        best_scores = features @ self.emission
        timesteps = _rows_by_timestep(lengths)
        backpointers = np.zeros(best_scores.shape, np.int8)
        for rows in timesteps[:1]:
            best_scores[rows] += self.initial
        for rows in timesteps[1:]:
            path_scores = best_scores[rows - 1, :, None] + self.transition
            backpointers[rows] = path_scores.argmax(axis=1)
            best_scores[rows] += path_scores.max(axis=1)
        states = best_scores.argmax(axis=1)
        for rows in timesteps[:0:-1]:
            states[rows - 1] = backpointers[rows, states[rows]]
        return states

    def expectations(
        self, features: np.ndarray, timesteps: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-row state marginals and expected transition counts using the forward-backward algorithm."""
        scores = features @ self.emission
        exp_transition = np.exp(self.transition)
        scores[timesteps[0]] += self.initial
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        forward = exp_scores.copy()
        backward = np.ones_like(exp_scores)
        transitions = np.zeros_like(exp_transition)
        for rows in timesteps[1:]:
            unscaled_forward = forward[rows - 1] @ exp_transition * exp_scores[rows]
            forward[rows] = unscaled_forward / unscaled_forward.sum(
                axis=1, keepdims=True
            )
        for rows in timesteps[:0:-1]:
            weighted_backward = exp_scores[rows] * backward[rows]
            unscaled_backward = weighted_backward @ exp_transition.T
            normalizer = (forward[rows - 1] * unscaled_backward).sum(
                axis=1, keepdims=True
            )
            backward[rows - 1] = unscaled_backward / normalizer
            transitions += forward[rows - 1].T @ (weighted_backward / normalizer)
        joint = forward * backward
        return joint / joint.sum(axis=1, keepdims=True), transitions * exp_transition


def fit_crf(
    features: np.ndarray,
    states: np.ndarray,
    lengths: np.ndarray,
    n_states: int,
    *,
    l2: float = 0.1,
    epochs: int = 120
) -> LinearChainCRF:
    """Maximise the L2-regularised conditional log-likelihood using Adam with linear learning rate decay."""
    timesteps = _rows_by_timestep(lengths)
    targets = np.eye(n_states)[states]
    non_initial_rows = np.setdiff1d(np.arange(len(states)), timesteps[0])
    observed_transitions = targets[non_initial_rows - 1].T @ targets[non_initial_rows]
    weights = np.zeros((features.shape[1] + n_states + 1, n_states))
    model = LinearChainCRF(
        weights[: features.shape[1]], weights[features.shape[1] : -1], weights[-1]
    )
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for epoch in range(1, epochs + 1):
        marginals, expected_transitions = model.expectations(features, timesteps)
        residuals = targets - marginals
        gradient = np.vstack(
            [
                features.T @ residuals,
                observed_transitions - expected_transitions,
                residuals[timesteps[0]].sum(axis=0),
            ]
        )
        gradient -= l2 * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        bias_correction = 1 - 0.9**epoch
        weights += (
            0.3
            * (1 - (epoch - 1) / epochs)
            * (first_moment / bias_correction)
            / (np.sqrt(second_moment / bias_correction) + 1e-8)
        )
    return model
