"""A binary linear-chain conditional random field (CRF), vectorized across sequences."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from eventferry.llm import arrays


def _indices_by_step(offsets: np.ndarray) -> list[np.ndarray]:
    """Group the item indices of all sequences by time step, starting from the second step."""
    positions = arrays.positions_within_rows(offsets)
    return np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
    )[1:-1]


@dataclass(frozen=True)
class LinearChainModel:
    """A CRF that scores ``features @ weights`` per item labelled 1, plus label ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        *,
        penalty: float = 0.01,
        iterations: int = 120,
    ) -> Self:
        """Maximize the log-likelihood with an L2 ``penalty``, using resilient propagation (Rprop)."""
        n_features = features.shape[1]
        params = np.zeros(n_features + 4)
        prev_direction = np.zeros(n_features + 4)
        step_sizes = np.full(n_features + 4, 0.1)
        for _ in range(iterations):
            model = cls(params[:n_features], params[n_features:].reshape(2, 2))
            direction = np.sign(
                model.gradient(features, labels, offsets) - penalty * params
            )
            sign_agreement = direction * prev_direction
            step_factors = np.select(
                [sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1
            )
            step_sizes = np.minimum(step_sizes * step_factors, 1)
            prev_direction = np.where(sign_agreement < 0, 0, direction)
            params = params + step_sizes * prev_direction
        return cls(params[:n_features], params[n_features:].reshape(2, 2))

    def gradient(
        self, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood gradient for the weights, followed by the transitions.

        Computed as observed minus expected counts, using the forward-backward algorithm.
        """
        emissions = self._item_scores(features)
        steps = _indices_by_step(offsets)
        forward = emissions.copy()
        backward = emissions.copy()
        for indices in steps:
            path_scores = forward[indices - 1, :, None] + self.transitions
            forward[indices] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for indices in reversed(steps):
            path_scores = self.transitions + backward[indices, None, :]
            backward[indices - 1] += np.logaddexp(
                path_scores[:, :, 0], path_scores[:, :, 1]
            )
        marginal_scores = forward + backward - emissions
        log_partition = np.logaddexp(marginal_scores[:, 0], marginal_scores[:, 1])
        non_initial = np.flatnonzero(arrays.positions_within_rows(offsets))
        pair_scores = (
            forward[non_initial - 1, :, None]
            + self.transitions
            + backward[non_initial, None, :]
        )
        expected = (
            np.exp(pair_scores - log_partition[non_initial, None, None]).sum(0).ravel()
        )
        observed = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        )
        residuals = labels - np.exp(marginal_scores[:, 1] - log_partition)
        return np.concatenate([residuals @ features, observed - expected])

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely labels using Viterbi decoding. Ties go to label 1."""
        best_scores = self._item_scores(features)
        steps = _indices_by_step(offsets)
        backpointers = np.zeros(best_scores.shape, int)
        for indices in steps:
            path_scores = best_scores[indices - 1, :, None] + self.transitions
            backpointers[indices] = path_scores[:, 1] >= path_scores[:, 0]
            best_scores[indices] += path_scores.max(1)
        labels = (best_scores[:, 1] >= best_scores[:, 0]).astype(int)
        for indices in reversed(steps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels.astype(bool)

    def _item_scores(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.zeros(len(features)), features @ self.weights])
