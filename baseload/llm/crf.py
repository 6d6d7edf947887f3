"""Training and Viterbi decoding for a binary linear-chain conditional random field (CRF)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

REG_PARAM = 0.1

_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF that scores `weights @ features` per true label and `stay` per self-transition."""

    weights: np.ndarray
    stay: float

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence delimited by `offsets`; ties go to true.

        With two labels, the Viterbi table reduces to one margin per step: the score of the best
        path ending in true minus the score of the best path ending in false.
        """
        margins = (features @ self.weights).tolist()
        limit = abs(self.stay)
        sign = 1 if self.stay >= 0 else -1
        labels = [False] * len(margins)
        for start, end in pairwise(offsets.tolist()):
            for step in range(start + 1, end):
                margins[step] += sign * max(-limit, min(limit, margins[step - 1]))
            transition_bias = 0.0
            for step in reversed(range(start, end)):
                labels[step] = margins[step] + transition_bias >= 0
                transition_bias = self.stay if labels[step] else -self.stay
        return np.array(labels, bool)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, reg_param: float = REG_PARAM
) -> LinearChainCRF:
    """Fit by L2-regularised maximum likelihood; both arrays are indexed by sequence and step."""

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = log_loss(parameters, features, labels)
        return (
            loss + reg_param * parameters @ parameters / 2,
            gradient + reg_param * parameters,
        )

    solution = _minimize(objective, np.zeros(features.shape[2] + 1))
    return LinearChainCRF(solution[:-1], float(solution[-1]))


def log_loss(
    parameters: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the negative log-likelihood and its gradient with the forward-backward algorithm."""
    scores = (features @ parameters[:-1]).T
    stay_weight = parameters[-1]
    emissions = np.stack([np.zeros_like(scores), scores], axis=1)
    forward = emissions.copy()
    backward = emissions.copy()
    for step in range(1, len(scores)):
        forward[step] += np.logaddexp(
            forward[step - 1] + stay_weight, forward[step - 1, ::-1]
        )
        backward[~step] += np.logaddexp(
            backward[-step] + stay_weight, backward[-step, ::-1]
        )
    log_partition = np.logaddexp(*forward[-1])
    marginals = np.exp(forward[:, 1] + backward[:, 1] - scores - log_partition)
    expected_self_transitions = np.exp(
        forward[:-1] + stay_weight + backward[1:] - log_partition
    ).sum()
    self_transitions = np.count_nonzero(labels[:, 1:] == labels[:, :-1])
    loss = log_partition.sum() - scores[labels.T].sum() - stay_weight * self_transitions
    return (
        loss,
        np.r_[
            np.tensordot(marginals.T - labels, features),
            expected_self_transitions - self_transitions,
        ],
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple], point: np.ndarray
) -> np.ndarray:
    """Run BFGS with backtracking line search until the strictly convex objective converges."""
    value, gradient = objective(point)
    inv_hessian = identity = np.eye(len(point))
    while True:
        step = -inv_hessian @ gradient
        step /= max(1.0, np.linalg.norm(step) / 4)
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        if value - trial[0] <= _TOLERANCE * max(1.0, value):
            return point + step
        grad_delta = trial[1] - gradient
        projection = identity - np.outer(step, grad_delta) / (step @ grad_delta)
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_delta
        )
        point, (value, gradient) = point + step, trial
