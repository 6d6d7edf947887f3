"""A binary classification tree for small datasets, with Gini splits and cost-complexity pruning."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_DEPTH = 12
LEAF_COST = 0.0003


@dataclass(frozen=True)
class Tree:
    """A tree node: either a leaf that predicts `verdict` or a split on a feature threshold."""

    verdict: bool
    feature: int | None = None
    threshold: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict the label for each row of the feature matrix."""
        predictions = np.full(len(features), self.verdict)
        if self.feature is not None and len(features):
            is_low = features[:, self.feature] <= self.threshold
            predictions[is_low] = self.low.predict(features[is_low])
            predictions[~is_low] = self.high.predict(features[~is_low])
        return predictions


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int = MAX_DEPTH,
    leaf_cost: float = LEAF_COST,
) -> Tree:
    """Fit a tree greedily, pruning leaves that reduce the error rate by `leaf_cost` or less.

    Ties between splits go to the first one, and a leaf with equal class counts predicts true.
    """
    return _grow_subtree(features, labels, max_depth, leaf_cost * len(labels))[0]


def _grow_subtree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, leaf_penalty: float
) -> tuple[Tree, float]:
    """Return the pruned subtree and its cost: the error count plus `leaf_penalty` per leaf."""
    n_true = int(labels.sum())
    errors = min(n_true, len(labels) - n_true)
    leaf = Tree(2 * n_true >= len(labels))
    if max_depth == 0 or errors <= leaf_penalty or (features == features[0]).all():
        return leaf, errors + leaf_penalty
    feature, threshold = _find_best_split(features, labels)
    is_low = features[:, feature] <= threshold
    (low, low_cost), (high, high_cost) = (
        _grow_subtree(features[mask], labels[mask], max_depth - 1, leaf_penalty)
        for mask in (is_low, ~is_low)
    )
    if low_cost + high_cost >= errors + leaf_penalty:
        return leaf, errors + leaf_penalty
    return Tree(leaf.verdict, feature, threshold, low, high), low_cost + high_cost


def _find_best_split(features: np.ndarray, labels: np.ndarray) -> tuple[int, float]:
    order = np.argsort(features.T, axis=1, kind="stable")
    values = np.take_along_axis(features.T, order, axis=1)
    n_low = np.arange(1, len(labels))
    true_low = labels[order].cumsum(axis=1)[:, :-1]
    n_high = len(labels) - n_low
    true_high = labels.sum() - true_low
    impurity = true_low * (1 - true_low / n_low) + true_high * (1 - true_high / n_high)
    impurity[values[:, 1:] == values[:, :-1]] = np.inf
    feature, split_index = np.unravel_index(impurity.argmin(), impurity.shape)
    return int(feature), float(values[feature, split_index : split_index + 2].mean())
