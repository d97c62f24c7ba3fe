"""A small binary decision tree, fitted on the driver from a table of some dozen rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Leaf:
    """Share of label 1 among the training rows that end here."""

    share: float


@dataclass(frozen=True)
class Split:
    """Rows whose ``feature`` is at most ``at`` go left, the others right."""

    feature: int
    at: float
    left: "Split | Leaf"
    right: "Split | Leaf"


def _impurity(labels: np.ndarray) -> float:
    return len(labels) * labels.mean() * (1 - labels.mean()) if len(labels) else 0.0


def fit(features: np.ndarray, labels: np.ndarray, depth: int) -> Split | Leaf:
    """Split by Gini impurity until ``depth`` or purity; of equal splits, the first feature and lowest value win."""
    best = None
    if depth and 0 < labels.mean() < 1:
        for feature in range(features.shape[1]):
            values = np.unique(features[:, feature])
            for at in (values[:-1] + values[1:]) / 2:
                left = features[:, feature] <= at
                cost = _impurity(labels[left]) + _impurity(labels[~left])
                if best is None or cost < best[0] - 1e-9:
                    best = cost, feature, float(at), left
    if best is None:
        return Leaf(float(labels.mean()))
    _, feature, at, left = best
    return Split(feature, at, fit(features[left], labels[left], depth - 1), fit(features[~left], labels[~left], depth - 1))


def predict(tree: Split | Leaf, row: Sequence[float]) -> float:
    """Share of label 1 for one row of features."""
    while isinstance(tree, Split):
        tree = tree.left if row[tree.feature] <= tree.at else tree.right
    return tree.share
