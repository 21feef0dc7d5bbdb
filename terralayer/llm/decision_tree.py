"""A small binary decision tree over numeric features, grown by Gini impurity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Node:
    """Rows with `feature` at most `limit` go to `low`, others to `high`; a leaf has only `label`."""

    label: bool
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def _impurity(labels: np.ndarray) -> float:
    share = labels.mean()
    return len(labels) * share * (1 - share)


def grow(features: np.ndarray, labels: np.ndarray, depth: int = 6) -> Node:
    """The tree for these rows; of equally good splits the first feature and least limit win."""
    leaf = Node(bool(labels.mean() >= 0.5))
    if depth == 0 or labels.all() or not labels.any():
        return leaf
    best = (_impurity(labels) - 1e-9, -1, 0.0)
    for feature in range(features.shape[1]):
        values = np.unique(features[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = features[:, feature] <= limit
            best = min(best, (_impurity(labels[low]) + _impurity(labels[~low]), feature, float(limit)))
    if best[1] < 0:
        return leaf
    low = features[:, best[1]] <= best[2]
    return Node(
        leaf.label, best[1], best[2], grow(features[low], labels[low], depth - 1), grow(features[~low], labels[~low], depth - 1)
    )


def decide(tree: Node, row: tuple[float, ...]) -> bool:
    while tree.low and tree.high:
        tree = tree.low if row[tree.feature] <= tree.limit else tree.high
    return tree.label
