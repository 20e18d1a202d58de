"""Gradient-boosted trees on binned features, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Forest:
    """Complete binary trees by level: node n has children 2n + 1 and 2n + 2."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes
    value: np.ndarray  # trees x leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        at, inner = np.arange(len(rows)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, leaf_weight: float = 5.0
) -> Forest:
    """Fit by logistic loss; each split is the best cut between feature histogram bins.

    With no rows, or one label only, the forest gives the labels' smoothed mean everywhere.
    """
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    base, inner = float(np.log(mean / (1 - mean))), 2**depth - 1
    n_features = rows.shape[1]
    if not len(rows) or labels.min() == labels.max():
        none = np.zeros((0, inner))
        return Forest(base, none.astype(np.int64), none, np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS)[1:-1])) for f in range(n_features)]
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f], side="left") for f in range(n_features)], axis=1)
    features = np.zeros((trees, inner), dtype=np.int64)
    thresholds = np.full((trees, inner), np.inf)
    values = np.zeros((trees, inner + 1))
    total = np.full(len(rows), base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = labels - p, p * (1 - p)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f in range(n_features):
                if not len(cuts[f]):
                    continue
                cell = (node - first) * BINS + binned[:, f]
                g = np.bincount(cell, slope, width * BINS).reshape(width, BINS)
                h = np.bincount(cell, weight, width * BINS).reshape(width, BINS)
                left_g, left_h = g.cumsum(1)[:, : len(cuts[f])], h.cumsum(1)[:, : len(cuts[f])]
                all_g, all_h = g.sum(1)[:, None], h.sum(1)[:, None]
                gain = (
                    left_g**2 / (left_h + leaf_weight)
                    + (all_g - left_g) ** 2 / (all_h - left_h + leaf_weight)
                    - all_g**2 / (all_h + leaf_weight)
                )
                cut = gain.argmax(1)
                better = gain[np.arange(width), cut] > best
                best[better] = gain[np.arange(width), cut][better]
                features[tree, first : first + width][better] = f
                thresholds[tree, first : first + width][better] = cuts[f][cut[better]]
            right = rows[np.arange(len(rows)), features[tree, node]] > thresholds[tree, node]
            node = 2 * node + 1 + right
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, weight, inner + 1)
        values[tree] = rate * g / (h + leaf_weight)
        total += values[tree][leaf]
    return Forest(base, features, thresholds, values)
