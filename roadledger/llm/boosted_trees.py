"""Gradient-boosted trees over histograms, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeSettings:
    trees: int = 80
    depth: int = 4
    bins: int = 64
    rate: float = 0.15
    l2: float = 1.0
    least_weight: float = 2.0  # sum of second derivatives that a leaf needs


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees of one depth: node i of a tree has the children
    2i + 1 and 2i + 2, and its leaves follow the inner nodes."""

    bias: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """All rows go down all trees at once, one level at a time."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), np.int64)
        inner = self.feature.shape[1]
        for _ in range((inner + 1).bit_length() - 1):
            right = np.take_along_axis(rows, self.feature[trees, node], axis=1) > self.threshold[trees, node]
            node = 2 * node + 1 + right
        return _sigmoid(self.bias + self.value[trees, node - inner].sum(axis=1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_trees(rows: np.ndarray, labels: np.ndarray, settings: TreeSettings = TreeSettings()) -> TreeEnsemble:
    """Fit to 0/1 ``labels`` by logistic loss. No rows give the constant 0.5."""
    inner, n = 2 ** settings.depth - 1, len(rows)
    rate = (labels.sum() + 1) / (n + 2)
    bias = float(np.log(rate / (1 - rate)))
    features = rows.shape[1]
    feature = np.zeros((settings.trees, inner), np.int64)
    threshold = np.full((settings.trees, inner), np.inf)
    value = np.zeros((settings.trees, inner + 1))
    if not n:
        return TreeEnsemble(bias, feature, threshold, value)

    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, settings.bins + 1)[1:-1])) for f in range(features)]
    binned = np.stack([np.searchsorted(edge, rows[:, f]) for f, edge in enumerate(edges)], axis=1)
    cell = binned + np.arange(features) * settings.bins
    margin = np.full(n, bias)
    for tree in range(settings.trees):
        p = _sigmoid(margin)
        gradient, weight, node = p - labels, p * (1 - p), np.zeros(n, np.int64)
        for level in range(settings.depth):
            first, width = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * features * settings.bins + cell).ravel()
            sums = [np.bincount(at, np.repeat(v, features), width * features * settings.bins)
                    .reshape(width, features, settings.bins).cumsum(axis=2) for v in (gradient, weight)]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = g ** 2 / (h + settings.l2) + (all_g - g) ** 2 / (all_h - h + settings.l2) - all_g ** 2 / (all_h + settings.l2)
            gain[(h < settings.least_weight) | (all_h - h < settings.least_weight)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            chosen, cut = np.divmod(best, settings.bins)
            splits = gain.reshape(width, -1)[np.arange(width), best] > 1e-9
            for i in np.flatnonzero(splits):
                feature[tree, first + i] = chosen[i]
                threshold[tree, first + i] = edges[chosen[i]][cut[i]]
            node = 2 * node + 1 + (rows[np.arange(n), feature[tree, node]] > threshold[tree, node])
        leaf = node - inner
        value[tree] = -settings.rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + settings.l2)
        margin += value[tree, leaf]
    return TreeEnsemble(bias, feature, threshold, value)
