"""Histogram gradient-boosted trees for a yes-or-no label, as flat arrays.

Trees are complete binary trees of one depth, so node i has the children 2i + 1 and 2i + 2 and
a forest is three arrays. Rows walk all trees level by level with array lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """``feature`` and ``threshold`` per tree and inner node, ``value`` per tree and leaf."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        bins: int = 64, l2: float = 5.0) -> Forest:
    """Fit a forest to rows ``x`` with labels ``y`` (0 or 1). Without rows every score is 0.5."""
    inner, width = 2 ** depth - 1, x.shape[1]
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    forest = Forest(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not len(x):
        return forest
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], 1)
    total = np.full(len(x), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(x), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            cell = (((node - first)[:, None] * width + np.arange(width)) * bins + binned).ravel()
            shape = (count, width, bins)
            g = np.bincount(cell, np.repeat(slope, width), count * width * bins).reshape(shape).cumsum(2)
            h = np.bincount(cell, np.repeat(curve, width), count * width * bins).reshape(shape).cumsum(2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + l2) + (g_all - g) ** 2 / (h_all - h + l2) - g_all ** 2 / (h_all + l2)
            for k in range(count):
                f, b = np.unravel_index(gain[k].argmax(), gain[k].shape)
                if gain[k, f, b] > 1e-6 and b < len(edges[f]):
                    forest.feature[t, first + k], forest.threshold[t, first + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(x)), forest.feature[t, node]] > forest.threshold[t, node])
        leaf = node - inner
        forest.value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + l2)
        total += forest.value[t][leaf]
    return forest
