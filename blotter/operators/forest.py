"""A random forest for one short series, small enough to be grown inside a task.

All trees grow together, level by level: the rows are counted by tree, node and feature
bin, and every node is split where the squared error falls most.
"""

from __future__ import annotations

import numpy as np

BINS = 64


class Forest:
    """Regression trees on bootstrap samples of ``x`` (rows by features) and ``y``; predicts their mean."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 6, seed: int = 42) -> None:
        self.depth = depth
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS), method="lower"))[:-1] for column in x.T]
        codes, tree = self._codes(x), np.arange(trees)[:, None]
        drawn = np.random.default_rng(seed).multinomial(len(y), np.full(len(y), 1 / len(y)), size=trees).astype(float)
        # Children of node i are 2 i and 2 i + 1; the root is 1.
        self.feature, self.cut = np.zeros((2, trees, 1 << depth), int)
        node = np.ones((trees, len(y)), int)
        for level in range(depth):
            width = 1 << level
            best = np.full(trees * width, 1e-9)
            feature, cut = np.zeros(trees * width, int), np.full(trees * width, BINS)  # no gain: all rows go left
            for f in range(x.shape[1]):
                at = ((tree * width + node - width) * BINS + codes[:, f]).ravel()
                n, total = (np.bincount(at, w.ravel(), trees * width * BINS).reshape(-1, BINS).cumsum(1) for w in (drawn, drawn * y))
                rest, whole = n[:, -1:] - n, total[:, -1:]
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = total**2 / n + (whole - total) ** 2 / rest - whole**2 / n[:, -1:]
                gain[(n < 1) | (rest < 1)] = 0
                place = gain.argmax(1)
                top = gain[np.arange(len(gain)), place]
                better = top > best
                best[better], feature[better], cut[better] = top[better], f, place[better]
            self.feature[:, width:2 * width], self.cut[:, width:2 * width] = feature.reshape(trees, -1), cut.reshape(trees, -1)
            node = 2 * node + (codes[np.arange(len(y)), self.feature[tree, node]] > self.cut[tree, node])
        leaf = (tree * (2 << depth) + node).ravel()
        n, total = (np.bincount(leaf, w.ravel(), trees * (2 << depth)).reshape(trees, -1) for w in (drawn, drawn * y))
        self.value = total / np.maximum(n, 1)

    def _codes(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(edges, column) for edges, column in zip(self.edges, x.T, strict=True)])

    def predict(self, row: np.ndarray) -> float:
        codes, tree = self._codes(row[None, :])[0], np.arange(len(self.value))
        node = np.ones(len(tree), int)
        for _ in range(self.depth):
            node = 2 * node + (codes[self.feature[tree, node]] > self.cut[tree, node])
        return float(self.value[tree, node].mean())
