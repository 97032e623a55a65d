"""Gradient-boosted trees for a bounded table of training rows, with vectorised prediction."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Logistic boosting of trees of fixed depth over up to 32 value ranges per feature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 4, rate: float = 0.3, ridge: float = 2.0):
        self.depth = depth
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[1:-1], method="lower")) for c in x.T]
        bins = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T, strict=True)], axis=1)
        margin = np.zeros(len(y))
        self.splits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for _ in range(trees):
            p = 1 / (1 + np.exp(-margin))
            gradient, weight, leaf = y - p, p * (1 - p), np.zeros(len(y), np.int64)
            features, limits = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
            for level in range(depth):
                nodes = 2**level
                best = np.zeros(nodes)
                for f, cut in enumerate(cuts):
                    at = leaf * 33 + bins[:, f]
                    g = np.bincount(at, gradient, nodes * 33).reshape(nodes, 33).cumsum(axis=1)
                    h = np.bincount(at, weight, nodes * 33).reshape(nodes, 33).cumsum(axis=1)
                    all_g, all_h = g[:, -1:], h[:, -1:]
                    gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
                    k = gain[:, : len(cut)].argmax(axis=1)
                    top = gain[np.arange(nodes), k]
                    for n in np.flatnonzero(top > best + 1e-9):
                        best[n], features[nodes - 1 + n], limits[nodes - 1 + n] = top[n], f, cut[k[n]]
                at = nodes - 1 + leaf
                leaf = 2 * leaf + (x[np.arange(len(y)), features[at]] > limits[at])
            value = rate * np.bincount(leaf, gradient, 2**depth) / (np.bincount(leaf, weight, 2**depth) + ridge)
            self.splits.append((features, limits, value))
            margin += value[leaf]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.zeros(len(x)), np.arange(len(x))
        for features, limits, value in self.splits:
            leaf = np.zeros(len(x), np.int64)
            for level in range(self.depth):
                at = 2**level - 1 + leaf
                leaf = 2 * leaf + (x[rows, features[at]] > limits[at])
            out += value[leaf]
        return out
