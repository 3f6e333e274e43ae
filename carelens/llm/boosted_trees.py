"""Gradient-boosted decision trees for two classes, in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Complete binary trees of one depth, whose leaf values add up to the log-odds of class 1."""

    def __init__(self, depth: int = 4, trees: int = 40, rate: float = 0.3, bins: int = 32, penalty: float = 1.0):
        self.depth, self.count, self.rate, self.bins, self.penalty = depth, trees, rate, bins, penalty
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Each tree fits the gradients that the earlier ones leave, choosing splits among quantiles."""
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in rows.T]
        binned = np.stack([np.searchsorted(cut, column) for cut, column in zip(cuts, rows.T)], axis=1)
        odds = np.zeros(len(rows))
        for _ in range(self.count):
            chance = 1 / (1 + np.exp(-odds))
            tree = self._grow(binned, cuts, labels - chance, chance * (1 - chance))
            self.trees.append(tree)
            odds += self._leaves(tree, rows)
        return self

    def _grow(self, binned: np.ndarray, cuts: list[np.ndarray], slope: np.ndarray, curve: np.ndarray) -> tuple:
        inner = 2**self.depth - 1
        feature, threshold, value = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(inner + 1)
        node = np.zeros(len(binned), int)
        for at in range(inner):
            here = np.flatnonzero(node == at)
            best = 1e-6
            for number, cut in enumerate(cuts):
                if len(cut) and len(here):
                    steps, sizes = (
                        np.cumsum(np.bincount(binned[here, number], part[here], len(cut) + 1)) for part in (slope, curve)
                    )
                    left, right = steps[:-1], steps[-1] - steps[:-1]
                    gain = left**2 / (sizes[:-1] + self.penalty) + right**2 / (sizes[-1] - sizes[:-1] + self.penalty)
                    gain -= steps[-1] ** 2 / (sizes[-1] + self.penalty)
                    if gain.max() > best:
                        best, feature[at], place = gain.max(), number, int(gain.argmax())
                        threshold[at], split = cut[place], place
            goes_right = binned[here, feature[at]] > split if best > 1e-6 else np.zeros(len(here), bool)
            node[here] = 2 * at + 1 + goes_right
        leaf = node - inner
        value = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + self.penalty)
        return feature, threshold, self.rate * value

    def _leaves(self, tree: tuple[np.ndarray, np.ndarray, np.ndarray], rows: np.ndarray) -> np.ndarray:
        feature, threshold, value = tree
        node, every = np.zeros(len(rows), int), np.arange(len(rows))
        for _ in range(self.depth):
            node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
        return value[node - len(feature)]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return sum((self._leaves(tree, rows) for tree in self.trees), np.zeros(len(rows)))
