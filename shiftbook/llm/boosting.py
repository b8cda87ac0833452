"""Gradient-boosted trees for two classes, in numpy, for tables that fit one machine."""

from __future__ import annotations

import numpy as np

BINS = 32


class Trees:
    """Complete binary trees of one depth on binned features; each level's nodes split on their own feature."""

    def __init__(self, edges: np.ndarray, base: float):
        self.edges, self.base = edges, base
        self.splits: list[tuple[np.ndarray, np.ndarray]] = []  # (feature, bin) per inner node
        self.leaves: list[np.ndarray] = []

    def bins(self, table: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, table[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def _leaf(self, binned: np.ndarray, splits: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Number of the leaf that each row falls into."""
        feature, limit = splits
        rows, node = np.arange(len(binned)), np.zeros(len(binned), dtype=np.int64)
        for _ in range(int(np.log2(len(feature) + 1))):
            node = 2 * node + 1 + (binned[rows, feature[node]] > limit[node])
        return node - len(feature)

    def log_odds(self, table: np.ndarray) -> np.ndarray:
        binned, total = self.bins(table), np.full(len(table), self.base)
        for splits, leaves in zip(self.splits, self.leaves):
            total += leaves[self._leaf(binned, splits)]
        return total


def boost(table: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.25, ridge: float = 2.0) -> Trees:
    """Fit log-odds of ``labels`` by second-order boosting on histograms."""
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    inner = np.linspace(0, 1, BINS + 1)[1:-1]
    model = Trees(np.quantile(table, inner, axis=0).T, float(np.log(share / (1 - share))))
    binned, odds = model.bins(table), np.full(len(table), model.base)
    width = table.shape[1]
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = labels - chance, chance * (1 - chance)
        feature, limit = np.zeros(2**depth - 1, dtype=np.int64), np.full(2**depth - 1, BINS)
        node = np.zeros(len(table), dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            gains = np.full((count, width, BINS), -np.inf)
            for f in range(width):
                cell = (node - first) * BINS + binned[:, f]
                g = np.bincount(cell, slope, count * BINS).reshape(count, BINS).cumsum(1)
                h = np.bincount(cell, curve, count * BINS).reshape(count, BINS).cumsum(1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
                gains[:, f] = np.where((h > 1) & (h_all - h > 1), gain, -np.inf)
            for n in range(count):
                best = int(gains[n].argmax())
                if gains[n].flat[best] > 1e-6:
                    feature[first + n], limit[first + n] = divmod(best, BINS)
            node = 2 * node + 1 + (binned[np.arange(len(table)), feature[node]] > limit[node])
        leaf, leaves = node - len(feature), 2**depth
        values = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + ridge)
        model.splits.append((feature, limit))
        model.leaves.append(values)
        odds += values[leaf]
    return model
