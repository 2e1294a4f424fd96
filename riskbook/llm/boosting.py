"""Gradient-boosted trees for a yes/no label, small enough to send with a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32


@dataclass
class BoostedTrees:
    """Complete binary trees of equal depth: node k has children 2k+1 and 2k+2."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    start: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        out = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        depth = (self.features.shape[1] + 1).bit_length() - 1
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[every, features[node]] > limits[node])
            out += leaves[node - len(features)]
        return out


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.2) -> BoostedTrees:
    """Newton boosting of the logistic loss on binned features."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, _BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T)], axis=1)
    share = labels.mean()
    start = float(np.log(share / (1 - share)))
    odds, inner = np.full(len(rows), start), (1 << depth) - 1
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for k in range(inner):
            here = np.flatnonzero(node == k)
            if len(here) >= 10:
                split = _best_split(binned[here], slope[here], curve[here])
                if split:
                    model.features[t, k], model.limits[t, k] = split[0], cuts[split[0]][split[1]]
            node[here] = 2 * k + 1 + (rows[here, model.features[t, k]] > model.limits[t, k])
        leaf = node - inner
        model.leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1.0)
        odds += model.leaves[t][leaf]
    return model


def _best_split(binned: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[int, int] | None:
    """The feature and cut that lower the loss most."""
    best, found = 1e-6, None
    total, weight = slope.sum(), curve.sum()
    for f in range(binned.shape[1]):
        left = np.cumsum(np.bincount(binned[:, f], slope))[:-1]
        below = np.cumsum(np.bincount(binned[:, f], curve))[:-1]
        if len(left):
            gain = left ** 2 / (below + 1) + (total - left) ** 2 / (weight - below + 1) - total ** 2 / (weight + 1)
            if gain.max() > best:
                best, found = gain.max(), (f, int(gain.argmax()))
    return found
