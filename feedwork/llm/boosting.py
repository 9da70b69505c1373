"""Gradient-boosted trees over small whole-number features, in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Feature values run from 0 to this, larger ones count as it.
TOP = 31


@dataclass
class BoostedTrees:
    """Trees of two levels; each holds ``(feature, cut)`` of its three splits and the values of its four leaves."""

    base: float
    trees: list[tuple[list[tuple[int, int]], np.ndarray]] = field(default_factory=list)

    @staticmethod
    def leaves(x: np.ndarray, splits: list[tuple[int, int]]) -> np.ndarray:
        (f, cut), *lower = splits
        right = x[:, f] > cut
        deeper = [x[:, f] > cut for f, cut in lower]
        return 2 * right + np.where(right, deeper[1], deeper[0])

    def logits(self, x: np.ndarray) -> np.ndarray:
        x = np.minimum(x, TOP)
        return self.base + sum((values[self.leaves(x, splits)] for splits, values in self.trees), np.zeros(len(x)))


def best_split(x: np.ndarray, gradient: np.ndarray, curve: np.ndarray) -> tuple[int, int]:
    """The feature and cut with the largest gain over all rows given; of equal ones the first feature."""
    best = (0.0, 0, TOP)
    for f in range(x.shape[1]):
        g, h = (np.cumsum(np.bincount(x[:, f], w, TOP + 1)) for w in (gradient, curve))
        gain = g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
        if gain.max() > best[0] + 1e-9:
            best = (float(gain.max()), f, int(gain.argmax()))
    return best[1:]


def train_trees(x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 60, rate: float = 0.3) -> BoostedTrees:
    """Fit ``rounds`` trees to labels 0 and 1 by the gradient of the log loss; a row counts ``weight`` times."""
    x, share = np.minimum(x, TOP), (weight @ y + 1) / (weight.sum() + 2)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    logits = np.full(len(y), model.base)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-logits))
        gradient, curve = weight * (y - p), weight * p * (1 - p)
        f, cut = best_split(x, gradient, curve)
        right = x[:, f] > cut
        splits = [(f, cut), *(best_split(x[side], gradient[side], curve[side]) for side in (~right, right))]
        leaf = model.leaves(x, splits)
        values = rate * np.bincount(leaf, gradient, 4) / (np.bincount(leaf, curve, 4) + 1)
        model.trees.append((splits, values))
        logits += values[leaf]
    return model
