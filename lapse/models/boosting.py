"""Gradient-boosted decision trees for two classes, fitted in numpy inside one task.

Feature values are cut into at most 64 ranges; missing values form a range of
their own below all others, so a tree may separate them.  Trees grow level by
level.  A fitted model is one array, small enough to send anywhere.
"""

from __future__ import annotations

import numpy as np

BINS = 64
LEAST_HESSIAN = 1.0
RIDGE = 1.0


def fit(x: np.ndarray, y: np.ndarray, step_size: float, depth: int, iterations: int) -> np.ndarray:
    """Fit to rows ``x`` (NaN is missing) with labels ``y`` (0 or 1).

    Returns trees × nodes × (feature, threshold, value); a row goes to the right
    child if its feature exceeds the threshold.  Node 0 of the first tree also
    holds the constant part of the score.
    """
    rows, features = x.shape
    edges = [np.unique(np.nanquantile(c, np.linspace(0, 1, BINS)[1:-1], method="lower")) if np.isfinite(c).any() else np.zeros(0) for c in x.T]
    binned = np.stack([np.where(np.isnan(c), 0, 1 + np.searchsorted(e, c, "left")) for c, e in zip(x.T, edges)], axis=1)
    size = BINS + 1
    places = binned + np.arange(features) * size
    share = np.clip(y.mean() if rows else 0.5, 1e-6, 1 - 1e-6)
    start = float(np.log(share / (1 - share)))
    score = np.full(rows, start)
    trees = np.zeros((max(1, iterations), 2 ** (depth + 1) - 1, 3))
    trees[:, :, 1] = np.inf
    for tree in trees[:iterations]:
        chance = 1 / (1 + np.exp(-score))
        slope, bend = y - chance, chance * (1 - chance)
        node = np.zeros(rows, np.int64)
        for level in range(depth + 1):
            first, count = 2**level - 1, 2**level
            at = node - first
            total = np.bincount(at, slope, minlength=count)
            weight = np.bincount(at, bend, minlength=count)
            tree[first : first + count, 2] = step_size * total / (weight + RIDGE)
            if level == depth:
                break
            cells = (at[:, None] * (features * size) + places).ravel()
            shape = (count, features, size)
            left = np.bincount(cells, np.repeat(slope, features), minlength=np.prod(shape)).reshape(shape).cumsum(axis=2)[:, :, :-1]
            mass = np.bincount(cells, np.repeat(bend, features), minlength=np.prod(shape)).reshape(shape).cumsum(axis=2)[:, :, :-1]
            right, rest = total[:, None, None] - left, weight[:, None, None] - mass
            gain = left**2 / (mass + RIDGE) + right**2 / (rest + RIDGE) - (total**2 / (weight + RIDGE))[:, None, None]
            gain[(mass < LEAST_HESSIAN) | (rest < LEAST_HESSIAN)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            feature, cut = best // (size - 1), best % (size - 1)
            good = gain.reshape(count, -1).max(axis=1) > 1e-9
            for k in np.flatnonzero(good):
                own = edges[feature[k]]
                threshold = -np.inf if cut[k] == 0 else own[cut[k] - 1] if cut[k] <= len(own) else np.inf
                tree[first + k, :2] = feature[k], threshold
            goes = good[at] & (binned[np.arange(rows), feature[at]] > cut[at])
            node = 2 * node + 1 + goes
        score += tree[node, 2]
    trees[0, 0, 2] = start
    return trees


def predict(trees: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each row; missing values stay left of every threshold."""
    depth = int(np.log2(trees.shape[1] + 1)) - 1
    score = np.full(len(x), trees[0, 0, 2])
    rows = np.arange(len(x))
    for tree in trees:
        node = np.zeros(len(x), np.int64)
        for _ in range(depth):
            node = 2 * node + 1 + (x[rows, tree[node, 0].astype(np.int64)] > tree[node, 1])
        score += tree[node, 2]
    return 1 / (1 + np.exp(-score))
