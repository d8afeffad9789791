"""A multiway tree over vectors for searches by inner product, which skips subtrees by distance.

Every node has several split points that lie far apart, and each of its vectors
belongs to the nearest one.  For each pair of split point and subtree the node
stores the smallest and the largest distance between them.  A search wants scores
in a window; that is a ring around the query.  A subtree is skipped if, seen from
any split point, its distances cannot meet that ring.  Leaves are compared exactly.

Inner products become distances by one more coordinate, which gives all vectors
the same length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

SPLITS, LEAF_ROWS = 12, 64


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with a coordinate that brings them to the squared length ``longest``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(0, longest - (vectors**2).sum(axis=1)))])


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] + (others**2).sum(axis=1) - 2 * points @ others.T
    return np.sqrt(np.maximum(0, squares))


def far_apart(points: np.ndarray, number: int) -> np.ndarray:
    """Rows of at most ``number`` different points, each as far as possible from those before it."""
    chosen, away = [0], distances(points, points[:1])[:, 0]
    while len(chosen) < number and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(points, points[chosen[-1:]])[:, 0])
    return np.array(chosen)


def ranges(away: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest distance from each split point (rows) to the points of each home (columns)."""
    low, high = (np.full((away.shape[1], away.shape[1]), v) for v in (math.inf, -math.inf))
    for j in np.unique(home):
        low[:, j], high[:, j] = away[home == j].min(axis=0), away[home == j].max(axis=0)
    return low, high


def meets(away: np.ndarray, inner: np.ndarray, outer: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether subtrees (columns) may hold points between ``inner`` and ``outer`` from each query (rows).

    ``away`` has the distances from queries to split points.
    """
    slack = 1e-6 * (1 + outer)[:, None]
    least, most = np.maximum(away - outer[:, None], inner[:, None] - away) - slack, away + outer[:, None] + slack
    return ((high >= least[:, :, None]) & (low <= most[:, :, None])).all(axis=1)


@dataclass
class Queries:
    """Queries and the best rows found for them.

    A row counts if its label is the query's (or is not, where ``same`` is false),
    its id is another one, and ``100 * score`` lies between ``least`` and ``most``.
    """

    ids: np.ndarray
    labels: np.ndarray
    same: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray
    longest: float
    k: int

    def __post_init__(self):
        self.points = np.column_stack([self.vectors, np.zeros(len(self.vectors))])
        self.squares = (self.vectors**2).sum(axis=1) + self.longest
        self.scores = np.full((len(self.ids), self.k), -math.inf)
        self.found = np.full((len(self.ids), self.k), np.iinfo(np.int64).max)

    def ring(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances between which better rows for some queries must lie."""
        worst = np.maximum(self.least[some] / 100, self.scores[some, -1])
        inner, outer = (np.sqrt(np.maximum(0, self.squares[some] - 2 * np.clip(s, -1e300, 1e300))) for s in (self.most[some] / 100, worst))
        return inner, outer

    def compare(self, some: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.vectors[some] @ vectors.T
        fits = ((labels == self.labels[some, None]) == self.same[some, None]) & (ids != self.ids[some, None])
        fits &= (100 * scores >= self.least[some, None]) & (100 * scores <= self.most[some, None]) & (scores >= self.scores[some, -1:])
        better = fits.any(axis=1)
        some, fits, scores = some[better], fits[better], scores[better]
        all_scores = np.concatenate([self.scores[some], np.where(fits, scores, -math.inf)], axis=1)
        all_ids = np.concatenate([self.found[some], np.where(fits, ids, np.iinfo(np.int64).max)], axis=1)
        order = np.lexsort((all_ids, -all_scores), axis=1)[:, : self.k]
        self.scores[some], self.found[some] = np.take_along_axis(all_scores, order, axis=1), np.take_along_axis(all_ids, order, axis=1)


class SplitTree:
    """The tree over the vectors of one block."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.points = lengthened(vectors, longest)
        self.root = self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        drawn = rows[np.linspace(0, len(rows) - 1, 4 * SPLITS).astype(int)]
        splits = self.points[drawn[far_apart(self.points[drawn], SPLITS)]]
        away = distances(self.points[rows], splits)
        home = away.argmin(axis=1)
        if (home == home[0]).all():
            return rows
        return splits, *ranges(away, home), [self._grow(rows[home == j]) if (home == j).any() else None for j in range(len(splits))]

    def search(self, queries: Queries) -> None:
        todo = [(self.root, np.arange(len(queries.ids)))]
        while todo:
            node, some = todo.pop()
            if isinstance(node, np.ndarray):
                for i in range(0, len(node), 1024):
                    rows = node[i : i + 1024]
                    queries.compare(some, self.ids[rows], self.labels[rows], self.vectors[rows])
                continue
            splits, low, high, below = node
            away = distances(queries.points[some], splits)
            near = meets(away, *queries.ring(some), low, high)
            # The subtree that is the nearest to most queries comes first.
            order = np.argsort(np.bincount(away.argmin(axis=1), minlength=len(splits)), kind="stable")
            todo += [(below[j], some[near[:, j]]) for j in order if below[j] is not None and near[:, j].any()]
