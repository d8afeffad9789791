"""A flat graph over unit vectors that finds everything within a given distance.

The graph is built shard by shard: every vector belongs to its two nearest
clusters, and in each of them gets links to near vectors, pruned so that they point
in different directions.  The lists of both clusters are put together.

A search starts at the clusters' medoids and walks greedily towards the query.
Whatever it meets within reach is followed in turn, so the searched range grows
until nothing new lies in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHARD_ROWS, OVERLAP = 512, 2
#: Near vectors considered for links, links kept per shard, and how much nearer to a link than to the vector another must be to be left out.
CANDIDATES, LINKS, SPREAD = 48, 20, 1.2
#: Nodes remembered during a search, and how many of them are followed in one step.
BEAM, STEP = 24, 4
#: Queries searched at once, and rows by which a search is audited.
QUERIES, AUDITED = 256, 32


def nearest_centres(points: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` centres with the largest inner product to each point, largest first."""
    return np.concatenate([np.argsort(-(points[i : i + 4096] @ centres.T), axis=1, kind="stable")[:, :count] for i in range(0, len(points), 4096)])


def cluster_centres(points: np.ndarray, number: int, passes: int = 5) -> np.ndarray:
    """Unit centres of at most ``number`` clusters."""
    centres = points[np.linspace(0, len(points) - 1, number).astype(int)].copy()
    for _ in range(passes):
        home = nearest_centres(points, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, home, points)
        lengths = np.linalg.norm(sums, axis=1)
        centres[lengths > 1e-9] = (sums / np.maximum(lengths, 1e-300)[:, None])[lengths > 1e-9]
    return centres


class FlatGraph:
    """Links between unit vectors, and a search along them."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        shards = max(1, len(vectors) // SHARD_ROWS)
        centres = cluster_centres(vectors, shards)
        homes = nearest_centres(vectors, centres, min(OVERLAP, shards))
        medoids, pairs = [], [np.zeros(0, np.int64)]
        for shard in range(shards):
            members = np.flatnonzero((homes == shard).any(axis=1))
            if len(members):
                medoids.append(members[np.argmax(vectors[members] @ centres[shard])])
                pairs.append(self._links(members))
        self.medoids = np.unique(medoids)
        pairs = np.unique(np.concatenate(pairs))
        self.targets = pairs % len(vectors)
        self.starts = np.searchsorted(pairs, np.arange(len(vectors) + 1) * len(vectors))

    def _links(self, members: np.ndarray) -> np.ndarray:
        """Pruned links inside one shard, each as source * size + target."""
        size, own, found = len(self.vectors), self.vectors[members], []
        width = min(CANDIDATES, len(members) - 1)
        if width < 1:
            return np.zeros(0, np.int64)
        for at in range(0, len(members), 256):
            rows = np.arange(at, min(at + 256, len(members)))
            away = 2 - 2 * own[rows] @ own.T
            away[np.arange(len(rows)), rows] = np.inf
            near = np.argpartition(away, width - 1, axis=1)[:, :width]
            away = np.take_along_axis(away, near, axis=1)
            order = np.argsort(away, axis=1)
            near, away = np.take_along_axis(near, order, axis=1), np.take_along_axis(away, order, axis=1)
            between = 2 - 2 * np.einsum("ijd,ikd->ijk", own[near], own[near], optimize=True)
            left, line = np.ones(near.shape, bool), np.arange(len(rows))
            for turn in range(LINKS):
                some = left.any(axis=1)
                if not some.any():
                    break
                pick = left.argmax(axis=1)
                source, target = members[rows[some]], members[near[line, pick][some]]
                found.append(source * size + target)
                if turn == 0:
                    # The nearest one links back, so no vector is out of reach.
                    found.append(target * size + source)
                left &= SPREAD**2 * between[line, pick] > away
                left[line, pick] = False
        return np.concatenate(found)

    def _follow(self, queries: np.ndarray, nodes: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Neighbours of the nodes that their queries have not seen, as pairs."""
        counts = self.starts[nodes + 1] - self.starts[nodes]
        first = np.cumsum(counts) - counts
        at = np.arange(counts.sum()) - np.repeat(first - self.starts[nodes], counts)
        queries, nodes = np.repeat(queries, counts), self.targets[at]
        new = ~seen[queries, nodes]
        pairs = np.unique(queries[new] * len(self.vectors) + nodes[new])
        queries, nodes = pairs // len(self.vectors), pairs % len(self.vectors)
        seen[queries, nodes] = True
        return queries, nodes

    def _search(self, points: np.ndarray, reach: float, beam: int, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        n, line = len(points), np.arange(len(points))[:, None]
        seen, followed = np.zeros((n, len(self.vectors)), bool), np.zeros((n, len(self.vectors)), bool)
        away = 2 - 2 * points @ self.vectors[self.medoids].T
        queries, nodes = np.repeat(np.arange(n), len(self.medoids)), np.tile(self.medoids, n)
        seen[queries, nodes] = True
        away = away.ravel()
        best, gaps = np.zeros((n, beam), np.int64), np.full((n, beam), np.inf)
        hits = []
        while True:
            within = away <= reach
            hits.append((queries[within], nodes[within]))
            if len(queries):
                order = np.lexsort((away, queries))
                queries, nodes, away = queries[order], nodes[order], away[order]
                place = np.arange(len(queries)) - np.searchsorted(queries, queries)
                kept = place < beam
                more, gap = np.zeros((n, beam), np.int64), np.full((n, beam), np.inf)
                more[queries[kept], place[kept]], gap[queries[kept], place[kept]] = nodes[kept], away[kept]
                best, gaps = np.concatenate([best, more], axis=1), np.concatenate([gaps, gap], axis=1)
                top = np.argsort(gaps, axis=1, kind="stable")[:, :beam]
                best, gaps = best[line, top], gaps[line, top]
            open_gaps = np.where(followed[line, best], np.inf, gaps)
            picks = np.argsort(open_gaps, axis=1, kind="stable")[:, :STEP]
            queries, at = np.nonzero(np.isfinite(open_gaps[line, picks]))
            if not len(queries):
                break
            nodes = best[queries, picks[queries, at]]
            followed[queries, nodes] = True
            queries, nodes = self._follow(queries, nodes, seen)
            away = 2 - 2 * np.einsum("id,id->i", points[queries], self.vectors[nodes])
        # If even the last remembered node lies within reach, so may any other.
        crowded = gaps[:, -1] <= reach
        if crowded.any():
            queries, nodes = np.nonzero(points[crowded] @ self.vectors.T >= 1 - reach / 2)
            hits = [(q[~crowded[q]], n[~crowded[q]]) for q, n in hits]
            whole = (np.flatnonzero(crowded)[queries], nodes)
        else:
            whole = (line[:0, 0], line[:0, 0])
        # Otherwise whatever lies within reach is followed, and so is what that leads to.
        if own is not None:
            # A vector of the graph that did not even find itself goes on from there.
            lost = np.flatnonzero(~seen[line[:, 0], own] & ~crowded)
            seen[lost, own[lost]] = True
            hits.append((lost, own[lost]))
        queries, nodes = map(np.concatenate, zip(*hits))
        hits = [(queries, nodes)]
        while len(queries):
            todo = ~followed[queries, nodes]
            queries, nodes = queries[todo], nodes[todo]
            followed[queries, nodes] = True
            queries, nodes = self._follow(queries, nodes, seen)
            within = np.einsum("id,id->i", points[queries], self.vectors[nodes]) >= 1 - reach / 2
            queries, nodes = queries[within], nodes[within]
            hits.append((queries, nodes))
        queries, nodes = map(np.concatenate, zip(*hits, whole))
        return queries, nodes

    def _beam(self, reach: float) -> int:
        """A beam wide enough to find everything that an exact comparison finds for some of the vectors."""
        rows = np.unique(np.linspace(0, len(self.vectors) - 1, AUDITED).astype(int))
        near = self.vectors[rows] @ self.vectors.T >= 1 - reach / 2
        beam = BEAM
        while beam < len(self.vectors):
            queries, _ = self._search(self.vectors[rows], reach, beam, rows)
            if len(queries) >= near.sum():
                return beam
            beam *= 2
        return beam

    def within(self, points: np.ndarray, similarity: float, own: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Pairs of points and graph vectors with at least this cosine.

        If the points are vectors of the graph, ``own`` holds their rows.  Yields
        the first point of each part, points counted from there, and vectors.
        """
        reach = 2 - 2 * similarity + 1e-9
        beam = self._beam(reach)
        for first in range(0, len(points), QUERIES):
            some = points[first : first + QUERIES]
            queries, nodes = self._search(some, reach, beam, None if own is None else own[first : first + QUERIES])
            exact = np.einsum("id,id->i", some[queries], self.vectors[nodes]) >= similarity
            yield first, queries[exact], nodes[exact]
