"""Links and groups of embeddings against an exact comparison."""

import numpy as np
import pytest

from lapse.llm.flat_graph import FlatGraph
from lapse.llm.near_vectors import near_vectors


def exact(rows, similarity=0.98):
    """Number of links and smallest reachable id by comparing all pairs."""
    units = np.array([v for _, _, v in rows], float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels = np.array([label for _, label, _ in rows])
    ids = np.array([i for i, _, _ in rows])
    linked = (units @ units.T >= similarity) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    component = ids.copy()
    while True:
        lower = np.minimum(component, np.where(linked, component, ids.max() + 1).min(axis=1))
        if (lower == component).all():
            return {int(i): (int(n), int(c)) for i, n, c in zip(ids, linked.sum(axis=1), component)}
        component = lower


def made_up(rng, crowd, singles=500):
    around = lambda v, spread, n: v + spread * rng.standard_normal((n, len(v)))
    centres = rng.standard_normal((60, 24))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    vectors = [around(centres[0], 0.02, crowd), np.repeat(centres[1:2] * 3, 40, axis=0), rng.standard_normal((singles, 24))]
    vectors += [around(c, 0.025, 4) for c in centres[2:]]
    # A chain of vectors, each linked with the next ones only.
    angles = np.arange(40) * 0.09
    vectors.append(np.outer(np.cos(angles), centres[0]) + np.outer(np.sin(angles), np.linalg.qr(centres[:2].T)[0][:, 1]))
    vectors = np.concatenate(vectors)
    labels = np.where(rng.random(len(vectors)) < 0.8, 1, 2)
    return [(int(i), int(label), v.tolist()) for i, label, v in zip(rng.permutation(len(vectors)), labels, vectors)]


@pytest.mark.parametrize("block_rows", [8192, 150])
def test_links_equal_an_exact_comparison(spark, block_rows):
    rows = made_up(np.random.default_rng(2), crowd=500)
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "vec_id long, label int, embedding array<double>, node string, region string")
    found = near_vectors(table.repartition(4), block_rows=block_rows).collect()
    want = exact(rows)
    assert len(found) == len(rows)
    got = {r.vec_id: (r.n_links, r.component_id) for r in found}
    links = sum(n for n, _ in want.values())
    assert sum(min(got[i][0], n) for i, (n, _) in want.items()) >= 0.999 * links
    assert all(got[i][0] <= n for i, (n, _) in want.items())
    assert sum(got[i] == w for i, w in want.items()) >= 0.995 * len(rows)
    assert all(r.kept == (r.component_id == r.vec_id) for r in found)


def test_odd_vectors(spark):
    one = [1.0, 2.0, 2.0]
    rows = [(1, 0, one), (2, 0, [2.0, 4.0, 4.0]), (2, 0, [2.0, 4.0, 4.0]), (3, 1, one), (4, None, one), (5, 0, None), (6, 0, [0.0] * 3)]
    rows += [(7, 0, [None, 1.0, 1.0]), (8, 0, [float("nan"), 1.0, 1.0]), (9, 0, [float("inf"), 1.0, 1.0]), (10, 0, [1.0]), (None, 0, one)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect())
    alone = [(i, 0, i, True) for i in range(3, 11)]
    assert found == [(0, 0, None, True), (1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), *alone]
    assert near_vectors(table.limit(0)).count() == 0
    assert near_vectors(table.where("vec_id = 6")).count() == 1


def test_graph_finds_what_lies_within_reach():
    rng = np.random.default_rng(9)
    points = np.repeat(rng.standard_normal((900, 32)), 3, axis=0) + 0.08 * rng.standard_normal((2700, 32))
    points /= np.linalg.norm(points, axis=1)[:, None]
    graph = FlatGraph(points[100:])
    pairs = {(first + q, n) for first, queries, nodes in graph.within(points[:100], 0.97) for q, n in zip(queries.tolist(), nodes.tolist())}
    want = set(zip(*(x.tolist() for x in np.nonzero(points[:100] @ points[100:].T >= 0.97))))
    assert pairs <= want and len(pairs) >= 0.95 * len(want)
