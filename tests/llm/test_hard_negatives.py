"""Hard negatives against a comparison of everything."""

import numpy as np
import pytest

from lapse.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, cell string, score string"


def plain(rows, anchors, positives=5, negatives=5, least=80, most=100):
    found = set()
    for anchor, label, vector in anchors:
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(-m, i) for m, i, other in scored if other != label and least * -minus <= 100 * -m <= most * -minus][:negatives]
            found |= {(anchor, positive, rank, i, -minus, s) for rank, (s, i) in enumerate(fit, 1)}
    return found


@pytest.mark.parametrize("block_rows", [10_000, 250])
def test_hard_negatives_equal_a_plain_search(spark, block_rows):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((30, 12))
    vectors = np.floor(40 * (centres[rng.integers(0, 30, 1200)] + 0.4 * rng.standard_normal((1200, 12))))
    vectors[100:400] = vectors[100]
    vectors[500:520] = 0
    rows = [(int(i), int(rng.integers(0, 4)), v.tolist()) for i, v in zip(rng.permutation(1200), vectors)]
    anchors = [r for r in rows if r[0] % 20 == 0]
    frame = lambda some: spark.createDataFrame([(*r, "x", "y") for r in some], SCHEMA)
    found = [tuple(r) for r in hard_negatives(frame(rows).repartition(3), frame(anchors), block_rows=block_rows).collect()]
    want = plain(rows, anchors)
    assert len(found) == len(want) and set(found) == want


def test_odd_rows(spark):
    rows = [(1, 0, [2.0, 0.0]), (2, 0, [1.0, 0.0]), (3, 1, [0.9, 5.0]), (4, 1, [0.9, 5.0]), (4, 1, [0.9, 5.0]), (5, 1, [3.0, 0.0])]
    odd = [(6, None, [0.9, 0.0]), (7, 1, None), (8, 1, [None, 1.0]), (9, 1, [float("nan"), 1.0]), (10, 1, [0.9]), (None, 1, [0.9, 0.0])]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + odd], SCHEMA)
    found = sorted(tuple(r) for r in hard_negatives(table, table.where("vec_id IN (1, 6, 7) OR vec_id IS NULL")).collect())
    assert found == [(1, 2, 1, 3, 2.0, 1.8), (1, 2, 2, 4, 2.0, 1.8), (1, 2, 3, 4, 2.0, 1.8)]
    assert hard_negatives(table.limit(0), table.limit(0)).count() == 0
    assert hard_negatives(table, table.limit(0)).count() == 0
