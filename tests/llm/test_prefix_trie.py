"""The trie of conversations and tree contraction against plain loops."""

import hashlib
import random

import pytest

from lapse.llm.contraction import subtree_totals
from lapse.llm.prefix_trie import prefix_trie, trie_report

SCHEMA = "conv_id long, turn long, role string, text string, name string, depth string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def plain_trie(conversations):
    """Every node by its path: conversations in it, and those that end in it."""
    members, ends = {}, {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    rows = set()
    for path, inside in members.items():
        below = [p for p in members if p[: len(path)] == path]
        parents = {p[:-1] for p in below if p}
        rows.add((
            min(inside), len(path), min(members[path[:-1]]) if path else None, len(inside),
            sum(len(p) == len(path) + 1 for p in below), sum(p not in parents for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest(),
        ))
    return rows


def test_trie_against_a_plain_loop(spark):
    # Made-up chat turns; few different ones, so that many conversations begin alike.
    rng = random.Random(8)
    said = ["hi", "", "what's é?", "tell me more", "ok"]
    rows = []
    for conv in range(300):
        rows += [(conv, t, rng.choice(["user", "assistant"]) if t else "user", rng.choice(said[: 2 + t % 4])) for t in range(rng.randint(1, 6))]
    rows += [(1000 + c, t, "user", "again") for c in range(40) for t in range(3)]
    rows += [(-7, t, "user", f"turn {t % 3}") for t in range(90)] + [(5000, t, "user", f"turn {t % 3}") for t in range(70)]
    rng.shuffle(rows)
    conversations = {9999: []}
    for conv, turn, role, text in sorted(rows):
        conversations.setdefault(conv, []).append((role, text))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        found = trie_report(table(spark, rows).repartition(5), ids).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    want = plain_trie(conversations)
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_odd_conversations(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (2, 0, "", ""), (2, 3, "user", "a"), (2, 3, "user", "a"), (None, 1, "user", "a")]
    rows += [(3, 0, "user", "long " * 100_000)]
    found = {(r.conv_id, r.depth): r for r in trie_report(table(spark, rows)).collect()}
    assert {k: (r.n_convs, r.n_children, r.n_leaves) for k, r in found.items()} == {
        (1, 0): (3, 2, 2), (1, 1): (2, 1, 1), (1, 2): (2, 1, 1), (2, 3): (1, 0, 1), (3, 1): (1, 0, 1)
    }
    assert found[1, 0].saved_tokens == 1 and found[1, 2].ends_sha256 == hashlib.sha256(b"1").hexdigest()
    nothing = table(spark, []).limit(0)
    assert trie_report(nothing).count() == 0
    assert [(r.conv_id, r.n_leaves) for r in prefix_trie(nothing, spark.createDataFrame([(4,)], "conv_id long")).nodes.collect()] == [(4, 1)]


@pytest.mark.parametrize("shape", ["chain", "star", "caterpillar", "random", "forest"])
def test_subtree_totals_of_any_shape(spark, shape):
    rng = random.Random(5)
    n = 120
    parent = {
        "chain": lambda i: i - 1, "star": lambda i: 0, "caterpillar": lambda i: i - 1 if i % 2 else max(0, i - 2),
        "random": lambda i: rng.randrange(max(0, i - 9), i), "forest": lambda i: None if i % 30 == 0 else i - 1 - rng.randrange(min(2, i % 30)),
    }[shape]
    parents = [None] + [parent(i) for i in range(1, n)]
    levels = [0] * n
    for i, p in enumerate(parents):
        levels[i] = 0 if p is None else levels[p] + 1
    weight = [rng.randrange(100) for _ in range(n)]
    want = list(weight)
    for i in reversed(range(n)):
        if parents[i] is not None:
            want[parents[i]] += want[i]
    tree = spark.createDataFrame([(i, p, levels[i], parents.count(i), weight[i]) for i, p in enumerate(parents)], "node long, parent long, level long, children long, weight long")
    found = subtree_totals(tree, ["weight"]).collect()
    assert len(found) == n and {r.node: r.weight for r in found} == dict(enumerate(want))
