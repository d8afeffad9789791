"""Totals over every subtree of a tree of any shape, by parallel tree contraction.

Walking a tree level by level takes as many passes as it is deep.  Here every
pass first rakes the leaves, which hand their totals to their parents, and then
compresses chains: of the nodes with one child, those on alternate levels leave
too, and their child hangs on their parent instead.  A chain loses about half of
its nodes in each pass, so the number of passes grows with the logarithm of the
depth.  Afterwards the compressed nodes come back in reverse order, each with
its own value and the total of the child it had.

Nodes send what they know to their parent, and it is added up before it moves, so
a parent may have any number of children.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.llm.storage import keep


def _bit(level: str, at: int) -> Column:
    return F.shiftright(level, at).bitwiseAND(1)


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sums of ``values`` over the node and all nodes below it.

    ``tree`` has one row per node: ``node``, ``parent`` (null for a root),
    ``level`` (0 for a root, and one more than the parent's otherwise),
    ``children`` (their number) and the ``values``, which are not null.  It may
    hold several trees, or none.
    """
    deepest = tree.agg(F.max("level")).first()[0]
    if deepest is None:
        return tree.select("node", *values)
    bits = max(1, int(deepest).bit_length())
    active = tree.select("node", "parent", "level", (F.col("level") - 1).alias("above"), "children", *values)
    passes = []
    while True:
        leaf, at = F.col("children") == 0, len(passes) % bits
        received = active.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(~leaf).alias("staying"),
            F.min(F.when(~leaf, F.col("node"))).alias("heir"),
            *[F.coalesce(F.sum(F.when(leaf, F.col(v))), F.lit(0)).alias(f"raked_{v}") for v in values],
        )
        inner = F.col("parent").isNotNull()
        spliced = inner & (F.col("staying") == 1) & (_bit("level", at) == 1) & (_bit("above", at) == 0)
        raked = active.join(received, "node", "left").select(
            "node", "parent", "level", "above", F.coalesce("staying", F.lit(0)).alias("children"), "heir",
            *[(F.col(v) + F.coalesce(f"raked_{v}", F.lit(0))).alias(v) for v in values],
            F.when(leaf, "leaf").when(spliced, "spliced").when(~inner & (F.coalesce("staying", F.lit(0)) == 0), "leaf").otherwise("staying").alias("fate"),
        )
        passes.append(keep(raked, "contracted"))
        fates = {row["fate"] for row in passes[-1].select("fate").distinct().collect()}
        if fates <= {"leaf"}:
            break
        left = passes[-1].where("fate = 'staying'").drop("heir", "fate")
        if "spliced" in fates:
            gone = passes[-1].where("fate = 'spliced'")
            to_child = gone.select(F.col("heir").alias("node"), F.struct("parent", "above").alias("link"), *[F.lit(0).cast("long").alias(v) for v in values])
            to_parent = gone.select(F.col("parent").alias("node"), F.lit(None).alias("link"), *values)
            news = to_child.union(to_parent).groupBy("node").agg(F.max("link").alias("link"), *[F.sum(v).alias(f"passed_{v}") for v in values])
            left = left.join(news, "node", "left").select(
                "node", F.coalesce("link.parent", "parent").alias("parent"), "level", F.coalesce("link.above", "above").alias("above"), "children",
                *[(F.col(v) + F.coalesce(f"passed_{v}", F.lit(0))).alias(v) for v in values],
            )
        active = left

    # Each pass knows the totals of all nodes that outlived it.
    totals = passes[-1].select("node", *values)
    for contracted in reversed(passes[:-1]):
        below = totals.select(F.col("node").alias("heir"), *[F.col(v).alias(f"below_{v}") for v in values])
        back = contracted.where("fate = 'spliced'").join(below, "heir").select("node", *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values])
        totals = totals.union(back).union(contracted.where("fate = 'leaf'").select("node", *values))
        if contracted is not passes[0]:
            totals = keep(totals, "expanded")
    return totals
