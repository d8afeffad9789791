"""Connected components of links between numbered nodes, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.storage import keep


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in links ``a``, ``b``.

    Each pass gives a node the smallest label among its neighbours and then the
    label of its label, so chains shrink by half.  A node with very many links
    sends one label per task, because minima are taken before rows move.
    """
    links = keep(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
    labels = keep(labels.select("node", F.least("node", "b").alias("component")), "labels")
    while True:
        near = links.join(labels.toDF("b", "low"), "b").groupBy(F.col("a").alias("node")).agg(F.min("low").alias("low"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "low").alias("mid"))
        above = labels.select(F.col("node").alias("mid"), F.col("component").alias("top"))
        better = keep(lower.join(above, "mid").select("node", "old", F.least("mid", "top").alias("component")), "labels")
        labels = better.select("node", "component")
        if better.where("component != old").isEmpty():
            return labels
