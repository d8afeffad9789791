"""Groups of nearly equal embeddings, found with flat graphs on overlapping regions.

Vectors of one label are cut into regions around centres.  A vector is also a
guest in every region whose border is so close that a near copy of it may lie
beyond.  Each region is one block of work with a flat graph of its own, in which
every vector that is at home there looks for all others within reach.

A region with more rows than one block is cut into rings by the angle to its
centre.  Angles obey the triangle inequality, so most rings are known to lie
wholly within or wholly out of reach of a vector; they are counted or skipped
without a comparison.  So a crowd of near copies costs little more than its size.
Only as many links leave a block as are needed to connect what is linked in it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.components import connected_components
from lapse.llm.flat_graph import QUERIES, FlatGraph
from lapse.llm.labelled import hashed_sample
from lapse.llm.storage import keep, read_table
from lapse.llm.vectors import look_up, matrix, runs, sound, usual_length

SIMILARITY = 0.98
#: Vectors that centres are fitted on, rows per block, and the fewest sampled vectors around a centre.
SAMPLE, BLOCK_ROWS, LEAST_AROUND = 20_000, 8192, 16
#: Standard deviations of how far linked vectors lie apart across a border, beyond which no guest is sent.
MARGIN = 4
_SLACK = 1e-7

_BLOCK = ["label", "region", "ring", "part"]


def region_centres(sample: np.ndarray, rows: float, block_rows: int, similarity: float) -> np.ndarray:
    """Unit centres of regions that hold about ``block_rows`` of ``rows`` vectors each.

    Vectors that are all within reach of one another are not cut up.
    """
    def middle(points: np.ndarray) -> np.ndarray:
        total = points.sum(axis=0)
        return total / np.linalg.norm(total) if np.linalg.norm(total) > 1e-9 else points[0]

    centres, todo = [], [sample]
    while todo:
        points = todo.pop()
        centre = middle(points)
        away = points @ centre
        tight = np.quantile(away, 0.1) >= math.cos(math.acos(similarity) / 2)
        if len(points) / len(sample) * rows <= block_rows or len(points) < 2 * LEAST_AROUND or tight:
            centres.append(centre)
            continue
        one = points[np.argmin(away)]
        pair = np.stack([one, points[np.argmin(points @ one)]])
        for _ in range(8):
            first = points @ pair[0] >= points @ pair[1]
            if first.all() or not first.any():
                break
            pair = np.stack([middle(points[first]), middle(points[~first])])
        if first.all() or not first.any():
            centres.append(centre)
        else:
            todo += [points[first], points[~first]]
    return np.array(centres)


class Groups:
    """Rows of a block that are linked, directly or through others."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def connect(self, one: np.ndarray, other: np.ndarray) -> None:
        while True:
            one, other = self.root[one], self.root[other]
            apart = one != other
            if not apart.any():
                return
            one, other = one[apart], other[apart]
            np.minimum.at(self.root, np.maximum(one, other), np.minimum(one, other))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def _answer(ids: np.ndarray, links: np.ndarray, peers: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(ids, pa.int64()), pa.array(links, pa.int64()), pa.array(peers, pa.int64())], names=["node", "n_links", "peer"])


class Block:
    """Vectors of one block: who is linked to them, and how they hang together."""

    def __init__(self, parts: list[pa.RecordBatch], similarity: float, nearest: float | None):
        rows = pa.Table.from_batches(parts).combine_chunks().sort_by("node")
        column = lambda name: rows[name].to_numpy()
        self.ids, self.weights, self.home, angles = column("node"), column("weight"), column("home").astype(bool), column("angle")
        self.vectors = matrix(rows["vector"].combine_chunks())
        self.similarity, self.groups = similarity, Groups(len(self.ids))
        widest, reach = angles.max(), math.acos(similarity) - _SLACK
        nearest = min(angles[self.home], default=math.inf) if nearest is None else nearest
        if nearest + widest <= reach:
            # One vector is linked with all of them.
            self.groups.root[:] = 0
        self.certain = widest <= reach - angles
        self.graph = None

    def search(self, points: np.ndarray, own: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        if self.graph is None:
            self.graph = FlatGraph(self.vectors)
        return self.graph.within(points, self.similarity, own)

    def links_at_home(self) -> np.ndarray:
        """The number of vectors in this block linked with each row, for those at home; the others have none."""
        links = np.where(self.home & self.certain, self.weights.sum() - self.weights, 0)
        unsure = np.flatnonzero(self.home & ~self.certain)
        if len(unsure) and len(self.ids) > 1:
            for first, one, other in self.search(self.vectors[unsure], unsure):
                one = unsure[one + first]
                one, other = one[one != other], other[one != other]
                np.add.at(links, one, self.weights[other])
                self.groups.connect(one, other)
        return links

    def visit(self, ids: np.ndarray, points: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Links of vectors of other blocks with this one."""
        for first, one, other in self.search(points):
            own = ids[first : first + QUERIES]
            links = np.bincount(one, self.weights[other], len(own)).astype(np.int64)
            pairs = np.unique(one * len(self.ids) + self.groups.root[other])
            one, roots = pairs // len(self.ids), pairs % len(self.ids)
            shared = np.flatnonzero(one[1:] == one[:-1])
            self.groups.connect(roots[shared], roots[shared + 1])
            yield _answer(own, links, own)
            yield _answer(own[one], 0 * one, self.ids[roots])


def cut_into_rings(placed: DataFrame, large: DataFrame, block_rows: int) -> DataFrame:
    """Rows with the ``ring`` and ``part`` of their region; each part has about ``block_rows``.

    ``large`` has the ``size`` of every region that is larger; the others stay whole.
    """
    region = ["label", "region"]
    rings = F.least(F.ceil(F.col("size") / block_rows), F.lit(1000)).cast("int")
    steps = F.percentile_approx("angle", [i / 1000 for i in range(1, 1000)], 10_000).alias("steps")
    angles = placed.join(F.broadcast(large), region).groupBy(*region, "size").agg(steps)
    border = F.transform(F.sequence(F.lit(1), rings - 1), lambda i: F.col("steps")[F.floor(i * 999 / rings).cast("int")])
    borders = keep(angles.select(*region, border.alias("borders")), "borders")
    ringed = placed.join(F.broadcast(borders), region, "left")
    ring = F.coalesce(F.size(F.filter("borders", lambda b: b < F.col("angle"))), F.lit(0)).cast("long")
    ringed = ringed.withColumn("ring", F.when(F.col("borders").isNull(), F.lit(0)).otherwise(ring).cast("long")).drop("borders")
    # Many vectors at one angle make a ring that is still too large.
    parts = ringed.join(F.broadcast(large.select(*region)), region).groupBy(*region, "ring").agg(F.ceil(F.count("*") / block_rows).cast("long").alias("parts"))
    ringed = ringed.join(F.broadcast(keep(parts, "parts")), [*region, "ring"], "left")
    part = F.coalesce(F.pmod(F.xxhash64("node"), F.col("parts")), F.lit(0).cast("long"))
    return keep(ringed.withColumn("part", part).drop("parts"), "rings")


def linked_counts(rows: DataFrame, similarity: float, block_rows: int) -> DataFrame:
    """``node``, ``n_links`` and ``peer`` of distinct vectors ``node``, ``weight``, ``label``, ``vector`` (of length one).

    A node has several rows, whose ``n_links`` add up.  Whoever is linked is also
    connected by the rows' ``node`` and ``peer``.
    """
    spark, reach = rows.sparkSession, math.acos(similarity)
    largest = rows.groupBy("label").count().agg(F.max("count")).first()[0]
    sample = hashed_sample(rows, "node", SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    centres = region_centres(matrix(sample), float(largest), block_rows, similarity)
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)
    margin = MARGIN * math.sqrt(2 - 2 * similarity) / math.sqrt(centres.shape[1])
    shared = spark.sparkContext.broadcast((centres, apart))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, apart = shared.value
        for batch in batches:
            for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                near = matrix(part.column("vector")) @ centres.T
                home = near.argmax(axis=1)
                best = near[np.arange(len(near)), home][:, None]
                inside = best - near <= margin * apart[home]
                inside[np.arange(len(near)), home] = True
                at, region = np.nonzero(inside)
                angle = np.arccos(np.clip(near[at, region], -1, 1))
                yield pa.record_batch(
                    [*(part.column(c).take(pa.array(at)) for c in ("node", "weight", "label", "vector")), pa.array(region), pa.array((home[at] == region).astype(np.int8)), pa.array(angle)],
                    names=["node", "weight", "label", "vector", "region", "home", "angle"],
                )

    placed = keep(rows.mapInArrow(place, "node long, weight long, label long, vector array<double>, region long, home byte, angle double"), "regions")

    # Regions that are larger than a block, and their rings: a few rows per block of vectors.
    sizes = placed.groupBy("label", "region").agg(F.count("*").alias("size"), F.min(F.when(F.col("home") == 1, F.col("angle"))).alias("nearest"))
    large = keep(sizes.where(F.col("size") > block_rows), "large-regions")
    if large.isEmpty():
        members = placed.withColumns({"ring": F.lit(0).cast("long"), "part": F.lit(0).cast("long")})
    else:
        members = cut_into_rings(placed, large, block_rows)

    blocks: dict[tuple, list] = {}
    summary = members.join(F.broadcast(large), ["label", "region"]).groupBy(*_BLOCK, "nearest").agg(
        F.min("angle").alias("low"), F.max("angle").alias("high"), F.sum("weight").alias("weight"), F.min("node").alias("first")
    )
    for row in summary.collect():
        blocks.setdefault((row.label, row.region), []).append(row)
    known = spark.sparkContext.broadcast({
        region: {
            "blocks": np.array([(r.ring, r.part) for r in own]), "low": np.array([r.low for r in own]), "high": np.array([r.high for r in own]),
            "weight": np.cumsum([r.weight for r in own]), "first": np.array([r.first for r in own]), "nearest": own[0].nearest if own[0].nearest is not None else math.inf,
        }
        for region, own in ((region, sorted(rows, key=lambda r: r.high)) for region, rows in blocks.items())
    })

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What is known of each vector at home in a large region without a comparison, and the blocks it has to visit."""
        for (label, region), part in runs(batches, ["label", "region"]):
            own = known.value[label, region]
            angle, place = part.column("angle").to_numpy(), np.stack([part.column(c).to_numpy() for c in ("ring", "part")], axis=1)
            sure = np.searchsorted(own["high"], reach - _SLACK - angle, side="right")
            at_home = np.array([np.flatnonzero((own["blocks"] == p).all(axis=1))[0] for p in place])
            each = np.diff(np.concatenate([[0], own["weight"]]))
            links = np.where(sure > 0, own["weight"][np.maximum(sure - 1, 0)], 0) - np.where(at_home < sure, each[at_home], 0)
            nodes = part.column("node").to_numpy()
            # Any block within reach will do; they are all connected with one another.
            peer = np.where(sure > 0, own["first"][nodes % np.maximum(sure, 1)], nodes)
            to = [np.flatnonzero((own["low"][s:] <= a + reach + _SLACK) & (own["high"][s:] >= a - reach - _SLACK)) + s for s, a in zip(sure, angle)]
            to = [t[t != h] for t, h in zip(to, at_home)]
            at, target = np.repeat(np.arange(len(to)), [len(t) for t in to]), np.concatenate(to).astype(int)
            blank = np.full(len(nodes), -1)
            columns = [np.concatenate([blank, own["blocks"][target, i]]) for i in (0, 1)]
            rows = pa.array(np.concatenate([np.arange(len(nodes)), at]))
            yield pa.record_batch(
                [*(part.column(c).take(rows) for c in ("node", "label", "region", "vector")), *map(pa.array, columns), pa.array(np.concatenate([links, 0 * at])), pa.array(np.concatenate([peer, nodes[at]]))],
                names=["node", "label", "region", "vector", "ring", "part", "n_links", "peer"],
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, block = None, [], None

        def settle() -> Iterator[pa.RecordBatch]:
            nonlocal block, links
            if block is None and parts:
                region = known.value.get(key[:2])
                block = Block(parts, similarity, region["nearest"] if region else None)
                links = block.links_at_home()

        def finish() -> Iterator[pa.RecordBatch]:
            settle()
            if block is not None:
                yield _answer(block.ids, links, block.ids[block.groups.root])

        links = None
        for (*own, kind), part in runs(batches, [*_BLOCK, "kind"]):
            if tuple(own) != key:
                yield from finish()
                key, parts, block = tuple(own), [], None
            if kind == 0:
                parts.append(part)
            else:
                settle()
                yield from block.visit(part.column("node").to_numpy(), matrix(part.column("vector")))
        yield from finish()

    columns = [*_BLOCK, "kind", "node", "vector", "weight", "home", "angle"]
    everyone, sure = members.withColumn("kind", F.lit(0)).select(*columns), None
    if blocks:
        at_home = members.where("home = 1").join(F.broadcast(large.select("label", "region")), ["label", "region"])
        sent = "node long, label long, region long, vector array<double>, ring long, part long, n_links long, peer long"
        sent = keep(at_home.mapInArrow(send, sent), "visits")
        visits = sent.where("ring >= 0").withColumns({"kind": F.lit(1), "weight": F.lit(0).cast("long"), "home": F.lit(0).cast("byte"), "angle": F.lit(0.0)})
        everyone, sure = everyone.union(visits.select(*columns)), sent.where("ring < 0").select("node", "n_links", "peer")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    together = everyone.repartition(tasks, *_BLOCK).sortWithinPartitions(*_BLOCK, "kind")
    found = together.mapInArrow(compare, "node long, n_links long, peer long")
    if blocks:
        # Blocks that one vector reaches as a whole are connected through it.
        chain = [(r["first"][i], 0, r["first"][0]) for r in known.value.values() for i in range(1, np.searchsorted(r["high"], reach - _SLACK - r["nearest"], side="right"))]
        chain = spark.createDataFrame([tuple(map(int, row)) for row in chain], "node long, n_links long, peer long")
        found = found.union(sure).union(chain)
    return found


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every row of ``vectors`` with its links to others of the same ``label``.

    ``vectors`` has ``vec_id``, ``label`` (an integer) and ``embedding``.  Two rows
    are linked if they have the same label and the cosine of their vectors is at
    least ``similarity``.  Returns ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest ``vec_id`` reachable by links) and
    ``kept`` (whether that is its own).

    Rows whose id, label or vector is null, and vectors that are zero, not finite or
    of an unusual length, are returned without links.  A repeated row is another row.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), vector.alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    fits = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound(F.col("vector"))
    rows = rows.withColumn("length", F.when(fits, length))
    rows = rows.withColumn("fits", F.coalesce((F.col("length") > 0) & (F.col("length") < float("inf")), F.lit(False)))
    rows = rows.withColumn("fits", F.col("fits") & (F.size("vector") == usual_length(rows.where("fits"))))
    alone = rows.where("NOT coalesce(fits, false)").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    fit = rows.where("fits").select("vec_id", "label", F.transform("vector", lambda x: x / F.col("length")).alias("vector"))
    fit = fit.withColumn("node", F.xxhash64("label", "vector"))
    copies = fit.groupBy("node").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("weight"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    copies = keep(copies, "vectors")
    if copies.isEmpty():
        return alone

    found = keep(linked_counts(copies.drop("first_id"), similarity, block_rows), "vector-links")
    labels = connected_components(found.where("node != peer").select(F.col("node").alias("a"), F.col("peer").alias("b")).distinct())
    totals = found.groupBy("node").agg(F.sum("n_links").alias("linked"))
    known = copies.select("node", "weight", "first_id").join(totals, "node").join(labels, "node", "left")
    known = keep(known.select("node", "weight", "first_id", (F.col("linked") + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")), "vector-groups")
    groups = known.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("nodes"))
    known = keep(look_up(known, groups, "component", "nodes").select("node", "weight", "n_links", "component_id"), "vector-groups")
    linked = look_up(fit.select("node", "vec_id"), known, "node", "weight")
    return linked.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")).union(alone)


def embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, group and whether it stays, of every embedding among those of its label."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"))
