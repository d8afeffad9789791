"""Nearest neighbours of embeddings through a few random projections.

Distances between projections follow a chi-square distribution around the true
ones.  So neighbours are looked for in the projected space, nearest first, and
compared exactly, until one that is nearer than those found would have to be
projected farther away than the test allows.

A kd-tree over a bounded sample cuts the projected space into cells, and large
cells into blocks; every block is one unit of work with a kd-tree of its own.  A
query first visits its own cell, then only the cells its test does not rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.llm.labelled import hashed_sample
from lapse.llm.storage import keep, read_table

NEIGHBOURS = 10
PROJECTIONS = 8
#: The chance with which the test keeps a true neighbour.
CERTAINTY = 0.97
#: Vectors that the cells are fitted on, the most cells, and vectors per block and leaf.
SAMPLE, CELLS, BLOCK_ROWS, LEAF_ROWS = 20_000, 1024, 20_000, 128


def chi_square_quantile(p: float, freedom: int) -> float:
    """Where the chi-square distribution with an even number of degrees of freedom reaches ``p``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if below < p else (low, x)
    return high


def projection(dimension: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(7)).standard_normal((dimension, PROJECTIONS))


def split(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Rows of the leaves of a kd-tree: halves along the widest axis until at most ``size`` rows are left."""
    leaves, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            leaves.append(rows)
            continue
        own = points[rows]
        axis = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
        order = np.argpartition(own[:, axis], len(rows) // 2)
        todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


class Cells:
    """Boxes that cut up the projected space, so that each holds about as many points of a sample."""

    def __init__(self, points: np.ndarray, number: int):
        self.lows = np.full((1, PROJECTIONS), -np.inf)
        self.highs = np.full((1, PROJECTIONS), np.inf)
        groups = [points]
        while len(groups) < number:
            lows, highs, halves = [], [], []
            for low, high, own in zip(self.lows, self.highs, groups):
                axis = int(np.argmax(own.max(axis=0) - own.min(axis=0))) if len(own) else 0
                at = float(np.median(own[:, axis])) if len(own) else 0.0
                at = min(max(at, low[axis]), high[axis])
                upper, lower = low.copy(), high.copy()
                upper[axis] = lower[axis] = at
                lows += [low, upper]
                highs += [lower, high]
                halves += [own[own[:, axis] < at], own[own[:, axis] >= at]]
            self.lows, self.highs, groups = np.array(lows), np.array(highs), halves

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        found = np.zeros(len(points), np.int64)
        for i in range(0, len(points), 256):
            own = points[i : i + 256, None]
            found[i : i + 256] = ((own >= self.lows) & (own < self.highs)).all(axis=2).argmax(axis=1)
        return found

    def squares(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from a point to each cell."""
        return (np.maximum(0, np.maximum(self.lows - point, point - self.highs)) ** 2).sum(axis=1)


class Block:
    """Vectors of one block with a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, project: np.ndarray):
        points = vectors @ project
        leaves = split(points, LEAF_ROWS)
        order = np.concatenate(leaves)
        self.ids, self.vectors = ids[order], vectors[order]
        self.bounds = np.concatenate([[0], np.cumsum([len(x) for x in leaves])])
        self.lows = np.array([points[x].min(axis=0) for x in leaves])
        self.highs = np.array([points[x].max(axis=0) for x in leaves])

    def search(self, vector: np.ndarray, point: np.ndarray, k: int, reach: float, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest found; ``reach`` is a distance within which ``k`` are known."""
        away = (np.maximum(0, np.maximum(self.lows - point, point - self.highs)) ** 2).sum(axis=1)
        ids, distances = np.zeros(0, np.int64), np.zeros(0)
        for leaf in np.argsort(away, kind="stable"):
            if away[leaf] > reach * reach * factor:
                break
            rows = slice(self.bounds[leaf], self.bounds[leaf + 1])
            distances = np.concatenate([distances, np.sqrt(((self.vectors[rows] - vector) ** 2).sum(axis=1))])
            ids = np.concatenate([ids, self.ids[rows]])
            best = np.lexsort((ids, distances))[:k]
            ids, distances = ids[best], distances[best]
            if len(ids) == k:
                reach = min(reach, float(distances[-1]))
        return ids, distances


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of vectors of the most common length, finite and not zero."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    found = found.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    lengths = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.where(F.size("vector") == (lengths["length"] if lengths else 0))


def to_array(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, wanted: DataFrame, k: int = NEIGHBOURS, certainty: float = CERTAINTY) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``wanted`` by Euclidean distance, found approximately.

    Both have ``vec_id`` and ``embedding``.  A row of ``vectors`` with the id and
    vector of the query is taken for the query itself and left out, once.  Rows
    that are null, zero, not finite or of an unusual length take no part; equal
    queries are answered once.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score`` (the distance); equal distances rank by ``vec_id``.
    """
    spark = vectors.sparkSession
    found = keep(usable(vectors), "vectors")
    queries = usable(wanted).distinct()
    count = found.count()
    sample = hashed_sample(found, "vec_id", SAMPLE).select("vector").toArrow().combine_chunks()
    answer = "query_id long, rank int, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], answer)
    examples = to_array(sample["vector"].combine_chunks() if isinstance(sample["vector"], pa.ChunkedArray) else sample["vector"])
    project = projection(examples.shape[1])
    number = 1 << max(0, math.ceil(math.log2(count / BLOCK_ROWS)))
    shared = spark.sparkContext.broadcast((project, Cells(examples @ project, min(CELLS, number))))
    factor = chi_square_quantile(certainty, PROJECTIONS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        project, cells = shared.value
        for batch in batches:
            if batch.num_rows:
                at = cells.of(to_array(batch.column("vector")) @ project)
                yield pa.record_batch([*batch.columns, pa.array(at)], names=["vec_id", "vector", "cell"])

    placed = keep(found.mapInArrow(place, "vec_id long, vector array<double>, cell long"), "placed")
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("long").alias("blocks"))
    nothing = F.lit(None).cast("double").alias("reach")
    rows = placed.join(F.broadcast(blocks), "cell").select(
        "cell", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"), F.lit(0).alias("kind"), "vec_id", "vector", nothing
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        project, _ = shared.value
        key, parts, block = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            names = np.stack([batch.column(c).to_numpy() for c in ("cell", "block", "kind")], axis=1)
            edges = np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *edges], [*edges, len(names)]):
                part = batch.slice(start, end - start)
                ids, own = part.column("vec_id").to_numpy(), to_array(part.column("vector"))
                if tuple(names[start, :2]) != key:
                    key, parts, block = tuple(names[start, :2]), [], None
                if names[start, 2] == 0:
                    parts.append((ids, own))
                    continue
                if block is None:
                    if not parts:
                        continue
                    block, parts = Block(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), project), []
                points, reach = own @ project, part.column("reach").fill_null(float("inf")).to_numpy()
                results = [block.search(own[i], points[i], k + 1, reach[i], factor) for i in range(len(ids))]
                each = [len(r[0]) for r in results]
                yield pa.record_batch(
                    [
                        part.column("vec_id").take(pa.array(np.repeat(np.arange(len(ids)), each))),
                        part.column("vector").take(pa.array(np.repeat(np.arange(len(ids)), each))),
                        pa.array(np.concatenate([r[0] for r in results])),
                        pa.array(np.concatenate([r[1] for r in results])),
                    ],
                    names=["query_id", "query", "vec_id", "score"],
                )

    def visit(visits: DataFrame) -> DataFrame:
        """Search the blocks of ``cell`` for each query ``vec_id``, ``vector``, ``reach``."""
        visits = visits.join(F.broadcast(blocks), "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        visits = visits.select("cell", "block", F.lit(1).alias("kind"), "vec_id", "vector", "reach")
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        together = rows.union(visits).repartition(tasks, "cell", "block").sortWithinPartitions("cell", "block", "kind")
        return together.mapInArrow(search, "query_id long, query array<double>, vec_id long, score double")

    best = Window.partitionBy("query_id", "query").orderBy("score", "vec_id")
    ranked = lambda table: table.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1)
    own = queries.mapInArrow(place, "vec_id long, vector array<double>, cell long").withColumn("reach", nothing)
    first = keep(ranked(visit(own)), "neighbours")
    reached = first.groupBy("query_id", "query").agg(F.when(F.count("*") > k, F.max("score")).alias("reach"))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        project, cells = shared.value
        for batch in batches:
            if batch.num_rows:
                points = to_array(batch.column("vector")) @ project
                reach = batch.column("reach").fill_null(float("inf")).to_numpy()
                home = cells.of(points)
                near = [np.flatnonzero(cells.squares(p) <= r * r * factor) for p, r in zip(points, reach)]
                near = [x[x != h] for x, h in zip(near, home)]
                at = pa.array(np.repeat(np.arange(len(near)), [len(x) for x in near]))
                columns = [batch.column(c).take(at) for c in ("vec_id", "vector", "reach")]
                yield pa.record_batch([*columns, pa.array(np.concatenate(near))], names=["vec_id", "vector", "reach", "cell"])

    again = queries.join(reached.toDF("vec_id", "vector", "reach"), ["vec_id", "vector"], "left")
    second = visit(again.mapInArrow(others, "vec_id long, vector array<double>, reach double, cell long"))
    everything = ranked(first.drop("rank").union(second))
    itself = (F.col("query_id") == F.col("vec_id")) & (F.col("score") == 0)
    order = Window.partitionBy("query_id", "query").orderBy(F.col("own").desc(), "score", "vec_id")
    marked = everything.withColumn("own", itself).withColumn("place", F.row_number().over(order))
    kept = marked.where(~(F.col("own") & (F.col("place") == 1)))
    kept = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return kept.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest other embeddings of every hundredth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
