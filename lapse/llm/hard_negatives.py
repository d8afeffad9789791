"""Hard negatives for contrastive training: vectors of other labels that score nearly as high as a positive.

The vectors are cut into cells around split points that lie far apart, and cells
into blocks of bounded size, each with a tree of its own.  What is known of the
distances between split points and cells decides which cells a query has to visit
at all.  All results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.llm.labelled import hashed_sample
from lapse.llm.split_tree import Queries, SplitTree, distances, far_apart, lengthened, meets, ranges
from lapse.llm.storage import keep
from lapse.llm.vectors import matrix, runs, sound, usual_length

POSITIVES, NEGATIVES = 5, 5
#: A negative's score lies between these percentages of the positive's.
LEAST, MOST = 80, 100
#: Vectors that split points are chosen from, the most cells, rows per block, and queries searched at once.
SAMPLE, CELLS, BLOCK_ROWS, TOGETHER = 4096, 64, 10_000, 1024

_QUERY = "anchor_id long, positive_id long, label long, vector array<double>, positive_score double"


class Cells:
    """The vectors in cells and blocks, and searches over them."""

    def __init__(self, rows: DataFrame, block_rows: int = BLOCK_ROWS):
        self.spark = rows.sparkSession
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        self.longest, count = rows.agg(F.max(square), F.count("*")).first()
        sample = hashed_sample(rows, "vec_id", SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
        points = lengthened(matrix(sample), self.longest)
        splits = points[far_apart(points, min(CELLS, math.ceil(count / block_rows)))]
        longest = self.longest

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    home = distances(lengthened(matrix(batch.column("vector")), longest), splits).argmin(axis=1)
                    yield pa.record_batch([*batch.columns, pa.array(home)], names=[*batch.schema.names, "cell"])

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            low, high = np.full((len(splits), len(splits)), math.inf), np.full((len(splits), len(splits)), -math.inf)
            for batch in batches:
                if batch.num_rows:
                    away = distances(lengthened(matrix(batch.column("vector")), longest), splits)
                    least, most = ranges(away, batch.column("cell").to_numpy())
                    low, high = np.minimum(low, least), np.maximum(high, most)
            at, cell = np.nonzero(high >= low)
            yield pa.record_batch([pa.array(at), pa.array(cell), pa.array(low[at, cell]), pa.array(high[at, cell])], names=["split", "cell", "low", "high"])

        placed = keep(rows.mapInArrow(place, "vec_id long, label long, vector array<double>, cell long"), "cells")
        self.splits = splits
        self.low, self.high = np.full((len(splits), len(splits)), math.inf), np.full((len(splits), len(splits)), -math.inf)
        measured = placed.mapInArrow(measure, "split long, cell long, low double, high double")
        for row in measured.groupBy("split", "cell").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
            self.low[row.split, row.cell], self.high[row.split, row.cell] = row.low, row.high
        self.parts = np.zeros(len(splits), np.int64)
        for row in placed.groupBy("cell").count().collect():
            self.parts[row["cell"]] = math.ceil(row["count"] / block_rows)
        part = F.pmod(F.xxhash64("vec_id"), F.array(*[F.lit(max(1, int(p))) for p in self.parts])[F.col("cell").cast("int")])
        empty = [F.lit(None).cast(t).alias(c) for c, t in (("positive_id", "long"), ("positive_score", "double"), ("reach", "double"))]
        self.rows = placed.select("cell", part.cast("long").alias("part"), F.lit(0).alias("kind"), F.col("vec_id").alias("anchor_id"), "label", "vector", *empty)

    def search(self, queries: DataFrame, k: int, same: bool, least: int = LEAST, most: int = MOST) -> DataFrame:
        """The ``k`` best rows for each query, with ``rank``, ``vec_id`` and ``score``.

        Queries have ``anchor_id``, ``positive_id``, ``label``, ``vector`` and
        ``positive_score``.  Rows have the query's label (``same``) and any score, or another
        label and a score in the window below ``positive_score``.
        """
        best = Window.partitionBy("anchor_id", "label", "vector", "positive_id", "positive_score").orderBy(F.desc("score"), "vec_id")
        ranked = lambda found: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        unknown = F.lit(None).cast("double").alias("reach")
        if not same or len(self.splits) == 1:
            return ranked(self._visit(queries.select("*", unknown), k, same, least, most, "all"))
        # Without a window, what the query's own cell holds says how far to look.
        first = keep(ranked(self._visit(queries.select("*", unknown), k, same, least, most, "home")), "neighbours")
        reached = first.groupBy("anchor_id", "label", "vector").agg(F.min(F.when(F.col("rank") == k, F.col("score"))).alias("reach"))
        rest = queries.join(reached, ["anchor_id", "label", "vector"], "left").select(*queries.columns, "reach")
        return ranked(first.drop("rank").union(self._visit(rest, k, same, least, most, "others")))

    def _visit(self, queries: DataFrame, k: int, same: bool, least: int, most: int, where: str) -> DataFrame:
        splits, low, high, parts, longest = self.splits, self.low, self.high, self.parts, self.longest

        def asked(batch: pa.RecordBatch) -> Queries:
            """Queries of a batch; each knows the scores that it wants, times 100."""
            score = batch.column("positive_score").fill_null(math.nan).to_numpy()
            reach = batch.column("reach").fill_null(-math.inf).to_numpy()
            bounds = (100 * reach, np.full(len(score), math.inf)) if same else (least * score, most * score)
            ids, labels = (batch.column(c).to_numpy() for c in ("anchor_id", "label"))
            return Queries(ids, labels, np.full(len(ids), same), matrix(batch.column("vector")), *bounds, longest, k)

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                own = asked(batch)
                away = distances(own.points, splits)
                near = meets(away, *own.ring(np.arange(len(away))), low, high) & (parts > 0)
                home = np.where(parts > 0, away, math.inf).argmin(axis=1)[:, None] == np.arange(len(splits))
                near = {"all": near, "home": home, "others": near & ~home}[where]
                at, cell = np.nonzero(near)
                part = np.arange(parts[cell].sum()) - np.repeat(np.cumsum(parts[cell]) - parts[cell], parts[cell])
                at, cell = np.repeat(at, parts[cell]), np.repeat(cell, parts[cell])
                columns = [batch.column(c).take(pa.array(at)) for c in ("anchor_id", "label", "vector", "positive_id", "positive_score", "reach")]
                yield pa.record_batch([pa.array(cell), pa.array(part), pa.array(np.ones(len(at), np.int32)), *columns], names=["cell", "part", "kind", "anchor_id", "label", "vector", "positive_id", "positive_score", "reach"])

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            key, members, tree = None, [], None
            for (cell, part, kind), batch in runs(batches, ["cell", "part", "kind"]):
                if (cell, part) != key:
                    key, members, tree = (cell, part), [], None
                if kind == 0:
                    members.append(batch)
                    continue
                if tree is None:
                    if not members:
                        continue
                    columns = [np.concatenate([m.column(c).to_numpy() for m in members]) for c in ("anchor_id", "label")]
                    tree = SplitTree(*columns, np.concatenate([matrix(m.column("vector")) for m in members]), longest)
                for i in range(0, batch.num_rows, TOGETHER):
                    some = batch.slice(i, TOGETHER)
                    own = asked(some)
                    tree.search(own)
                    at, place = np.nonzero(own.scores > -math.inf)
                    columns = [some.column(c).take(pa.array(at)) for c in ("anchor_id", "positive_id", "label", "vector", "positive_score")]
                    yield pa.record_batch([*columns, pa.array(own.found[at, place]), pa.array(own.scores[at, place])], names=["anchor_id", "positive_id", "label", "vector", "positive_score", "vec_id", "score"])

        names = "cell long, part long, kind int, anchor_id long, label long, vector array<double>, positive_id long, positive_score double, reach double"
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        together = self.rows.union(queries.mapInArrow(send, names)).repartition(tasks, "cell", "part")
        return together.sortWithinPartitions("cell", "part", "kind").mapInArrow(compare, f"{_QUERY}, vec_id long, score double")


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The best negatives for each of ``anchors`` and each of its best positives, by inner product.

    Both tables have ``vec_id``, ``label`` (an integer) and ``embedding``.  An anchor's
    positives are the ``positives`` other rows of its label with the highest scores.  The
    negatives for a positive are the ``negatives`` rows of other labels with the highest
    scores among those from ``least`` to ``most`` percent of the positive's.  Ties go
    to the smaller ``vec_id``.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, and vectors that are not finite or of an
    unusual length, take no part.  A row with the anchor's id counts as the anchor;
    other repeated rows are rows of their own, and equal anchors are answered once.
    """
    def usable(table: DataFrame) -> DataFrame:
        rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
        return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound(F.col("vector")))

    rows = keep(usable(vectors), "vectors")
    length = usual_length(rows)
    rows = rows.where(F.size("vector") == length)
    asked = usable(anchors).where(F.size("vector") == length).distinct()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
    if not length:
        return vectors.sparkSession.createDataFrame([], result)
    cells = Cells(rows, block_rows)
    asked = asked.select(F.col("vec_id").alias("anchor_id"), F.lit(None).cast("long").alias("positive_id"), "label", "vector", F.lit(None).cast("double").alias("positive_score"))
    chosen = keep(cells.search(asked, positives, same=True), "positives")
    pairs = chosen.select("anchor_id", F.col("vec_id").alias("positive_id"), "label", "vector", F.col("score").alias("positive_score"))
    found = cells.search(pairs, negatives, same=False, least=least, most=most)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
