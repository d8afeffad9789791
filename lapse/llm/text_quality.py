"""Judge the quality of documents by the labels of their nearest neighbours.

A text's terms are its words, their shapes (which kinds of characters follow one
another), neighbouring shapes, and immediate repetitions.  Latent-semantic
analysis of a bounded sample of labelled documents turns terms into short
vectors.  The labelled vectors go to all executors, every document is compared
with all of them, and its nearest neighbours vote with their cosine similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.labelled import labelled_sample
from lapse.llm.storage import read_table
from lapse.llm.words import FOLDED_CODES, NON_SPACE, Block, Spans, blocks, hashes, mix, words

#: Labelled documents per label value that the model learns from and compares with.
SAMPLE = 2048
SHAPE_TERMS, WORD_TERMS = 1024, 1024
DIMENSIONS = 48
NEIGHBOURS = 15
ACCEPTED = 0.7

#: Kinds of characters in word shapes: upper case A, other letters a, digits 0, signs as they are.
SHAPES = np.arange(256, dtype=np.uint8)
SHAPES[65:91], SHAPES[97:123], SHAPES[128:], SHAPES[48:58] = 65, 97, 97, 48


def terms(block: Block) -> np.ndarray:
    """Counts of hashed terms, one row per text."""
    spans = words(block)
    found = np.zeros((block.size, SHAPE_TERMS + WORD_TERMS), np.float32)
    if not len(spans.starts):
        return found
    owner = spans.owners()
    shape = SHAPES[block.data]
    first = np.ones(len(shape), bool)
    first[1:] = shape[1:] != shape[:-1]
    first[spans.starts] = True
    first &= NON_SPACE[block.data] != 0
    starts = (np.cumsum(first) - 1)[spans.starts]
    short = Block(0, shape[first], block.bounds)
    shapes = hashes(short, Spans(starts, np.diff(starts, append=len(short.data)), spans.of))
    names = hashes(block, spans, FOLDED_CODES)
    same = owner[1:] == owner[:-1]
    pairs = mix(shapes[1:] + shapes[:-1] * np.uint64(3))[same]
    again = mix(np.zeros(int((same & (names[1:] == names[:-1])).sum())))
    columns = [x % np.uint64(SHAPE_TERMS) for x in (shapes, pairs, again)]
    columns.append(names % np.uint64(WORD_TERMS) + np.uint64(SHAPE_TERMS))
    rows = [owner, owner[1:][same], owner[1:][same & (names[1:] == names[:-1])], owner]
    at = np.concatenate(rows) * found.shape[1] + np.concatenate(columns).astype(np.int64)
    found += np.bincount(at, minlength=found.size).reshape(found.shape)
    return found


@dataclass
class QualityModel:
    """Term weights, the latent space, and labelled vectors in it."""

    weights: np.ndarray
    space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    usual: float

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of texts in the latent space; zero without terms."""
        vectors = (np.log1p(counts) * self.weights) @ self.space
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, weighted by similarity."""
        scores = np.full(len(counts), self.usual)
        if not len(self.labels):
            return scores
        for i in range(0, len(counts), 512):
            near = self.place(counts[i : i + 512]) @ self.vectors.T
            k = min(NEIGHBOURS, near.shape[1])
            nearest = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, nearest, axis=1), 0).astype(float)
            total = weight.sum(axis=1)
            vote = (weight * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-12)
            scores[i : i + 512] = np.where(total > 1e-9, np.clip(vote, 0, 1), self.usual)
        return scores


def main_directions(rows: np.ndarray, number: int, passes: int = 10) -> np.ndarray:
    """Orthogonal columns that span where the rows vary most, without a matrix of all pairs of columns."""
    number = min(number, rows.shape[1])
    start = np.random.Generator(np.random.PCG64(5)).standard_normal((rows.shape[1], min(number + 32, rows.shape[1])))
    span = np.linalg.qr(start.astype(np.float32))[0]
    for _ in range(passes):
        span = np.linalg.qr(rows.T @ (rows @ span))[0]
    _, _, turned = np.linalg.svd(rows @ span, full_matrices=False)
    return np.ascontiguousarray(span @ turned[:number].T)


def fit_quality(documents: DataFrame, labels: DataFrame, each: int = SAMPLE) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) with at most ``each`` documents per value.

    Without any labelled document, every score is 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = terms(block)
                some = [np.flatnonzero(row) for row in found]
                yield pa.RecordBatch.from_pydict({
                    "columns": [at.astype(np.uint16).tobytes() for at in some],
                    "counts": [row[at].tobytes() for row, at in zip(found, some)],
                    "label": batch.column("label").slice(block.first, block.size),
                })

    sample = labelled_sample(documents, labels, "quality", each)
    rows = sample.select("text", F.col("label").cast("int").alias("label")).mapInArrow(run, "columns binary, counts binary, label int").toArrow()
    width = SHAPE_TERMS + WORD_TERMS
    usual = labels.where(F.col("quality").isin(0, 1)).agg(F.avg("quality")).first()[0]
    usual = 0.5 if usual is None else float(usual)
    if not rows.num_rows:
        return QualityModel(np.ones(width, np.float32), np.zeros((width, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), usual)
    # The order of the sample must not matter, so rows are sorted by what they hold.
    rows = rows.sort_by([(c, "ascending") for c in ("label", "columns", "counts")])
    found = np.zeros((rows.num_rows, width), np.float32)
    for row, columns, counts in zip(found, rows["columns"], rows["counts"]):
        row[np.frombuffer(columns.as_py(), np.uint16)] = np.frombuffer(counts.as_py(), np.float32)
    weights = np.log((1 + len(found)) / (1 + np.count_nonzero(found, axis=0))).astype(np.float32) + 1
    # The matrix is the largest thing here, so it is changed in place.
    np.log1p(found, out=found)
    found *= weights
    found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)
    space = main_directions(found, DIMENSIONS)
    vectors = found @ space
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return QualityModel(weights, space, vectors, rows["label"].to_numpy().astype(float), usual)


def _with_model(model: QualityModel, documents: DataFrame) -> Callable[[pa.RecordBatch], np.ndarray]:
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scores(batch: pa.RecordBatch) -> np.ndarray:
        found = [shared.value.score(terms(block)) for block in blocks(batch.column("text"))]
        return np.concatenate([np.zeros(0), *found])

    return scores


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; texts without words get the usual share of label 1.

    A null text counts as an empty one.  Repeated rows, also those with a null id, are scored one by one; other columns are not used.
    """
    scores = _with_model(model, documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": scores(batch)})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, score double")


def keep_quality(documents: DataFrame, model: QualityModel, least: float = ACCEPTED) -> DataFrame:
    """The documents that score at least ``least``, with all their columns.

    A null text counts as an empty one.  Repeated rows, also those with a null id, are judged one by one.
    """
    scores = _with_model(model, documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(batch) >= least))

    return documents.mapInArrow(run, documents.schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: every fourth, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model that has not seen the labels of the held-out ones."""
    documents = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    found = score_quality(documents, fit_quality(documents, labels))
    unseen = F.coalesce(held_out(), F.lit(False)).alias("held_out")
    return found.select("doc_id", unseen, "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
