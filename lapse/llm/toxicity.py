"""Grade how toxic documents are with an ordinal regression on their words and word stems.

The labels only say whether a document is toxic.  Words that tell toxic from
clean documents are found first; a toxic document's grade is 1, 2 or 3 by how
often it uses them.  A cumulative-link model then learns one weight per word,
shared by all grades, and an ordered threshold for each grade.  Its result is the
expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.labelled import labelled_sample, without_copies
from lapse.llm.storage import keep, read_table
from lapse.llm.words import FOLDED_CODES, LETTERS, Block, Spans, blocks, hashes, mix, words

#: Labelled documents per label value that the model learns from, and words it may use.
SAMPLE = 20_000
VOCABULARY = 4096
#: A word counts as telling if so many documents use it and its two-sided log-likelihood ratio reaches this.
LEAST_DOCUMENTS, LEAST_RATIO = 4, 20.0
#: Uses of telling words from which a toxic document gets the next grade.
STEPS = (3, 8)
STEPS_OF_DESCENT = 400
STEM_BYTES = 4
#: A document counts as toxic from this chance on, if its words raise the odds at least so many times.
CHANCE, RAISED = 0.1, 10.0


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a block, and of the stems of longer words, with the text of each."""
    spans = words(block, LETTERS)
    owner = spans.owners()
    long = spans.lengths > STEM_BYTES
    stems = Spans(spans.starts[long], np.full(int(long.sum()), STEM_BYTES), spans.of)
    names = [hashes(block, spans, FOLDED_CODES), mix(hashes(block, stems, FOLDED_CODES))]
    return np.concatenate(names), np.concatenate([owner, owner[long]])


def counts(block: Block, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place in the ascending ``vocabulary`` and count of each of its words that a text uses."""
    names, owner = features(block)
    if not len(vocabulary) or not len(names):
        return (np.zeros(0, np.int64),) * 3
    place = np.searchsorted(vocabulary, names)
    place[place == len(vocabulary)] = 0
    known = vocabulary[place] == names
    both, number = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
    return both // len(vocabulary), both % len(vocabulary), number


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class ToxicityModel:
    """Hashes of telling words in ascending order, their weights, and the thresholds between grades."""

    vocabulary: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, block: Block) -> np.ndarray:
        """For each text, the probabilities of exceeding grade 0, 1 and 2."""
        row, column, number = counts(block, self.vocabulary)
        total = np.bincount(row, self.weights[column] * 1 + np.log(number), minlength=block.size)
        return sigmoid(total[:, None] - self.thresholds)

    def toxic(self, above: np.ndarray) -> np.ndarray:
        """Whether texts with these probabilities count as toxic."""
        odds = above[:, 0] / np.maximum(1 - above[:, 0], 1e-12)
        return (above[:, 0] >= CHANCE) & (odds >= RAISED * np.exp(-self.thresholds[0]))


def telling_words(sample: DataFrame) -> np.ndarray:
    """Hashes of the words whose use differs most between toxic and clean documents, in ascending order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                names, owner = features(block)
                order = np.lexsort((owner, names))
                names, owner = names[order], owner[order]
                first = np.ones(len(names), bool)
                first[1:] = (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])
                toxic = batch.column("label").slice(block.first, block.size).to_numpy()[owner[first]]
                distinct, at = np.unique(names[first], return_inverse=True)
                yield pa.RecordBatch.from_pydict(
                    {
                        "word": distinct.view(np.int64),
                        "toxic": np.bincount(at, toxic, minlength=len(distinct)).astype(np.int64),
                        "documents": np.bincount(at, minlength=len(distinct)).astype(np.int64),
                    }
                )

    size = sample.groupBy().agg(F.sum("label"), F.count("*")).first()
    toxic, clean = int(size[0] or 0), int(size[1]) - int(size[0] or 0)
    if not toxic or not clean:
        return np.zeros(0, np.uint64)
    uses = sample.mapInArrow(run, "word long, toxic long, documents long").groupBy("word")
    uses = uses.agg(F.sum("toxic").alias("t"), (F.sum("documents") - F.sum("toxic")).alias("c"))
    share = (F.col("t") + F.col("c")) / float(toxic + clean)
    part = lambda n, of: F.when(n > 0, n * F.log(n / (share * float(of)))).otherwise(0.0)
    ratio = 2 * (part(F.col("t"), toxic) + part(F.col("c"), clean))
    telling = (F.col("t") / float(toxic) > 2 * F.col("c") / float(clean)) & (F.col("t") >= LEAST_DOCUMENTS) & (ratio >= LEAST_RATIO)
    rows = uses.where(telling).orderBy(ratio.desc(), "word").select("word").limit(VOCABULARY).collect()
    return np.sort(np.array([r["word"] for r in rows], np.int64).view(np.uint64))


def fit_ordinal(row: np.ndarray, column: np.ndarray, value: np.ndarray, grades: np.ndarray, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds of a cumulative-link model, by descent on its mean log loss.

    The inputs are the entries of a sparse matrix and the grade, 0 to 3, of each of its rows.
    """
    n, levels = len(grades), 3
    weights, gaps = np.zeros(columns), np.array([2.0, 1.0, 1.0])
    momentum, scale = np.zeros(columns + levels), np.zeros(columns + levels)
    for step in range(1, STEPS_OF_DESCENT + 1):
        steps = np.concatenate([gaps[:1], np.logaddexp(0, gaps[1:])])
        edges = np.cumsum(steps)
        total = np.bincount(row, weights[column] * value, minlength=n)
        over = np.concatenate([np.ones((n, 1)), sigmoid(total[:, None] - edges), np.zeros((n, 1))], axis=1)
        slope = over * (1 - over)
        chance = np.maximum(over[np.arange(n), grades] - over[np.arange(n), grades + 1], 1e-12)
        low, high = slope[np.arange(n), grades] / chance, slope[np.arange(n), grades + 1] / chance
        by_total = (high - low) / n
        by_edge = np.array([(low[grades == k + 1].sum() - high[grades == k].sum()) / n for k in range(levels)])
        by_gap = np.cumsum(by_edge[::-1])[::-1] * np.concatenate([[1.0], sigmoid(gaps[1:])])
        by_weight = np.bincount(column, by_total[row] * value, minlength=columns) + 1e-5 * weights
        gradient = np.concatenate([by_weight, by_gap])
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        move = 0.1 * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        weights, gaps = weights - move[:columns], gaps - move[columns:]
    return weights, np.cumsum(np.concatenate([gaps[:1], np.logaddexp(0, gaps[1:])]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, each: int = SAMPLE) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) with at most ``each`` documents per value.

    Without both toxic and clean labelled documents, every document counts as clean.
    """
    sample = keep(without_copies(labelled_sample(documents, labels, "toxic", each)), "toxicity-sample")
    vocabulary = telling_words(sample)
    if not len(vocabulary):
        return ToxicityModel(vocabulary, np.zeros(0), np.array([9.0, 10.0, 11.0]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                row, column, number = counts(block, vocabulary)
                cut = np.searchsorted(row, np.arange(block.size + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(cut), pa.array(x.astype(np.int32))) for x in (column, number)]
                label = batch.column("label").slice(block.first, block.size)
                yield pa.record_batch([label, *lists], names=["label", "words", "uses"])

    rows = sample.mapInArrow(run, "label int, words array<int>, uses array<int>").toArrow().combine_chunks()
    toxic = rows["label"].to_numpy()
    length = np.array([len(x) for x in rows["words"]], np.int64)
    row = np.repeat(np.arange(len(toxic)), length)
    column, number = (np.concatenate([np.zeros(0, np.int64), *(x.values.to_numpy() for x in rows[c])]).astype(np.int64) for c in ("words", "uses"))
    uses = np.bincount(row, number, minlength=len(toxic))
    grades = np.where(toxic == 1, 1 + np.searchsorted(STEPS, uses, "right"), 0)
    return ToxicityModel(vocabulary, *fit_ordinal(row, column, 1 + np.log(number), grades, len(vocabulary)))


def chances(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """For each text, the probabilities of exceeding grade 0, 1 and 2."""
    return np.concatenate([np.zeros((0, 3)), *(model.above(block) for block in blocks(texts))])


def grade_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``severity`` (expected grade, 0 to 3) and ``toxic`` (0 or 1) of whole texts.

    A null text counts as an empty one.  Repeated rows, also those with a null id, are graded one by one; other columns are not used.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = chances(shared.value, batch.column("text"))
            toxic = shared.value.toxic(found).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "severity": found.sum(axis=1), "toxic": toxic})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, severity double, toxic int")


def keep_civil(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that do not count as toxic, with all their columns.

    A null text counts as an empty one.  Repeated rows, also those with a null id, are judged one by one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~shared.value.toxic(chances(shared.value, batch.column("text")))))

    return documents.mapInArrow(run, documents.schema)


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of every document."""
    documents = read_table(spark, sf_dir, "documents")
    return grade_toxicity(documents, fit_toxicity(documents, read_table(spark, sf_dir, "labels")))
