"""Bounded samples to learn from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.words import blocks, hashes, shingles, words


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows with a ``key``, those that come first by its hash.

    Only about twice as many are compared with one another, however many rows there are.
    """
    rows = rows.where(F.col(key).isNotNull())
    total = rows.select(key).count()
    if total > 2 * size:
        rows = rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < int((1 << 40) * 2 * size / total))
    return rows.orderBy(F.pmod(F.xxhash64(key), F.lit(1 << 40)), key).limit(size)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, each: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``each`` documents per label value, chosen by a hash of their id.

    Documents without an id or with contradictory labels are not used.  Of the
    labels, at most ``2 * each`` short rows are sent to all executors.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(label).alias("label"), F.max(label).alias("most"))
    known = known.where("label = most").select("doc_id", "label")
    clean, marked = (hashed_sample(known.where(F.col("label") == value), "doc_id", each) for value in (0, 1))
    chosen = clean.union(marked)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")


def without_copies(sample: DataFrame) -> DataFrame:
    """One ``text`` and ``label`` of those whose smallest shingle hash is the same, as that of most near copies is.

    Copies of one text would make its rare words look like signs of its label.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.zeros(batch.num_rows, np.int64)
            for block in blocks(batch.column("text")):
                spans = words(block)
                keys, owners = shingles(hashes(block, spans), spans.of)
                least = np.full(block.size, np.uint64(2**64 - 1))
                np.minimum.at(least, owners, keys)
                marks[block.first : block.first + block.size] = least.view(np.int64)
            yield pa.record_batch([*batch.columns, pa.array(marks)], names=[*batch.schema.names, "mark"])

    marked = sample.select(F.col("label").cast("int").alias("label"), "text").mapInArrow(run, "label int, text string, mark long")
    return marked.groupBy("mark").agg(F.min(F.struct("label", "text")).alias("one")).select("one.*")
