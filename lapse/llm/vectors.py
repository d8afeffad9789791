"""Helpers for tables of embeddings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sound(vector: Column) -> Column:
    """Whether a vector of doubles is not null and holds only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def usual_length(rows: DataFrame) -> int:
    """The most common length of ``vector``, the longer of two equally common ones; 0 without rows."""
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return lengths["length"] if lengths else 0


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Parts of batches in which the key columns are constant, with the key."""
    for batch in batches:
        if not batch.num_rows:
            continue
        names = np.stack([batch.column(c).to_numpy() for c in keys], axis=1)
        edges = np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *edges], [*edges, len(names)]):
            yield tuple(names[start].tolist()), batch.slice(start, end - start)


def look_up(many: DataFrame, one: DataFrame, key: str, uses: str, share: int = 1000) -> DataFrame:
    """``many`` joined with the row of ``one`` that has its ``key``, however many rows share a key.

    ``uses`` is a column of ``one`` with the number of rows that have its key.
    Keys of more than one in ``share`` rows, which are at most ``share``, are broadcast.
    """
    total = one.agg(F.sum(uses)).first()[0] or 0
    common = F.broadcast(one.where(F.col(uses) > total / share))
    return many.join(common, key).union(many.join(common.select(key), key, "left_anti").join(one, key))
