"""Pack tokenized documents into training sequences with little padding.

Best-fit decreasing: the longest piece goes first, into the open sequence with
the least room that still holds it.  A segment tree over the possible amounts
of room finds that sequence in a few steps.  Documents longer than a sequence
are first cut into full sequences and a rest.

Every group of pieces is packed by itself inside the task that tokenized it, so
nothing is shuffled and memory is bounded by the size of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.storage import read_table
from lapse.llm.token_files import with_end
from lapse.llm.token_memo import share_tokenizer, tokenizer_path, word_tokenizer
from lapse.llm.words import blocks

SEQUENCE_LENGTH = 2048
END_ID = 1
#: Ids gathered before a group is packed.
GROUP_TOKENS = 8_000_000

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class RoomTree:
    """Open sequences by the room they have left."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(self.size)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        node = room + self.size
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return a sequence with the smallest room of at least ``least``, as (room, sequence)."""
        node = least + self.size
        while not self.any[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node + (not self.any[2 * node])
        room = node - self.size
        sequence = self.open[room].pop()
        if not self.open[room]:
            while node and not (node < self.size and (self.any[2 * node] or self.any[2 * node + 1])):
                self.any[node] = 0
                node >>= 1
        return room, sequence


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there; no piece is longer than ``capacity``."""
    tree = RoomTree(capacity)
    sequences = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        found = tree.take(n) if n < capacity else None
        if found is None:
            found = capacity, used
            used += 1
        room, sequence = found
        sequences[i], offsets[i] = sequence, capacity - room
        if room > n:
            tree.add(room - n, sequence)
    return sequences, offsets


def cut(bounds: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into pieces of at most ``capacity`` ids: text, start in it and length of each."""
    totals = np.diff(bounds)
    pieces = -(-totals // capacity)
    owner = np.repeat(np.arange(len(totals)), pieces)
    starts = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
    return owner, starts, np.minimum(capacity, totals[owner] - starts)


def pack_documents(
    documents: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Tokenize whole texts and pack them into sequences of at most ``length`` ids.

    ``end_id`` follows each document; null texts count as empty and consist of
    that id.  Repeated documents are packed once per row.  A sequence is filled
    up to ``length`` when it is used, unless its pieces add up to a power of two.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (its place in
    the sequence) and ``ids`` (little-endian 32-bit integers).
    """
    shared = share_tokenizer(documents.sparkSession, tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(shared)
        next_id = TaskContext.get().partitionId() << 33
        keys, parts, waiting = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_id, keys, parts, waiting
            ids = np.concatenate([p for p, _ in parts])
            bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for _, b in parts]))])
            owner, starts, lengths = cut(bounds, length)
            sequences, offsets = best_fit_decreasing(lengths, length)
            names = pa.concat_arrays(keys)
            at = bounds[owner] + starts
            for i in range(0, len(owner), 4000):
                k = slice(i, i + 4000)
                own = ids[at[k][0] : at[k][-1] + lengths[k][-1]].astype("<u4")
                edges = np.concatenate([at[k] - at[k][0], [len(own)]]) * 4
                binary = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(own)])
                yield pa.record_batch(
                    [names.take(pa.array(owner[k])), starts[k], lengths[k], np.diff(bounds)[owner[k]], next_id + sequences[k], offsets[k], binary],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )
            next_id += int(sequences.max()) + 1
            keys, parts, waiting = [], [], 0

        for batch in batches:
            for block in blocks(batch.column("text")):
                keys.append(batch.column("doc_id").slice(block.first, block.size))
                parts.append(with_end(*encode(block), end_id))
                waiting += len(parts[-1][0])
                if waiting >= group_tokens:
                    yield from packed()
        if parts:
            yield from packed()

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of all documents with its place in the packed sequences and a checksum of its ids."""
    pieces = pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
