"""Token ids of documents in Arrow files that training jobs can map into memory.

Each file holds equal-length sequences: record batches with one
``fixed_size_list`` of ids and one of mask bits a row.  Any sequence can be read
without copying or reading its neighbours.  Documents follow one another
without gaps; only the last sequence of a file is filled up, with mask bits off.
A second file beside it lists the documents with their number of ids.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.llm.storage import keep, new_folder, open_folder, read_table
from lapse.llm.token_memo import share_tokenizer, tokenizer_path, word_tokenizer
from lapse.llm.words import blocks

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
END_ID = 2


class SequenceWriter:
    """Writes a stream of ids to one file as sequences of equal length."""

    def __init__(self, sink, length: int):
        self.length = length
        self.schema = pa.schema([("ids", pa.list_(pa.uint16(), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.rest: list[np.ndarray] = []
        self.waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self.rest.append(ids)
        self.waiting += len(ids)
        size = self.length * SEQUENCES_PER_BATCH
        if self.waiting >= size:
            ids = np.concatenate(self.rest)
            whole = len(ids) // size * size
            for i in range(0, whole, size):
                self._write(ids[i : i + size], size)
            self.rest, self.waiting = [ids[whole:].copy()], len(ids) - whole

    def _write(self, ids: np.ndarray, used: int) -> None:
        mask = pa.array(np.arange(len(ids)) < used)
        columns = [pa.FixedSizeListArray.from_arrays(a, self.length) for a in (pa.array(ids, pa.uint16()), mask)]
        self.writer.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            ids = np.concatenate(self.rest)
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.writer.close()


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Add an id after those of each text."""
    ends = bounds[1:]
    return np.insert(ids, ends, end_id), bounds + np.arange(len(bounds))


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID
) -> DataFrame:
    """Encode every text and write the ids in ascending ``doc_id`` order.

    ``tokenizer`` is a file of the ``tokenizers`` library whose vocabulary has
    fewer than 65,536 ids; ``end_id`` follows each document.  Null texts count
    as empty; documents without an id come first and rows of one id are ordered
    by text.  A task that runs again writes new files, and the result names
    only those of the finished one.

    Returns one row per file: ``part`` (their order), ``ids_file``,
    ``documents_file``, ``n_documents``, ``n_tokens`` and ``start`` (ids in all
    files before it).
    """
    shared = share_tokenizer(documents.sparkSession, tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(shared)
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"{root}/{part:06d}-{uuid.uuid4().hex}"
        keys, lengths, writer = [], [], None
        for batch in batches:
            for block in blocks(batch.column("text")):
                if writer is None:
                    sink = system.open_output_stream(f"{name}.arrow")
                    writer = SequenceWriter(sink, length)
                ids, bounds = with_end(*encode(block), end_id)
                writer.add(ids)
                keys.append(batch.column("doc_id").slice(block.first, block.size))
                lengths.append(np.diff(bounds))
        if writer is None:
            return
        writer.close()
        sink.close()
        lengths = np.concatenate(lengths)
        listed = pa.table({"doc_id": pa.chunked_array(keys), "n_tokens": lengths})
        with system.open_output_stream(f"{name}.documents.arrow") as out, pa.ipc.new_file(out, listed.schema) as w:
            w.write_table(listed)
        row = {"part": part, "ids_file": f"{name}.arrow", "documents_file": f"{name}.documents.arrow", "n_documents": len(lengths), "n_tokens": int(lengths.sum())}
        yield pa.RecordBatch.from_pylist([row])

    ordered = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    schema = "part long, ids_file string, documents_file string, n_documents long, n_tokens long"
    files = keep(ordered.mapInArrow(write, schema), "token-file-list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Documents with their ids as stored in the files that :func:`write_token_files` lists.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of the ids as little-endian 32-bit integers).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            with system.open_input_file(row["ids_file"]) as source, system.open_input_file(row["documents_file"]) as listed:
                ids = pa.ipc.open_file(source)
                documents = pa.ipc.open_file(listed).read_all()
                lengths = documents["n_tokens"].to_numpy()
                sums = np.zeros(len(lengths), np.int64)
                at, i = 0, 0
                for k in range(ids.num_record_batches):
                    batch = ids.get_batch(k)
                    stored = batch.column("ids").flatten().to_numpy()[: batch.column("mask").flatten().true_count]
                    stored = stored.astype("<u4")
                    done = 0
                    while done < len(stored):
                        n = min(int(lengths[i]) - at, len(stored) - done)
                        sums[i] = zlib.crc32(stored[done : done + n], int(sums[i]))
                        done, at = done + n, at + n
                        if at == lengths[i]:
                            at, i = 0, i + 1
            starts = row["start"] + np.cumsum(lengths) - lengths
            table = pa.table({"doc_id": documents["doc_id"], "start": starts, "n_tokens": lengths, "ids_crc32": sums})
            yield from table.to_batches(max_chunksize=50_000)

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = files.select("ids_file", "documents_file", "start").repartition(tasks, "ids_file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files in the shared folder, read them back and sum up each document."""
    folder = new_folder(spark, "token-files")
    return read_token_files(write_token_files(read_table(spark, sf_dir, "documents"), folder, tokenizer_path()), folder)
