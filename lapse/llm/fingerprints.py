"""Document fingerprints: the k smallest hashes among a text's distinct word shingles.

Two fingerprints tell how much two texts share without the texts; the
fingerprint of several parts together follows from those of the parts.  A text
with at most k distinct shingles has all of them in its fingerprint, and
estimates between such texts are exact but for hash collisions.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.storage import read_table
from lapse.llm.words import blocks, distinct_per_text, hashes, shingles, words

SIZE = 128
HASH_BITS = 44
NONE = np.uint64(2**64 - 1)


def sketch(texts: pa.Array, size: int = SIZE) -> np.ndarray:
    """One row per text with its smallest shingle hashes in ascending order, filled up with NONE."""
    out = np.full((len(texts), size), NONE)
    for block in blocks(texts):
        spans = words(block)
        keys, owners = shingles(hashes(block, spans), spans.of)
        keys, _, bounds = distinct_per_text(keys, owners, block.size)
        counts = np.minimum(np.diff(bounds), size)
        row = np.repeat(np.arange(block.size), counts)
        column = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        out[block.first + row, column] = keys[bounds[row] + column]
    return out


def pack(sketches: np.ndarray) -> list[str]:
    """Fingerprints as text: each hash takes eight characters; a text without words has none."""
    data = sketches.astype(">u8").view(np.uint8).reshape(len(sketches), -1, 8)[:, :, 2:].tobytes()
    width = 6 * sketches.shape[1]
    return [
        base64.b64encode(data[i * width : i * width + 6 * n]).decode()
        for i, n in enumerate((sketches != NONE).sum(axis=1).tolist())
    ]


def unpack(fingerprints: Iterable[str | None], size: int = SIZE) -> np.ndarray:
    """The inverse of :func:`pack`; null counts as a text without words."""
    rows = [np.frombuffer(base64.b64decode(f or ""), np.uint8).reshape(-1, 6) for f in fingerprints]
    out = np.full((len(rows), size), NONE)
    for i, row in enumerate(rows):
        out[i, : len(row)] = np.pad(row, ((0, 0), (2, 0))).copy().view(">u8")[:, 0]
    return out


def _joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of both in order, which are new, and which repeat the one before."""
    both = np.sort(np.concatenate([a, b], axis=1), axis=1)
    again = np.zeros(both.shape, bool)
    again[:, 1:] = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != NONE)
    return both, ~again & (both != NONE), again


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, the sketch of two parts together."""
    both, new, _ = _joined(a, b)
    both[~new] = NONE
    both.sort(axis=1)
    return both[:, : a.shape[1]]


def resemblance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, the estimated share of common shingles among all of both; 1 if neither has any."""
    _, new, again = _joined(a, b)
    rank = np.cumsum(new, axis=1)
    size = np.minimum(rank[:, -1], a.shape[1])
    common = (again & (rank <= a.shape[1])).sum(axis=1)
    return np.where(size == 0, 1.0, common / np.maximum(size, 1))


def distinct_shingles(a: np.ndarray) -> np.ndarray:
    """The estimated number of distinct shingles of each row, exact below the size of the sketch."""
    held = (a != NONE).sum(axis=1)
    full = held == a.shape[1]
    largest = np.where(full, a[:, -1], 1).astype(float) + 1
    return np.where(full, (held - 1) * 2.0**HASH_BITS / largest, held)


def containment(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, the estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    common = resemblance(a, b) * distinct_shingles(merge(a, b))
    own = distinct_shingles(a)
    return np.where(own == 0, 1.0, np.clip(common / np.maximum(own, 1), 0, 1))


def fingerprint_documents(documents: DataFrame, size: int = SIZE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``shingles`` (estimated number of distinct ones) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sketch(batch.column("text"), size)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "fingerprint": pack(found), "shingles": distinct_shingles(found)}
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, fingerprint string, shingles double")


def merge_fingerprints(fingerprints: DataFrame, by: str, size: int = SIZE) -> DataFrame:
    """One fingerprint for all texts of each group: ``by``, ``fingerprint`` and ``shingles``.

    Each task merges its own rows first, so a group of any size sends one
    fingerprint per task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict = {}
        for batch in batches:
            for key, row in zip(batch.column(by).to_pylist(), unpack(batch.column("fingerprint").to_pylist(), size)):
                merged[key] = merge(merged[key], row[None]) if key in merged else row[None]
        if merged:
            found = np.concatenate(list(merged.values()))
            kind = batch.column(by).type
            yield pa.RecordBatch.from_pydict(
                {by: pa.array(merged.keys(), kind), "fingerprint": pack(found), "shingles": distinct_shingles(found)}
            )

    rows = fingerprints.select(by, "fingerprint")
    schema = f"`{by}` {dict(rows.dtypes)[by]}, fingerprint string, shingles double"
    return rows.mapInArrow(run, schema).select(by, "fingerprint").repartition(by).mapInArrow(run, schema)


def with_next_document(documents: DataFrame) -> DataFrame:
    """Place each text before its successor: rows ``doc_id``, ``text``, ``extra`` in ordered partitions.

    The order is descending ``doc_id``, null last, rows of one id by a hash of
    the text; the first document follows the last.  Ids are cut into ranges;
    behind each range stands a copy of the first row of the next one, marked
    ``extra``.  Only one short key per range passes through the driver.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    rows = rows.withColumns({"number": F.col("doc_id").cast("double"), "mark": F.xxhash64("text"), "turned": F.bitwise_not("doc_id")})
    if len(splits) > 2:
        rows = Bucketizer(splits=splits, inputCol="number", outputCol="range", handleInvalid="keep").transform(rows)
        rows = rows.withColumn("range", F.coalesce("range", F.lit(float(len(splits)))))
    else:
        rows = rows.withColumn("range", F.when(F.col("doc_id").isNull(), 9.0).otherwise(0.0))
    order = [F.col("doc_id").isNull().alias("missing"), "turned", "mark"]
    heads = rows.groupBy("range").agg(F.min(F.struct(*order)).alias("head")).collect()
    heads.sort(key=lambda r: (r["head"]["missing"], r["head"]["turned"] or 0))
    schema = "head_turned long, head_mark long, before double"
    firsts = [(r["head"]["turned"], r["head"]["mark"], heads[i - 1]["range"]) for i, r in enumerate(heads)]
    found = rows.join(
        F.broadcast(spark.createDataFrame(firsts, schema)),
        F.col("turned").eqNullSafe(F.col("head_turned")) & (F.col("mark") == F.col("head_mark")),
        "left",
    )
    own = F.struct(F.col("range").alias("range"), F.lit(False).alias("extra"))
    copy = F.struct(F.col("before").alias("range"), F.lit(True).alias("extra"))
    places = F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy)))
    return (
        found.select("doc_id", "text", "turned", "mark", places.alias("place"))
        .select("doc_id", "text", "place.*", "turned", "mark")
        .repartition("range")
        .sortWithinPartitions("range", "extra", F.col("turned").asc_nulls_last(), "mark", "text")
        .select("doc_id", "text", "extra")
    )


def compare_edits(documents: DataFrame, size: int = SIZE) -> DataFrame:
    """Fingerprint every text, and again after its second half gives way to the next document's first.

    The last floor(n/2) of a text's n characters are replaced by the first as
    many (or all) characters of the next document in descending ``doc_id``.
    Null texts count as empty.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``: the estimated
    resemblance to the edited text and to the next document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000).to_pydict()
                rows = [*([last] if last else []), *zip(part["doc_id"], part["text"], part["extra"])]
                last = rows[-1]
                mine = [i for i in range(len(rows) - 1) if not rows[i][2]]
                if not mine:
                    continue
                texts = [r[1] for r in rows]
                edited = [(t := texts[i])[: len(t) - len(t) // 2] + texts[i + 1][: len(t) // 2] for i in mine]
                plain = sketch(pa.array(texts, pa.large_string()), size)
                changed = sketch(pa.array(edited, pa.large_string()), size)
                own, following = plain[mine], plain[[i + 1 for i in mine]]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array([rows[i][0] for i in mine], pa.int64()),
                        "n_chars": [len(texts[i]) for i in mine],
                        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                        "fingerprint": pack(own),
                        "edited_fingerprint": pack(changed),
                        "near_edited": resemblance(own, changed),
                        "near_next": resemblance(own, following),
                    }
                )

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return with_next_document(documents).mapInArrow(run, schema)


def fingerprints_of_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_edits(read_table(spark, sf_dir, "documents"))
