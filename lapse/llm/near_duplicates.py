"""Groups of near-duplicate documents, found with weighted minhash signatures made of darts.

Every shingle owns a strip as wide as its weight.  Darts, given by hashes, hit
the strips at random places and times; two texts see the same darts where their
strips overlap.  Each dart belongs to one coordinate of the signature, and the
earliest one there is kept.  Two signatures agree in a coordinate with a
probability equal to the weighted Jaccard similarity, and a signature takes
about as many darts for a long text as for a short one.

Texts that agree in a whole band of coordinates are candidates.  They are
compared by their signatures and then exactly, by their shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.components import connected_components
from lapse.llm.storage import keep, read_table
from lapse.llm.vectors import runs
from lapse.llm.words import blocks, distinct_per_text, hashes, mix, shingles, words

SIMILARITY = 0.8
#: 25 bands of 5: a pair at similarity 0.8 shares no band once in 20,000 cases.
BANDS, ROWS = 25, 5
#: Standard errors by which a signature may underrate a pair that is then still compared exactly.
MARGIN = 4
#: Texts of one bucket that a task compares with all others at once.
BLOCK_TEXTS = 512

_POISSON = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)])


def dart_signatures(keys: np.ndarray, weights: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Signatures of weighted sets: set i has the ``keys`` and ``weights`` from ``bounds[i]`` on.

    Returns one row per set; entries are 32-bit names of darts, zero for empty sets.
    The plane of weight and time is cut into cells of area one, as wide as 1, 2,
    4 ... from weight 0, 1, 3 ... on, and each has a Poisson number of darts.
    """
    counts = np.diff(bounds)
    names = np.zeros((len(counts), size), np.uint32)
    todo = np.flatnonzero(counts)
    if not len(todo):
        return names
    totals = np.zeros(len(counts))
    totals[todo] = np.add.reduceat(weights.astype(float), bounds[todo])
    ends = (size * math.log(size) + 2 * size) / np.maximum(totals, 1e-300)
    while len(todo):
        owner = np.repeat(np.arange(len(todo)), counts[todo])
        first = np.cumsum(counts[todo]) - counts[todo]
        element = np.arange(len(owner)) - np.repeat(first - bounds[todo], counts[todo])
        best = np.full(len(todo) * size, np.uint64(2**64 - 1))
        strip = 0
        while len(element):
            left, width = 2.0**strip - 1, 2.0**strip
            inside = weights[element] > left
            element, owner = element[inside], owner[inside]
            if not len(element):
                break
            cells = np.ceil(ends[todo[owner]] * width).astype(np.int64)
            of = np.repeat(np.arange(len(element)), cells)
            step = np.arange(len(of)) - np.repeat(np.cumsum(cells) - cells, cells)
            base = mix(keys[element] * np.uint64(64) + np.uint64(strip))
            cell = mix(base[of] ^ (step.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))
            darts = np.searchsorted(_POISSON, (cell >> np.uint64(11)) * 2.0**-53)
            at = np.repeat(np.arange(len(cell)), darts)
            number = np.arange(len(at)) - np.repeat(np.cumsum(darts) - darts, darts)
            dart = mix(cell[at] + number.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
            mine = owner[of[at]]
            time = (step[at] + (dart >> np.uint64(32)) * 2.0**-32) / width / ends[todo[mine]]
            hit = time < 1
            if (weights[element] < left + width).any():
                place = left + width * ((mix(dart) >> np.uint64(11)) * 2.0**-53)
                hit &= place < weights[element[of[at]]]
            dart, mine, time = dart[hit], mine[hit], time[hit]
            name = mix(dart ^ np.uint64(0x5851F42D4C957F2D))
            coordinate = (name >> np.uint64(32)) % np.uint64(size)
            order = ((time * 2.0**32).astype(np.uint64) << np.uint64(32)) | (name & np.uint64(2**32 - 1))
            np.minimum.at(best, mine * size + coordinate.astype(np.int64), order)
            strip += 1
        best = best.reshape(len(todo), size)
        names[todo] = (best & np.uint64(2**32 - 1)).astype(np.uint32)
        todo = todo[(best == np.uint64(2**64 - 1)).any(axis=1)]
        ends[todo] *= 2
    return names


def weighted_shingles(texts: pa.Array, weighted: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block: its first row, distinct shingles, their weights, and where each text's begin."""
    for block in blocks(texts):
        spans = words(block)
        keys, counts, bounds = distinct_per_text(*shingles(hashes(block, spans), spans.of), block.size)
        yield block.first, keys, counts if weighted else np.ones(len(keys), np.int64), bounds


def signatures(documents: DataFrame, weighted: bool = False, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id``, ``node`` (hash of the text), ``buckets`` (one per band) and ``sketch`` (a byte per coordinate).

    ``weight`` is the weight of all shingles.

    Null texts count as empty; a text without words has no buckets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, keys, weights, bounds in weighted_shingles(batch.column("text"), weighted):
                n = len(bounds) - 1
                names = dart_signatures(keys, weights, bounds, bands * rows)
                buckets = np.tile(mix(np.arange(bands)), (n, 1))
                for j in range(rows):
                    buckets = mix(buckets ^ names[:, j::rows])
                some = np.diff(bounds) > 0
                at = np.concatenate([[0], np.cumsum(some * bands)]).astype(np.int32)
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(first, n),
                        batch.column("node").slice(first, n),
                        pa.ListArray.from_arrays(pa.array(at), pa.array(buckets[some].ravel().view(np.int64))),
                        pa.array([row.tobytes() for row in names.astype(np.uint8)], pa.binary()),
                        pa.array(np.diff(np.concatenate([[0], np.cumsum(weights)])[bounds])),
                    ],
                    names=["doc_id", "node", "buckets", "sketch", "weight"],
                )

    schema = "doc_id long, node long, buckets array<long>, sketch binary, weight long"
    return texts_by_node(documents).mapInArrow(run, schema)


def texts_by_node(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("node"))


def near_in_weight(one: str, other: str, similarity: float) -> Column:
    """Whether sets of these weights can be so similar at all."""
    return F.least(one, other) >= similarity * F.greatest(one, other)


def likely_pairs(pairs: DataFrame, nodes: DataFrame, similarity: float, rows: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose weights and signatures do not rule out the similarity.

    The pairs agree in one band of ``rows`` coordinates, which says nothing about the others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("one", "other"))
                free = max(1, one.shape[1] - rows)
                alike = ((one == other).sum(axis=1) - rows) / free
                error = math.sqrt(similarity * (1 - similarity) / free)
                yield batch.select(["a", "b"]).filter(pa.array(alike >= similarity - MARGIN * error))

    sketches = nodes.select("node", "sketch", "weight")
    found = pairs.join(sketches.toDF("a", "one", "v"), "a").join(sketches.toDF("b", "other", "w"), "b")
    found = found.where(near_in_weight("v", "w", similarity))
    return found.select("a", "b", "one", "other").mapInArrow(run, "a long, b long")


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float, weighted: bool) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose shingles are as similar as asked, compared exactly."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                both = pa.concat_arrays([part.column("one"), part.column("other")])
                sets = [
                    (keys[i:j], weights[i:j])
                    for _, keys, weights, bounds in weighted_shingles(both, weighted)
                    for i, j in zip(bounds, bounds[1:])
                ]
                kept = []
                for (keys, weights), (others, their) in zip(sets, sets[part.num_rows :]):
                    _, i, j = np.intersect1d(keys, others, assume_unique=True, return_indices=True)
                    common = np.minimum(weights[i], their[j]).sum()
                    kept.append(common >= similarity * (weights.sum() + their.sum() - common) - 1e-9)
                yield part.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    found = pairs.join(texts.toDF("a", "one"), "a").join(texts.toDF("b", "other"), "b")
    return found.select("a", "b", "one", "other").mapInArrow(run, "a long, b long")


class Bucket:
    """Texts of one bucket, or of one block of a large one, that others are compared with."""

    def __init__(self, parts: list[pa.RecordBatch], bucket: int, weighted: bool):
        rows = pa.Table.from_batches(parts).combine_chunks()
        self.nodes, self.groups = rows["node"].to_numpy(), rows["component"].to_numpy().copy()
        self.buckets, self.sketches = bucket_matrix(rows["buckets"].combine_chunks()), sketch_matrix(rows["sketch"])
        self.band = int((self.buckets[0] == bucket).argmax())
        sets = list(shingle_sets(rows["text"].combine_chunks(), weighted))
        self.totals = np.array([w.sum() for _, w in sets])
        keys = np.concatenate([k for k, _ in sets])
        order = np.argsort(keys, kind="stable")
        self.keys, self.weights = keys[order], np.concatenate([w for _, w in sets])[order]
        self.owners = np.repeat(np.arange(len(sets)), [len(k) for k, _ in sets])[order]

    def likely(self, group: int, buckets: np.ndarray, sketch: np.ndarray, total: int, similarity: float) -> np.ndarray:
        """Texts of other groups that first meet this one here, and whose weight and signature allow the similarity."""
        others = self.groups != group
        others &= np.minimum(self.totals, total) >= similarity * np.maximum(self.totals, total) - 1e-9
        others &= ~(self.buckets[:, : self.band] == buckets[: self.band]).any(axis=1)
        rows, free = len(sketch) // len(buckets), len(sketch) * (len(buckets) - 1) // len(buckets)
        if free and others.any():
            alike = ((self.sketches[others] == sketch).sum(axis=1) - rows) / free
            others[others] = alike >= similarity - MARGIN * math.sqrt(similarity * (1 - similarity) / free)
        return others

    def common(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The weight that each text's shingles share with these."""
        first, last = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
        counts = last - first
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - first, counts)
        return np.bincount(self.owners[at], np.minimum(self.weights[at], np.repeat(weights, counts)), len(self.nodes))


def bucket_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def sketch_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def shingle_sets(texts: pa.Array, weighted: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingles of each text with their weights."""
    for _, keys, weights, bounds in weighted_shingles(texts, weighted):
        yield from ((keys[i:j], weights[i:j]) for i, j in zip(bounds, bounds[1:]))


def connecting_links(members: DataFrame, similarity: float, weighted: bool) -> DataFrame:
    """Links ``a``, ``b`` between texts of different groups that share a bucket, as many as connect the groups.

    ``members`` has ``bucket``, its ``size``, ``main`` (its largest group), ``node``, ``component``,
    ``buckets``, ``sketch`` and ``text``.  All texts outside the main group are compared with
    all others, exactly and inside a task; two texts that share several buckets meet in the first only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, block = None, [], None
        for (bucket, part, asks), batch in runs(batches, ["bucket", "part", "asks"]):
            if (bucket, part) != key:
                key, parts, block = (bucket, part), [], None
            if not asks:
                parts.append(batch)
                continue
            if not parts:
                continue
            block = block or Bucket(parts, bucket, weighted)
            links = []
            own = zip(batch.column("node").to_pylist(), batch.column("component").to_pylist(), bucket_matrix(batch.column("buckets")), sketch_matrix(batch.column("sketch")))
            merged = {}
            for (node, group, buckets, sketch), (keys, weights) in zip(own, shingle_sets(batch.column("text"), weighted)):
                while group in merged:
                    group = merged[group]
                likely = block.likely(group, buckets, sketch, weights.sum(), similarity)
                if not likely.any():
                    continue
                common = block.common(keys, weights)
                found = np.flatnonzero(likely & (common >= similarity * (block.totals + weights.sum() - common) - 1e-9))
                for other, at in zip(*np.unique(block.groups[found], return_index=True)):
                    links.append((node, int(block.nodes[found[at]])))
                    block.groups[block.groups == other] = group
                    merged[int(other)] = group
            yield pa.record_batch([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    blocks = F.ceil(F.col("size") / BLOCK_TEXTS).cast("int")
    columns = ["node", "component", "buckets", "sketch", "text"]
    there = members.select("bucket", F.pmod(F.xxhash64("node", "bucket"), blocks).cast("int").alias("part"), F.lit(0).alias("asks"), *columns)
    asking = members.where("component != main").select("bucket", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("part"), F.lit(1).alias("asks"), *columns)
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = there.union(asking).repartition(tasks, "bucket", "part").sortWithinPartitions("bucket", "part", "asks")
    return together.mapInArrow(run, "a long, b long")


def text_classes(documents: DataFrame, similarity: float, weighted: bool, bands: int, rows: int) -> tuple[DataFrame, DataFrame]:
    """All documents as ``doc_id`` and ``node``, and for each node the ``doc_id`` and ``node`` that its class keeps.

    In a bucket of candidates, all are first compared with the one that shares
    the most buckets with others, which connects most near copies with one
    comparison each.  Where that leaves several groups in a bucket, its texts are
    compared inside tasks, which return only the links that connect groups.
    """
    signed = keep(signatures(documents, weighted, bands, rows), "signatures")
    nodes = signed.groupBy("node").agg(F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "buckets", "sketch", "weight")).alias("first")).select("node", "first.*")
    nodes = keep(nodes, "nodes")
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = keep(members.join(sizes, "bucket"), "members")
    # Whoever shares the most is likely the text that others were copied from.
    shared = members.groupBy("node").agg(F.sum("size").alias("shared"))
    centres = members.join(shared, "node").groupBy("bucket").agg(F.max(F.struct("shared", "node"))["node"].alias("centre"))

    ordered = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    pairs = members.join(centres, "bucket").where("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b"))
    likely = likely_pairs(pairs.select(*ordered).distinct(), nodes, similarity, rows)
    # Only texts that share a bucket are ever read again.
    chosen = shared.join(nodes, "node").select("node", F.col("doc_id").alias("chosen"))
    texts = texts_by_node(documents).join(chosen, "node").where(F.col("doc_id").eqNullSafe(F.col("chosen")))
    texts = keep(texts.select("node", "text").dropDuplicates(["node"]), "texts")
    links = keep(similar_pairs(likely, texts, similarity, weighted), "links")
    labels = connected_components(links)

    labelled = members.join(labels, "node", "left").select("bucket", "node", "size", F.coalesce("component", "node").alias("component"))
    groups = labelled.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = groups.groupBy("bucket").agg(F.count("*").alias("groups"), F.max(F.struct("n", "component"))["component"].alias("main"))
    # A bucket of two has been compared.
    open_members = keep(labelled.where("size > 2").join(mixed.where("groups > 1").drop("groups"), "bucket"), "open-members")
    if not open_members.isEmpty():
        described = open_members.join(nodes.select("node", "buckets", "sketch"), "node").join(texts, "node")
        more = keep(connecting_links(described, similarity, weighted), "links")
        if not more.isEmpty():
            labels = connected_components(links.union(more))

    nodes = nodes.join(labels, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("kept_id"), F.col("node").alias("kept_node")))
    kept = nodes.groupBy("component").agg(first.alias("kept")).select("component", "kept.kept_id", "kept.kept_node")
    return signed.select("doc_id", "node"), nodes.join(kept, "component").select("node", "kept_id", "kept_node")


def near_duplicates(
    documents: DataFrame, similarity: float = SIMILARITY, weighted: bool = False, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document: near duplicates share a class.

    Documents are linked if the Jaccard similarity of their five-word shingles
    is at least ``similarity`` (with ``weighted``, shingles count as often as
    they occur); a class is whatever links connect, named by its smallest
    ``doc_id``.  Equal texts always share a class, empty and null ones too.
    One row is returned per row of the input.
    """
    found, classes = text_classes(documents, similarity, weighted, bands, rows)
    return found.join(classes, "node").select("doc_id", F.col("kept_id").alias("class_id"))


def keep_distinct(
    documents: DataFrame, similarity: float = SIMILARITY, weighted: bool = False, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """One document of each class of near duplicates, with all its columns.

    The one with the class's smallest ``doc_id`` stays; documents without an id
    only stay if their class has no other.
    """
    _, classes = text_classes(documents, similarity, weighted, bands, rows)
    kept = classes.select("kept_id", "kept_node").distinct()
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    packed = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    found = documents.select(packed.alias("row"), F.col("doc_id").cast("long").alias("id"), text.alias("node"))
    found = found.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("node") == F.col("kept_node")))
    return found.dropDuplicates(["id", "node"]).select("row.*")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
