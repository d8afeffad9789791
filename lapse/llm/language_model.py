"""Score documents by how likely their text is.

Two views of each word are mixed half and half: how often the whole word occurs
in the training documents, and what a causal self-attention model over subword
ids makes of it in its context.  The first knows the words of the corpus, the
second words that are rare or new.  It also counts that a word ends where it does:
``a-b`` and ``a - b`` have the same ids, but share their chance.

Both learn from all training documents.  The attention model starts from a few of
them; then each partition goes on with its share of all texts, and the mean of the
weights found is used.  Words that make up at least one in
``COMMON`` of all words, of which there can be no more than that many, are known
to every executor; counts of the others are joined.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.attention import CONTEXTS, AttentionModel, Learner, average, begin, count_neighbours, describe, with_borders
from lapse.llm.labelled import hashed_sample
from lapse.llm.storage import keep, read_table
from lapse.llm.token_memo import share_tokenizer, tokenizer_path, word_tokenizer
from lapse.llm.words import FOLDED_CODES, blocks, hashes, words

COMMON = 4_000_000
#: Training documents that the attention model starts from, before it learns from all.
SAMPLE = 1500
#: Id that stands before and after each text in the attention model.
BORDER_ID = 49407
#: Subword ids that are looked at together; longer texts stay whole.
IDS_AT_ONCE = 1 << 20


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` of all words of all texts, A-Z in lower case; the ends of texts count as word 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(batch.num_rows, np.uint64)]
            for block in blocks(batch.column("text")):
                found.append(hashes(block, words(block), FOLDED_CODES))
            distinct, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": distinct.view(np.int64), "n": n})

    return documents.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def encode_texts(documents: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """``ids`` of each text, as 16-bit numbers one after another, dealt evenly over as many partitions as before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer)
        for batch in batches:
            for block in blocks(batch.column("text")):
                ids, bounds = encode(block)
                buffers = [None, pa.py_buffer((bounds * 2).astype(np.int32)), pa.py_buffer(ids.astype(np.uint16))]
                yield pa.record_batch([pa.Array.from_buffers(pa.binary(), block.size, buffers)], names=["ids"])

    texts = documents.select("text")
    return texts.mapInArrow(run, "ids binary").repartition(max(1, texts.rdd.getNumPartitions()))


def encoded_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of consecutive texts one after another, and where each text's begin (one more entry than texts)."""
    for batch in batches:
        column = batch.column("ids").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] // 2 if len(column) else np.zeros(1, np.int64)
        ids = np.frombuffer(data, np.uint16, bounds[-1]) if bounds[-1] else np.zeros(0, np.uint16)
        cuts = np.searchsorted(bounds, np.arange(bounds[0], bounds[-1], IDS_AT_ONCE))
        cuts = np.unique([0, *cuts, len(column)])
        for first, last in zip(cuts[:-1], cuts[1:]):
            yield ids[bounds[first] : bounds[last]].astype(np.int64), bounds[first : last + 1] - bounds[first]


def log_joints(ids: int, n_words: int) -> tuple[float, float]:
    """Log10 chances that a word goes on after an id, and that it ends there, from how many there are in a corpus."""
    ends = (min(max(n_words, 0), ids) + 1) / (ids + 2)
    return float(np.log10(1 - ends)), float(np.log10(ends))


def fit_attention(training: DataFrame, tokenizer: Broadcast) -> AttentionModel:
    """The attention model of all training texts.

    What comes to the driver is bounded by the vocabulary and, for the weights, by
    the number of partitions.
    """
    encode = word_tokenizer(tokenizer)
    size = encode.tool.get_vocab_size()
    texts = keep(encode_texts(training, tokenizer), "training-ids")

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(size, np.int64)
        for ids, bounds in encoded_texts(batches):
            n += np.bincount(ids, minlength=size)
            n[BORDER_ID] += len(bounds) - 1
        yield pa.RecordBatch.from_pydict({"id": np.flatnonzero(n), "n": n[n > 0]})

    found = texts.mapInArrow(count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    uses = np.zeros(size, np.int64)
    uses[found["id"].to_numpy()] = found["n"].to_numpy()
    uses[BORDER_ID] = max(1, uses[BORDER_ID])
    common = np.argsort(-uses, kind="stable")[:CONTEXTS]

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bounds in encoded_texts(batches):
            cells, n = count_neighbours(with_borders(ids, bounds, BORDER_ID), common, size)
            yield pa.RecordBatch.from_pydict({"cell": cells.astype(np.int32), "n": n})

    pairs = texts.mapInArrow(count_pairs, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    features, classes = describe(uses, pairs["cell"].to_numpy(), pairs["n"].to_numpy())

    sample = hashed_sample(training, "doc_id", SAMPLE).select("text").toArrow()["text"].combine_chunks()
    encoded = [encode(block) for block in blocks(pa.concat_arrays([sample.cast(pa.large_string()), pa.array([""], pa.large_string())]))]
    ids = np.concatenate([x for x, _ in encoded]).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for _, b in encoded]))])
    first = begin(ids, bounds, uses, features, classes, BORDER_ID)
    shared = training.sparkSession.sparkContext.broadcast(first)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner(shared.value)
        for ids, bounds in encoded_texts(batches):
            learner.read(ids, bounds)
        yield pa.RecordBatch.from_pydict({"seen": [learner.seen], "weights": [pickle.dumps(learner.model.weights)]})

    rows = texts.mapInArrow(learn, "seen long, weights binary").collect()
    learnt = average(first, ((row.seen, pickle.loads(row.weights)) for row in rows))
    return replace(learnt, read=int(uses.sum()), texts=int(uses[BORDER_ID]))


def language_scores(documents: DataFrame, learns: Column, tokenizer: str) -> DataFrame:
    """Log10 probabilities of whole texts, learnt from the documents for which ``learns`` is true.

    A text's tokens are its words and one end; null counts as empty.  Returns
    ``doc_id``, ``learns``, ``n_tokens``, ``n_known`` (tokens that occur in
    training documents), ``train_tokens`` (all tokens of those), ``base_score``
    (by add-one word counts alone) and ``score``.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learns, F.lit(True)).alias("learns")
    )
    training = rows.where("learns")
    counts = keep(count_words(training), "word-counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, whole = size[0], float(size[0] + size[1] + 1)
    common = counts.where(F.col("n") * COMMON >= total).toArrow()
    order = np.argsort(names := common["word"].to_numpy().view(np.uint64))
    shared = share_tokenizer(spark, tokenizer)
    attention = fit_attention(training, shared)
    goes_on, ends_here = log_joints(attention.read - attention.texts, total - attention.texts)
    model = spark.sparkContext.broadcast((attention, names[order], common["n"].to_numpy()[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attention, common, uses = model.value
        memo = word_tokenizer(shared).memo
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for block in blocks(batch.column("text")):
                ids, ends, parts = memo.locate(block)
                chances = np.concatenate([[0], np.cumsum(attention.score(ids.astype(np.int64), ends[parts.of]))])
                spans = words(block)
                owner = spans.owners()
                start = ends[np.searchsorted(parts.starts, spans.starts)] + owner
                stop = ends[np.searchsorted(parts.starts, spans.starts + spans.lengths)] + owner
                last = ends[parts.of[1:]] + np.arange(block.size)
                name = np.concatenate([hashes(block, spans, FOLDED_CODES), np.zeros(block.size, np.uint64)])
                owner = np.concatenate([owner, np.arange(block.size)])
                joints = ends_here + goes_on * np.maximum(stop - start - 1, 0)
                chance = np.concatenate([chances[stop] - chances[start] + joints, chances[last + 1] - chances[last]])
                place = np.searchsorted(common, name)
                place[place == len(common)] = 0
                known = common[place] == name if len(common) else np.zeros(len(name), bool)
                share = (uses[place[known]] + 1) / whole
                both = np.log10(0.5 * share + 0.5 * 10.0 ** chance[known])
                per_text = lambda at, values=None: np.bincount(at, values, minlength=block.size)
                rare = np.flatnonzero(~known)
                rare = rare[np.argsort(owner[rare], kind="stable")]
                cut = pa.array(np.concatenate([[0], np.cumsum(per_text(owner[rare]))]).astype(np.int32))
                yield pa.record_batch(
                    [
                        pa.array(row + np.arange(block.size)),
                        batch.column("doc_id").slice(block.first, block.size),
                        batch.column("learns").slice(block.first, block.size),
                        pa.array(per_text(owner)),
                        pa.array(per_text(owner[known])),
                        pa.array(per_text(owner[known], np.log10(share)).astype(float)),
                        pa.array(per_text(owner[known], both).astype(float)),
                        pa.ListArray.from_arrays(cut, pa.array(name[rare].view(np.int64))),
                        pa.ListArray.from_arrays(cut, pa.array(chance[rare].astype(np.float32))),
                    ],
                    names=["row", "doc_id", "learns", "n_tokens", "n_known", "base_score", "score", "rare", "chances"],
                )
                row += block.size

    schema = (
        "row long, doc_id long, learns boolean, n_tokens long, n_known long, base_score double, score double, "
        "rare array<long>, chances array<float>"
    )
    found = keep(rows.mapInArrow(score, schema), "scores")
    rare = found.select("row", F.explode(F.arrays_zip("rare", "chances")).alias("one")).select("row", F.col("one.rare").alias("word"), "one.chances")
    share = (F.coalesce("n", F.lit(0)) + 1) / whole
    rare = rare.join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("known"),
        F.sum(F.log10(share)).alias("base"),
        F.sum(F.log10(0.5 * share + 0.5 * F.pow(F.lit(10.0), "chances"))).alias("mixed"),
    )
    add = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return found.join(rare, "row", "left").select(
        "doc_id", "learns", "n_tokens", add("n_known", "known"), F.lit(total).cast("long").alias("train_tokens"), add("base_score", "base"), add("score", "mixed")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; one in seven, by the checksum of its id, is kept from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = language_scores(read_table(spark, sf_dir, "documents"), ~held_out, tokenizer_path())
    return found.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
