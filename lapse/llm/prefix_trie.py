"""A trie of conversations that begin with the same turns, and what sharing them saves.

Every conversation is a path from the root; conversations run together as long as
their turns are equal.  A path is named by a running sum of hashes, so texts are
read once and never move: turns are sorted over all tasks, each task adds up its
own, and what a conversation has gathered in earlier tasks is added afterwards.
So even one endless conversation is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.contraction import subtree_totals
from lapse.llm.storage import keep

#: Odd multipliers of the two running sums; a turn's hash counts times the power of its place.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
#: A node with more than this share of all nodes as children has its children's parent looked up by broadcast.
LARGE_SHARE = 1000
#: Conversation ids that differ only in their last bits are hashed in one piece.
PIECE_BITS = 8

_PATH = "conv_id long, depth long, one long, other long, before_one long, before_other long, n_bytes long"


@dataclass(frozen=True)
class Trie:
    """Nodes and ends of a trie.

    ``nodes`` has ``name``, ``conv_id`` (the smallest conversation in it), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens``; ``ends`` has every ``conv_id`` with the ``name`` of its last node.
    """

    nodes: DataFrame
    ends: DataFrame


def _powers(base: int, first: int, count: int) -> np.ndarray:
    """``base`` to the powers from ``first`` on, modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    if count:
        factors[0] = pow(base, first, 1 << 64)
    return np.multiply.accumulate(factors)


def paths(turns: DataFrame) -> DataFrame:
    """For each turn, its conversation, its depth, the names of the paths to and before it, and its text's bytes."""
    spark = turns.sparkSession
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), text, role).alias("other"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    order = ["conv_id", "turn", "one", "other"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, conversation, depth, sums, held = TaskContext.get().partitionId(), None, 0, [0, 0], None
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                yield held
            ids = batch.column("conv_id").to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(ids[1:] != ids[:-1]) + 1])
            sizes = np.diff(np.append(starts, len(ids)))
            if ids[0] != conversation:
                depth, sums = 0, [0, 0]
            depths = np.arange(1, len(ids) + 1) - np.repeat(starts, sizes)
            depths[: sizes[0]] += depth
            columns = []
            for i, (base, name) in enumerate(zip(BASES, ("one", "other"))):
                longest = int(max(sizes))
                power = _powers(base, 1, longest)[np.arange(len(ids)) - np.repeat(starts, sizes)]
                power[: sizes[0]] *= np.uint64(pow(base, depth, 1 << 64))
                terms = batch.column(name).to_numpy().view(np.uint64) * power
                total = np.cumsum(terms, dtype=np.uint64)
                total -= np.repeat(total[starts] - terms[starts], sizes)
                total[: sizes[0]] += np.uint64(sums[i])
                sums[i] = int(total[-1])
                columns += [total.view(np.int64), (total - terms).view(np.int64)]
            conversation, depth = ids[-1], int(depths[-1])
            ends = np.zeros(len(ids), bool)
            held = pa.record_batch(
                [batch.column("conv_id"), *map(pa.array, (depths, columns[0], columns[2], columns[1], columns[3])), batch.column("n_bytes"),
                 pa.array(np.full(len(ids), part)), pa.array(ends)],
                names=["conv_id", "depth", "one", "other", "before_one", "before_other", "n_bytes", "part", "last"],
            )
        if held is not None:
            ends[-1] = True
            yield held.set_column(8, "last", pa.array(ends))

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = hashed.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    counted = keep(counted.mapInArrow(add_up, f"{_PATH}, part long, last boolean"), "paths")

    # One row per task: what its last conversation brings into the next one.
    earlier, carried = {}, None
    for row in sorted(counted.where("last").collect(), key=lambda r: r.part):
        own = (row.conv_id, row.depth, row.one, row.other)
        if carried and carried[0] == row.conv_id:
            earlier[row.part] = carried
            own = (row.conv_id, carried[1] + row.depth, *(
                (before + total * pow(base, carried[1], 1 << 64)) % (1 << 64) for base, before, total in zip(BASES, carried[2:], own[2:])
            ))
        elif carried:
            earlier[row.part] = carried
        carried = own

    def carry_over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = {name: batch.column(name).to_numpy() for name in batch.schema.names[:7]}
            parts = batch.column("part").to_numpy()
            for part in np.unique(parts):
                if part not in earlier:
                    continue
                conversation, depth, *sums = earlier[part]
                at = np.flatnonzero((parts == part) & (table["conv_id"] == conversation))
                if not len(at):
                    continue
                for base, total, name in zip(BASES, sums, ("one", "other")):
                    for column in (name, f"before_{name}"):
                        moved = table[column].copy()
                        new = moved[at].view(np.uint64) * np.uint64(pow(base, depth, 1 << 64)) + np.uint64(total % (1 << 64))
                        moved[at] = new.view(np.int64)
                        table[column] = moved
                table["depth"] = table["depth"].copy()
                table["depth"][at] += depth
            yield pa.record_batch([pa.array(c) for c in table.values()], names=list(table))

    return counted.mapInArrow(carry_over, _PATH) if earlier else counted.drop("part", "last")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Nodes with the ``parent_conv_id`` of their ``parent_name``, also where one parent has most of the children."""
    known = nodes.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    large = known.where(F.col("n_children") > max(1, nodes.count() // LARGE_SHARE)).drop("n_children")
    inner = nodes.where("parent_name IS NOT NULL")
    found = inner.join(F.broadcast(large), "parent_name")
    others = inner.join(F.broadcast(large), "parent_name", "left_anti").join(known.drop("n_children"), "parent_name")
    return found.union(others).union(nodes.where("parent_name IS NULL").select("parent_name", *[c for c in nodes.columns if c != "parent_name"], F.lit(None).cast("long")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of conversations, given by their turns: ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation's turns are ordered by ``turn``, null first, and turns of equal
    order by a hash.  A null role or text counts as empty.  A repeated row is
    another turn.  ``conversations`` may name further ``conv_id``, which have no
    turns; rows without ``conv_id`` take no part.  Without conversations there is
    no node, not even a root.

    A node is one distinct sequence of first turns; its parent lacks the last of
    them.  ``saved_tokens`` of a node is what storing its subtree's shared turns
    once saves, in UTF-8 bytes of text.
    """
    path = paths(turns)
    named = [F.struct("depth", "one", "other").alias("name"), F.struct(F.col("depth") - 1, "before_one", "before_other").cast("struct<depth:long,one:long,other:long>").alias("parent_name")]
    last = path.groupBy("conv_id").agg(F.max(F.struct("depth", "one", "other")).alias("name"))
    top = F.struct(*[F.lit(0).cast("long").alias(c) for c in ("depth", "one", "other")])
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"))
        last = last.union(ids.select("conv_id", top)).groupBy("conv_id").agg(F.max("name").alias("name"))
    ends = keep(last, "ends")

    nodes = path.select("conv_id", "n_bytes", *named).groupBy("name", "parent_name").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes")
    )
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = nodes.union(root.select(top, F.lit(None), "conv_id", "n_convs", F.lit(0).cast("long")))
    nodes = keep(nodes, "nodes")
    children = nodes.where("parent_name IS NOT NULL").groupBy(F.col("parent_name").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = keep(nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    nodes = keep(_with_parents(nodes), "nodes")

    depth = F.col("name.depth")
    tree = nodes.select(
        F.struct("conv_id", depth.alias("depth")).alias("node"),
        F.when(depth > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (depth - 1).alias("depth"))).alias("parent"),
        depth.alias("level"),
        F.col("n_children").alias("children"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"),
    )
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"]).select("node.conv_id", "node.depth", "n_leaves", "saved_tokens")
    nodes = nodes.select("name", "conv_id", depth.alias("depth"), "parent_conv_id", "n_convs", "n_children")
    return Trie(nodes.join(totals, ["conv_id", "depth"]), ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """``name`` and ``ends_sha256``: the hash of the ids of all conversations that end in a node.

    Ids are written in decimal, in ascending order, joined by commas.  They are put
    together in pieces first, so a node in which very many end is hashed in few steps.
    """
    pieces = ends.groupBy("name", F.shiftright("conv_id", PIECE_BITS).alias("piece")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    pieces = pieces.select("name.*", "piece", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            names, digests = [], []
            keys = zip(*(batch.column(c).to_pylist() for c in ("depth", "one", "other")))
            for key, ids in zip(keys, batch.column("ids").to_pylist()):
                if key == current:
                    running.update(b"," + ids.encode())
                    continue
                if current is not None:
                    names.append(dict(zip(("depth", "one", "other"), current)))
                    digests.append(running.hexdigest())
                current, running = key, hashlib.sha256(ids.encode())
            yield _digest_batch(names, digests)
        if current is not None:
            yield _digest_batch([dict(zip(("depth", "one", "other"), current))], [running.hexdigest()])

    order = ["depth", "one", "other", "piece"]
    tasks = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = pieces.repartition(tasks, *order[:3]).sortWithinPartitions(*order)
    return together.mapInArrow(digest, "name struct<depth:long,one:long,other:long>, ends_sha256 string")


def _digest_batch(names: list[dict], digests: list[str]) -> pa.RecordBatch:
    kind = pa.struct([(c, pa.int64()) for c in ("depth", "one", "other")])
    return pa.record_batch([pa.array(names, kind), pa.array(digests, pa.string())], names=["name", "ends_sha256"])


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of :func:`prefix_trie` with the digest of the conversations that end in it.

    A node is known by ``conv_id``, its smallest conversation, and ``depth``; where
    none ends, the digest is that of an empty text.
    """
    trie = prefix_trie(turns, conversations)
    found = trie.nodes.join(end_digests(trie.ends), "name", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
