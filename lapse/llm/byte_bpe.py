"""Byte-level BPE encoding and decoding by walking a trie of distinct words.

Every beginning of a word has one last token in its own encoding, and the
encoding of the whole word follows from these last tokens, read backwards.  Words
that begin alike therefore share that work: a depth-first walk over the trie of
all distinct words finds the last token of each node once.

A token is the last one of a beginning if it ends there and merging never joins
it with the last token of what lies before it.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.storage import read_table
from lapse.llm.token_memo import KINDS, TokenMemo, byte_signs, share_tokenizer, tokenizer_path
from lapse.llm.words import Block, blocks, pieces

TOKENIZER_FILE = "byte_bpe_50k.json"
#: How this vocabulary's texts are split into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary of fewer than 65,536 ids."""

    def __init__(self, description: str):
        file = json.loads(description)
        back = {sign: byte for byte, sign in byte_signs().items()}
        vocabulary = file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.bytes_of = [b""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, i in vocabulary.items():
            self.bytes_of[i] = bytes(back[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.id_of = {b: i for i, b in enumerate(self.bytes_of) if b and i not in self.special.values()}
        #: Rank of merging two tokens; rank and parts of each token (none for single bytes).
        self.merges: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(file["model"]["merges"]):
            left, right = (vocabulary[t] for t in (pair.split(" ") if isinstance(pair, str) else pair))
            self.merges[left, right] = rank
            self.made.setdefault(self.id_of[self.bytes_of[left] + self.bytes_of[right]], (rank, left, right))
        #: Lengths of the tokens that end with three given bytes, longest first, then 2 and 1.
        ends: dict[bytes, set[int]] = {}
        for token in self.id_of:
            if len(token) > 2:
                ends.setdefault(token[-3:], {2, 1}).add(len(token))
        self.lengths = {end: sorted(n, reverse=True) for end, n in ends.items()}
        self.apart: dict[tuple[int, int], bool] = {}
        self.whole: dict[int, bool] = {}
        self.spelled = pa.array([f"{i}," for i in range(len(self.bytes_of))], pa.large_binary())
        self.stored = pa.array(self.bytes_of, pa.large_binary())
        self.memo = TokenMemo(self.encode_pieces, lambda block: pieces(block, KINDS))

    def stay_apart(self, left: int, right: int, ends: float = float("inf")) -> bool:
        """Whether merging leaves a border between two tokens that stand side by side.

        Undoes the later of their merges step by step.  ``ends`` is when the
        two parts now at the border are used up; a merge across the border
        must not come before.  Of equal merges the left one comes first.
        """
        while True:
            rank = self.merges.get((left, right))
            if rank is not None and rank < ends:
                return False
            made_left, made_right = self.made.get(left), self.made.get(right)
            if made_right and (not made_left or made_right[0] >= made_left[0]):
                ends, right = made_right[0] + 0.5, made_right[1]
            elif made_left:
                ends, left = made_left[0], made_left[2]
            else:
                return True

    def is_whole(self, token: int) -> bool:
        """Whether the bytes of a token, merged by themselves, give that token."""
        if token not in self.whole:
            made = self.made.get(token)
            self.whole[token] = made is None or (
                self.is_whole(made[1]) and self.is_whole(made[2]) and self.stay_apart(made[1], made[2], made[0])
            )
        return self.whole[token]

    def encode_words(self, words: set[str]) -> dict[str, list[int]]:
        """Ids of distinct words, in the depth-first order of their trie (which is their sorted order)."""
        found = {}
        before = b""
        #: For each node from the root to the current word: its last token, and that token's length.
        last: list[int] = [-1]
        size: list[int] = [0]
        short = (2, 1)
        id_of, lengths, apart = self.id_of, self.lengths, self.apart
        for word, data in sorted(((w, w.encode()) for w in words), key=lambda pair: pair[1]):
            depth, most = 0, min(len(data), len(before))
            while depth < most and data[depth] == before[depth]:
                depth += 1
            del last[depth + 1 :], size[depth + 1 :]
            for end in range(depth + 1, len(data) + 1):
                for n in lengths.get(data[end - 3 : end], short) if end > 2 else short:
                    if n > end or (token := id_of.get(data[end - n : end])) is None:
                        continue
                    if n == end:
                        if self.is_whole(token):
                            break
                        continue
                    pair = last[end - n], token
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self.stay_apart(*pair)
                    if fits:
                        break
                last.append(token)
                size.append(n)
            before, end, ids = data, len(data), []
            while end:
                ids.append(last[end])
                end -= size[end]
            ids.reverse()
            found[word] = ids
        return found

    def encode_pieces(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts that no special token occurs in."""
        if len(self.apart) > 5_000_000:
            self.apart.clear()
        split = [WORDS.findall(t) for t in texts]
        ids = self.encode_words({w for words in split for w in words})
        return [ids[words[0]] if len(words) == 1 else [i for w in words for i in ids[w]] for words in split]

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's begin; special tokens spelled out count as such."""
        ids, bounds = self.memo(block)
        data = block.data.tobytes()
        if not any(t.encode() in data for t in self.special):
            return ids, bounds
        each = [ids[bounds[i] : bounds[i + 1]] for i in range(block.size)]
        marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        for i in range(block.size):
            if marks.search(text := block.text(i)):
                parts = [[self.special[p]] if p in self.special else self.encode_pieces([p])[0] if p else [] for p in marks.split(text)]
                each[i] = np.array([x for p in parts for x in p], np.uint16)
        return np.concatenate(each), np.concatenate([[0], np.cumsum([len(x) for x in each])])

    @staticmethod
    def joined(table: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> list[memoryview]:
        """For each text, the entries of its ids one after another."""
        taken = table.take(pa.array(ids))
        offsets = np.frombuffer(taken.buffers()[1], np.int64)[bounds]
        data = memoryview(taken.buffers()[2] or b"")
        return [data[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each sequence of ids, special tokens included; broken characters become U+FFFD."""
        return [bytes(data).decode("utf-8", "replace") for data in self.joined(self.stored, ids, bounds)]

    def spell(self, ids: np.ndarray, bounds: np.ndarray) -> list[memoryview]:
        """Each sequence of ids in decimal digits, joined by commas."""
        return [data[:-1] for data in self.joined(self.spelled, ids, bounds)]


_vocabularies: dict[str, ByteBpe] = {}


def byte_bpe(shared: Broadcast) -> ByteBpe:
    """This worker's encoder, with what it remembers from earlier tasks."""
    key = hashlib.sha1(shared.value.encode()).hexdigest()
    if key not in _vocabularies:
        _vocabularies[key] = ByteBpe(shared.value)
    return _vocabularies[key]


def encode_documents(documents: DataFrame, tokenizer: str, digests: bool = False) -> DataFrame:
    """Encode whole texts and decode the ids again.

    Null texts count as empty.  Returns ``doc_id``, ``n_tokens``, ``ids`` (16-bit
    integers, little-endian) and ``decoded``; with ``digests``, instead of the
    last two, ``ids_sha256`` (of the ids in decimal digits, joined by commas) and
    ``decoded_sha256`` (of the decoded text in UTF-8).
    """
    shared = share_tokenizer(documents.sparkSession, tokenizer)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(shared)
        for batch in batches:
            for block in blocks(batch.column("text")):
                ids, bounds = bpe.encode(block)
                texts = bpe.decode(ids, bounds)
                if digests:
                    columns = {
                        "ids_sha256": [hashlib.sha256(x).hexdigest() for x in bpe.spell(ids, bounds)],
                        "decoded_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in texts],
                    }
                else:
                    columns = {"ids": [ids[a:b].astype("<u2").tobytes() for a, b in zip(bounds, bounds[1:])], "decoded": texts}
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_id").slice(block.first, block.size), "n_tokens": np.diff(bounds)} | columns
                )

    rest = "ids_sha256 string, decoded_sha256 string" if digests else "ids binary, decoded string"
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(code, f"doc_id long, n_tokens long, {rest}")


def encoded_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return encode_documents(read_table(spark, sf_dir, "documents"), tokenizer_path(name=TOKENIZER_FILE), digests=True)
