"""Token ids of whole texts, encoding each distinct piece of text once per worker.

Tokenizers that never join characters across white space give a text the ids
of its pieces, one after another.  Natural text repeats its words, so a memo
of encoded pieces saves most of the work.  The memo is bounded: when it is
full, it starts anew.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import SparkSession

from lapse.llm.words import BYTE_CODES, FOLDED_CODES, NON_SPACE, Block, Spans, hashes, words

MEMO_ENTRIES = 3_000_000
TOKENIZER_FILE = "word_bpe_49k.json"

Encoder = Callable[[list[str]], Sequence[Sequence[int]]]

#: Where tokenizers that keep letters, digits and other signs apart may be cut beforehand:
#: between ASCII letters, ASCII digits and ASCII signs, but not beside an apostrophe or a longer character.
KINDS = NON_SPACE * np.uint8(2)
KINDS[65:91] = KINDS[97:123] = 1
KINDS[48:58] = 4
KINDS[39] = KINDS[128:] = 7


class TokenMemo:
    """Maps pieces of text to token ids through ``encode``, remembering what it has seen."""

    def __init__(self, encode: Encoder, split: Callable[[Block], Spans] = words, codes: np.ndarray = BYTE_CODES, entries: int = MEMO_ENTRIES):
        self.encode, self.split, self.codes, self.entries = encode, split, codes, entries
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint16)

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        found = self.encode(texts)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint16, int(lengths.sum()))
        order = np.argsort(keys)
        slots = np.arange(len(self.starts) - 1, len(self.starts) - 1 + len(keys), dtype=np.int32)
        places = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, places, keys[order])
        self.slots = np.insert(self.slots, places, slots[order])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, ids])

    def locate(self, block: Block) -> tuple[np.ndarray, np.ndarray, Spans]:
        """Ids of all pieces one after another, where each piece's begin and the last one's end, and the pieces."""
        spans = self.split(block)
        if not len(spans.starts):
            return np.zeros(0, np.uint16), np.zeros(1, np.int64), spans
        codes, distinct = pd.factorize(hashes(block, spans, self.codes))
        if len(self.keys) + len(distinct) > self.entries:
            self.clear()
        places = np.searchsorted(self.keys, distinct)
        places[places == len(self.keys)] = 0
        new = np.flatnonzero(self.keys[places] != distinct) if len(self.keys) else np.arange(len(distinct))
        if len(new):
            first = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[new]
            data = block.data.tobytes()
            ranges = zip(spans.starts[first].tolist(), spans.lengths[first].tolist())
            self._learn(distinct[new], [data[a : a + n].decode("utf-8", "replace") for a, n in ranges])
            places = np.searchsorted(self.keys, distinct)
        slots = self.slots[places][codes]
        starts = self.starts[slots]
        lengths = self.starts[slots + 1] - starts
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(starts - ends[:-1], lengths)
        at += np.arange(ends[-1])
        return self.ids[at], ends, spans

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's begin (one more entry than texts)."""
        ids, ends, spans = self.locate(block)
        return ids, ends[spans.of]


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer file of the ``tokenizers`` library once, for all executors."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: Up to here, letters keep their length and form when they are lower-cased and normalised one by one.
LATIN_END = "\u0250"


def byte_signs() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from 256 on, in ascending order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokenizer:
    """Encodes blocks of texts as the ``tokenizers`` library does, without adding special tokens.

    For tokenizers that lower the case, drop white space, keep letters, digits
    and other signs apart, and have fewer than 65,536 ids.  Special tokens
    spelled out in a text are recognised; such texts are encoded whole.
    """

    def __init__(self, description: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tool = Tokenizer.from_str(description)
        self.tool.no_truncation()
        self.tool.no_padding()
        self.signs = byte_signs()
        self.special = {t.content: i for i, t in self.tool.get_added_tokens_decoder().items()}
        self.memo = TokenMemo(self._encode, lambda block: words(block, KINDS), FOLDED_CODES)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text.

        A run of Latin letters is a word to the tokenizer's model as it is.
        The rest goes through the whole tokenizer, many in one call, with a
        special token in between to keep them apart.
        """
        out: list[list[int]] = [[]] * len(texts)
        others = []
        split = self.tool.model.tokenize
        for i, text in enumerate(texts):
            word = text.lower()
            if text.isalpha() and (text.isascii() or max(text) < LATIN_END and len(word) == len(text)):
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(self.signs)
                out[i] = [t.id for t in split(word)]
            else:
                others.append(i)
        mark, number = next(iter(self.special.items()))
        groups = [others[k : k + 50] for k in range(0, len(others), 50)]
        joined = [mark.join(texts[i] for i in group) for group in groups]
        for group, e in zip(groups, self.tool.encode_batch_fast(joined, add_special_tokens=False)):
            ids = e.ids
            ends = [k for k, x in enumerate(ids) if x == number] + [len(ids)]
            for i, start, end in zip(group, [-1, *ends], ends):
                out[i] = ids[start + 1 : end]
        return out

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's begin (one more entry than texts)."""
        ids, bounds = self.memo(block)
        data = block.data.tobytes()
        if not any(t.encode() in data for t in self.special):
            return ids, bounds
        each = [ids[bounds[i] : bounds[i + 1]] for i in range(block.size)]
        for i in range(block.size):
            if any(t in (text := block.text(i)) for t in self.special):
                each[i] = np.array(self.tool.encode(text, add_special_tokens=False).ids, np.uint16)
        return np.concatenate(each), np.concatenate([[0], np.cumsum([len(x) for x in each])])


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(shared: Broadcast) -> WordTokenizer:
    """This worker's tokenizer, with what it remembers from earlier tasks."""
    key = hashlib.sha1(shared.value.encode()).hexdigest()
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(shared.value)
    return _tokenizers[key]
