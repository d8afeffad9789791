"""Words, word hashes and shingles of whole texts, computed with array operations.

A batch of texts is read as one byte buffer, in blocks of a few megabytes cut
between texts, so memory stays bounded however many texts a task has.  A word
is a maximal run of bytes other than ASCII white space.  Hashes are 64 bits
wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 4096
SPACE = b" \t\n\v\f\r"
SHINGLE_WORDS = 5


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x.astype(np.uint64)
    x += np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(256))
#: The same codes for A-Z and a-z.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]

#: Kinds of bytes: two neighbours belong together if their kinds share a bit; white space has none.
NON_SPACE = np.ones(256, np.uint8)
NON_SPACE[list(SPACE)] = 0
#: ASCII letters and all bytes of longer characters.
LETTERS = np.zeros(256, np.uint8)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = 1

_BASE = 0x2545F4914F6CDD1D
#: Bytes hashed at a time; small enough for a processor's cache.
_STRETCH = 1 << 17
_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """The first n powers of the base and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, max(n, _STRETCH)), np.uint64)
        steps[0], steps[1] = _BASE, pow(_BASE, -1, 1 << 64)
        steps[:, 0] = 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


@dataclass
class Block:
    """Consecutive texts of a batch: rows ``first`` to ``first + len(bounds) - 1``.

    ``data`` holds their bytes one after another; text i is
    ``data[bounds[i]:bounds[i + 1]]``.
    """

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def size(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> str:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes().decode("utf-8", "replace")


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts in blocks of about ``size`` bytes and at most BLOCK_TEXTS texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(n, first + BLOCK_TEXTS, max(first + 1, last))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Spans:
    """Byte ranges of a block in ascending order; those of text i are ``of[i]`` to ``of[i + 1] - 1``."""

    starts: np.ndarray
    lengths: np.ndarray
    of: np.ndarray

    def owners(self) -> np.ndarray:
        """The text of each span."""
        return np.repeat(np.arange(len(self.of) - 1), np.diff(self.of))


def words(block: Block, kinds: np.ndarray = NON_SPACE) -> Spans:
    """Maximal runs of bytes that belong together by ``kinds``; none crosses the end of a text."""
    inside = kinds[block.data]
    joined = np.zeros(len(inside) + 1, bool)
    np.not_equal(inside[1:] & inside[:-1], 0, out=joined[1:-1])
    joined[block.bounds] = False
    inside = inside != 0
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:])
    return Spans(starts, ends + 1 - starts, np.searchsorted(starts, block.bounds))


def pieces(block: Block, kinds: np.ndarray = NON_SPACE) -> Spans:
    """Cut every text into pieces that together cover all bytes: white space, if any, then a word.

    White space at the end of a text is a piece of its own.  After a character
    beyond ASCII, which may itself be white space, a piece only begins at a
    single blank before an ASCII character.
    """
    data = block.data
    inside = kinds[data]
    begins = np.zeros(len(data), bool)
    if len(data):
        space = inside == 0
        begins[1:] = ~space[:-1] & ((inside[1:] & inside[:-1]) == 0)
        wide = np.flatnonzero(begins[1:] & space[1:] & (data[:-1] > 127)) + 1
        after = np.minimum(wide + 1, len(data) - 1)
        begins[wide] = (data[wide] == 32) & (data[after] < 128) & ~space[after]
        begins[block.bounds[block.bounds < len(data)]] = True
    starts = np.flatnonzero(begins)
    return Spans(starts, np.diff(starts, append=len(data)), np.searchsorted(starts, block.bounds))


def hashes(block: Block, spans: Spans, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    ends = spans.starts + spans.lengths
    found = np.empty(len(ends), np.uint64)
    i = 0
    while i < len(ends):
        low = int(spans.starts[i])
        j = max(i + 1, int(np.searchsorted(ends, low + _STRETCH, "right")))
        data = block.data[low : int(ends[j - 1])]
        powers, inverses = _powers_to(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers[: len(data)], out=sums[1:])
        at = spans.starts[i:j] - low
        found[i:j] = (sums[ends[i:j] - low] - sums[at]) * inverses[at]
        i = j
    return mix(found + spans.lengths.astype(np.uint64))


def shingles(word_hashes: np.ndarray, of: np.ndarray, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words and the text of each.

    A text of fewer words has one shingle of all its words, and none if it is
    without words.
    """
    counts = np.diff(of)
    factors = mix(np.arange(1, n + 1)) | np.uint64(1)
    found, owners = [], []
    if len(word_hashes) >= n:
        total = word_hashes[: len(word_hashes) - n + 1] * factors[0]
        for j in range(1, n):
            total += word_hashes[j : len(word_hashes) - n + 1 + j] * factors[j]
        owner = np.repeat(np.arange(len(counts)), counts)
        whole = owner[: len(total)] == owner[n - 1 :]
        found.append(total[whole])
        owners.append(owner[: len(total)][whole])
    for k in range(1, n):
        short = np.flatnonzero(counts == k)
        if len(short):
            found.append(sum(word_hashes[of[short] + j] * factors[j] for j in range(k)))
            owners.append(short)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return mix(np.concatenate(found)), np.concatenate(owners)


def distinct_per_text(keys: np.ndarray, owners: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ascending distinct keys of each text, how often each occurs, and where each text's begin.

    Keys are cut to 44 bits, so that text and key sort as one number; a block
    may hold about a million texts.
    """
    both = (owners.astype(np.uint64) << np.uint64(44)) | (keys >> np.uint64(20))
    both.sort()
    new = np.ones(len(both), bool)
    new[1:] = both[1:] != both[:-1]
    at = np.flatnonzero(new)
    both, counts = both[at], np.diff(at, append=len(both))
    bounds = np.searchsorted(both, np.arange(texts + 1, dtype=np.uint64) << np.uint64(44))
    return both & np.uint64((1 << 44) - 1), counts, bounds
