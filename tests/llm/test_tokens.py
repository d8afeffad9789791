"""Token files, packing and byte-level BPE against the tokenizers library itself."""

import hashlib
import os
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from lapse.llm.byte_bpe import encode_documents
from lapse.llm.packing import best_fit_decreasing, pack_documents
from lapse.llm.token_files import read_token_files, write_token_files


@pytest.fixture(scope="module")
def word_file(tokenizers_folder):
    return os.path.join(tokenizers_folder, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def word_ids(word_file, texts):
    tool = Tokenizer.from_file(word_file)
    return [(i, tool.encode(t or "", add_special_tokens=False).ids) for i, t in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_files_hold_every_id_in_order(spark, documents, word_file, word_ids):
    folder = tempfile.mkdtemp()
    files = write_token_files(documents, folder, word_file, length=64)
    rows = read_token_files(files, folder).collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == Counter((i, len(x) + 1, crc([*x, 2])) for i, x in word_ids)
    rows.sort(key=lambda r: r.start)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]
    known = [r.doc_id for r in rows if r.doc_id is not None]
    assert known == sorted(known)


def test_pieces_restore_documents_and_fit(documents, word_file, word_ids):
    rows = pack_documents(documents, word_file, length=128, group_tokens=5000).collect()
    whole = Counter()
    for r in rows:
        assert len(r.ids) == 4 * r.length and 0 < r.length <= 128
        whole[r.doc_id] += r.length
    want = Counter()
    for i, x in word_ids:
        want[i] += len(x) + 1
    assert whole == want
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 128
    long = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == 100)
    assert b"".join(x for _, x in long) == np.array([*dict(word_ids)[100], 1], "<u4").tobytes()


def test_best_fit_takes_the_tightest_sequence():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 101, 400)
    sequences, _ = best_fit_decreasing(lengths, 100)
    room = []
    for n, own in sorted(zip(-lengths, range(400))):
        fits = [r for r in room if r >= -n]
        if fits:
            room.remove(min(fits))
            room.append(min(fits) + n)
        else:
            room.append(100 + n)
    assert sorted(100 - np.bincount(sequences, lengths).astype(int)) == sorted(room)


def test_byte_bpe_equals_the_library_and_decodes(documents, texts, tokenizers_folder):
    path = os.path.join(tokenizers_folder, "byte_bpe_50k.json")
    tool = Tokenizer.from_file(path)
    want = Counter()
    for i, t in texts:
        ids = tool.encode(t or "", add_special_tokens=False).ids
        text = tool.decode(ids, skip_special_tokens=False)
        want[i, len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text))] += 1
    assert Counter(map(tuple, encode_documents(documents, path, digests=True).collect())) == want
    assert {(r.doc_id, r.decoded) for r in encode_documents(documents, path).collect()} == {(i, t or "") for i, t in texts}


def test_empty_tables(nothing, word_file, tokenizers_folder):
    folder = tempfile.mkdtemp()
    assert read_token_files(write_token_files(nothing, folder, word_file), folder).count() == 0
    assert pack_documents(nothing, word_file).count() == 0
    assert encode_documents(nothing, os.path.join(tokenizers_folder, "byte_bpe_50k.json")).count() == 0
