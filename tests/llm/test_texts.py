"""Near duplicates, fingerprints, quality, toxicity and language scores on small made-up texts."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapse.llm.fingerprints import compare_edits, fingerprint_documents, merge_fingerprints
from lapse.llm import language_model
from lapse.llm.labelled import hashed_sample
from lapse.llm.language_model import language_scores
from lapse.llm.near_duplicates import dart_signatures, keep_distinct, near_duplicates
from lapse.llm.token_memo import share_tokenizer, word_tokenizer
from lapse.llm.text_quality import fit_quality, keep_quality, score_quality
from lapse.llm.toxicity import fit_toxicity, grade_toxicity, keep_civil

from tests.llm.conftest import frame, sentence


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def likeness(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(2)
    keys = rng.integers(0, 2**44, 300).astype(np.uint64)
    one, other = rng.integers(1, 9, 300) * 1.0, rng.integers(1, 9, 300) * 1.5
    names = dart_signatures(np.tile(keys, 2), np.concatenate([one, other]), np.array([0, 300, 600]), 3000)
    want = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert abs((names[0] == names[1]).mean() - want) < 0.04


def test_classes_equal_brute_force(documents, texts):
    sets = [shingles(t) for _, t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (texts[i][1] or "") == (texts[j][1] or "") or sets[i] and likeness(sets[i], sets[j]) >= 0.8:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = {g: min((texts[i][0] for i in range(len(texts)) if group[i] == g and texts[i][0] is not None), default=None) for g in group}
    want = Counter((texts[i][0], names[group[i]]) for i in range(len(texts)))
    assert Counter(map(tuple, near_duplicates(documents).collect())) == want
    kept = keep_distinct(documents)
    assert kept.columns == documents.columns
    assert kept.count() == len(set(group))


def test_a_large_group_of_near_copies_is_one_class(spark):
    rng = random.Random(5)
    base = sentence(rng, 150).split()
    rows = [(i, " ".join(w if k != i % 150 else f"changed{i}" for k, w in enumerate(base))) for i in range(300)]
    found = near_duplicates(frame(spark, rows)).select("class_id").distinct().collect()
    assert [r.class_id for r in found] == [0]


@pytest.mark.parametrize("weighted", [False, True])
def test_half_similar_texts_keep_all_links(spark, monkeypatch, weighted):
    # Every text shares buckets with many others; some are similar enough and some are not.
    rng = random.Random(11)
    base = sentence(rng, 120).split() * (2 if weighted else 1)
    copies = [list(base) for _ in range(160)]
    for words in copies:
        for at in rng.sample(range(len(words)), rng.randint(1, 9)):
            words[at] = f"new{rng.randrange(10**6)}"
    rows = [(i, " ".join(words)) for i, words in enumerate(copies)]
    sets = [Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in copies]
    if not weighted:
        sets = [Counter(set(s)) for s in sets]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (sets[i] & sets[j]).total() >= 0.8 * (sets[i] | sets[j]).total() and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    monkeypatch.setattr("lapse.llm.near_duplicates.BLOCK_TEXTS", 50)
    found = {r.doc_id: r.class_id for r in near_duplicates(frame(spark, rows), weighted=weighted).collect()}
    assert found == dict(enumerate(group)) and 20 < len(set(group)) < 150


def test_edits_follow_the_next_document(spark, texts):
    rows = [(i, t) for i, t in dict(texts).items() if i is not None]
    found = {r.doc_id: r for r in compare_edits(frame(spark, rows)).collect()}
    rows.sort(reverse=True)
    assert len(found) == len(rows)
    for k, (i, t) in enumerate(rows):
        t, following = t or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(t) // 2
        edited = t[: len(t) - half] + following[:half]
        r = found[i]
        assert (r.n_chars, r.edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        assert abs(r.near_edited - likeness(shingles(t), shingles(edited))) < 0.2
        assert abs(r.near_next - likeness(shingles(t), shingles(following))) < 0.2


def test_merged_fingerprints_count_shingles(documents, texts):
    own = fingerprint_documents(documents).withColumn("part", F.lit("all"))
    merged = merge_fingerprints(own, "part").collect()
    want = len(set().union(*(shingles(t) for _, t in texts)))
    assert len(merged) == 1 and abs(merged[0].shingles / want - 1) < 0.3


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up documents: some shout, some hold a made-up insult."""
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(400):
        words = sentence(rng, 40).split()
        bad, rude = i % 4 == 0, i % 5 == 0
        if bad:
            words = [w.upper() + "!!" for w in words]
        if rude:
            words[3] = words[20] = "grumbkin"
        rows.append((i, " ".join(words)))
        labels.append((i, int(not bad), int(rude)))
    return frame(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_of_unseen_documents(judged):
    documents, labels = judged
    model = fit_quality(documents, labels.where("doc_id % 3 > 0"))
    found = score_quality(documents, model).where("doc_id % 3 = 0").collect()
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 4 > 0) for r in found]) > 0.95
    kept = keep_quality(documents, model)
    assert kept.columns == documents.columns and abs(kept.count() - 300) < 10


def test_filters_judge_every_odd_row(judged, documents, nothing):
    quality, toxicity = fit_quality(*judged), fit_toxicity(*judged)
    by_text = {}
    for row in documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).distinct().collect():
        by_text.setdefault(row.doc_id, set()).add(row.text)
    scores = {}
    for row in score_quality(documents, quality).collect():
        if len(by_text[row.doc_id]) == 1:
            scores.setdefault(next(iter(by_text[row.doc_id])), set()).add(round(row.score, 6))
    assert all(len(found) == 1 for found in scores.values())
    good = score_quality(documents, quality).where("score >= 0.7").count()
    civil = grade_toxicity(documents, toxicity).where("toxic = 0").count()
    assert keep_quality(documents, quality).count() == good and keep_civil(documents, toxicity).count() == civil
    assert keep_quality(nothing, quality).count() == keep_civil(nothing, toxicity).count() == 0


def test_toxicity_of_unseen_documents(judged):
    documents, labels = judged
    model = fit_toxicity(documents, labels.where("doc_id % 3 > 0"))
    found = grade_toxicity(documents, model).where("doc_id % 3 = 0").collect()
    assert all(r.toxic == (r.doc_id % 5 == 0) for r in found)
    assert min(r.severity for r in found if r.toxic) > max(r.severity for r in found if not r.toxic)
    assert keep_civil(documents, model).count() == 320


def test_language_scores_equal_brute_force_counts(documents, texts, tokenizers_folder):
    tokens = [[*re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for _, t in texts]
    learns = [i is None or i % 3 > 0 for i, _ in texts]
    counts = Counter(w for words, own in zip(tokens, learns) if own for w in words)
    total = sum(counts.values())
    score = lambda words: sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
    want = sorted((str(i), len(w), sum(x in counts for x in w), round(score(w), 4)) for (i, _), w in zip(texts, tokens))
    found = language_scores(documents, F.col("doc_id") % 3 > 0, os.path.join(tokenizers_folder, "word_bpe_49k.json")).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == want
    assert all(r.train_tokens == total and r.score <= 0 for r in found)


def test_attention_learns_from_all_training_texts(spark, tokenizers_folder, monkeypatch):
    monkeypatch.setattr(language_model, "SAMPLE", 10)
    ids = frame(spark, [(i, "") for i in range(1, 200)])
    first = {r.doc_id for r in hashed_sample(ids, "doc_id", 10).collect()}
    rows = [(i, "some words are here " * 9 if i in first else "lorem - ipsum here " * 9) for i in range(1, 200)]
    shared = share_tokenizer(spark, os.path.join(tokenizers_folder, "word_bpe_49k.json"))
    model = language_model.fit_attention(frame(spark, rows), shared)
    parts = word_tokenizer(shared).tool.encode("lorem - ipsum", add_special_tokens=False).ids
    assert model.features[parts].any(axis=1).all() and (model.shares[parts] > -2).all()


def test_odd_and_empty_tables(spark, documents, nothing, texts, tokenizers_folder):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0), (2, None, None), (None, 1, 1), (3, 1, 1)], "doc_id long, quality int, toxic int")
    for own in (labels, labels.limit(0)):
        assert score_quality(documents, fit_quality(documents, own)).where("score BETWEEN 0 AND 1").count() == len(texts)
        assert grade_toxicity(documents, fit_toxicity(documents, own)).where("toxic = 0").count() == len(texts)
    assert compare_edits(documents).count() == len(texts)
    assert near_duplicates(nothing).count() == compare_edits(nothing).count() == keep_distinct(nothing).count() == 0
    assert score_quality(nothing, fit_quality(nothing, labels)).count() == grade_toxicity(nothing, fit_toxicity(nothing, labels)).count() == 0
    assert language_scores(nothing, F.lit(True), os.path.join(tokenizers_folder, "word_bpe_49k.json")).count() == 0
