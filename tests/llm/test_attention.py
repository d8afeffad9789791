"""The attention model's probabilities against a plain loop over places."""

import math

import numpy as np

from lapse.llm.attention import CLASSES, FEATURES, STRIDE, begin
from lapse.llm.language_model import log_joints

SIZE, BORDER = 60, 59


def small_model():
    rng = np.random.default_rng(2)
    lengths = [0, 1, 15, 16, 17, 70, 0, 33]
    ids = rng.integers(0, BORDER, sum(lengths))
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    uses = np.bincount(ids, minlength=SIZE)
    uses[BORDER] = len(lengths)
    features = rng.standard_normal((SIZE, FEATURES)).astype(np.float32)
    return begin(ids, bounds, uses, features, np.arange(SIZE) % CLASSES, BORDER), ids, bounds


def chances_after(model, shown, place):
    """Probability of every id after the ids ``shown``, of which the last stands at ``place`` in its text."""
    w = {k: v.astype(float) for k, v in model.weights.items()}
    x = model.features[shown].astype(float)
    first = max(0, place - place % STRIDE - STRIDE)
    weights = [math.exp(x[place] @ w["q"] @ (x[j] @ w["k"]) + w["near"][place - j]) for j in range(first, place + 1)]
    mixed = sum(a * (x[j] @ w["v"]) for a, j in zip(weights, range(first, place + 1))) / sum(weights)
    h = np.tanh(x[place] @ w["r"] + mixed @ w["o"] + w["b"])
    per_class = np.exp(h @ w["u"] + w["c"])
    return (per_class / per_class.sum())[model.classes] * 10.0 ** model.shares


def test_scores_equal_a_plain_loop():
    model, ids, bounds = small_model()
    want = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        shown = [BORDER, *ids[a:b]]
        for place, target in enumerate([*ids[a:b], BORDER]):
            chances = chances_after(model, shown, place)
            assert abs(chances.sum() - 1) < 1e-4
            want.append(math.log10(chances[target]))
    found = model.score(ids, bounds)
    assert len(found) == len(ids) + len(bounds) - 1
    assert np.abs(found - want).max() < 1e-3


def test_training_beats_frequencies():
    model, _, _ = small_model()
    ids = np.tile(np.arange(10), 200)
    bounds = np.array([0, 1000, 2000])
    uses = np.bincount(ids, minlength=SIZE)
    uses[BORDER] = 2
    taught = begin(ids, bounds, uses, model.features, model.classes, BORDER)
    assert taught.score(ids, bounds).mean() > -0.5 > math.log10(1 / 10)


def test_words_go_on_or_end():
    for ids, n_words in ((0, 0), (10, 10), (10, 3), (5, 9)):
        goes_on, ends = log_joints(ids, n_words)
        assert abs(10**goes_on + 10**ends - 1) < 1e-12
