"""A small causal self-attention model over subword ids, in numpy.

Every position attends to itself and to what lies up to 31 places before it in
its window, and predicts the class of the next id.  Classes gather ids that occur
in like surroundings; within its class, an id has its share of the corpus.

The model starts from a few texts.  From there, any number of learners go on with
texts of their own, and the mean of what they found is the model of all texts.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np

STRIDE = 16
WINDOW = 2 * STRIDE
FEATURES, HIDDEN, CLASSES = 16, 24, 48
STEPS, BATCH_WINDOWS = 200, 800
CONTEXTS = 512
#: Learning rates at the start, and from the end of the first texts on.
FIRST_RATE, LAST_RATE = 0.02, 0.002
#: Strides whose slopes are found at once, so that they stay in the processor's cache.
PART = 100


def row_sums(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which stays with length 1; products are much faster than sums over short rows."""
    return (x.reshape(-1, x.shape[-1]) @ np.ones((x.shape[-1], 1), x.dtype)).reshape(*x.shape[:-1], 1)


def softmax(x: np.ndarray) -> np.ndarray:
    """Shares by the exponents in each row, written over ``x``."""
    np.exp(np.minimum(x, 80, out=x), out=x)
    x /= np.maximum(row_sums(x), np.float32(1e-30))
    return x


def with_borders(ids: np.ndarray, bounds: np.ndarray, start: int) -> np.ndarray:
    """The ids of all texts with ``start`` before, between and after them."""
    return np.insert(ids, bounds, start)


def count_neighbours(ids: np.ndarray, common: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each id stands after and before each of the ``common`` ids.

    Returns cells (id * 2 * CONTEXTS + place in ``common``, plus CONTEXTS where the
    common id comes second) and counts, which may be added up over any number of texts.
    """
    place = np.full(size, -1, np.int32)
    place[common] = np.arange(len(common))
    cells = []
    for shift, (own, other) in enumerate(((ids[1:], ids[:-1]), (ids[:-1], ids[1:]))):
        at = place[other]
        known = at >= 0
        cells.append(own[known].astype(np.int32) * (2 * CONTEXTS) + at[known] + shift * CONTEXTS)
    return np.unique(np.concatenate(cells), return_counts=True)


def describe(uses: np.ndarray, cells: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features and class of each id, from how often it occurs and from its counted neighbours."""
    rng = np.random.Generator(np.random.PCG64(11))
    size, seen = len(uses), np.flatnonzero(uses)
    uses = uses[seen]
    near = np.zeros((len(seen), 2 * CONTEXTS), np.float32)
    near[np.searchsorted(seen, cells // (2 * CONTEXTS)), cells % (2 * CONTEXTS)] = n
    near /= np.maximum(near.sum(axis=1, keepdims=True), 1)
    np.sqrt(near, out=near)
    near -= near.mean(axis=0)
    weight = np.sqrt(uses)[:, None].astype(np.float32)
    spread = np.zeros((2 * CONTEXTS, 2 * CONTEXTS), np.float32)
    for i in range(0, len(seen), 4096):
        part = near[i : i + 4096] * weight[i : i + 4096]
        spread += part.T @ part
    _, axes = np.linalg.eigh(spread)
    points = near @ axes[:, ::-1][:, :FEATURES]
    chosen = rng.choice(len(seen), min(CLASSES, len(seen)), replace=False, p=uses**0.75 / (uses**0.75).sum())
    centres = points[chosen]
    for _ in range(15):
        nearest = ((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)).argmin(axis=1)
        for c in range(len(centres)):
            if (own := nearest == c).any():
                centres[c] = np.average(points[own], axis=0, weights=weight[own, 0])
    features, classes = np.zeros((size, FEATURES), np.float32), np.arange(size) % CLASSES
    features[seen] = points / np.maximum(points.std(axis=0), 1e-6)
    classes[seen] = nearest
    return features, classes


def layout(ids: np.ndarray, bounds: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs and targets of all texts in strides, and the text of each stride.

    Before a text stands one stride of padding; its first input is ``start`` and
    its last target too.  Padding is -1.
    """
    lengths = np.diff(bounds) + 1
    strides = 1 + -(-lengths // STRIDE)
    first = (np.cumsum(strides) - strides + 1) * STRIDE
    inputs = np.full(int(strides.sum()) * STRIDE, -1, np.int32)
    targets = inputs.copy()
    at = np.arange(len(ids)) + np.repeat(first - bounds[:-1], np.diff(bounds))
    targets[at] = inputs[at + 1] = ids
    inputs[first] = targets[first + lengths - 1] = start
    return inputs.reshape(-1, STRIDE), targets.reshape(-1, STRIDE), np.repeat(np.arange(len(lengths)), strides)


@dataclass
class AttentionModel:
    """Weights, the features and class of each id, and the log10 share of each id in its class.

    ``start`` stands for the borders of texts; ``read`` ids, borders included, of
    ``texts`` texts are what the model knows.
    """

    weights: dict[str, np.ndarray]
    features: np.ndarray
    classes: np.ndarray
    shares: np.ndarray
    start: int
    read: int = 0
    texts: int = 0

    def score(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log10 probability of each id and each text's end, given what stands before it; each is scored once.

        The end of a text follows its ids.
        """
        w = self.weights
        inputs, targets, _ = layout(ids, bounds, self.start)
        found = np.zeros(targets.shape, np.float32)
        first = np.concatenate([w["q"], w["k"], w["v"], w["r"]], axis=1)
        near = np.where(HIDDEN_PLACES, np.float32(-1e9), w["near"][OFFSETS])
        for i in range(1, len(inputs), 256):
            part = slice(i, min(i + 256, len(inputs)))
            shown = inputs[i - 1 : part.stop]
            x = (self.features.take(shown, axis=0).reshape(-1, FEATURES) @ first).reshape(*shown.shape, -1)
            q, k, v, r = np.split(x, [FEATURES, 2 * FEATURES, 3 * FEATURES], axis=2)
            k = k.transpose(0, 2, 1)
            scores = q[1:] @ np.concatenate([k[:-1], k[1:]], axis=2)
            scores += near
            if (shown < 0).any():
                away = np.where(shown < 0, np.float32(-1e9), np.float32(0))
                scores += np.concatenate([away[:-1], away[1:]], axis=1)[:, None]
            np.exp(np.minimum(scores, 80, out=scores), out=scores)
            mixed = scores @ np.concatenate([v[:-1], v[1:]], axis=1)
            mixed /= np.maximum(row_sums(scores), np.float32(1e-30))
            h = mixed.reshape(-1, FEATURES) @ w["o"]
            h += r[1:].reshape(-1, HIDDEN)
            h += w["b"]
            chances = np.tanh(h, out=h) @ w["u"]
            chances += w["c"]
            np.exp(np.minimum(chances, 80, out=chances), out=chances)
            wanted = targets[part].ravel()
            own = chances[np.arange(len(wanted)), self.classes[wanted]] / row_sums(chances)[:, 0]
            found[part] = (np.log10(np.maximum(own, 1e-12)) + self.shares[wanted]).reshape(-1, STRIDE)
        return found[targets >= 0].astype(float)


#: How far before each place of a stride the places of its window lie; those behind it are hidden.
OFFSETS = np.arange(STRIDE)[:, None] + STRIDE - np.arange(WINDOW)[None]
HIDDEN_PLACES = OFFSETS < 0


def gradient(model: AttentionModel, before: np.ndarray, inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the summed loss over strides, which also see the strides ``before`` them."""
    w = model.weights
    flat = lambda a: a.reshape(-1, a.shape[-1])
    shown = np.concatenate([before, inputs], axis=1)
    both = model.features.take(shown, axis=0)
    x = np.ascontiguousarray(both[:, STRIDE:])
    q, (k, v) = (flat(x) @ w["q"]).reshape(x.shape), ((flat(both) @ w[name]).reshape(both.shape) for name in "kv")
    a = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
    a += np.where(HIDDEN_PLACES, np.float32(-1e9), w["near"][OFFSETS])
    if (shown < 0).any():
        a += np.where(shown < 0, np.float32(-1e9), np.float32(0))[:, None]
    softmax(a)
    mixed = a @ v
    h = np.tanh(flat(x) @ w["r"] + flat(mixed) @ w["o"] + w["b"])
    wanted = targets.ravel()
    d = softmax(h @ w["u"] + w["c"])
    d[np.arange(len(wanted)), model.classes[wanted]] -= 1
    d[wanted < 0] = 0
    dz = (d @ w["u"].T) * (1 - h * h)
    all_rows = np.ones(len(d), np.float32)
    g = {"u": h.T @ d, "c": all_rows @ d, "b": all_rows @ dz, "r": flat(x).T @ dz, "o": flat(mixed).T @ dz}
    do = (dz @ w["o"].T).reshape(x.shape)
    ds = do @ np.ascontiguousarray(v.transpose(0, 2, 1))
    ds -= row_sums(do * mixed)
    ds *= a
    g["near"] = np.bincount(OFFSETS.clip(0).ravel(), (ds.sum(axis=0) * ~HIDDEN_PLACES).ravel(), minlength=WINDOW)
    g["q"] = flat(x).T @ flat(ds @ k)
    g["k"] = flat(both).T @ flat(ds.transpose(0, 2, 1) @ q)
    g["v"] = flat(both).T @ flat(a.transpose(0, 2, 1) @ do)
    return g


class Learner:
    """Improves a copy of a model's weights step by step."""

    def __init__(self, model: AttentionModel):
        self.model = replace(model, weights=dict(model.weights))
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
        self.steps = self.seen = 0

    def step(self, inputs: np.ndarray, targets: np.ndarray, at: np.ndarray, rate: float) -> None:
        """Move the weights by what the strides ``at`` say."""
        total: dict[str, np.ndarray] = {}
        for i in range(0, len(at), PART):
            part = at[i : i + PART]
            for name, slope in gradient(self.model, inputs[part - 1], inputs[part], targets[part]).items():
                total[name] = total.get(name, 0) + slope
        n = (targets[at] >= 0).sum()
        self.steps += 1
        self.seen += int(n)
        for name, slope in total.items():
            self.mean[name] = 0.9 * self.mean[name] + 0.1 * slope / n
            self.square[name] = 0.99 * self.square[name] + 0.01 * (slope / n) ** 2
            move = self.mean[name] / (1 - 0.9**self.steps) / (np.sqrt(self.square[name] / (1 - 0.99**self.steps)) + 1e-9)
            self.model.weights[name] = (self.model.weights[name] - rate * move).astype(np.float32)

    def read(self, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Learn from every stride of some texts once, in random order."""
        inputs, targets, _ = layout(ids, bounds, self.model.start)
        order = np.random.Generator(np.random.PCG64(self.steps)).permutation(usable(targets))
        for at in np.array_split(order, -(-len(order) // BATCH_WINDOWS)):
            self.step(inputs, targets, at, LAST_RATE * len(at) / BATCH_WINDOWS)


def usable(targets: np.ndarray) -> np.ndarray:
    """Strides in which there is something to predict."""
    return np.flatnonzero((targets >= 0).any(axis=1))


def begin(ids: np.ndarray, bounds: np.ndarray, uses: np.ndarray, features: np.ndarray, classes: np.ndarray, start: int) -> AttentionModel:
    """A model fitted to a few texts; ``uses`` says how often each id occurs in the whole corpus."""
    rng = np.random.Generator(np.random.PCG64(5))
    known = uses + 0.5
    shares = np.log10(known / np.bincount(classes, known, minlength=CLASSES)[classes])
    normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    w = {"q": normal(FEATURES, FEATURES) * 0.5, "k": normal(FEATURES, FEATURES) * 0.5, "v": normal(FEATURES, FEATURES)}
    w |= {"r": normal(FEATURES, HIDDEN), "o": normal(FEATURES, HIDDEN), "u": normal(HIDDEN, CLASSES)}
    w |= {"b": np.zeros(HIDDEN, np.float32), "near": np.zeros(WINDOW, np.float32)}
    w["c"] = np.log(np.bincount(classes, known, minlength=CLASSES) / known.sum() + 1e-9).astype(np.float32)
    learner = Learner(AttentionModel(w, features, classes, shares.astype(np.float32), start))
    inputs, targets, _ = layout(ids, bounds, start)
    strides = usable(targets)
    for step in range(1, STEPS + 1):
        at = rng.choice(strides, min(BATCH_WINDOWS, len(strides)))
        learner.step(inputs, targets, at, FIRST_RATE * min(1, step / 20) * (1 - step / STEPS) + LAST_RATE * step / STEPS)
    return learner.model


def average(model: AttentionModel, found: Iterable[tuple[int, dict[str, np.ndarray]]]) -> AttentionModel:
    """``model`` with the mean of the weights that learners found, each counting by the ids it has seen."""
    total, weights = 0, {k: np.zeros(v.shape) for k, v in model.weights.items()}
    for seen, own in found:
        total += seen
        for name in weights:
            weights[name] += seen * own[name]
    return replace(model, weights={k: (v / total).astype(np.float32) for k, v in weights.items()}) if total else model
