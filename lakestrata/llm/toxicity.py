"""Toxicity scores from a bidirectional gated recurrent network with attention pooling."""

from __future__ import annotations

from itertools import repeat
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.batches import annotate
from lakestrata.llm.decontaminate import words

WINDOW = 64            # words in a window
STRIDE = 32            # words from one window to the next; passages of up to 33 words lie whole in one
HIDDEN = 8             # state size in each direction
BUCKETS = 1 << 18      # hashed words, and hashed runs of characters
CACHED_WORDS = 100_000
WINDOWS_PER_STEP = 1_024


def _features(known: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of words and of their runs of 5 bytes, word ends included; where each word's begin."""
    word = np.fromiter(map(crc32, known), np.int64, len(known)) % BUCKETS
    lengths = np.fromiter(map(len, known), np.int64, len(known))
    flat = np.frombuffer(b"".join([b"<%b>\0\0" % w for w in known]), np.uint8).astype(np.uint64)
    runs = sum(flat[i:len(flat) - 4 + i] << np.uint64(8 * i) for i in range(5)) * np.uint64(0x9E3779B97F4A7C15)
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) + np.repeat(4 * np.arange(len(known)), lengths)
    return word, (runs[place] >> np.uint64(40)).astype(np.int64) % BUCKETS, first


class Inputs:
    """Word and character inputs: how much more often toxic documents hold a word, and its
    runs of characters, as learned from labelled documents."""

    def __init__(self, texts: list[bytes], toxic: np.ndarray):
        seen = np.zeros((2, 2, BUCKETS))
        for text, label in zip(texts, toxic):
            if own := list(set(words(text))):
                word, runs, _ = _features(own)
                seen[0, label, np.unique(word)] += 1
                seen[1, label, np.unique(runs)] += 1
        size = np.array([(toxic == 0).sum(), (toxic == 1).sum()])[None, :, None]
        rate = np.log((seen + 1) / (size + 2))
        count = seen.sum(axis=1)
        self.odds = np.clip((rate[:, 1] - rate[:, 0]) * count / (count + 5), -4, 4).astype(np.float32)

    def __call__(self, known: list[bytes]) -> np.ndarray:
        """(word, INPUTS): the word's own value, and its runs' highest and mean."""
        word, runs, first = _features(known)
        values = self.odds[1, runs]
        return np.stack([self.odds[0, word], np.maximum.reduceat(values, first),
                         np.add.reduceat(values, first) / np.diff(np.append(first, len(runs)))], axis=1)


INPUTS = 3


def _windows(n: int) -> np.ndarray:
    """Where the windows of ``n`` words begin; the last one ends with the text."""
    return np.append(np.arange(0, max(0, n - WINDOW), STRIDE), max(0, n - WINDOW))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """The network. Inputs are (time, window, INPUTS); padding follows a short text's words."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)

        def normal(*shape):
            return (rng.standard_normal(shape) * 0.3).astype(np.float32)

        self.p = {"att": normal(2 * HIDDEN, HIDDEN), "att_v": normal(HIDDEN),
                  "out": normal(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.p |= {f"w{way}": normal(INPUTS, 3 * HIDDEN), f"u{way}": normal(HIDDEN, 3 * HIDDEN),
                       f"c{way}": np.zeros(3 * HIDDEN, np.float32)}

    def project(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        """The inputs' share of all gates, for each direction."""
        return {way: inputs @ self.p[f"w{way}"] + self.p[f"c{way}"] for way in "fb"}

    def _run(self, gates, way: str, steps: int, size: int, keep: list | None) -> np.ndarray:
        """States of one direction; ``gates(way, t)`` gives the inputs' share at a time."""
        u, h, k = self.p[f"u{way}"], np.zeros((size, HIDDEN), np.float32), HIDDEN
        states = np.empty((steps, size, HIDDEN), np.float32)
        for t in (range(steps) if way == "f" else range(steps - 1, -1, -1)):
            x, own = gates(way, t), h @ u
            zr = _sigmoid(x[:, :2 * k] + own[:, :2 * k])
            z, r = zr[:, :k], zr[:, k:]
            new = np.tanh(x[:, 2 * k:] + r * own[:, 2 * k:])
            if keep is not None:
                keep.append((t, h, z, r, new, own[:, 2 * k:]))
            h = new + z * (h - new)
            states[t] = h
        return states

    def forward(self, gates, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The score of each window; mask is (time, window), false for padding."""
        steps, size = mask.shape
        kept = {"f": [], "b": []} if keep is not None else {"f": None, "b": None}
        h = np.concatenate([self._run(gates, way, steps, size, kept[way]) for way in "fb"], axis=2)
        a = np.tanh(h @ self.p["att"])
        e = np.exp(a @ self.p["att_v"]) * mask
        e /= e.sum(axis=0)
        pooled = np.einsum("tw,twh->wh", e, h)
        if keep is not None:
            keep |= {"steps": kept, "h": h, "a": a, "e": e, "pooled": pooled}
        return _sigmoid(pooled @ self.p["out"] + self.p["bias"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        gates, kept, k = self.project(x), {}, HIDDEN
        score = self.forward(lambda way, t: gates[way][t], mask, kept)
        h, a, e, pooled = (kept[n] for n in ("h", "a", "e", "pooled"))
        g = {n: np.zeros_like(v) for n, v in self.p.items()}
        d = ((score - label) / len(label)).astype(np.float32)
        g["out"], g["bias"] = pooled.T @ d, d.sum(keepdims=True)
        d_pooled = d[:, None] * self.p["out"]
        d_e = np.einsum("twh,wh->tw", h, d_pooled)
        d_s = e * (d_e - (e * d_e).sum(axis=0))
        d_a = d_s[:, :, None] * self.p["att_v"] * (1 - a * a)
        g["att_v"] = np.einsum("tw,twk->k", d_s, a)
        g["att"] = np.einsum("twh,twk->hk", h, d_a, optimize=True)
        d_h = e[:, :, None] * d_pooled + d_a @ self.p["att"].T
        for n, way in enumerate("fb"):
            u, back = self.p[f"u{way}"], np.zeros((len(label), k), np.float32)
            for t, last, z, r, new, own in reversed(kept["steps"][way]):
                back = back + d_h[t, :, n * k:(n + 1) * k]
                d_new = back * (1 - z) * (1 - new * new)
                d_z = back * (last - new) * z * (1 - z)
                d_r = d_new * own * r * (1 - r)
                d_x = np.concatenate([d_z, d_r, d_new], axis=1)
                d_own = np.concatenate([d_z, d_r, d_new * r], axis=1)
                g[f"w{way}"] += x[t].T @ d_x
                g[f"c{way}"] += d_x.sum(axis=0)
                g[f"u{way}"] += last.T @ d_own
                back = back * z + d_own @ u.T
        return g

    def fit(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray, steps: int, seed: int = 0,
            batch: int = 256, rate: float = 0.01) -> None:
        """Adam over shuffled batches, in whole passes of ``steps`` steps at least."""
        rng, step = np.random.default_rng(seed), 0
        m, v = ({n: np.zeros_like(p) for n, p in self.p.items()} for _ in range(2))
        while step < steps:
            order = rng.permutation(len(label))
            for s in range(0, len(order), batch):
                at, step = order[s:s + batch], step + 1
                for n, g in self.gradients(x[:, at], mask[:, at], label[at]).items():
                    m[n] += 0.1 * (g - m[n])
                    v[n] += 0.001 * (g * g - v[n])
                    self.p[n] -= rate * (m[n] / (1 - 0.9 ** step)) / (np.sqrt(v[n] / (1 - 0.999 ** step)) + 1e-8)


class Model:
    """Scores whole texts: the highest score of all their overlapping windows."""

    def __init__(self, inputs: Inputs, network: Network):
        self.inputs, self.network = inputs, network

    def start(self) -> Model:
        """Forget all words; row 0 is padding."""
        self.known: dict[bytes, int] = {}
        self.gates = self.network.project(np.zeros((1, INPUTS), np.float32))
        return self

    def _rows(self, flat: list[bytes]) -> np.ndarray:
        if len(self.known) > CACHED_WORDS:
            self.start()
        at = np.fromiter(map(self.known.get, flat, repeat(0)), np.int32, len(flat))
        missing = np.flatnonzero(at == 0).tolist()
        if missing:
            new = list(dict.fromkeys(flat[i] for i in missing))
            self.known.update(zip(new, range(len(self.known) + 1, len(self.known) + len(new) + 1)))
            more = self.network.project(self.inputs(new))
            self.gates = {way: np.concatenate([g, more[way]]) for way, g in self.gates.items()}
            at[missing] = [self.known[flat[i]] for i in missing]
        return at

    def scores(self, texts: list) -> np.ndarray:
        own = [words(t) for t in texts]
        at = np.append(self._rows([w for ws in own for w in ws]), 0)
        begins = [_windows(len(ws)) for ws in own]
        offsets = np.cumsum([0, *map(len, own)])
        start = np.concatenate([b + o for b, o in zip(begins, offsets)])
        ends = np.repeat(offsets[1:], [len(b) for b in begins])
        out = np.empty(len(start), np.float32)
        for s in range(0, len(start), WINDOWS_PER_STEP):
            place = start[s:s + WINDOWS_PER_STEP] + np.arange(WINDOW)[:, None]
            mask = place < ends[s:s + WINDOWS_PER_STEP]
            mask[0] = True
            rows = np.where(mask, at[np.minimum(place, len(at) - 1)], 0)
            rows[0][start[s:s + WINDOWS_PER_STEP] >= ends[s:s + WINDOWS_PER_STEP]] = 0
            out[s:s + WINDOWS_PER_STEP] = self.network.forward(
                lambda way, t: self.gates[way][rows[t]], mask)
        return np.maximum.reduceat(out, np.cumsum([0, *map(len, begins)])[:-1])


def train(texts: list[bytes], toxic: np.ndarray, steps: int = 150, seed: int = 0) -> Model:
    """Train on windows of labelled texts, for as many steps however few they are.

    A label says only that some passage of a text is toxic. A toxic text gives its two windows
    with the strongest inputs; a clean text gives its strongest one and two others."""
    inputs, rng = Inputs(texts, toxic), np.random.default_rng(seed)
    windows, labels = [], []
    for text, label in zip(texts, toxic):
        own = inputs(found) if (found := words(text)) else np.zeros((0, INPUTS), np.float32)
        starts = _windows(len(own))
        strong = np.argsort([-np.maximum(own[s:s + WINDOW, :2], 0).sum() for s in starts])
        chosen = [*strong[:2]] if label else [strong[0], *rng.choice(len(starts), min(2, len(starts)), False)]
        windows += [own[starts[i]:starts[i] + WINDOW] for i in dict.fromkeys(chosen)]
        labels += [label] * len(dict.fromkeys(chosen))
    x = np.zeros((WINDOW, len(windows), INPUTS), np.float32)
    mask = np.zeros((WINDOW, len(windows)), bool)
    mask[0] = True
    for i, w in enumerate(windows):
        x[:len(w), i], mask[:len(w), i] = w, True
    network = Network(seed)
    network.fit(x, mask, np.array(labels, np.float32), steps, seed)
    return Model(inputs, network)


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, key: str = "doc_id",
                 text: str = "text", label: str = "toxic", most: int = 1_500,
                 longest: int = 50_000) -> Model | None:
    """Fit on a bounded sample: at most ``most`` labelled documents of each class.

    ``usable`` selects rows of ``labels``; the sample is the same on every run. Of a text of over ``longest``
    characters the sample takes a stretch of that length, from a place given by the text's hash. Of several
    texts with one key it takes the smallest. Returns None if either class has no document."""
    rows = labels.where(usable & F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key).alias("labelled"), F.col(label).alias("label"))
    chosen = [rows.where(F.col("label") == v).orderBy(F.xxhash64("labelled"), "labelled").limit(most)
              for v in (0, 1)]
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        F.broadcast(chosen[0].union(chosen[1])), F.col("key") == F.col("labelled")).where(F.col("text").isNotNull())
    spare = F.greatest(F.length("text") - longest, F.lit(0))
    stretch = F.col("text").substr((F.pmod(F.xxhash64("text"), spare + 1) + 1).cast("int"), F.lit(longest)).cast("binary")
    rows = sample.select("key", F.struct("label", stretch.alias("text")).alias("one")).groupBy("key").agg(F.min("one").alias("one"))
    found = sorted((r.key, int(r.one.label), bytes(r.one.text)) for r in rows.collect())
    toxic = np.array([r[1] for r in found], int)
    if len(set(toxic.tolist())) < 2:
        return None
    return train([r[2] for r in found], toxic)


def score_toxicity(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """``row`` (the input columns) and ``out.score``, 0 to 1, for every whole text.

    Null and empty texts are scored as one window without words. Without a model all scores
    are 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        ready = shared.value.start() if shared.value else None
        return lambda texts: {"score": ready.scores(texts) if ready else [0.0] * len(texts)}

    return annotate(docs, text, make, "score double")
