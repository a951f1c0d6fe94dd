"""Toxicity scores: exact gradients, held-out accuracy, odd texts."""

from __future__ import annotations

import random

import numpy as np

from lakestrata.llm import toxicity


def made_up(n, seed):
    """Made-up texts; toxic ones hold a few words from a made-up stem with a random ending."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeiourst", k=rng.randint(2, 6))) for _ in range(300)]
    out = []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(5, 300))
        if label := int(i % 4 == 0):
            for _ in range(3):
                text[rng.randrange(len(text))] = rng.choice(["zugblor", "vexnom"]) + rng.choice(words)
        out.append((i, " ".join(text), label))
    return out


def test_gradients():
    rng = np.random.default_rng(1)
    net = toxicity.Network(2)
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    x = rng.standard_normal((5, 3, toxicity.INPUTS))
    mask = np.array([[1, 1, 1], [1, 1, 1], [1, 0, 1], [1, 0, 1], [1, 0, 0]], bool)
    label = np.array([1.0, 0.0, 1.0])

    def loss():
        gates = net.project(x)
        p = net.forward(lambda way, t: gates[way][t], mask)
        return -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))

    found = net.gradients(x, mask, label)
    for name, p in net.p.items():
        at = tuple(rng.integers(0, s) for s in p.shape)
        was = p[at]
        p[at] = was + 1e-3
        high = loss()
        p[at] = was - 1e-3
        low = loss()
        p[at] = was
        assert abs((high - low) / 2e-3 - found[name][at]) < 1e-3, name


def test_held_out_accuracy(spark):
    rows = made_up(800, 4)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    from pyspark.sql import functions as F
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 400)
    got = {r.row.doc_id: r.out.score for r in toxicity.score_toxicity(docs, model).collect()}
    right = [(got[i] >= 0.7) == bool(y) for i, _, y in rows if i >= 400]
    assert np.mean(right) > 0.97


def test_odd_documents(odd_docs, no_docs, spark):
    model = toxicity.train([t.encode() for _, t, _ in made_up(80, 5)], np.array([y for *_, y in made_up(80, 5)]))
    for m in (model, None):
        out = toxicity.score_toxicity(odd_docs, m)
        assert out.where("out.score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert toxicity.score_toxicity(no_docs, model).count() == 0
    none = spark.createDataFrame([], "doc_id long, toxic int")
    from pyspark.sql import functions as F
    assert toxicity.fit_toxicity(odd_docs, none, F.lit(True)) is None


def test_every_passage_of_half_a_window_lies_whole_in_one():
    half = toxicity.WINDOW // 2
    for n in range(half, 400):
        starts = toxicity._windows(n)
        assert all(any(s <= at and at + half <= s + toxicity.WINDOW for s in starts) for at in range(n - half + 1))


def test_few_documents_are_enough_to_learn():
    rows = made_up(90, 6)
    model = toxicity.train([t.encode() for _, t, _ in rows], np.array([y for *_, y in rows])).start()
    assert ((model.scores([t.encode() for _, t, _ in rows]) >= 0.7) == [y == 1 for *_, y in rows]).mean() > 0.95
