"""Hard negatives against a comparison of all rows, and the order of the curve."""

from __future__ import annotations

import itertools
import random

import numpy as np

from lakestrata.llm import negatives


def test_curve_steps_to_neighbours(monkeypatch):
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    monkeypatch.setattr(negatives.np, "sqrt", lambda x: np.full_like(x, 1.0, dtype=float))
    centred = ((cells + 0.5) / 8 - 0.5) * 4
    places = negatives.hilbert_places(centred)
    path = cells[np.argsort(places)]
    assert len(set(places.tolist())) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def plain(rows, positives=5, count=5):
    """Every anchor's scores with all rows, sorted. Repeated rows count once."""
    known = sorted({(k, g, tuple(v), a) for k, g, v, a in rows if None not in (k, g, v)})
    out = []
    for key, group, vector, anchor in known:
        if not anchor:
            continue
        near = sorted((-sum(x * y for x, y in zip(vector, v)), k, g) for k, g, v, _ in known)
        for score, positive, _ in [r for r in near if r[2] == group and r[1] != key][:positives]:
            fits = [r for r in near if r[2] != group and 80 * -score <= 100 * -r[0] <= 100 * -score][:count]
            out += [(key, positive, n + 1, k, -score, -s) for n, (s, k, _) in enumerate(fits)]
    return sorted(out)


def mined(spark, rows):
    df = spark.createDataFrame(rows, "key long, label int, vector array<long>, anchor boolean").repartition(3)
    return sorted(tuple(r) for r in negatives.mine_hard_negatives(df).collect())


def test_negatives(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(negatives, "ANCHOR_BYTES", 20_000)
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 7)
    rng = random.Random(6)
    centres = [[rng.randint(-30, 30) for _ in range(8)] for _ in range(12)]
    rows = []
    for n in range(900):
        centre = rng.choice(centres)
        rows.append((n, rng.choice([1, 1, 1, 2, 3, None]), [x + rng.randint(-9, 9) for x in centre], n % 9 == 0))
    rows += [(n, 2, rows[0][2], n % 50 == 0) for n in range(1000, 1150)]
    rows += [rows[9], (9, 3, rows[20][2], True), (2000, 1, None, True), (None, 1, rows[1][2], True), (2001, 77, rows[2][2], True),
             (2002, 1, [5, 5], True), (2003, 1, [], True)]
    expected = plain(rows)
    assert len(expected) > 1000 and mined(spark, rows) == expected


def test_few_and_no_rows(spark):
    rows = [(0, 1, [3, 4], True), (1, 1, [3, 3], False), (2, 2, [3, 3], False), (3, 2, [-3, 0], False)]
    assert mined(spark, rows) == [(0, 1, 1, 2, 21, 21)]
    assert mined(spark, rows[:1]) == mined(spark, []) == []
