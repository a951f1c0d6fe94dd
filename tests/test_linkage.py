"""Links between two directories, on made-up breweries."""

from __future__ import annotations

import random

import numpy as np

from lakestrata.operators import linkage

SCHEMA = "source string, id string, " + ", ".join(f"{f} string" for f in linkage.FIELDS)


def brewery(rng, n):
    word = "".join(rng.choices("abcdefgh", k=9))
    return [f"{word} brewing", f"{rng.randrange(9000)} {word[:5]} street", rng.choice(["Ohm", "Ulm"]), str(10_000 + n % 40),
            str(rng.randrange(10 ** 9)), None if n % 3 else f"https://{word}.example"]


def test_links(spark):
    rng = random.Random(7)
    values = [brewery(rng, n) for n in range(300)]
    a = [("s", f"a{n}", *v) for n, v in enumerate(values[:250])]
    b = []
    for n, v in enumerate(values[50:], 50):
        changed = list(v)
        changed[rng.randrange(6)] = rng.choice([None, "other"])
        changed[0] = changed[0] and changed[0].upper() + " "
        b.append(("s", f"b{n}", *changed))
    odd = [("s", "empty", *[None] * 6), ("t", "b60", *values[60]), ("s", None, *values[61])]
    got = linkage.link_directories(spark.createDataFrame(a + odd[:1], SCHEMA), spark.createDataFrame(b + odd, SCHEMA)).collect()
    assert len(got) == len(b) + 2
    links = {r.id: r.linked_id for r in got if r.linked_id}
    assert all(0.9 <= r.probability <= 1 for r in got if r.linked_id)
    assert all(x[1:] == y[1:] for x, y in links.items()) and len(links) > 190
    none = spark.createDataFrame([], SCHEMA)
    assert linkage.link_directories(none, none).count() == 0


def test_random_pairs_bring_their_values(spark):
    rng = random.Random(5)
    values = {f"{n}": brewery(rng, n) for n in range(60)}
    rows = linkage._normalized(spark.createDataFrame([("s", k, *v) for k, v in values.items()], SCHEMA))
    pairs = linkage._random_pairs(rows, rows)
    own = {r.id: r.v for r in rows.collect()}
    got = pairs.collect()
    assert len(got) >= 10 * 60 and all(r.va == own[r.a] and r.vb == own[r.b] for r in got)
    # Two joins deal the records and one lets them meet; no other follows for their values.
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 3


def test_weights_are_learned():
    """Patterns drawn from known shares of agreement give these shares back."""
    rng = np.random.default_rng(3)
    m, u = np.array([0.1, 0.1, 0.8]), np.array([0.9, 0.07, 0.03])
    place = 4 ** np.arange(len(linkage.FIELDS))
    same, other = (np.stack([rng.choice(3, 4_000, p=p) for _ in place]).T @ place for p in (m, u))
    met, count = np.unique(np.concatenate([same, other]), return_counts=True)
    chance, learned = linkage.match_probabilities(met, count.astype(float), *np.unique(other, return_counts=True), pairs=8_000)
    assert np.abs(learned[:, :3] - m).max() < 0.05
    assert abs((chance * count).sum() - 4_000) < 200
