"""Source mixes: targets by repeated sharing, taken words near them."""

from __future__ import annotations

from collections import defaultdict

import pytest

from lakestrata.llm import mixing


def plain_targets(sizes, weights, most):
    """Share the total by weight, stop full sources and share the excess until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in full]
        rest = total - sum(full.values())
        target = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if target[s] > most * sizes[s]]
        if not over:
            return full | target
        full |= {s: most * sizes[s] for s in over}


def test_mix(spark):
    rows = [(i, f"s{i % 5}" if i % 11 else None, "w " * (1 + i * 7919 % 50)) for i in range(6000)]
    rows += [(20000 + i, "big", "w " * 40) for i in range(4000)] + [(9999, "small", "w w w"), (9998, "none", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(7)
    got = {r.doc_id: r for r in mixing.mix_report(docs).collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for key, source, text in rows:
        n = len((text or "").split())
        assert got[key]["size"] == n and got[key].taken in (0, n, 2 * n, 3 * n)
        sizes[source] += n
        taken[source] += got[key].taken
    target = plain_targets(sizes, (1, 2, 3), 3)
    for key, source, _ in rows:
        assert got[key].source_size == sizes[source]
        assert got[key].target == pytest.approx(target[source])
    assert all(abs(taken[s] - target[s]) <= 25 for s in sizes)
    again = {r.doc_id: r.taken for r in mixing.mix_report(docs.repartition(3)).collect()}
    assert again == {k: r.taken for k, r in got.items()}
    kept = mixing.mix(docs).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] * got[r.doc_id]["size"] for r in kept if got[r.doc_id]["size"]} == {
        k: t for k, t in again.items() if t}


def test_odd_documents(odd_docs, no_docs):
    got = mixing.mix_report(odd_docs)
    assert got.count() == odd_docs.count()
    assert got.where("taken IS NULL OR taken > 3 * size OR size IS NULL OR target IS NULL").count() == 0
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixing.mix_report(no_docs).count() == mixing.mix(no_docs).count() == 0
