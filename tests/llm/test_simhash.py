"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import xxhash

from lakestrata.llm import simhash


def plain_fingerprint(text, width=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """Smallest key reachable, for a list of (key, unsigned fingerprint)."""
    group = {k: k for k, _ in prints}
    changed = True
    while changed:
        changed = False
        for k, f in prints:
            low = min(group[o] for o, g in prints if (f ^ g).bit_count() <= radius)
            changed |= low != group[k]
            group[k] = low
    return group


def test_documents(odd_docs):
    texts = {(r.doc_id, r.text) for r in odd_docs.collect()}
    got = simhash.near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    prints = {k: plain_fingerprint(t) for k, t in texts}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    groups = plain_groups([(k, f) for k, f in prints.items() if k is not None], 3)
    assert all(r.component == groups[r.doc_id] for r in got if r.doc_id is not None)


def test_close_fingerprints_chain_and_split_buckets(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base = [int(x) for x in rng.integers(0, 1 << 63, 12)]
    prints = [b ^ sum(1 << int(i) for i in rng.integers(0, 64, n)) for b in base for n in (0, 1, 2, 3, 4, 5, 6)]
    prints = list(dict.fromkeys(prints + [base[0] ^ i for i in range(60)]))
    rows = list(enumerate(prints))
    monkeypatch.setattr(simhash, "SHARD_SIZE", 16)
    df = spark.createDataFrame([(f - (1 << 64) if f >> 63 else f, k) for k, f in rows],
                               "fingerprint long, first long")
    from lakestrata.operators.components import connected_components
    found = {r.node: r.component for r in connected_components(simhash.links(df, 3)).collect()}
    assert {k: found.get(k, k) for k, _ in rows} == plain_groups(rows, 3)


def test_no_documents(no_docs):
    assert simhash.near_duplicates(no_docs).count() == 0
