"""Repeated passages against a plain count of every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from lakestrata.llm import repeats


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def check(df, texts, length):
    got = repeats.repeated_passages(df, length).collect()
    assert sorted((r.n_bytes, r.n_removed, len(r.spans) // 2, r.kept_sha256) for r in got) == plain(texts, length)


def test_passages(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 3_000)
    rng = random.Random(9)

    def noise(n):
        return "".join(rng.choices("abcdé ", k=n))

    shared = [noise(n) for n in (150, 199, 200, 201, 230, 400, 900, 5_000)]
    texts = [noise(rng.randint(0, 50)) + rng.choice(shared)[rng.randint(0, 40):] + noise(rng.randint(0, 300))
             for _ in range(150)]
    texts += [t[:n] + "#" + t[n:] for t in shared for n in (10, 180, 205, 390)] + [shared[7]] * 3
    texts += ["a" * 900, "ab" * 400, "b" + "a" * 250, noise(12_000), None, "", "x"]
    rows = [(i if i % 9 else None, t) for i, t in enumerate(texts)]
    check(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), texts, 200)


def test_odd_documents(odd_docs, no_docs):
    docs = odd_docs.where("length(text) < 20000 OR text IS NULL")
    check(docs, [r.text for r in docs.collect()], 400)
    assert repeats.repeated_passages(no_docs).count() == 0


def test_rows_without_keys_and_long_texts_only(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SAMPLED_BYTES", 500)
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcd", k=rng.randint(600, 700))) for _ in range(1_500)]
    texts += [t + "!" for t in texts[:300]]
    rows = [(None if i % 3 else i // 300, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert len(repeats._splitters(repeats._identified(df, "doc_id", "text"), len(texts), 200, 8)) == 7
    check(df, texts, 200)
