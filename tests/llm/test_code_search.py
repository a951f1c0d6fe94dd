"""Nearest binary codes against a comparison with all rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lakestrata.llm import code_search


def plain(rows, queries, k):
    out = set()
    for q, a in queries:
        near = sorted(((a ^ b) % (1 << 64)).bit_count() << 32 | n for n, b in rows)[:k]
        out |= {(q, i + 1, d & 0xFFFFFFFF, d >> 32) for i, d in enumerate(near)}
    return out


def test_search(spark, monkeypatch):
    monkeypatch.setattr(code_search, "SHARD_ROWS", 700)
    monkeypatch.setattr(code_search, "QUERIES_PER_BLOCK", 60)
    monkeypatch.setattr(code_search, "CANDIDATES_PER_STEP", 500)
    rng = np.random.default_rng(8)
    codes = rng.integers(-(1 << 63), 1 << 63, 1200).tolist()
    codes += [codes[0]] * 300 + [codes[1] ^ (1 << i) for i in range(60)] + [0, -1, 1]
    rows = list(enumerate(codes))
    df = spark.createDataFrame([*rows, rows[5], (None, 3), (7777, None)], "key long, code long")
    queries = [r for r in rows if r[0] % 11 == 0]
    got = code_search.nearest_codes(df, df.where("key % 11 = 0"), 10).collect()
    assert len(got) == 10 * len(queries)
    assert {tuple(r) for r in got} == plain(rows, queries, 10)
    few = df.where("key < 4")
    assert {tuple(r) for r in code_search.nearest_codes(few, few).collect()} == plain(rows[:4], rows[:4], 10)
    none = df.limit(0)
    assert code_search.nearest_codes(none, df).count() == code_search.nearest_codes(df, none).count() == 0


def test_sign_codes(spark):
    vectors = [[1.0, -1.0, 0.5], [0.0] * 63 + [2.0, 9.0], [], None, [None, 1.0]]
    df = spark.createDataFrame([(v,) for v in vectors], "v array<double>")
    assert [r[0] for r in df.select(code_search.sign_code(F.col("v"))).collect()] == [5, -(1 << 63), None, None, 2]
