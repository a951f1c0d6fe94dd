"""Exact integer products and vector codes against plain Python arithmetic."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from lakestrata.llm.vector_codes import codebook_hash, compress_vectors
from lakestrata.llm.vectors import exact_products, integer_vector


def test_products_are_exact():
    rng = np.random.default_rng(5)
    for size in (3, 1 << 20, 1 << 28):
        a, b = (rng.integers(-size, size, (n, 37)) for n in (11, 6))
        assert exact_products(a, b).tolist() == [[sum(x * y for x, y in zip(r, s)) for s in b.tolist()] for r in a.tolist()]
    assert exact_products(np.zeros((2, 0), np.int64), np.zeros((3, 0), np.int64)).tolist() == [[0] * 3] * 2


def test_integer_vectors(spark):
    vectors = [[0.5, -0.001, -1.0], [], None, [1.0, None], [float("nan")], [float("-inf")], [70_000.0]]
    df = spark.createDataFrame([(v,) for v in vectors], "v array<float>")
    assert [r[0] for r in df.select(integer_vector(F.col("v"))).collect()] == [[128, -1, -256], [], *[None] * 5]


def plain(rows, parts, entries, rounds):
    """Codes by comparing every part with every entry in turn."""
    rows = [r for r in rows if r[2] is not None]
    width = -(-max(len(r[2]) for r in rows) // parts)
    rows = [(k, g, [*v, *[0] * (parts * width - len(v))]) for k, g, v in rows]
    cut = [[tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for _, _, v in rows]
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0], rows[i][2]))[:entries]
    books = [[cut[i][p] for i in first] for p in range(parts)]

    def away(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def assign():
        return [[min(range(len(books[p])), key=lambda e: away(c[p], books[p][e])) for p in range(parts)] for c in cut]

    for _ in range(rounds):
        codes = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                own = [c[p] for c, code in zip(cut, codes) if code[p] == e]
                if own:
                    books[p][e] = tuple(sum(x) // len(own) for x in zip(*own))
    codes = assign()
    errors = [sum(away(c[p], books[p][code[p]]) for p in range(parts)) for c, code in zip(cut, codes)]
    return {(k, g, "".join(f"{e:02x}" for e in code), error, sum(x for x, r in zip(errors, rows) if r[1] == g))
            for (k, g, _), code, error in zip(rows, codes, errors)}, books


def test_codes(spark):
    rng = random.Random(4)
    rows = [(n, rng.choice([None, 1, 2]), [rng.randint(-9, 9) for _ in range(10)]) for n in range(200)]
    rows += [rows[3], (3, 1, [1] * 10), (500, 2, None), (501, 2, [4, 4]), (502, None, [1 << 22] * 10), (503, 1, [])]
    df = spark.createDataFrame(rows, "key long, label int, vector array<long>").repartition(5)
    for parts, entries in ((4, 8), (5, 3)):
        coded, books = compress_vectors(df, parts, entries)
        expected, expected_books = plain(rows, parts, entries, 2)
        got = [tuple(r) for r in coded.collect()]
        assert len(got) == len(rows) - 1 and set(got) == expected
        assert [[tuple(e) for e in b] for b in books.tolist()] == expected_books


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(5, None, [1, 2])], "key long, label int, vector array<long>")
    coded, books = compress_vectors(df, 2, 64)
    assert [tuple(r) for r in coded.collect()] == [(5, None, "0000", 0, 0)] and books.tolist() == [[[1]], [[2]]]
    coded, books = compress_vectors(df.limit(0))
    assert coded.count() == 0 and len(codebook_hash(books)) == 64
