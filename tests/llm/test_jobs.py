"""The reports on stored tables: columns, types, and what the jobs themselves decide."""

from __future__ import annotations

import hashlib
import math
import random
from zlib import crc32

import pytest
import test_negatives
import test_vector_codes

from lakestrata.llm import jobs


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up embeddings, some of them unusable, and pages."""
    root, rng = str(tmp_path_factory.mktemp("tables")), random.Random(12)
    rows = [(n, [rng.randint(-90, 90) / 256 + 0.001 for _ in range(32)], rng.choice([None, *range(4)])) for n in range(0, 1_500, 3)]
    rows += [(1_501, None, 1), (1_502, [math.nan] * 32, 1), (1_503, [None, *[0.5] * 31], 2)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{root}/embeddings.parquet")
    pages = [(1, "http://Spam.example.org/Q?x"), (2, None), (3, "http://www.example.com/en/1")]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{root}/pages.parquet")
    return root, [(n, None if v is None or None in v or math.isnan(v[0]) else [math.floor(256 * x) for x in v], g) for n, v, g in rows]


def types(df):
    return [f"{f.name} {f.dataType.simpleString()}" for f in df.schema]


def test_hard_negatives(spark, tables):
    folder, rows = tables
    shifted = [(n, g if g is None or n % 7 else (g + 1) % 10, v, n % 100 == 0) for n, v, g in rows]
    out = jobs.hard_negatives(spark, folder)
    assert types(out) == ["anchor_id bigint", "positive_id bigint", "rank int", "negative_id bigint",
                          "positive_score bigint", "negative_score bigint"]
    assert sorted(map(tuple, out.collect())) == test_negatives.plain(shifted)


def test_compressed_embeddings(spark, tables):
    folder, rows = tables
    out = jobs.compressed_embeddings(spark, folder)
    assert types(out) == ["vec_id bigint", "code string", "error bigint", "label_error bigint", "codebooks_sha256 string"]
    expected, books = test_vector_codes.plain([(n, g, v) for n, v, g in rows], 16, 64, 2)
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    assert {tuple(r) for r in out.collect()} == {(n, *rest, digest) for n, _, *rest in expected}


def test_judged_urls(spark, tables):
    out = jobs.judged_urls(spark, tables[0])
    assert types(out) == ["page_id bigint", "host string", "path string", "rule string", "verdict string"]
    assert {tuple(r) for r in out.collect()} == {
        (1, "spam.example.org", "/Q", None, "block"), (2, "", "", None, "allow"),
        (3, "www.example.com", "/en/1", "www.example.com/en/", "allow")}


def test_held_out_rows(spark):
    df = spark.range(50).select("id", jobs.held_out("id", 3, 1))
    assert {tuple(r) for r in df.collect()} == {(n, crc32(str(n).encode()) % 3 == 1) for n in range(50)}
