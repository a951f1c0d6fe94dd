"""Every stage of the corpus pipeline on odd documents: what it keeps, and that it keeps whole rows."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import odd_documents
import pytest

from lakestrata.llm import jobs



@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up benchmark and labels beside the odd documents."""
    root = str(tmp_path_factory.mktemp("tables"))
    rows = odd_documents.rows()
    passage = " ".join(rows[1][1].split()[:12]) if len(rows[1][1].split()) > 11 else rows[1][1]
    spark.createDataFrame([("b1", passage), (None, ""), ("b3", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(rows, odd_documents.SCHEMA).write.parquet(f"{root}/documents.parquet")
    return root


def test_one_row_of_each_group_stays(spark, tables):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, text), (2, "a clean text that shares its id with a copy"), (None, text), (None, text), (3, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, tables).collect()]
    assert Counter(kept) == Counter([(1, text), rows[3], (3, None)])


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]])
def test_stages_take_odd_documents(spark, tables, odd_docs, no_docs, stage):
    kept = stage(spark, odd_docs, tables)
    assert kept.columns == odd_docs.columns
    every = {tuple(r) for r in odd_docs.collect()}
    got = [tuple(r) for r in kept.collect()]
    assert got and set(got) <= every
    assert stage(spark, no_docs, tables).count() == 0


def test_whole_run(spark, tables):
    out = corpus_pipeline.run(spark, tables)
    assert out.columns[:3] == ["doc_id", "start", "n_tokens"]
    tokens = sorted((r.start, r.n_tokens) for r in out.collect())
    assert tokens[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(tokens, tokens[1:]))


def test_rows_without_an_id_are_not_held_out(spark):
    df = spark.createDataFrame([(None,), (1,), (2,), (3,)], "doc_id long")
    assert [r[0] for r in df.select(jobs.held_out("doc_id", 1, 0)).collect()] == [False, True, True, True]
