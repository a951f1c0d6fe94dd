"""Benchmark passages against a plain search for every window at every place."""

from __future__ import annotations

import hashlib
import re

import pytest

from lakestrata.llm import decontaminate

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall((text or "").encode().lower())


def plain(text, items, size):
    own, hit, found = plain_words(text), set(), set()
    for name, other in items:
        words = plain_words(other)
        for s in range(max(1, len(words) - size + 1) if words else 0):
            w = words[s:s + size]
            for at in range(len(own) - len(w) + 1):
                if own[at:at + len(w)] == w:
                    hit.update(range(at, at + len(w)))
                    found.add(str(name))
    ids = sorted(found)
    return len(own), len(hit), ids, hashlib.sha256(",".join(ids).encode()).hexdigest()


@pytest.mark.parametrize("block", [16_000_000, 150])
def test_passages(spark, odd_docs, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    texts = [r.text for r in odd_docs.orderBy("doc_id").collect() if r.text and len(r.text) > 400][:6]
    cut = [" ".join(t.split()[5:5 + n]) for t, n in zip(texts, (10, 14, 25, 4, 9, 30))]
    items = [*enumerate(cut), (10, "aa aa aa aa aa aa aa aa aa aa aa aa"), (11, None), (12, "?!"),
             (13, "never seen words here"), (2, cut[0]), (14, cut[2]), (None, cut[4]), (9, cut[1].upper())]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = odd_docs.where("length(text) < 20000 OR text IS NULL")
    got = decontaminate.find_benchmark_text(docs, benchmark).collect()
    named = [i for i in items if i[0] is not None]
    assert len(got) == docs.count()
    for r in got:
        assert (r.out.n_words, r.out.n_hit, r.out["items"], r.out.items_sha256) == plain(r.row.text, named, 10)
    assert sum(r.out.n_hit > 0 for r in got) >= 6


def test_no_documents_or_items(odd_docs, no_docs, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_benchmark_text(no_docs, none).count() == 0
    out = decontaminate.find_benchmark_text(odd_docs, none)
    assert out.where("out.n_hit > 0 OR size(out.items) > 0").count() == 0


def test_an_item_without_an_id_is_found_but_not_listed(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, f"before {passage} after")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, passage), (7, "something else")], "item_id long, text string")
    out = decontaminate.find_benchmark_text(docs, benchmark).first().out
    assert (out.n_hit, out["items"]) == (12, [])
