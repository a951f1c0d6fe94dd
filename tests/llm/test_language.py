"""Language profiles: held-out accuracy and odd texts."""

from __future__ import annotations

import random

import numpy as np

from lakestrata.llm import language

# Made-up syllables stand for two languages.
SYLLABLES = {"aa": ["ba", "lo", "mi", "ta", "ne"], "bb": ["sch", "ung", "öt", "kei", "mi"]}


def test_held_out_accuracy(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.randint(3, 80))), lang)
            for i in range(300) for lang in [rng.choice(["aa", "bb"])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs.where("doc_id < 200"))
    assert set(profiles) == {"aa", "bb"} and all(len(p) <= language.RANKS for p in profiles.values())
    got = language.identify(docs.where("doc_id >= 200"), profiles).collect()
    assert np.mean([r.row.lang == r.out.lang for r in got]) > 0.98
    assert all(0 <= r.out.score <= 1 for r in got)


def test_counts_do_not_depend_on_steps(monkeypatch):
    codes = language.Characters()("Aba  ébab,12 aba! ba" * 9)
    whole = [x.tolist() for x in language.ngram_counts(codes)]
    monkeypatch.setattr(language, "CHARACTERS_PER_STEP", 17)
    assert [x.tolist() for x in language.ngram_counts(codes)] == whole


def test_odd_documents(odd_docs, no_docs):
    profiles = language.learn_profiles(odd_docs)
    out = language.identify(odd_docs, profiles).collect()
    assert len(out) == odd_docs.count()
    for r in out:
        assert (r.out.lang == "und") == (not any(c.isalpha() for c in r.row.text or ""))
    assert language.learn_profiles(no_docs) == {}
    assert {r.out.lang for r in language.identify(odd_docs, {}).collect()} == {"und"}
    assert language.identify(no_docs, profiles).count() == 0
