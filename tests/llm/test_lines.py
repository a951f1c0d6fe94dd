"""Repeated lines against a comparison of all pairs of lines."""

from __future__ import annotations

import random

from lakestrata.llm import lines


def shingles(line):
    return {line[i:i + 8] for i in range(max(1, len(line) - 7))}


def plain(rows):
    """First line of each group, by (key, number)."""
    found = sorted((k, n, line.strip()) for k, t in rows for n, line in enumerate((t or "").split("\n")) if line.strip())
    sets = [shingles(line) for *_, line in found]
    group = list(range(len(found)))
    for i in range(len(found)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {found[i][:2]: found[g][:2] for i, g in enumerate(group) if i != g}


def test_lines(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(500)]
    base = [rng.choices(words, k=rng.randint(6, 40)) for _ in range(60)]
    made = [" ".join(b) for b in base]
    for b in base[:30]:
        changed = list(b)
        changed[rng.randrange(len(b))] = "other"
        made += [" ".join(changed), "  " + " ".join(b) + "\t"]
    made += ["", " ", "x", "x", "é è"]
    rng.shuffle(made)
    rows = [(i, "\n".join(made[i * 5:i * 5 + 5])) for i in range(len(made) // 5 + 1)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {(r.doc_id, r.n): (r.first_key, r.first_n) for r in lines.repeated_lines(docs).collect()}
    assert got == plain(rows)
    for r in lines.drop_repeated_lines(docs).collect():
        text = dict(rows)[r.doc_id]
        kept = [x for n, x in enumerate((text or "").split("\n")) if (r.doc_id, n) not in got]
        assert r.text == (None if text is None else "\n".join(kept))


def repeats(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    return {(r.doc_id, r.n): (r.first_key, r.first_n) for r in lines.repeated_lines(docs).collect()}


def test_whole_lines_count(spark):
    # Made up for the test: links, log lines and unspaced text that differ after their first characters.
    texts = ["https://example.org/shop/red-shoes", "https://news.test/2024/05/flood", "order_id=1000001",
             "order_id=9999999", "今日は天気がいいので公園へ行きます", "今日は天気がいいので家で本を読みました",
             "\U0001f600" * 5 + "abcdefgh", "\U0001f600" * 5 + "hgfedcba",
             "https://example.org/shop/summer/collection/shoes/red-leather-sandals?size=41",
             "https://example.org/shop/summer/collection/shoes/red-leather-sandals?size=42"]
    assert repeats(spark, texts) == plain(list(enumerate(texts))) == {(9, 0): (8, 0)}


def test_partners_among_many_lines_with_a_common_passage(spark):
    common, texts = "abcdefghijklmnopqrstuvwxyz0123456789-+", []
    for i in range(400):
        own = "".join(chr(0x4E00 + 3 * i + j) for j in range(3))
        texts += [common + own + "xx", common + own + "yy"]
    # Partners share 34 of 38 shingles, other lines 31 of 41.
    assert repeats(spark, texts) == {(i, 0): (i - 1, 0) for i in range(1, 800, 2)}


def test_rare_runs_are_kept_once_for_all_sizes(spark):
    common, rng = "abcdefghijklmnopqrstuvwxyz0123456789-+" * 3, random.Random(2)
    texts = [common[:rng.randint(60, 114)] + f"{i % 40:08}" for i in range(200)]
    found = lines._lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text")
    rows = lines._rare_runs(found, found.select("hash").distinct()).collect()
    assert rows and len(rows) == len({(r.hash, r.run) for r in rows})
    assert all(r.at <= r.size / 5 + 1 for r in rows)


def test_texts_are_gathered_once(spark, monkeypatch):
    staged, stage = [], lines.stage_parquet
    monkeypatch.setattr(lines, "stage_parquet", lambda df, label: staged.append(label) or stage(df, label))
    common = "abcdefghijklmnopqrstuvwxyz0123456789-+" * 3
    texts = [common + f"{i:04}" for i in range(40)]
    assert repeats(spark, texts) == {(i, 0): (0, 0) for i in range(1, 40)}
    # The lines share crowded buckets, so pairs are compared twice.
    assert staged.count("line-links") == 2 and staged.count("line-texts") == 1


def test_short_lines_meet_in_a_bucket(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(1_500):
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=16))
        texts += [line, line + rng.choice("0123456789") + rng.choice("0123456789")]
    # 9 of 11 shingles are shared; the odds of meeting are 99.8 %.
    assert len(repeats(spark, texts)) >= 0.99 * 1_500


def test_odd_documents(odd_docs, no_docs):
    assert lines.drop_repeated_lines(odd_docs).count() == odd_docs.count()
    assert lines.repeated_lines(no_docs).count() == 0
