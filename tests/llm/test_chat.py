"""Conversation snapshots: only maximal ones are rendered."""

from __future__ import annotations

import pytest

from lakestrata.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, lines string, part int"


def made_up():
    """Made-up chat turns: snapshots, equal conversations, nulls, repeats and long ones."""
    talk = [("system", "be kind"), ("user", "hi"), ("assistant", "hello"), ("user", None), (None, "?"), ("user", "")]
    talks = {1: talk[:2], 2: talk[:3], 3: talk, 4: talk, 5: talk[:3] + [("user", "bye")], 6: talk[1:3], 7: talk[:1],
             8: [("user", str(i)) for i in range(40)], 9: [("user", str(i)) for i in range(31)],
             10: talk[:3] + [("user", "")]}
    return talks


@pytest.mark.parametrize("size", [4, 512])
def test_snapshots(spark, monkeypatch, size):
    monkeypatch.setattr(chat, "TURNS_PER_PART", size)
    talks = made_up()
    rows = [(c, i, r, t, "x", 1) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    df = spark.createDataFrame([*rows, rows[0], (None, 1, "user", "x", None, None), (1, None, "user", "x", None, None)], SCHEMA)
    kept = {c for c, t in talks.items() if not any(
        o != c and other[:len(t)] == t and (len(other) > len(t) or o < c) for o, other in talks.items())}
    got = {}
    for r in chat.format_chats(df.repartition(5)).orderBy("conv_id", "part").collect():
        got[r.conv_id] = got.get(r.conv_id, "") + r.text
    assert got == {c: "".join(f"<|{r or 'unknown'}|>\n{t or ''}\n" for r, t in talks[c]) for c in kept}
    assert chat.format_chats(df.limit(0)).count() == 0
