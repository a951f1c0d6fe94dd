"""Made-up documents with the oddities that every corpus operator has to take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, row string, out int, key int, place int"


def rows(n: int = 60, seed: int = 3) -> list[tuple]:
    """Random texts, then null, empty, blank, repeated, very long and non-ASCII ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(n)]
    texts += [None, "", " \t\n ", texts[0], texts[0].upper(), "É è　x  y\r\n\n z", "a",
              "\n" + texts[1] + " ", " ".join(rng.choices(vocabulary, k=30_000)), "aa " * 3_000, "🙂\0b"]
    out = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", "x", i, None, 1) for i, t in enumerate(texts)]
    return [*out, out[2], (None, texts[3], None, None, None, None, None, None)]


def frame(spark, some: list[tuple] | None = None):
    return spark.createDataFrame(rows() if some is None else some, SCHEMA)
