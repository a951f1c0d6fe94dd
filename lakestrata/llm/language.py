"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.llm.batches import annotate, pieces

RANKS = 300            # n-grams in a profile
LONGEST = 3            # characters in an n-gram
UNKNOWN = "und"
CHARACTERS_PER_STEP = 1_000_000


class Characters:
    """Texts as numbers: lower-case letters by code point, 0 for each run of anything else."""

    def __init__(self):
        self.letter = np.fromiter(map(str.isalpha, map(chr, range(sys.maxunicode + 1))), bool)

    def __call__(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
        codes = np.concatenate([[0], np.where(self.letter[codes], codes, 0), [0]])
        return codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])].astype(np.int64)


def ngram_counts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of 1 to LONGEST characters, packed into 21 bits each, with counts."""
    found, counts = [], []
    for at in range(0, len(codes), CHARACTERS_PER_STEP):
        part = codes[at:at + CHARACTERS_PER_STEP + LONGEST - 1]
        own = min(CHARACTERS_PER_STEP, len(codes) - at)
        grams, packed = [part[:own][part[:own] != 0]], part
        for _ in range(1, LONGEST):
            packed = packed[:-1] << 21 | part[len(part) - len(packed) + 1:]
            grams.append(packed[:own])
        g, c = np.unique(np.concatenate(grams), return_counts=True)
        found.append(g)
        counts.append(c)
    if len(found) == 1:
        return found[0], counts[0]
    every, at = np.unique(np.concatenate(found), return_inverse=True)
    return every, np.bincount(at, weights=np.concatenate(counts)).astype(np.int64)


def learn_profiles(docs: DataFrame, lang: str = "lang", text: str = "text") -> dict[str, np.ndarray]:
    """The RANKS most frequent n-grams of each language, over all rows with a language.

    N-grams are counted in every batch and summed by Spark; only the profiles themselves, RANKS
    numbers a language, reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = Characters()
        for batch in batches:
            for piece in pieces(batch):
                own: dict[str, list] = {}
                for name, t in zip(piece.column("lang").to_pylist(), piece.column("text").to_pylist()):
                    own.setdefault(name, []).append(t.decode(errors="replace"))
                for name, texts in own.items():
                    grams, n = ngram_counts(read("\n".join(texts)))
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(grams)), "gram": grams, "n": n})

    counted = (docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
               .select(F.col(lang).alias("lang"), F.col(text).cast("binary").alias("text"))
               .mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counted.withColumn("rank", rank).where(F.col("rank") <= RANKS).orderBy("lang", "rank").collect()
    profiles: dict[str, list] = {}
    for r in top:
        profiles.setdefault(r.lang, []).append(r.gram)
    return {name: np.array(grams) for name, grams in profiles.items()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``row`` (the input columns) and ``out``: lang and score for every whole text.

    The text's most frequent n-grams are compared with each profile: every one adds the
    difference of its ranks, or RANKS if the profile lacks it. The language with the smallest sum
    wins, the first by name among equals. ``score`` is 1 for a text ranked exactly like its
    profile and 0 for one that shares nothing with it. A null text, one without letters, or any
    text when there are no profiles is ``und`` with score 0."""
    names = sorted(profiles)
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def make():
        read = Characters()
        grams = np.unique(np.concatenate([np.array([-1]), *shared.value.values()]))
        ranks = np.full((len(grams), len(names)), -1)
        for i, name in enumerate(names):
            ranks[np.searchsorted(grams, shared.value[name]), i] = np.arange(len(shared.value[name]))

        def one(content: bytes | None):
            codes = read(content.decode(errors="replace")) if content else np.zeros(0, np.int64)
            if not codes.any() or not names:
                return UNKNOWN, 0.0
            own, counts = ngram_counts(codes)
            top = own[np.lexsort((own, -counts))[:RANKS]]
            at = np.minimum(np.searchsorted(grams, top), len(grams) - 1)
            known = np.where((grams[at] == top)[:, None], ranks[at], -1)
            away = np.where(known < 0, RANKS, np.abs(known - np.arange(len(top))[:, None])).sum(axis=0)
            best = int(away.argmin())
            return names[best], 1 - float(away[best]) / (RANKS * len(top))

        def run(texts: list) -> dict:
            found = [one(t) for t in texts]
            return {"lang": [n for n, _ in found], "score": [s for _, s in found]}

        return run

    return annotate(docs, text, make, "lang string, score double")
