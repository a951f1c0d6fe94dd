"""Benchmark decontamination: find passages of benchmark items in documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.batches import annotate

# Bytes of benchmark text that are broadcast at a time.
BLOCK_BYTES = 16_000_000
# Places compared at a time within a task.
PLACES_PER_STEP = 200_000

# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32
              for c in range(128)) + bytes(range(128, 256))


def words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and non-ASCII characters, A-Z lower-cased."""
    return (text or b"").translate(_FOLD).split()


class Windows:
    """All windows of a block of benchmark items, found through their rarest word.

    ``rarity`` counts the words of the documents. A window can only occur where its rarest
    word does, so this one prefix of the window in rarity order is joined with the document;
    the word's place in the window bounds where it can begin, and all its words are compared."""

    def __init__(self, items: list[tuple], size: int, rarity: dict[bytes, int]):
        self.ids: dict[bytes, int] = {}
        texts: list[tuple[int, ...]] = []
        self.owners: list[list[int]] = []
        known: dict[tuple[int, ...], int] = {}
        self.items = [item for item, _ in items]
        for n, (_, text) in enumerate(items):
            own = [self.ids.setdefault(w, len(self.ids) + 1) for w in words(text)]
            for s in range(max(1, len(own) - size + 1) if own else 0):
                window = tuple(own[s:s + size])
                at = known.setdefault(window, len(known))
                if at == len(texts):
                    texts.append(window)
                    self.owners.append([])
                if not self.owners[at] or self.owners[at][-1] != n:
                    self.owners[at].append(n)
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.words = np.zeros((len(texts), size), np.int64)
        for i, t in enumerate(texts):
            self.words[i, :len(t)] = t
        counts = np.zeros(len(self.ids) + 1, np.int64)
        for word, i in self.ids.items():
            counts[i] = rarity.get(word, 0)
        order = np.where(self.words > 0, counts[self.words], np.iinfo(np.int64).max)
        self.places = order.argmin(axis=1) if len(texts) else np.zeros(0, np.int64)
        rare = self.words[np.arange(len(texts)), self.places]
        self.by_word = np.argsort(rare, kind="stable")
        self.first = np.searchsorted(rare[self.by_word], np.arange(len(self.ids) + 2))

    def search(self, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(begin, window) of all occurrences in a document given as word ids, 0 for others."""
        starts, found = [], []
        many = self.first[doc + 1] - self.first[doc]
        many[doc == 0] = 0
        spots = np.flatnonzero(many)
        ends = np.cumsum(many[spots])
        total = int(ends[-1]) if len(ends) else 0
        for low in range(0, total, PLACES_PER_STEP):
            pair = np.arange(low, min(total, low + PLACES_PER_STEP))
            spot = np.searchsorted(ends, pair, side="right")
            at = spots[spot]
            window = self.by_word[self.first[doc[at]] + pair - (ends[spot] - many[at])]
            begin = at - self.places[window]
            fits = (begin >= 0) & (begin + self.lengths[window] <= len(doc))
            begin, window = begin[fits], window[fits]
            for j in range(self.words.shape[1]):
                inside = j < self.lengths[window]
                same = doc[np.minimum(begin + j, len(doc) - 1)] == self.words[window, j]
                begin, window = begin[same | ~inside], window[same | ~inside]
            starts.append(begin)
            found.append(window)
        if not starts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(starts), np.concatenate(found)


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple]]:
    """The benchmark's items in lists of bounded size, one at a time."""
    rows = benchmark.select(
        F.col(item).cast("string").alias("item"), F.col(text).cast("binary").alias("text"))
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-total // BLOCK_BYTES) or 1
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part) if parts > 1 else rows
        yield sorted(((r.item, bytes(r.text or b"")) for r in own.distinct().collect()),
                     key=lambda i: (i[0] is not None, i[0] or "", i[1]))


def _word_counts(docs: DataFrame, text: str, wanted: set[bytes]) -> dict[bytes, int]:
    """How often each wanted word occurs in all documents."""
    import pyarrow as pa

    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches):
        from collections import Counter

        total: Counter = Counter()
        known = shared.value
        for batch in batches:
            for t in batch.column(0):
                total.update(filter(known.__contains__, words(t.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(total), pa.binary()),
                                          "n": pa.array(list(total.values()), pa.int64())})

    counted = docs.select(F.col(text).cast("binary")).mapInArrow(run, "word binary, n long")
    return {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, size: int = 10, text: str = "text",
                        item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Mark the document words that lie in a ``size``-word window of a benchmark item.

    An item of fewer words, but not none, is one window. Returns ``row`` (the input columns)
    and ``out``: n_words, n_hit (words inside any occurrence), items (ids, sorted as strings,
    of the items with an occurring window) and items_sha256 (of those ids, comma-joined).
    Null and empty texts have no words. Items with a null id count in n_hit but aren't listed,
    and rows that repeat an id are parts of one item.

    The benchmark is broadcast in blocks of at most BLOCK_BYTES of text. Documents pass
    through one search for each block and are never shuffled."""
    context = docs.sparkSession.sparkContext
    found, fields = docs, "n_words long, spans array<long>, items array<string>"
    columns = [F.col(f"`{c}`") for c in docs.columns]
    found = docs.select(F.struct(*columns).alias("row"), F.col(text).alias("text"),
                        F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<long>").alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    for block in _blocks(benchmark, item, item_text):
        vocabulary = {w for _, t in block for w in words(t)}
        shared = context.broadcast(Windows(block, size, _word_counts(docs, text, vocabulary)))

        def make(shared=shared):
            return lambda texts: _search(shared.value, texts)

        marked = annotate(found, "text", make, fields)
        found = marked.select("row.row", "row.text", "out.n_words",
                              F.concat("row.spans", "out.spans").alias("spans"),
                              F.array_union("row.items", "out.items").alias("items"))
    # Spans of one block are disjoint; those of several may overlap, so they are merged here.
    ordered = F.array_sort(F.transform(
        F.sequence(F.lit(0), (F.size("spans") / 2 - 1).cast("int")),
        lambda i: F.struct(F.get("spans", (2 * i).cast("int")).alias("s"),
                           F.get("spans", (2 * i + 1).cast("int")).alias("e"))))
    covered = F.aggregate(
        ordered, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
        lambda a, x: F.struct((a.n + F.greatest(x.e - F.greatest(x.s, a.to), F.lit(0))).alias("n"),
                              F.greatest(a.to, x.e).alias("to"))).n
    items = F.array_sort("items")
    return found.select("row", F.struct(
        "n_words", F.when(F.size("spans") > 0, covered).otherwise(F.lit(0)).alias("n_hit"),
        items.alias("items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256")).alias("out"))


def _search(windows: Windows, texts: list) -> dict:
    out: dict = {"n_words": [], "spans": [], "items": []}
    for text in texts:
        own = words(text)
        doc = np.fromiter(map(windows.ids.get, own, repeat(0)), np.int64, len(own))
        begin, window = windows.search(doc) if len(own) else ([], [])
        out["n_words"].append(len(own))
        if len(begin):
            edge = np.zeros(len(own) + 1, np.int64)
            np.add.at(edge, begin, 1)
            np.add.at(edge, begin + windows.lengths[window], -1)
            hit = np.concatenate([[False], np.cumsum(edge)[:-1] > 0, [False]])
            out["spans"].append(np.flatnonzero(hit[1:] != hit[:-1]))
            own_items = {i for w in np.unique(window) for i in windows.owners[w]}
            out["items"].append(sorted({windows.items[i] for i in own_items} - {None}))
        else:
            out["spans"].append([])
            out["items"].append([])
    return out
