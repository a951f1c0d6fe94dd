"""Exact repeated passages, found with a suffix array that Spark partitions.

A window is any run of ``length`` bytes within a text; a repeated one starts anywhere else too.
Sorting a suffix for every byte would move many times the corpus, so the array is sparse. Each
window is represented by the smallest hashed 8-byte gram among its first GAP places (its anchor),
which depends on the window's own bytes only: equal windows have equal anchors. Windows that share
an anchor are consecutive, and one suffix stands for all of them.

1. Sampled splitters range-partition the suffixes by their leading token, a hash of the bytes that
   every window of the anchor holds. Each bucket is sorted by multikey quicksort, and neighbours
   are compared: suffixes alone in their group hold no repeats, and suffixes whose whole stretch
   is repeated hold nothing else.
2. Only where a repeated passage begins or ends is the outcome mixed. There, every window is hashed
   on its own and compared in the same way, with one suffix for each stretch already known to be
   repeated. A group that lies on a bucket's boundary is always carried to this step, which
   compares it with what the neighbouring buckets hold.

Hashes have 64 bits. Unequal texts are taken for equal with odds of about 1 in 2**64 for each pair
compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.batches import pieces
from lakestrata.session import stage_parquet

GAP = 128                # places among which an anchor is chosen; a power of two
PART_BYTES = 4_000_000   # longer texts are examined in overlapping parts of about this size
SAMPLED_TEXTS = 2_000    # texts from which splitters are taken; they only balance the buckets
SAMPLED_BYTES = 50_000
BUCKET_BYTES = 64_000_000   # text whose suffixes one task sorts

WHOLE, MIXED, KNOWN = 0, 1, 2   # what a mark says about its windows
# ``route`` is the bucket that compares the windows of an anchor; -1 deals them by their own hashes.
MARK = np.dtype([("start", "<i4"), ("count", "<i4"), ("kind", "<i4"), ("route", "<i4")])

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class Hasher:
    """Hashes of any stretches of a byte array, from running sums of a polynomial modulo 2**64."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def load(self, data: np.ndarray) -> Hasher:
        if len(self.up) <= len(data):
            n = len(data) + 1
            self.up, self.down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, b, np.uint64)]))
                                  for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self.up[:len(data)], out=self.sums[1:])
        return self

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.down[start])


def _parts(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, row, offset in the text, end) of texts of at least ``length`` bytes, joined up to
    about PART_BYTES; long texts come in parts that overlap by ``length`` - 1 bytes."""
    held: list[tuple[bytes, int, int]] = []
    size = 0
    for row, text in enumerate(texts):
        for at in range(0, max(0, len(text) - length + 1), PART_BYTES):
            part = text[at:at + PART_BYTES + length - 1]
            held.append((part, row, at))
            size += len(part)
            if size >= PART_BYTES:
                yield _join(held)
                held, size = [], 0
    if held:
        yield _join(held)


def _join(held: list[tuple[bytes, int, int]]):
    return (np.frombuffer(b"".join(p for p, *_ in held), np.uint8), np.array([r for _, r, _ in held]),
            np.array([a for *_, a in held]), np.cumsum([len(p) for p, *_ in held]))


def suffixes(data: np.ndarray, ends: np.ndarray, length: int, hasher: Hasher):
    """(part, first window, windows, leading token, whole stretch) of every anchor."""
    grams = np.zeros(len(data) + GAP, np.uint64)
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    for s in range(8):
        own = padded[s:s + (len(data) - s + 7) // 8 * 8].view("<u8")
        grams[s:len(data):8] = own[:len(grams[s:len(data):8])]
    low = _mixed(grams) >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while reach < GAP:
        low[:-reach] = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    anchor = (low[:len(data)] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.concatenate([[0], ends[:-1]])
    valid = np.zeros(len(data) + 1, np.int8)
    valid[begins] += 1
    valid[ends - length + 1] -= 1
    place = np.flatnonzero(np.cumsum(valid[:-1], dtype=np.int8))
    anchor = anchor[place]
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    count = np.diff(np.append(first, len(place)))
    start, anchor = place[first], anchor[first]
    hasher.load(data)
    lead = hasher(anchor, anchor + length - GAP + 1)
    shape = ((anchor - start) * GAP + count).astype(np.uint64)
    stretch = _mixed(hasher(start, start + count + length - 1) + shape)
    return np.searchsorted(ends, start, side="right"), start, count, lead, stretch


def multikey_order(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Multikey quicksort: sort by the first token, then only equal ones by the next."""
    order = np.argsort(first, kind="quicksort")
    token = first[order]
    same = token[1:] == token[:-1]
    tied = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False))
    group = order[tied]
    order[tied] = group[np.lexsort((second[group], first[group]))]
    return order


def _pack(*columns: np.ndarray) -> bytes:
    """Numbers with their bytes transposed, so that leading zero bytes compress away."""
    return b"".join(np.ascontiguousarray(c.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()
                    for c in columns)


def _unpack(packed: bytes, columns: int) -> list[np.ndarray]:
    data = np.frombuffer(packed, np.uint8).reshape(columns, 8, -1)
    return [np.ascontiguousarray(c.T).view("<i8").ravel() for c in data]


def _by_bucket(bucket: np.ndarray, hashes: list[np.ndarray], numbers: list[np.ndarray]) -> pa.RecordBatch:
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    groups = [g for g in np.split(order, cuts) if len(g)]
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array([int(bucket[g[0]]) for g in groups], pa.int32()),
        "hashes": pa.array([b"".join(h[g].tobytes() for h in hashes) for g in groups], pa.binary()),
        "numbers": pa.array([_pack(*[n[g] for n in numbers]) for g in groups], pa.binary())})


PACKED = "bucket int, hashes binary, numbers binary"
MARKED = "id long, tag short, open boolean, marks binary"


def _whole_bucket(batches: Iterator[pa.RecordBatch], hashes: int, numbers: int):
    found = [(np.frombuffer(h, "<u8").reshape(hashes, -1), np.array(_unpack(n, numbers)))
             for b in batches for h, n in zip(b.column("hashes").to_pylist(), b.column("numbers").to_pylist())]
    if not found:
        return None
    return np.concatenate([h for h, _ in found], axis=1), np.concatenate([n for _, n in found], axis=1)


def _by_document(ids: np.ndarray, tags: np.ndarray, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = np.lexsort((marks["start"], tags, ids))
    ids, tags, marks = ids[order], tags[order], marks[order]
    first = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])]))
    edges = [*first.tolist(), len(ids)]
    for s in range(0, len(first), 10_000):
        own = edges[s:s + 10_001]
        yield pa.RecordBatch.from_pydict({
            "id": pa.array(ids[own[:-1]], pa.int64()), "tag": pa.array(tags[own[:-1]], pa.int16()),
            "open": pa.array([bool((marks["kind"][a:b] != WHOLE).any()) for a, b in zip(own, own[1:])]),
            "marks": pa.array([marks[a:b].tobytes() for a, b in zip(own, own[1:])], pa.binary())})


def _marks(start: np.ndarray, count, kind, route=-1) -> np.ndarray:
    out = np.empty(len(start), MARK)
    out["start"], out["count"], out["kind"], out["route"] = start, count, kind, route
    return out


def _identified(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every row gets an id and a tag, two hashes of its key and text with about 80 bits in all. Rows that share
    a key, null included, so have names of their own; equal rows share one, and their result."""
    content: Column = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    return docs.select(F.xxhash64(F.col(key), content).alias("id"),
                       (F.hash(content) % 30_000).cast("short").alias("tag"),
                       F.col(key).alias("key"), content.alias("text"))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        for piece in pieces(batch):
            yield piece, piece.column("text").to_pylist()


def _splitters(docs: DataFrame, count: int, length: int, buckets: int) -> np.ndarray:
    """Leading tokens that cut the suffixes of sampled texts into equal ranges. Of a long text the sample
    takes a stretch of SAMPLED_BYTES."""
    hasher, tokens = Hasher(), [np.zeros(0, np.uint64)]
    rate = F.xxhash64("id", "tag") % F.lit(max(1, count // SAMPLED_TEXTS)) == 0
    spare = F.greatest(F.length("text") - SAMPLED_BYTES, F.lit(0))
    stretch = F.col("text").substr((F.pmod("id", spare + 1) + 1).cast("int"), F.lit(SAMPLED_BYTES))
    sample = docs.where(rate).select(stretch.alias("text")).limit(2 * SAMPLED_TEXTS)
    for data, _, _, ends in _parts([bytes(r.text) for r in sample.toLocalIterator()], length):
        tokens.append(suffixes(data, ends, length, hasher)[3])
    every = np.sort(np.concatenate(tokens))
    at = np.arange(1, buckets) * len(every) // buckets
    return every[at] if len(every) else np.zeros(0, np.uint64)


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """(id, tag, marks): where repeated windows start, for the rows of ``_identified``.

    A document's marks may come in several binaries; KNOWN and MIXED marks are none of the
    result and are to be ignored."""
    spark = docs.sparkSession
    count, size = docs.agg(F.count(F.lit(1)), F.sum(F.length("text"))).first()
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(size or 0) // BUCKET_BYTES))
    splitters = spark.sparkContext.broadcast(_splitters(docs, count, length, buckets))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, split = Hasher(), splitters.value
        for piece, texts in _texts(batches):
            ids, tags = (piece.column(c).to_numpy() for c in ("id", "tag"))
            for data, rows, offsets, ends in _parts(texts, length):
                part, start, count, lead, stretch = suffixes(data, ends, length, hasher)
                row, begins = rows[part], np.concatenate([[0], ends[:-1]])
                place = start - begins[part] + offsets[part]
                # A token on several splitters is spread over all their buckets.
                low, high = (np.searchsorted(split, lead, side=s) for s in ("left", "right"))
                spread = _mixed((ids[row] + place).astype(np.uint64)) >> np.uint64(33)
                bucket = low + spread.astype(np.int64) % (high - low + 1)
                yield _by_bucket(bucket, [lead, stretch], [ids[row], tags[row], place, count])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _whole_bucket(batches, 2, 4)
        if found is None:
            return
        (lead, stretch), numbers = found
        order = multikey_order(lead, stretch)
        lead, stretch = lead[order], stretch[order]
        new_lead = np.concatenate([[True], lead[1:] != lead[:-1]])
        new = new_lead | np.concatenate([[True], stretch[1:] != stretch[:-1]])
        group, same = np.cumsum(new_lead) - 1, np.cumsum(new) - 1
        single = np.bincount(same)[same] == 1
        boundary = np.isin(lead, splitters.value)
        mixed = single & (boundary | (np.bincount(group)[group] > 1))
        near_mixed = np.bincount(group, weights=mixed)[group] > 0
        kinds = np.select([~single, mixed], [WHOLE, MIXED], -1)
        known = np.flatnonzero(new & ~single & (near_mixed | boundary))
        keep = np.concatenate([np.flatnonzero(kinds >= 0), known])
        kinds = np.concatenate([kinds[kinds >= 0], np.full(len(known), KNOWN)])
        ids, tags, place, count = numbers[:, order[keep]]
        # Equal windows have equal leading tokens, so the token's own bucket can compare them. A
        # token on a boundary has several.
        route = np.where(boundary, -1, np.searchsorted(splitters.value, lead))[keep]
        if len(keep):
            yield from _by_document(ids, tags, _marks(place, count, kinds, route))

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for piece, texts in _texts(batches):
            ids, tags = (piece.column(c).to_numpy() for c in ("id", "tag"))
            marks = [np.frombuffer(b"".join(m), MARK) for m in piece.column("marks").to_pylist()]
            marks = [m[m["kind"] != WHOLE] for m in marks]
            for data, rows, offsets, ends in _parts(texts, length):
                hasher.load(data)
                windows, owners, places, routes = [], [], [], []
                for row, offset, begin, end in zip(rows, offsets, np.concatenate([[0], ends[:-1]]), ends):
                    own = marks[row]
                    own = own[(own["start"] >= offset) & (own["start"] - offset + begin <= end - length)]
                    step = np.arange(own["count"].sum()) - np.repeat(np.cumsum(own["count"]) - own["count"], own["count"])
                    place = np.repeat(own["start"], own["count"]) + step
                    windows.append(place - offset + begin)
                    places.append(place)
                    routes.append(np.repeat(own["route"], own["count"]))
                    owners.append(np.full(len(place), row))
                at, place, row, route = (np.concatenate(x).astype(np.int64) for x in (windows, places, owners, routes))
                if len(at):
                    # Windows that are repeated within this part are settled here: each is sent
                    # once, so that no window of a common passage fills a bucket.
                    key = hasher(at, at + length)
                    _, first, inverse, many = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
                    again = many[inverse] > 1
                    send = np.zeros(len(key), bool)
                    send[first] = True
                    bucket = np.where(route < 0, (key >> np.uint64(33)).astype(np.int64) % buckets, route)
                    yield _by_bucket(bucket[send | again], [np.where(send, key, 0)[send | again]],
                                     [x[send | again] for x in (ids[row], tags[row], place, again)])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _whole_bucket(batches, 1, 4)
        if found is None:
            return
        (key,), (ids, tags, place, again) = found
        order = np.argsort(key, kind="quicksort")
        same = (key[order][1:] == key[order][:-1]) & (key[order][1:] != 0)
        repeated = again == 1
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        if repeated.any():
            yield from _by_document(ids[repeated], tags[repeated], _marks(place[repeated], 1, WHOLE))

    def in_buckets(rows: DataFrame, fn: Callable) -> DataFrame:
        return rows.repartitionById(buckets, F.col("bucket")).mapInArrow(fn, MARKED)

    def by_document(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id", "tag").agg(F.bool_or("open").alias("open"),
                                             F.collect_list("marks").alias("marks"))

    text = docs.select("id", "tag", "text")
    marks = stage_parquet(by_document(in_buckets(text.mapInArrow(cut, PACKED), compare)), "repeats")
    # Only documents with a mixed suffix, or with one that others are compared with.
    windows = text.join(marks.where("open"), ["id", "tag"]).mapInArrow(hash_windows, PACKED)
    every = marks.select("id", "tag", "open", F.explode("marks").alias("marks")).unionByName(
        in_buckets(windows, match))
    return by_document(every).drop("open")


def repeated_passages(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each text without its repeated passages.

    Every byte of a window of ``length`` bytes that also starts anywhere else, in the same text or
    another, is removed; overlaps count, and all windows are judged on the input. Returns (key,
    n_bytes, n_removed, spans, kept_sha256): ``spans`` lists where removed runs begin and end, in
    turn, and the hash is of the remaining bytes. Null and empty texts have no bytes. Keys are
    integers; rows with equal or null keys are judged as separate texts."""
    rows = _identified(docs, key, text)
    found = repeated_windows(rows, length)
    kind = docs.schema[key].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in _texts(batches):
            spans, digests = [], []
            for content, marks in zip(texts, piece.column("marks").to_pylist()):
                own = np.frombuffer(b"".join(marks or ()), MARK)
                own = np.sort(own[own["kind"] == WHOLE], order="start")
                starts = own["start"].astype(np.int64)
                ends = np.maximum.accumulate(starts + own["count"] + length - 1)
                new = np.concatenate([[True], starts[1:] > ends[:-1]]) if len(own) else np.zeros(0, bool)
                cuts = np.stack([starts[new], ends[np.append(new[1:], True)] if len(own) else ends], axis=1).ravel()
                digest = hashlib.sha256()
                for a, b in zip([0, *cuts[1::2]], [*cuts[::2], len(content)]):
                    digest.update(memoryview(content)[a:b])
                spans.append(cuts)
                digests.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [piece.column("key"), pa.array(list(map(len, texts)), pa.int64()),
                 pa.array([int((c[1::2] - c[::2]).sum()) for c in spans], pa.int64()),
                 pa.array(spans, pa.list_(pa.int64())), pa.array(digests)],
                names=[key, "n_bytes", "n_removed", "spans", "kept_sha256"])

    return rows.join(found, ["id", "tag"], "left").select("key", "text", "marks").mapInArrow(
        remove, f"`{key}` {kind}, n_bytes long, n_removed long, spans array<long>, kept_sha256 string")
