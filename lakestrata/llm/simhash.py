"""Near-duplicate documents by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.batches import annotate
from lakestrata.operators.components import connected_components
from lakestrata.session import stage_parquet

SEED = 42
# Shingles hashed at a time, which bounds memory for very long texts.
SHINGLES_PER_STEP = 50_000
# Most fingerprints in one tree; larger buckets are cut into shards of this size.
SHARD_SIZE = 4_000


def fingerprint(text: bytes | None, width: int) -> int:
    """64-bit SimHash of the ``width``-word shingles of a UTF-8 text, as a signed integer.

    ASCII letters are lower-cased and words are runs without ASCII white space. A text of
    fewer words is one shingle; a null text or one without words has fingerprint 0."""
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    last = max(1, len(words) - width + 1)
    reach = min(width, len(words))
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, last, SHINGLES_PER_STEP):
        end = min(last, at + SHINGLES_PER_STEP)
        hashes = np.array([digest(joined[s:e - 1], SEED) for s, e in
                           zip(starts[at:end], starts[at + reach:end + reach])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, width: int, text: str = "text") -> DataFrame:
    """``row`` (the input columns) and ``out.fingerprint`` for every row."""
    def make():
        return lambda texts: {"fingerprint": [fingerprint(t, width) for t in texts]}

    return annotate(docs, text, make, "fingerprint long")


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns (key, fingerprint as a long, component), one row per input row; ``component`` is
    the smallest key that can be reached over links. Documents without words all have
    fingerprint 0 and are grouped like any others. Rows with a null key get a fingerprint and
    join the component that it belongs to, but never name one; a component that holds only
    null keys is null.

    Every distinct fingerprint is linked once, however many copies share it. The 64 bits are
    cut into ``max_bits + 2`` blocks; two fingerprints within ``max_bits`` agree on two blocks
    at least, so each pair of blocks deals the fingerprints into small buckets. A bucket's
    BK-tree finds the neighbours within the radius and yields a spanning forest, not all pairs.
    """
    prints = stage_parquet(
        fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), width)
        .select("row.key", "out.fingerprint"), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("key").alias("first")).where("first IS NOT NULL")
    found = connected_components(links(distinct, max_bits))
    groups = distinct.join(found, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component"))
    return prints.join(groups, "fingerprint", "left").select(
        F.col("key").alias(key), "fingerprint", "component")


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between ``first`` keys that connect all fingerprints within ``max_bits``."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    dealt = distinct.select("fingerprint", "first", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "bucket"))
    shared = dealt.groupBy("mask", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # A bucket beyond SHARD_SIZE is cut into k shards, and every pair of shards is one unit of
    # work: the first shard's tree is searched with both. Other buckets are a single unit.
    shards = F.ceil(F.col("n") / SHARD_SIZE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("k")).cast("int")
    units = (dealt.join(shared, ["mask", "bucket"]).withColumn("k", shards)
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("k") - 1)))
             .select("mask", "bucket", F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j"), "fingerprint", "first"))
    unit = ["mask", "bucket", "i", "j"]
    grouped = units.repartition(*unit).sortWithinPartitions(*unit)
    key_type = distinct.schema["first"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, keys in _units(batches, unit):
            at, root = tree_links(values, max_bits)
            if len(at):
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(at)), keys.take(pa.array(root))],
                                                 names=["a", "b"])

    return grouped.mapInArrow(run, f"a {key_type}, b {key_type}").distinct()


def _units(batches: Iterator[pa.RecordBatch], unit: list[str]):
    """Fingerprints and keys of one unit at a time from batches sorted by unit."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in unit]
        new = np.ones(len(batch), bool)
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
        starts = np.flatnonzero(new).tolist()
        for s, e in zip(starts, [*starts[1:], len(batch)]):
            name = tuple(c[s] for c in columns)
            if held and name != current:
                yield _joined(held)
                held = []
            held.append(batch.slice(s, e - s))
            current = name
    if held:
        yield _joined(held)


def _joined(held: list[pa.RecordBatch]):
    rows = pa.Table.from_batches(held) if len(held) > 1 else held[0]
    keys = rows.column("first")
    return (rows.column("fingerprint").to_numpy().view(np.uint64),
            keys.combine_chunks() if isinstance(keys, pa.ChunkedArray) else keys)


def tree_links(values: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Spanning links between the positions of ``values`` within ``radius`` bits of each other.

    A BK-tree is built top down: a node's subtrees are keyed by their distance to it. All
    values search it at once; by the triangle inequality a value at distance d from a node
    only follows the edges from d - radius to d + radius."""
    n = len(values)
    if n == 2:
        near = (int(values[0]) ^ int(values[1])).bit_count() <= radius
        return ([1], [0]) if near else ([], [])
    group = np.arange(n)
    todo = [(np.arange(n), np.arange(n))]
    while todo:
        nodes, seekers = todo.pop()
        root, rest = nodes[0], nodes[1:]
        away = np.bitwise_count(values[seekers] ^ values[root])
        for other in np.unique(group[seekers[away <= radius]]):
            if other != group[root]:
                low, high = sorted((other, group[root]))
                group[group == high] = low
        if len(rest):
            below = np.bitwise_count(values[rest] ^ values[root])
            for edge in np.unique(below):
                follow = seekers[np.abs(away.astype(int) - int(edge)) <= radius]
                if len(follow):
                    todo.append((rest[below == edge], follow))
    at = np.flatnonzero(group != np.arange(n))
    return at.tolist(), group[at].tolist()
