"""Exact nearest neighbours of binary codes by incremental multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.session import stage_parquet

BITS = 64
QUERIES_PER_BLOCK = 20_000
SHARD_ROWS = 200_000
CANDIDATES_PER_STEP = 2_000_000


def sign_code(vector: Column) -> Column:
    """A vector's first 64 signs as a code: bit i is 1 where element i is above 0.

    Null for a null or empty vector; null elements and missing ones give 0."""
    bits = F.transform(F.slice(vector, 1, BITS), lambda x, i: F.when(
        x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return F.when(F.size(vector) > 0, F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)))


class Index:
    """Codes cut into segments, with the rows of each segment sorted by its value."""

    def __init__(self, codes: np.ndarray, keys: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.codes, self.keys = codes[order], keys[order]
        # Segments of about log2(rows) bits hold about one row for each value.
        self.parts = int(np.clip(round(BITS / max(1, np.log2(len(codes) + 1))), 2, 8))
        self.edges = np.linspace(0, BITS, self.parts + 1).astype(int)
        values = [self._segment(self.codes, s) for s in range(self.parts)]
        self.rows = [np.argsort(v, kind="stable") for v in values]
        self.values = [v[r] for v, r in zip(values, self.rows)]

    def _segment(self, codes: np.ndarray, s: int) -> np.ndarray:
        low, high = self.edges[s], self.edges[s + 1]
        return codes >> np.uint64(low) & np.uint64((1 << int(high - low)) - 1)

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, distance) of each query's k nearest codes, ties by smallest key.

        All rows that differ from the query by at most r bits in some segment have been compared
        after step r. Any other row differs by r + 1 in every segment, so a query is finished
        when its kth distance is less than parts * (r + 1)."""
        k = min(k, len(self.codes))
        best = np.full((len(queries), k), np.iinfo(np.int64).max)
        active, radius = np.arange(len(queries)), 0
        while len(active) and k:
            for s in range(self.parts):
                width = int(self.edges[s + 1] - self.edges[s])
                own = self._segment(queries[active], s)
                for bits in combinations(range(width), radius) if radius <= width else ():
                    value = own ^ np.uint64(sum(1 << b for b in bits))
                    low, high = (np.searchsorted(self.values[s], value, side=e) for e in ("left", "right"))
                    self._compare(queries, active, s, low, high, best)
            covered = (best[:, -1] >> 32) < self.parts * (radius + 1)
            active = active[~covered[active]]
            radius += 1
        at = np.repeat(np.arange(len(queries)), k)
        return at, best.ravel() & 0xFFFFFFFF, best.ravel() >> 32

    def _compare(self, queries, active, s, low, high, best) -> None:
        """Merge the rows low to high of a segment into each active query's best."""
        while (left := high > low).any():
            # A few rows of every query at a time, so that a value that many rows share fits in memory.
            step = max(1, CANDIDATES_PER_STEP // int(left.sum()))
            spots, take = np.flatnonzero(left), np.minimum(high - low, step)[left]
            width = int(take.max())
            place = low[spots][:, None] + np.arange(width)
            rows = self.rows[s][np.minimum(place, len(self.codes) - 1)]
            mine = active[spots]
            away = np.bitwise_count(self.codes[rows] ^ queries[mine][:, None]).astype(np.int64) << 32 | rows
            away[np.arange(width) >= take[:, None]] = np.iinfo(np.int64).max
            useful = (away < best[mine, -1][:, None]).any(axis=1)
            every = np.sort(np.concatenate([best[mine[useful]], away[useful]], axis=1), axis=1)
            again = np.concatenate([np.zeros((len(every), 1), bool), every[:, 1:] == every[:, :-1]], axis=1)
            every[again] = np.iinfo(np.int64).max
            best[mine[useful]] = np.sort(every, axis=1)[:, :best.shape[1]]
            low = low + step


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows nearest to every query by Hamming distance, ties by smallest key.

    Both tables have integer ``key`` and ``code``. Returns (query, rank, neighbour, distance); a
    row is its own neighbour, and fewer rows than ``k`` give fewer neighbours. Rows without key or
    code are left out. Repeated rows count as one.

    Rows are dealt into shards, and each shard is indexed by one task. Queries are broadcast in
    blocks of QUERIES_PER_BLOCK, so neither side is held whole. Each shard returns its ``k``
    nearest for every query, from which the nearest of all are ranked."""
    spark = rows.sparkSession
    known = stage_parquet(rows.select("key", "code").dropna().distinct(), "codes")
    asked = stage_parquet(queries.select("key", "code").dropna().distinct(), "code-queries")
    blocks = -(-asked.count() // QUERIES_PER_BLOCK) or 1
    shards = known.repartition(-(-known.count() // SHARD_ROWS) or 1, "key")
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("key", "code"), F.lit(blocks)) == block).toPandas()
        shared = spark.sparkContext.broadcast((own["key"].to_numpy(np.int64), own["code"].to_numpy(np.int64).view(np.uint64)))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            table = [(b.column("key").to_numpy(), b.column("code").to_numpy()) for b in batches]
            names, codes = shared.value
            if table and len(names):
                keys, own = (np.concatenate(c) for c in zip(*table))
                index = Index(own.view(np.uint64), keys)
                for s in range(0, len(names), 1_000):
                    at, row, away = index.search(codes[s:s + 1_000], k)
                    yield pa.RecordBatch.from_pydict({"query": names[s:s + 1_000][at], "neighbour": index.keys[row], "distance": away})

        part = shards.mapInArrow(run, "query long, neighbour long, distance long")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query").orderBy("distance", "neighbour")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query", "rank", "neighbour", "distance")
