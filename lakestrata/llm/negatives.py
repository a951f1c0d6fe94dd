"""Hard negatives for contrastive training, found in blocks of vectors along a Hilbert curve."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.llm.vectors import exact_products, matrix
from lakestrata.session import scratch_path, stage_parquet

BLOCK_ROWS = 512
ROWS_PER_SHARD = 500_000
# Anchors are searched in groups of about this many bytes, which every Python worker holds.
ANCHOR_BYTES = 64_000_000
ANCHORS_AT_ONCE = 2_048
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max

BLOCK = ("shard int, low_label long, high_label long, low array<long>, high array<long>, "
         "keys array<long>, labels array<long>, vectors array<long>")


def hilbert_places(vectors: np.ndarray) -> np.ndarray:
    """Place of every vector's direction on a Hilbert curve through up to 63 dimensions.

    The curve uses as many bits of every dimension as fit into 63 bits. Axes become places by
    Skilling's transform: undo the turns of every bit from the highest down, then Gray-encode."""
    dims = min(vectors.shape[1], 63)
    if not dims:
        return np.zeros(len(vectors), np.int64)
    bits = min(8, 63 // dims)
    length = np.maximum(np.sqrt((vectors.astype(float) ** 2).sum(axis=1, keepdims=True)), 1)
    spread = vectors[:, :dims] / length * np.sqrt(vectors.shape[1]) / 4 + 0.5
    axes = np.clip(spread * (1 << bits), 0, (1 << bits) - 1).astype(np.int64).T
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(dims):
            high = axes[axis] >> bit & 1 == 1
            swap = np.where(high, 0, (axes[0] ^ axes[axis]) & below)
            axes[0] ^= np.where(high, below, swap)
            axes[axis] ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    place = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis ^ turn) >> bit & 1
    return place


def _with_places(rows: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = hilbert_places(matrix(batch.column("vector"), width))
            yield batch.append_column("place", pa.array(place))

    return rows.mapInArrow(run, "key long, label long, vector array<long>, place long")


def store_blocks(rows: DataFrame, width: int) -> str:
    """Write (key, label, vector) as blocks of up to BLOCK_ROWS rows; returns their folder.

    Rows lie in the order of label, curve and key, so a block holds few labels and similar vectors.
    Every block carries a zone map: the smallest and largest label and component of every
    dimension. Repeated rows are stored once. Shards of blocks have folders of their own."""
    shards = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_SHARD))
    order = ["label", "place", "key", "vector"]
    ranged = _with_places(rows, width).repartitionByRange(shards, *order[:3]).sortWithinPartitions(*order)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, last = TaskContext.get().partitionId(), None
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                keys, labels = (part.column(c).to_numpy() for c in ("key", "label"))
                table = np.column_stack([keys, labels, matrix(part.column("vector"), width)])
                before = table[:1] - 1 if last is None else last
                new = (table != np.concatenate([before, table[:-1]])).any(axis=1)
                last, table = table[-1:], table[new]
                if len(table):
                    vectors = table[:, 2:]
                    yield pa.RecordBatch.from_pydict({
                        "shard": pa.array([shard], pa.int32()),
                        "low_label": [table[:, 1].min()], "high_label": [table[:, 1].max()],
                        "low": [vectors.min(axis=0)], "high": [vectors.max(axis=0)],
                        "keys": [table[:, 0]], "labels": [table[:, 1]], "vectors": [vectors.ravel()]})

    folder = scratch_path(rows.sparkSession, "vector-blocks")
    ranged.mapInArrow(pack, BLOCK).write.partitionBy("shard").parquet(folder)
    return folder


@dataclass
class Windows:
    """Anchors with the ranges of scores in which each one looks for rows.

    ``low`` and ``high`` have one row for each anchor and one column for each of its ranges. With
    ``same`` only other rows of the anchor's label count, otherwise only rows of other labels."""
    keys: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool

    def reachable(self, low_label: int, high_label: int, low: np.ndarray, high: np.ndarray,
                  least: np.ndarray) -> np.ndarray:
        """Whether a block with this zone map can hold rows of each range with scores from ``least`` up."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        most, fewest = up @ high + down @ low, up @ low + down @ high
        if self.same:
            fits = (low_label <= self.labels) & (self.labels <= high_label)
        else:
            fits = (low_label < high_label) | (self.labels != low_label)
        return fits[:, None] & (most[:, None] >= least) & (fewest[:, None] <= self.high)


class Best:
    """The ``k`` best rows found for every range of every anchor: highest score, then smallest key."""

    def __init__(self, windows: Windows, k: int):
        self.windows, self.k = windows, k
        self.scores = np.full((*windows.low.shape, k), LOWEST)
        self.keys = np.full((*windows.low.shape, k), HIGHEST)

    def read(self, zone: tuple, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Compare a block with the anchors that can still find something in it."""
        w = self.windows
        useful = w.reachable(*zone, np.maximum(w.low, self.scores[:, :, -1]))
        active = np.flatnonzero(useful.any(axis=1))
        for start in range(0, len(active), ANCHORS_AT_ONCE):
            rows = active[start:start + ANCHORS_AT_ONCE]
            scores = exact_products(w.vectors[rows], vectors)
            own = labels == w.labels[rows][:, None]
            fits = own & (keys != w.keys[rows][:, None]) if w.same else ~own
            for n in range(w.low.shape[1]):
                self._merge(rows, n, np.where(fits & (scores <= w.high[rows, n, None]), scores, LOWEST), keys)

    def _merge(self, rows: np.ndarray, n: int, scores: np.ndarray, keys: np.ndarray) -> None:
        least = np.maximum(self.windows.low[rows, n], self.scores[rows, n, -1])
        better = (scores >= least[:, None]) & (scores > LOWEST)
        many = np.flatnonzero(better.sum(axis=1) > self.k)
        if len(many):
            better[many] &= scores[many] >= np.partition(scores[many], -self.k, axis=1)[:, -self.k, None]
        at, column = np.nonzero(better)
        touched = np.unique(at)
        every = np.concatenate([at, np.repeat(touched, self.k)])
        score = np.concatenate([scores[at, column], self.scores[rows[touched], n].ravel()])
        key = np.concatenate([keys[column], self.keys[rows[touched], n].ravel()])
        order = np.lexsort((key, ~score, every))
        every, score, key = every[order], score[order], key[order]
        rank = np.arange(len(every)) - np.searchsorted(every, every)
        kept = rank < self.k
        self.scores[rows[every[kept]], n, rank[kept]] = score[kept]
        self.keys[rows[every[kept]], n, rank[kept]] = key[kept]


def _zone(row: dict) -> tuple:
    return row["low_label"], row["high_label"], np.array(row["low"]), np.array(row["high"])


def search(blocks: DataFrame, windows: Windows, k: int) -> DataFrame:
    """The ``k`` best rows of every range as (anchor, range, rank, key, score), ``anchor`` being a place
    in ``windows``.

    Zone maps are read first, and only shards with a block that some anchor needs are opened. There,
    every anchor is compared only with blocks that can better what it has found so far."""
    shared = blocks.sparkSession.sparkContext.broadcast(windows)

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if shared.value.reachable(*_zone(row), shared.value.low).any():
                    yield pa.RecordBatch.from_pydict({"shard": pa.array([row["shard"]], pa.int32())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(shared.value, k)
        for batch in batches:
            for n in range(batch.num_rows):
                row = batch.slice(n, 1)
                zone = _zone(row.select(["low_label", "high_label", "low", "high"]).to_pylist()[0])
                keys, labels, flat = (row.column(c).flatten().to_numpy() for c in ("keys", "labels", "vectors"))
                best.read(zone, keys, labels, flat.reshape(len(keys), -1))
        anchor, span, place = np.nonzero(best.scores > LOWEST)
        yield pa.RecordBatch.from_pydict({
            "anchor": anchor, "range": span, "key": best.keys[anchor, span, place],
            "score": best.scores[anchor, span, place]})

    zones = blocks.select("shard", "low_label", "high_label", "low", "high")
    shards = [r.shard for r in zones.mapInArrow(needed, "shard int").distinct().collect()]
    found = blocks.where(F.col("shard").isin(shards)).mapInArrow(compare, "anchor long, range long, key long, score long")
    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, positives: int = 5, negatives: int = 5,
                        percent: tuple[int, int] = (80, 100)) -> DataFrame:
    """For every anchor and each of its nearest rows of the same label, the nearest rows of other
    labels that score between ``percent`` of what the positive row scores.

    ``rows`` has ``key``, ``label``, ``vector`` (integers) and a boolean ``anchor``. A score is the inner
    product with the anchor; higher ones come first, then smaller keys. Returns (anchor, positive, rank,
    negative, positive_score, negative_score).

    Rows without key, label or vector take no part. Repeated rows count once; rows that share a key but
    differ otherwise count each, and are never positives of their own key. Shorter vectors count as
    ending in zeros. An anchor without positives, or with negative scores only, gives no rows."""
    spark = rows.sparkSession
    known = stage_parquet(rows.select(F.col("key").cast("long"), F.col("label").cast("long"), "vector", "anchor")
                          .dropna(subset=["key", "label", "vector"]), "vectors")
    width = known.agg(F.max(F.size("vector"))).first()[0] or 0
    folder = store_blocks(known.select("key", "label", "vector"), width)
    blocks = spark.read.schema(BLOCK).parquet(folder)
    anchors = stage_parquet(known.where("anchor").select("key", "label", "vector").distinct(), "anchors")
    ranges = max(positives, 1) * (2 + 2 * max(positives, negatives))
    groups = -(-anchors.count() * 8 * (width + ranges) // ANCHOR_BYTES)
    out = scratch_path(spark, "hard-negatives")
    schema = "anchor long, positive long, rank int, negative long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(out)
    for group in range(groups):
        own = anchors.where(F.pmod(F.xxhash64("key", "vector"), F.lit(groups)) == group).toArrow().combine_chunks()
        if own.num_rows:
            keys, labels = (own.column(c).to_numpy() for c in ("key", "label"))
            vectors = matrix(own.column("vector").combine_chunks(), width)
            free = np.full((len(keys), 1), LOWEST), np.full((len(keys), 1), HIGHEST)
            near = search(blocks, Windows(keys, labels, vectors, *free, True), positives).collect()
            low, high = (np.full((len(keys), positives), v) for v in (HIGHEST, LOWEST))
            positive = np.zeros((len(keys), positives), np.int64)
            score = np.zeros_like(positive)
            for r in near:
                at = r.anchor, r.rank - 1
                positive[at], score[at] = r.key, r.score
                least, most = -(-percent[0] * r.score // 100), percent[1] * r.score // 100
                if least <= most:
                    low[at], high[at] = least, most
            found = search(blocks, Windows(keys, labels, vectors, low, high, False), negatives)
            names = spark.createDataFrame(pa.table({
                "anchor": np.repeat(np.arange(len(keys)), positives), "range": np.tile(np.arange(positives), len(keys)),
                "name": np.repeat(keys, positives), "positive": positive.ravel(), "positive_score": score.ravel()}))
            (found.join(names, ["anchor", "range"])
             .select(F.col("name").alias("anchor"), "positive", "rank", F.col("key").alias("negative"), "positive_score",
                     F.col("score").alias("negative_score"))
             .write.mode("append").parquet(out))
    return spark.read.schema(schema).parquet(out)
