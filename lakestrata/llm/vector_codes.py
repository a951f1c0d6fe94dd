"""Vectors as short codes: each part of a vector is replaced by the number of a codebook entry."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.vectors import exact_products, matrix
from lakestrata.operators.joins import checked_small
from lakestrata.session import stage_parquet


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every part of every vector, the first of equally near ones, and the sum of
    the squared distances. ``codebooks`` has the shape (parts, entries, width of a part)."""
    parts, _, width = codebooks.shape
    code = np.empty((len(vectors), parts), np.int64)
    error = (vectors ** 2).sum(axis=1)
    for p, entries in enumerate(codebooks):
        away = (entries ** 2).sum(axis=1) - 2 * exact_products(vectors[:, p * width:(p + 1) * width], entries)
        code[:, p] = away.argmin(axis=1)
        error += away.min(axis=1)
    return code, error


def _refined(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every entry moved to the mean of the parts nearest to it, rounded down."""
    parts, entries, width = codebooks.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place of an entry's row counts its parts.
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            vectors = matrix(batch.column("vector"), parts * width)
            code, _ = nearest_entries(vectors, codebooks)
            pieces = vectors.reshape(-1, parts, width)
            for p in range(parts):
                np.add.at(sums[p, :, :width], code[:, p], pieces[:, p])
                sums[p, :, width] += np.bincount(code[:, p], minlength=entries)
        flat = sums.ravel()
        place = np.flatnonzero(flat)
        yield pa.RecordBatch.from_pydict({"place": place, "value": flat[place]})

    sums = np.zeros(parts * entries * (width + 1), np.int64)
    totals = rows.select("vector").mapInArrow(total, "place long, value long").groupBy("place").agg(F.sum("value"))
    for place, value in totals.collect():
        sums[place] = value
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[:, :, width:]
    return np.where(count > 0, sums[:, :, :width] // np.maximum(count, 1), codebooks)


def compress_vectors(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from all vectors and encode every vector with them.

    ``rows`` has ``key``, ``label`` and ``vector`` (integers). Vectors are cut into ``parts`` equal parts,
    each with a codebook of its own. The codebooks start as the parts of the vectors with the
    smallest keys (equal keys in the order of their vectors) and are refined ``rounds`` times.

    Returns (key, label, code, error, label_error) and the codebooks: ``code`` has two hex digits
    for each part, ``error`` is the squared distance between a vector and its code, and
    ``label_error`` its sum over the rows of a label, null being a label too. Rows without a vector
    are left out, repeated rows are kept. Shorter vectors, and lengths that ``parts`` does not divide, count
    as ending in zeros. An empty table gives no rows and empty codebooks."""
    if not 0 < entries <= 256:
        raise ValueError("two hex digits number up to 256 entries")
    known = stage_parquet(rows.select("key", "label", "vector").where(F.col("vector").isNotNull()), "vectors")
    longest = known.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts)
    first = known.select("key", "vector").orderBy("key", "vector").limit(entries).collect()
    start = np.array([r.vector + [0] * (parts * width - len(r.vector)) for r in first], np.int64)
    codebooks = start.reshape(len(first), parts, width).swapaxes(0, 1)
    for _ in range(rounds if first else 0):
        codebooks = _refined(known, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                code, error = nearest_entries(matrix(batch.column("vector"), parts * width), codebooks)
                text = [row.tobytes().hex() for row in code.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), batch.column("label"), pa.array(text, pa.string()), pa.array(error)],
                    ["key", "label", "code", "error"])

    schema = f"key {known.schema['key'].dataType.simpleString()}, label {known.schema['label'].dataType.simpleString()}"
    coded = stage_parquet(known.mapInArrow(encode, f"{schema}, code string, error long"), "vector-codes")
    errors = checked_small(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("same"))).drop("same"), codebooks


def codebook_hash(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, with commas between."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
