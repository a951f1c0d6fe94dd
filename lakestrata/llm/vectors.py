"""Embeddings as integers, and products of integer matrices that are exact to the last digit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256
# Scores of vectors with up to 16,384 components below this size fit into 64 bits.
LARGEST = 1 << 24


def integer_vector(vector: Column) -> Column:
    """Every component x of ``vector`` as floor(256 * x).

    Null for a null vector and for one with a component that is null, not finite or, scaled, at or
    beyond 2^24 on either side of zero. An empty vector stays empty."""
    scaled = F.transform(vector, lambda x: SCALE * x.cast("double"))
    usable = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(scaled, lambda x: F.floor(x).cast("long")))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of integer lists as the rows of a matrix; shorter lists end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _limbs(values: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    while np.abs(values).max(initial=0) > 1 << bits:
        yield (values & ((1 << bits) - 1)).astype(float)
        values = values >> bits
    yield values.astype(float)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner product of every row of ``a`` with every row of ``b``, all 64-bit integers.

    The integers are cut into limbs so short that no sum of limb products reaches 2^53. Up to there
    floating-point matrix products are exact; they are put together again as integers."""
    bits = (53 - max(a.shape[1] - 1, 0).bit_length()) // 2
    right = list(_limbs(b, bits))
    out = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(right):
            out += (x @ y.T).astype(np.int64) << bits * (i + j)
    return out
