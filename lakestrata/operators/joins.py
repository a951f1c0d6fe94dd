"""Joins against per-snapshot tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.session import materialize

# A per-snapshot table is broadcast only when it holds at most this many rows
# (a few dozen bytes each); beyond that the join shuffles both sides.
BROADCAST_ROW_LIMIT = 2_000_000


def checked_small(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT,
                  materialized: bool = False) -> DataFrame:
    """Materialize ``small`` (unless it already reads a checkpoint) and mark it for
    broadcast when its exact size allows."""
    if not materialized:
        small = materialize(small)
    if small.count() <= limit:
        return F.broadcast(small)
    return small


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int = BROADCAST_ROW_LIMIT, materialized: bool = False) -> DataFrame:
    """Join ``big`` with a table of bounded size (one row per snapshot or per source)."""
    return big.join(checked_small(small, limit, materialized), on, how)
