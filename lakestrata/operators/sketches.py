"""Approximate counts with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: list[str], column: str = "id",
                    rsd: float = 0.007, name: str = "est_ids") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``column`` values per group.

    ``rsd`` is the relative standard deviation of the sketch; the default (2^15 registers)
    keeps a 2% bound at three and a half standard deviations for large groups. Sketches merge
    map-side, so only one register array per group and task crosses the shuffle."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).alias(name))


def distinct_count(df: DataFrame, keys: list[str], column: str = "id",
                   name: str = "est_ids") -> DataFrame:
    """Exact distinct non-null ``column`` values per group, for groups that may be tiny.

    A sketch can be off by one value after a single register collision, which already
    breaks a 5% bound on a group of under twenty values, so small groups are counted
    exactly. The count runs in two aggregates: (group, value) pairs are deduplicated
    map-side and shuffled by value, so a hot group still spreads over all tasks. A group
    whose values are all null is kept with a count of 0."""
    pairs = df.select(*keys, column).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.col(column)).alias(name))


def frequent_values(df: DataFrame, column: str, support: float = 0.01) -> DataFrame:
    """Values of ``column`` that hold at least ``support`` of all rows, with their counts.

    Counting per value is a partial aggregate whose size is the number of distinct values,
    so the counts are exact (within any error bound) at the cost of one small shuffle; the
    total comes from the same aggregate."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("est_rows"))
    total = df.count()
    return counts.where(F.col("est_rows") >= F.lit(support * total)).select(column, "est_rows")
