"""Rare spellings of a value matched with the common spelling that they most likely stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.session import stage_parquet

MOST_EDITS = 2


def _piece_edge(length: Column, n: Column) -> Column:
    """Start of piece ``n`` of a text cut into MOST_EDITS + 1 pieces of about equal length."""
    return F.floor(length * n / (MOST_EDITS + 1)).cast("int")


def _pieces(values: DataFrame) -> DataFrame:
    """The pieces of every value, each with its number and the length of the value."""
    n, length = F.col("piece"), F.length("value")
    start = _piece_edge(length, n)
    return values.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(MOST_EDITS)))).select(
        "*", length.alias("length"), F.col("value").substr(start + 1, _piece_edge(length, n + 1) - start).alias("text"))


def _possible_pieces(values: DataFrame) -> DataFrame:
    """The parts of every value that may be an unchanged piece of a value within MOST_EDITS edits."""
    own, length, n = F.length("value"), F.col("length"), F.col("piece")
    around = F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))
    placed = (values.withColumn("length", F.explode(F.transform(around, lambda d: own + d)))
              .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(MOST_EDITS))))
              .withColumn("start", F.explode(F.transform(around, lambda d: _piece_edge(length, n) + d)))
              .withColumn("size", _piece_edge(length, n + 1) - _piece_edge(length, n)))
    inside = (F.col("start") >= 0) & (F.col("start") + F.col("size") <= own) & (length > 0)
    return placed.where(inside).select("value", "rows", "length", "piece",
                                       F.col("value").substr(F.col("start") + 1, F.col("size")).alias("text")).distinct()


def misspelt_values(counts: DataFrame, times: int = 10, share: int = 4) -> DataFrame:
    """For every ``value`` with a likely correct spelling, that spelling as ``proposed``.

    ``counts`` has ``value`` and ``rows``. A proposed value has at least ``times`` as many rows and can be reached by
    inserting, deleting or replacing at most two characters, and at most one for every ``share`` characters of
    the rarer value. The nearest is taken, then the one with most rows, then the smallest.
    Returns (value, proposed, distance, rows, proposed_rows).

    Two edits leave at least one of three pieces of a text unchanged and move it by two places at most. So
    values meet only where they share such a piece, and only those that meet are compared."""
    known = stage_parquet(counts.select("value", "rows"), "spellings")
    rare = _possible_pieces(known.where(F.length("value") >= share))
    common = _pieces(known.where(F.length("value") > MOST_EDITS)).select(F.col("value").alias("proposed"), F.col("rows").alias("proposed_rows"), "length", "piece", "text")
    met = (rare.join(common, ["length", "piece", "text"]).where(F.col("proposed_rows") >= times * F.col("rows"))
           .select("value", "rows", "proposed", "proposed_rows").distinct())
    allowed = F.least(F.lit(MOST_EDITS), F.floor(F.length("value") / share))
    near = met.withColumn("distance", F.levenshtein("value", "proposed")).where(F.col("distance").between(1, allowed))
    best = near.groupBy("value", "rows").agg(
        F.min(F.struct("distance", (-F.col("proposed_rows")).alias("order"), "proposed")).alias("best"))
    return best.select("value", "best.proposed", F.col("best.distance").cast("int").alias("distance"), "rows",
                       (-F.col("best.order")).alias("proposed_rows"))
