"""Records of two directories that describe the same brewery, linked by learned field weights.

Two directories number, spell and fill their records differently. How much the agreement of a field says is
learned from the records themselves (the Fellegi-Sunter model): for every field and degree of
agreement, ``u`` is its share among records picked at random, and ``m`` its share among records of the same
brewery, which expectation-maximization finds without any known pairs.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.functions.text import canonical_key
from lakestrata.operators.joins import join_small
from lakestrata.session import stage_parquet

FIELDS = ["name", "address_1", "city", "postal_code", "phone", "website_url"]
DIFFERENT, SIMILAR, EQUAL, UNKNOWN = 0, 1, 2, 3
# Records that share two values meet. Where more than this many share them, a third value has to agree too.
CROWD = 50
RANDOM_PARTNERS = 20


def agreement(a: Column, b: Column) -> Column:
    """How far two values agree: equal, similar (a quarter of the characters edited at most) or not."""
    longest = F.greatest(F.length(a), F.length(b))
    return (F.when(a.isNull() | b.isNull(), UNKNOWN).when(a == b, EQUAL)
            .when(F.levenshtein(a, b) <= longest / 4, SIMILAR).otherwise(DIFFERENT))


def _normalized(rows: DataFrame) -> DataFrame:
    texts = [F.nullif(canonical_key(F.col(f)), F.lit("")).alias(f) for f in FIELDS]
    return rows.select("source", "id", F.struct(*texts).alias("v")).where(F.col("id").isNotNull())


def _keyed(rows: DataFrame, size: int) -> DataFrame:
    """Every record under a hash of each ``size`` of its values that are all there."""
    keys = []
    for n, fields in enumerate(combinations(FIELDS, size)):
        values = [F.col(f"v.{f}") for f in fields]
        keys.append(F.when(reduce(Column.__and__, [v.isNotNull() for v in values]), F.xxhash64(F.lit(n), *values)))
    return rows.select("source", "id", F.explode(F.array_compact(F.array(*keys))).alias("key"))


def candidate_pairs(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pairs (source, a, b) of ids that share two values, or three where a crowd shares the two."""
    pairs = []
    for size in (2, 3):
        left, right = _keyed(a, size), _keyed(b, size)
        if size == 2:
            crowded = left.groupBy("source", "key").count().where(F.col("count") > CROWD)
            left = left.join(crowded, ["source", "key"], "left_anti")
        pairs.append(left.withColumnRenamed("id", "a").join(right.withColumnRenamed("id", "b"), ["source", "key"]))
    return pairs[0].unionByName(pairs[1]).select("source", "a", "b").distinct()


def _compared(met: DataFrame) -> DataFrame:
    """Pairs with ``pattern``, the agreement of all fields of ``va`` and ``vb`` as one number in base 4."""
    levels = [agreement(F.col(f"va.{f}"), F.col(f"vb.{f}")) * 4 ** n for n, f in enumerate(FIELDS)]
    return met.select("source", "a", "b", reduce(Column.__add__, levels).cast("int").alias("pattern"))


def _with_values(pairs: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    return (pairs.join(a.select("source", F.col("id").alias("a"), F.col("v").alias("va")), ["source", "a"])
            .join(b.select("source", F.col("id").alias("b"), F.col("v").alias("vb")), ["source", "b"]))


def _random_pairs(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every record of ``b`` with about RANDOM_PARTNERS records of ``a`` from its source, chosen by hashes.

    Records bring their values along, so that the many pairs are compared where they are made."""
    parts = F.greatest(F.lit(1), F.floor(F.col("n") / RANDOM_PARTNERS))
    size = a.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    dealt = [join_small(rows, size, "source").select(
        "source", F.col("id").alias(name), F.col("v").alias(f"v{name}"), F.pmod(F.xxhash64("id", F.lit(name)), parts).alias("part"))
        for rows, name in ((a, "a"), (b, "b"))]
    return dealt[0].join(dealt[1], ["source", "part"])


def _levels(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] // 4 ** np.arange(len(FIELDS)) % 4


def match_probabilities(met: np.ndarray, count: np.ndarray, random: np.ndarray, random_count: np.ndarray,
                        pairs: float, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability that a pair of each pattern in ``met`` is one brewery, and the learned ``m``.

    ``count`` tells how many candidates have each pattern and ``pairs`` how many pairs there are in all;
    ``random`` and ``random_count`` are the patterns of random pairs. Missing values say nothing."""
    fields, known = np.arange(len(FIELDS)), _levels(met)

    def shares(levels, weight):
        total = np.stack([(weight[:, None] * (levels == k)).sum(axis=0) for k in (DIFFERENT, SIMILAR, EQUAL)], axis=1) + 0.5
        return np.append(total / total.sum(axis=1, keepdims=True), np.ones((len(FIELDS), 1)), axis=1)

    u = shares(_levels(random), random_count)
    m = np.tile([0.1, 0.2, 0.7, 1.0], (len(FIELDS), 1))
    matches = count.sum() / 2
    for _ in range(rounds):
        same = matches * m[fields, known].prod(axis=1)
        chance = same / (same + max(pairs - matches, 1) * u[fields, known].prod(axis=1))
        matches, m = (count * chance).sum() + 1e-9, shares(known, count * chance)
    return chance, m


def link_directories(a: DataFrame, b: DataFrame, least: float = 0.9) -> DataFrame:
    """Link every record of ``b`` to the record of ``a`` that most probably is the same brewery.

    Both have source, id and FIELDS; ids are only names and are never compared. Returns source, ``id`` (of ``b``),
    ``linked_id`` and ``probability``, both null where no record reaches ``least``. A record of ``a`` is linked once, to
    the likeliest record, then to the one with the smallest id. Only shares of agreement
    patterns, at most 4^6 of them, reach Spark's driver."""
    a, b = (stage_parquet(_normalized(rows).dropDuplicates(["source", "id"]), "directory") for rows in (a, b))
    met = stage_parquet(_compared(_with_values(candidate_pairs(a, b), a, b)), "compared")

    def patterns(compared: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        rows = compared.groupBy("pattern").count().orderBy("pattern").collect()
        return np.array([r[0] for r in rows], int), np.array([r[1] for r in rows], float)

    sizes = a.groupBy("source").count().join(b.groupBy("source").agg(F.count(F.lit(1)).alias("n")), "source")
    pairs = sizes.agg(F.sum(F.col("count").cast("double") * F.col("n"))).first()[0] or 0.0
    found, count = patterns(met)
    chance, _ = match_probabilities(found, count, *patterns(_compared(_random_pairs(a, b))), pairs)
    good = [(int(p), float(c)) for p, c in zip(found, chance) if c >= least]
    likely = met.join(F.broadcast(a.sparkSession.createDataFrame(good, "pattern int, probability double")), "pattern")
    best = likely.groupBy("source", "b").agg(F.min(F.struct((-F.col("probability")).alias("order"), "a")).alias("best"))
    once = best.groupBy("source", "best.a").agg(F.min(F.struct("best.order", "b")).alias("one"))
    linked = once.select("source", F.col("one.b").alias("id"), F.col("a").alias("linked_id"), (-F.col("one.order")).alias("probability"))
    return b.select("source", "id").join(linked, ["source", "id"], "left")
