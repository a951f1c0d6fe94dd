"""Mix sources to target weights by nested hash thresholds, without sorting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.operators.joins import checked_small
from lakestrata.session import materialize, stage_parquet

WORD = r"[^\x20\x09-\x0D]+"
# Documents are dealt by a hash of HASH_BITS bits; each pass narrows the threshold by LEVEL_BITS.
HASH_BITS = 48
LEVEL_BITS = 12


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place(key: Column) -> Column:
    """The document's place in the order in which its source is taken."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """(source, source_size, target) with targets that share the total of all sizes by weight.

    Sources in ascending order, null last, take the weights in turn. A target stops at ``most``
    times its source's size and the excess is shared by weight again. With sources in ascending
    order of size by weight, those at their limit come first, so running sums give the share
    of one unit of weight directly."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = totals.withColumn("w", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    every = Window.partitionBy()
    order = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    unit = (weighted.withColumn("limit", F.col("source_size").cast("double") * most)
            .withColumn("fill", F.col("limit") / F.col("w"))
            .withColumn("unit", (F.sum("source_size").over(every)
                                 - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                        / (F.sum("w").over(every) - F.coalesce(F.sum("w").over(before), F.lit(0.0))))
            .withColumn("n", F.row_number().over(order)))
    share = F.min(F.when(F.col("unit") <= F.col("fill"), F.struct("n", "unit"))).over(every)["unit"]
    return unit.select("source", "source_size", F.least(
        "limit", F.coalesce(share * F.col("w"), F.col("limit"))).alias("target"))


def plan_mix(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """How to take every source: (source, source_size, target, times, below).

    ``sizes`` has source, size and place. Every document is taken ``times`` times, and once more
    if its place is under ``below``. That threshold is found from histograms: sizes are summed
    by source and leading bits of the place, the bucket in which the sum reaches the target is
    cut again by its next bits, and so on to single documents. Only one row for each source and
    bucket is ever compared."""
    targets = source_targets(sizes, weights, most)
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))) \
        .otherwise(F.lit(0)).cast("long")
    state = materialize(targets.withColumn("times", times).withColumn(
        "want", F.least(F.col("target") - F.col("times") * F.col("source_size"),
                        F.col("source_size").cast("double"))).withColumn("path", F.lit(0).cast("long")))
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        known = checked_small(state.select(F.col("source").alias("s"), "path", "want"), materialized=True)
        here = sizes.join(known, F.col("source").eqNullSafe(F.col("s"))
                          & (F.shiftright("place", shift + LEVEL_BITS) == F.col("path")))
        buckets = here.groupBy("s", "want", F.shiftright("place", shift).alias("bucket")) \
            .agg(F.sum("size").alias("size"))
        run = Window.partitionBy("s").orderBy("bucket")
        cut = (buckets.withColumn("upto", F.sum("size").over(run)).where("upto >= want")
               .groupBy("s").agg(F.min(F.struct("bucket", "upto", "size")).alias("c")))
        state = materialize(
            state.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").select(
                "source", "source_size", "target", "times", F.col("c.bucket").alias("path"),
                (F.col("want") - (F.col("c.upto") - F.col("c.size"))).alias("want"),
                F.col("c.size").alias("edge")))
    # The last document is taken if that comes nearer to the target than leaving it.
    return state.select("source", "source_size", "target", "times",
                        (F.col("path") + (F.col("want") * 2 > F.col("edge")).cast("long")).alias("below"))


def _apply(rows: DataFrame, plan: DataFrame) -> DataFrame:
    known = checked_small(plan.withColumnRenamed("source", "s"), materialized=True)
    return rows.join(known, F.col("source").eqNullSafe(F.col("s")), "left").withColumn(
        "copies", F.col("times") + (F.col("place") < F.col("below")).cast("long"))


def mix_report(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3,
               key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """What the mix takes: (key, size, source_size, target, taken) for every document.

    Sizes and targets count words, and ``taken`` counts a repeated document's words each time.
    The same keys are taken on every run. Rows with equal keys, null included, are taken
    together. Null and empty texts have size 0; a source without words has target 0."""
    sizes = stage_parquet(_sizes(docs, key, source, text).withColumn("key", F.col("row")[key])
                          .drop("row"), "mix-sizes")
    taken = _apply(sizes, plan_mix(sizes, weights, most))
    return taken.select(F.col("key").alias(key), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3,
        key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mixed documents: the input's columns, each row as many times as the mix takes it."""
    sizes = stage_parquet(_sizes(docs, key, source, text).drop("row"), "mix-sizes")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(source).alias("source"), place(F.col(key)).alias("place"))
    taken = _apply(rows, plan_mix(sizes, weights, most)).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def _sizes(docs: DataFrame, key: str, source: str, text: str) -> DataFrame:
    return docs.select(F.struct(F.col(key)).alias("row"), F.col(source).alias("source"),
                       word_count(F.col(text)).alias("size"), place(F.col(key)).alias("place"))
