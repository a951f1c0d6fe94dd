"""Distinct breweries over any range of run dates, estimated from one stored sketch per source and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.schema import SNAPSHOT, SNAPSHOT_SCHEMA
from lakestrata.session import materialize
from lakestrata.sources.versioned import VersionedTable

# Sketches of 2^15 hashes have a relative standard error of 0.55 % and are exact below that number of ids.
SKETCH_BITS = 15
STORED = T.StructType([*SNAPSHOT_SCHEMA, T.StructField("sketch", T.BinaryType())])


class DistinctByRange:
    """Theta sketches of the brewery ids of every source and run date.

    Sketches can be united and subtracted, so every range of dates is answered from them, and a new run date
    is added without reading older ones. A sketch takes 256 KB at most, however many ids it stands for."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root)

    def add(self, curated: DataFrame) -> None:
        """Store the run dates of ``curated``, which holds them whole; dates stored before are replaced."""
        sketches = materialize(curated.groupBy(*SNAPSHOT).agg(F.theta_sketch_agg("id", SKETCH_BITS).alias("sketch")))
        self.table.replace(sketches.repartition("run_date"), sketches.select("run_date").distinct().collect())

    def ranges(self) -> DataFrame:
        """For every source and pair of its run dates ``est_ids``, the number of distinct ids from the first
        through the last date, and ``est_gone``, how many of them are absent on the last one.

        Uniting a sketch with itself changes nothing, so two spans of 2^n dates that may overlap cover any
        range. Spans are built from two half as long, and no range unites more than two sketches."""
        order = Window.partitionBy("source").orderBy("run_date")
        dates = self.table.read(STORED).withColumn("n", F.row_number().over(order))
        spans = dates = materialize(dates)
        longest = dates.agg(F.max("n")).first()[0] or 0
        every, size, level = spans.select("source", "n", "sketch", F.lit(0).alias("level")), 1, 0
        while 2 * size <= longest:
            later = spans.select("source", (F.col("n") - size).alias("n"), F.col("sketch").alias("later"))
            spans = materialize(spans.join(later, ["source", "n"]).select(
                "source", "n", F.theta_union("sketch", "later", SKETCH_BITS).alias("sketch")))
            size, level = 2 * size, level + 1
            every = every.unionByName(spans.withColumn("level", F.lit(level)))

        last = dates.select("source", F.col("run_date").alias("last_date"), F.col("n").alias("last"))
        pairs = (dates.select("source", F.col("run_date").alias("first_date"), "n").join(last, "source")
                 .where(F.col("n") <= F.col("last"))
                 .withColumn("level", F.floor(F.log2(F.col("last") - F.col("n") + 1) + 1e-9).cast("int")))
        head = every.withColumnRenamed("sketch", "head")
        tail = every.select("source", "level", (F.col("n") + F.pow(F.lit(2), "level").cast("int") - 1).alias("last"),
                            F.col("sketch").alias("tail"))
        final = dates.select("source", F.col("n").alias("last"), F.col("sketch").alias("present"))
        united = pairs.join(head, ["source", "level", "n"]).join(tail, ["source", "level", "last"]).join(final, ["source", "last"])
        both = united.withColumn("all", F.theta_union("head", "tail", SKETCH_BITS))
        ids = F.theta_sketch_estimate("all")
        gone = F.theta_sketch_estimate(F.theta_difference("all", "present"))
        return both.select("source", "first_date", "last_date", ids.alias("est_ids"), F.least(gone, ids).alias("est_gone"))
