"""Raw JSON sinks: JSON lines per run date, and the single-document JSON array layout.

JSON lines are splittable, so both writing and reading scale with the cluster. The JSON
array layout (one indented array document per snapshot) is kept for compatibility with
consumers of that format; a document is written by one task, streamed in (page, pos) order,
and read back by one task per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.operators.joins import checked_small

# Timestamps without zone are written with all six fractional digits so they read back
# to the microsecond.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
# Files that a task writes at once.
OPEN_FILES = 64


def write_json_lines(df: DataFrame, root: str) -> None:
    """One JSON object per line, one folder per run date; nulls kept, repeats kept. A write
    replaces only the run dates it holds.

    Rows are written where they were read, without a shuffle: a task keeps a file open for each of its dates
    and sorts its rows by date only if it meets more than ``OPEN_FILES``."""
    conf = df.sparkSession.conf
    before = conf.get(WRITERS)
    conf.set(WRITERS, str(OPEN_FILES))
    try:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("ignoreNullFields", "false").option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
         .partitionBy("run_date").json(root))
    finally:
        conf.set(WRITERS, before)


def read_json_lines(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of all written dates with the declared types; malformed lines are errors."""
    return (spark.read.schema(schema).option("mode", "FAILFAST")
            .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT).json(root)
            .select(*schema.fieldNames()))


def write_json_arrays(df: DataFrame, root: str, keys: list[str], order: list[str]) -> None:
    """One indented JSON array document per ``keys`` group (the first key must be the run
    date), elements in ``order``, every field kept with nulls and Unicode unescaped. A write
    replaces the documents of the run dates it holds; a group without rows writes nothing.

    The first and the last element of a group are known from an aggregate (one small row per group, joined back
    as a checked broadcast); copies of these two are counted and written together, so that only one opens and one
    closes the document. No window has to hold a group: each row is shuffled once, sorted (spilling as needed)
    and streamed into its document."""
    elem = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    elements = df.select(*keys, F.struct(*order, F.xxhash64(elem).alias("_hash")).alias("_pos"), elem.alias("_elem"))
    bounds = elements.groupBy(*keys).agg(F.min("_pos").alias("_first"), F.max("_pos").alias("_last"))
    placed = elements.join(checked_small(bounds), keys)
    at_end = (F.col("_pos") == F.col("_first")) | (F.col("_pos") == F.col("_last"))
    ends = placed.where(at_end).groupBy(*placed.columns).count()
    rows = placed.where(~at_end).withColumn("count", F.lit(1).cast("long")).unionByName(ends)
    copies = F.array_join(F.array_repeat("_elem", F.col("count").cast("int")), ",\n    ")
    line = F.concat(F.when(F.col("_pos") == F.col("_first"), F.lit("[\n    ")).otherwise(F.lit("    ")), copies,
                    F.when(F.col("_pos") == F.col("_last"), F.lit("\n]")).otherwise(F.lit(",")))
    key_cols = [f"_k{i}" for i in range(len(keys))]
    out = rows.select(*[F.col(k).cast("string").alias(c) for k, c in zip(keys, key_cols)],
                      "_pos", line.alias("value"))
    (out.repartition(*key_cols).sortWithinPartitions(*key_cols, "_pos")
     .select(*key_cols, "value")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*key_cols).text(root))


def read_json_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Every element of every array document, with a schema inferred from the values.
    A truncated or malformed document is an error."""
    return (spark.read.option("multiLine", "true").option("mode", "FAILFAST")
            .option("recursiveFileLookup", "true").json(root))
