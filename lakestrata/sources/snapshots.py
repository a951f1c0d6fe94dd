"""Generic dated and partitioned Parquet sinks and their readers.

Partition values are always read back as exact text (numeric-looking values such as "01"
and "1" stay apart), by reading with a declared schema instead of inferring partition types.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.schema import CURATED_SCHEMA, LOCATION
from lakestrata.sources.lake import parse_run_date, path_exists


def write_dated(df: DataFrame, root: str) -> None:
    """One folder per run date; each write replaces only the dates it holds. Rows are rebalanced by date
    first, so that a date gets few files and a large one several."""
    (df.hint("rebalance", "run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(root))


def read_dated(spark: SparkSession, root: str, schema: T.StructType, run_date) -> DataFrame:
    """The rows of one run date; the date is checked before any path is formed, and only
    that date's folder is read (partition pruning)."""
    d: dt.date = parse_run_date(run_date)
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).parquet(root)
            .where(F.col("run_date") == F.lit(d)).select(*schema.fieldNames()))


def write_by_location(df: DataFrame, root: str) -> None:
    """All rows partitioned by location; a rewrite replaces the whole table."""
    (df.hint("rebalance", LOCATION).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(LOCATION).parquet(root))


def read_location(spark: SparkSession, root: str, loc: str,
                  schema: T.StructType = CURATED_SCHEMA) -> DataFrame:
    """Only the partition of ``loc``, compared as exact text."""
    return (spark.read.schema(schema).parquet(root)
            .where(F.col(LOCATION) == F.lit(loc)).select(*schema.fieldNames()))


def write_partitioned(df: DataFrame, root: str) -> None:
    """Rows partitioned by run date and location."""
    (df.hint("rebalance", "run_date", LOCATION).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("run_date", LOCATION).parquet(root))


def read_partitioned(spark: SparkSession, root: str,
                     schema: T.StructType = CURATED_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())
