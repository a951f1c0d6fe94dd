"""A stored type-2 history of curated breweries that later run dates extend.

Every change writes one folder with the versions it closed and all that are open after it.
Closed versions stay where they were written; open ones are read from the latest folder only. Rows without
an id record which run dates of a source the history covers. A correction of a source's latest date writes the
history anew, and older folders are no longer read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.operators.history import HISTORY_COLUMNS, VALUE_FIELDS, extend_open, scd2_history
from lakestrata.operators.joins import join_small
from lakestrata.plans.versions import Versions
from lakestrata.schema import SNAPSHOT, record_struct
from lakestrata.session import materialize

SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType()),
    T.StructField("change", T.StringType()), T.StructField("current", T.BooleanType()),
    *record_struct(VALUE_FIELDS)])


WHOLE = "whole"


class HistoryTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = Versions(spark, root)

    def _rows(self) -> DataFrame | None:
        folders = self.versions.recorded()
        if not folders:
            return None
        first = max(n for n, f in enumerate(folders) if n == 0 or f.startswith(f"change={WHOLE}"))
        rows = (self.spark.read.schema(SCHEMA).option("basePath", self.versions.root)
                .parquet(*[f"{self.versions.root}/{f}" for f in folders[first:]]))
        latest = folders[-1].partition("=")[2]
        return rows.where(~F.col("current") | (F.col("change") == latest))

    def read(self) -> DataFrame | None:
        rows = self._rows()
        return None if rows is None else rows.where(F.col("id").isNotNull()).select(*HISTORY_COLUMNS)

    def _write(self, history: DataFrame, days: DataFrame, prefix: str = "v") -> int:
        covered = days.select("source", F.col("run_date").alias("valid_from"), F.lit(False).alias("current"))
        rows = history.select(*HISTORY_COLUMNS).unionByName(covered, allowMissingColumns=True)
        return self.versions.add(rows, ("current",), prefix)

    def build(self, curated: DataFrame) -> int:
        """Write the history of all run dates of ``curated`` in one pass."""
        if self.versions.recorded():
            raise ValueError("the history exists already; extend it")
        return self._write(scd2_history(curated), curated.select(*SNAPSHOT).distinct())

    def extend(self, snapshot: DataFrame) -> int:
        """Add one run date per source (the curated rows of that date).

        A source's latest date may be given again: its rows then replace those given before. Earlier dates are
        refused, since later versions build on them."""
        rows = self._rows()
        if rows is None:
            return self.build(snapshot)
        days = materialize(snapshot.select(*SNAPSHOT).distinct())
        covered = rows.where(F.col("id").isNull()).select("source", F.col("valid_from").alias("run_date")).distinct()
        latest = covered.groupBy("source").agg(F.max("run_date").alias("latest"))
        known = days.join(latest, "source").agg(F.max(F.col("run_date") < F.col("latest")).alias("earlier"),
                                                F.max(F.col("run_date") == F.col("latest")).alias("again")).first()
        if known.earlier:
            raise ValueError("the history covers later run dates already")
        history = self.read()
        if not known.again:
            return self._write(extend_open(history.where("current"), snapshot), days)
        day = F.col("day")
        before = (join_small(history, days.select("source", F.col("run_date").alias("day")), "source", "left")
                  .where(~F.col("valid_from").eqNullSafe(day))
                  .withColumn("valid_to", F.when(~F.col("valid_to").eqNullSafe(day), F.col("valid_to")))
                  .withColumn("current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS))
        after = before.where(~F.col("current")).unionByName(extend_open(before.where("current"), snapshot))
        return self._write(after, covered.unionByName(days).distinct(), WHOLE)
