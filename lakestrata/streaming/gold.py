"""Raw pages carried through all layers as they stream in.

A list (one source on one run date) goes through bronze, silver and gold in the micro-batch that brings the
last of its pages, in whatever order they come. Tables under the stream's root hold what has arrived:

* ``received/batch=N/run_date=…`` - the pages of micro-batch N,
* ``described/batch=N``           - a few numbers about each of them, which tell whether a list is whole,
* ``lake``                        - bronze, silver and gold.

A batch that is repeated after a stop overwrites its own folders, and lists that were completed before the
stop are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakestrata.operators.joins import join_small
from lakestrata.plans.daily import run_daily
from lakestrata.plans.fetch import PAGES_SCHEMA
from lakestrata.schema import PAGE_KEY, SNAPSHOT
from lakestrata.session import materialize
from lakestrata.sources.feed import page_meta, snapshot_bounds
from lakestrata.sources.lake import Lake

RECEIVED = T.StructType([*PAGES_SCHEMA, T.StructField("batch", T.LongType())])
DESCRIBED = ("source string, run_date date, page int, status int, fetched_at timestamp_ntz, kind string, elements int, "
             "falsy boolean, batch long")


class GoldStream:
    """Keeps a lake up to date from a stream of feed pages."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lake = Lake(spark, f"{self.root}/lake")

    def _lists(self, dates=None) -> DataFrame:
        """Every list that has arrived up to its end, with ``end_page``; error pages count as arrived."""
        pages = self.spark.read.schema(DESCRIBED).parquet(f"{self.root}/described").dropDuplicates(PAGE_KEY)
        if dates is not None:
            pages = pages.where(F.col("run_date").isin(dates))
        whole = snapshot_bounds(pages).where(F.col("pages_before") == F.col("end_page") - 1).select(*SNAPSHOT, "end_page")
        return pages.where("page >= 1").join(whole, SNAPSHOT).where(F.col("page") <= F.col("end_page")).groupBy(*SNAPSHOT).agg(
            F.max("fetched_at").alias("ready_at"))

    def process(self, batch: DataFrame, number: int) -> None:
        pages = batch.select(*PAGES_SCHEMA.fieldNames())
        pages.write.mode("overwrite").partitionBy("run_date").parquet(f"{self.root}/received/batch={number}")
        # The stored copy is read from here on: each use of the batch itself would fetch its pages from the source again.
        stored = self.spark.read.schema(PAGES_SCHEMA).parquet(f"{self.root}/received/batch={number}")
        page_meta(stored).write.mode("overwrite").parquet(f"{self.root}/described/batch={number}")
        touched = materialize(stored.select(*SNAPSHOT).distinct())
        dates = [r.run_date for r in touched.select("run_date").distinct().collect()]
        ready = materialize(self._lists(dates).join(touched, SNAPSHOT, "left_semi").select(*SNAPSHOT))
        if not ready.isEmpty():
            received = self.spark.read.schema(RECEIVED).parquet(f"{self.root}/received").where(F.col("run_date").isin(dates))
            run_daily(self.spark, join_small(received.drop("batch"), ready, SNAPSHOT, "left_semi", materialized=True), self.lake)

    def start(self, page_stream: DataFrame) -> StreamingQuery:
        return (page_stream.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/_checkpoint")
                .trigger(availableNow=True).start())

    def summary(self) -> DataFrame:
        """The stored summary with ``ready_at``, when the last page of each list arrived."""
        return self.lake.read_gold().join(self._lists(), SNAPSHOT)
