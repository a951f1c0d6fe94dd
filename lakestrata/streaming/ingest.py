"""Streaming ingest: raw pages arrive in any order; a snapshot is decided, and written to
bronze whole, once its end page and every earlier page have arrived.

State lives in tables under the stream's root, not in memory:

* ``received/batch=N/run_date=…`` - the pages of micro-batch N (overwritten if the batch is
  replayed); a batch reads back only the run dates it touched,
* ``decided/batch=N``  - the snapshots decided in batch N with their outcome,
* ``bronze/run_date=…/source=…`` - written snapshots, one folder each, replaced whole.

Per batch only the snapshots touched by the batch and not yet decided are examined, so the
work per batch follows the batch, not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakestrata.operators.joins import checked_small
from lakestrata.plans.ingest import bronze_columns, stage_ingest
from lakestrata.schema import SNAPSHOT
from lakestrata.sources.lake import path_exists

PAGE_COLUMNS = ["source", "run_date", "page", "fetched_at", "status", "body"]
RECEIVED_SCHEMA = ("source string, page int, fetched_at timestamp_ntz, status int, body string, "
                   "batch int, run_date date")
BRONZE_COLUMNS = ["source", "run_date", "page", "pos", "id", "name", "brewery_type", "city",
                  "state_province", "state"]
BRONZE_SCHEMA = ("source string, page int, pos int, id string, name string, brewery_type string, "
                 "city string, state_province string, state string, run_date date, "
                 "_snapshot_source string")


class PageStreamIngest:
    """Applies micro-batches of raw pages to the stream's tables."""

    def __init__(self, spark: SparkSession, root: str, fail_after_write_in_batch: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fail_after_write_in_batch = fail_after_write_in_batch

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def _read(self, name: str) -> DataFrame | None:
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pages = batch.select(*PAGE_COLUMNS)
        (pages.write.mode("overwrite").partitionBy("run_date")
         .parquet(f"{self.root}/received/batch={batch_id}"))
        touched = pages.select(*SNAPSHOT).distinct()
        decided = self._read("decided")
        if decided is not None:
            earlier = decided.where(F.col("batch") != batch_id).select(*SNAPSHOT)
            touched = touched.join(earlier, SNAPSHOT, "left_anti")
        touched = checked_small(touched)
        dates = sorted(r[0] for r in touched.select("run_date").distinct().collect())
        if not dates:
            return
        received = (self.spark.read.schema(RECEIVED_SCHEMA).parquet(f"{self.root}/received")
                    .where(F.col("run_date").isin(dates)).select(*PAGE_COLUMNS))
        candidate_pages = received.join(touched, SNAPSHOT)
        staged = stage_ingest(candidate_pages)
        ready = staged.bounds.where(F.col("end_page").isNotNull()
                                    & (F.col("pages_before") == F.col("end_page") - 1))
        outcomes = staged.outcomes.join(ready.select(*SNAPSHOT), SNAPSHOT)
        outcomes = checked_small(outcomes)
        if outcomes.isEmpty():
            return
        written = outcomes.where(F.col("status") == "written").select(*SNAPSHOT)
        records = staged.elements.join(written, SNAPSHOT)
        (bronze_columns(records, ["id", "name", "brewery_type", "city", "state_province", "state"])
         .withColumn("_snapshot_source", F.col("source"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_date", "_snapshot_source").parquet(f"{self.root}/bronze"))
        if self.fail_after_write_in_batch == batch_id:
            self.fail_after_write_in_batch = None
            raise RuntimeError(f"stopped inside batch {batch_id}")
        outcomes.write.mode("overwrite").parquet(f"{self.root}/decided/batch={batch_id}")

    def start(self, stream: DataFrame, *, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", self.checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def bronze(self) -> DataFrame:
        """Bronze records written so far."""
        path = f"{self.root}/bronze"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame(
                [], "source string, run_date date, page int, pos int, id string, name string, "
                    "brewery_type string, city string, state_province string, state string")
        return self.spark.read.schema(BRONZE_SCHEMA).parquet(path).select(*BRONZE_COLUMNS)

    def outcomes(self) -> DataFrame | None:
        return self._read("decided")
