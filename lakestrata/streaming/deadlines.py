"""Lists watched while their pages stream in: each is reported once, as complete or as overdue.

A list (one source on one run date) is due a given delay after its first page was fetched. It is complete
once all pages up to its end page were fetched, the end page being the lowest one with status 200 and a
falsy JSON body. Time is the pages' own fetch time, so a list becomes overdue when pages of other lists
show that its time has passed, also if none of its own arrives any more.

Three small tables lie under the stream's root, each with one folder per micro-batch, which a repeated
batch writes again:

* ``open/batch=N``     - the pages, without bodies, of lists not reported after batch N
* ``reports/batch=N``  - the lists that batch N reported
* ``clock/batch=N``    - the latest fetch time seen
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakestrata.functions import json as J
from lakestrata.operators.joins import join_small
from lakestrata.schema import PAGE_KEY, SNAPSHOT
from lakestrata.session import materialize
from lakestrata.sources.lake import path_exists

OPEN = "source string, run_date date, page int, fetched_at timestamp_ntz, ends boolean"
REPORTS = "source string, run_date date, outcome string, decided_at timestamp_ntz, first_missing int"


def arrivals(pages: DataFrame) -> DataFrame:
    """Pages without their bodies: when each was first fetched, and whether it ends its list."""
    ends = (F.col("status") == 200) & F.coalesce(J.is_falsy(F.col("body"), J.body_kind(F.col("body"))), F.lit(False))
    return pages.select(*PAGE_KEY, "fetched_at", ends.alias("ends"))


def _distinct_pages(pages: DataFrame) -> DataFrame:
    return pages.groupBy(*PAGE_KEY).agg(F.min("fetched_at").alias("fetched_at"), F.bool_or("ends").alias("ends"))


def decide(pages: DataFrame, delay: str) -> DataFrame:
    """The outcome that each list of distinct pages has or, if none is added, will have at ``decided_at``.

    The first missing page is the lowest number that follows a page in time, or 1, and has no page in
    time itself. It is found by a join on page numbers, so a long list is never gathered in one task."""
    lists = pages.groupBy(*SNAPSHOT).agg(
        (F.min("fetched_at") + F.expr(f"INTERVAL {delay}")).alias("due"),
        F.min(F.when(F.col("ends") & (F.col("page") >= 1), F.col("page"))).alias("end"))
    placed = materialize(join_small(pages, lists, SNAPSHOT))
    needed = F.col("page").between(1, F.col("end"))
    in_time = F.col("fetched_at") <= F.col("due")
    judged = placed.groupBy(*SNAPSHOT, "due", "end").agg(
        F.count_if(needed & in_time).alias("n"), F.max(F.when(needed, F.col("fetched_at"))).alias("completed"))
    complete = F.coalesce(F.col("n") == F.col("end"), F.lit(False))
    judged = judged.select(*SNAPSHOT, F.when(complete, "complete").otherwise("overdue").alias("outcome"),
                           F.when(complete, F.col("completed")).otherwise(F.col("due")).alias("decided_at"))
    timely = placed.where(in_time).select(*PAGE_KEY)
    wanted = timely.withColumn("page", F.col("page") + 1).union(judged.select(*SNAPSHOT, F.lit(1))).where("page >= 1")
    missing = wanted.join(timely, PAGE_KEY, "left_anti").groupBy(*SNAPSHOT).agg(F.min("page").alias("gap"))
    return judged.join(missing, SNAPSHOT, "left").select(
        *SNAPSHOT, "outcome", "decided_at", F.when(F.col("outcome") == "overdue", F.col("gap")).alias("first_missing"))


class ListDeadlines:
    """Reports on a page stream whose pages arrive at most ``lateness`` behind others fetched later.

    Within that bound neither the order of pages nor the cut into batches changes a report, and later or
    repeated pages of a reported list are ignored."""

    def __init__(self, spark: SparkSession, root: str, delay: str = "24 hours", lateness: str = "1 hour"):
        self.spark, self.root, self.delay, self.lateness = spark, root.rstrip("/"), delay, lateness

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _reported(self) -> DataFrame:
        return self._read("reports", f"{REPORTS}, batch bigint")

    def process(self, batch: DataFrame, number: int) -> None:
        """Take up one micro-batch; the work follows its pages and the lists still open."""
        earlier = self._reported().where(F.col("batch") < number).select(*SNAPSHOT)
        new = arrivals(batch).join(earlier, SNAPSHOT, "left_anti")
        pages = materialize(_distinct_pages(self._read(f"open/batch={number - 1}", OPEN).union(new)))
        clock = materialize(self._read(f"clock/batch={number - 1}", "latest timestamp_ntz").union(batch.select("fetched_at"))
                            .agg(F.max("latest").alias("latest")))
        passed = clock.select((F.col("latest") - F.expr(f"INTERVAL {self.lateness}")).alias("passed"))
        reports = materialize(decide(pages, self.delay).join(F.broadcast(passed), F.col("decided_at") < F.col("passed"))
                              .drop("passed"))
        reports.write.mode("overwrite").parquet(f"{self.root}/reports/batch={number}")
        clock.write.mode("overwrite").parquet(f"{self.root}/clock/batch={number}")
        (pages.join(reports.select(*SNAPSHOT), SNAPSHOT, "left_anti")
         .write.mode("overwrite").parquet(f"{self.root}/open/batch={number}"))

    def start(self, stream: DataFrame) -> StreamingQuery:
        return (stream.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/_checkpoint")
                .trigger(availableNow=True).start())

    def read(self) -> DataFrame:
        """All reports, with those that are due by the latest fetch time but still wait for late pages."""
        clock = self._read("clock", "latest timestamp_ntz, batch bigint").agg(
            F.max("latest").alias("latest"), F.max("batch").alias("batch")).first()
        reported = self._reported().drop("batch")
        if clock.batch is None:
            return reported
        waiting = decide(self._read(f"open/batch={clock.batch}", OPEN), self.delay)
        return reported.union(waiting.where(F.col("decided_at") <= F.lit(clock.latest).cast("timestamp_ntz")))
