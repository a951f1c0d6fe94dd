"""A stored summary that follows each day's new and corrected records instead of recounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.operators.curate import as_read_back, fill_fallback
from lakestrata.schema import LOCATION, RECORD_FIELDS, SLOT, SNAPSHOT, SUMMARY_COLUMNS
from lakestrata.session import stage_parquet
from lakestrata.sources.versioned import VersionedTable

GROUP = [*SNAPSHOT, "brewery_type", LOCATION]
KEY = [*SNAPSHOT, "id"]
# Kept copies and changes of a run date lie in one version of it, so they can't disagree after a stop.
STORED = T.StructType([T.StructField(n, t) for n, t in {
    "source": T.StringType(), "run_date": T.DateType(), "content": T.StringType(), "id": T.StringType(),
    "page": T.IntegerType(), "pos": T.IntegerType(), "brewery_type": T.StringType(), LOCATION: T.StringType(),
    "day": T.DateType(), "change": T.LongType()}.items()])


class ChangingSummary:
    """Breweries per snapshot, type and location, kept up to date from signed changes.

    For every brewery of a snapshot the table remembers which copy curation keeps. New records can only
    add a brewery or replace its copy by one with a lower page and position, which takes one from the
    old copy's group and adds one to the new one's. Rows without an id never count."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root)

    def _stored(self, content: str, dates=None) -> DataFrame:
        parts = None if dates is None else [self.table.part([d]) for d in dates]
        return self.table.read(STORED, parts).where(F.col("content") == content)

    def apply(self, landed: DataFrame) -> None:
        """Take in landed records, of one day or of many; the day is that of ``fetched_at``.

        Only run dates with new records are read and written. Days have to be applied in their order; one
        that has been applied before changes nothing."""
        filled = as_read_back(fill_fallback(landed.select(*SLOT, "fetched_at", *RECORD_FIELDS).where(F.col("id").isNotNull())))
        copy = F.struct("page", "pos", "brewery_type", LOCATION).alias("copy")
        arrived = stage_parquet(filled.select(*KEY, F.to_date("fetched_at").alias("day"), copy)
                                .groupBy(*KEY, "day").agg(F.min("copy").alias("copy")), "arrived-copies")
        dates = [r.run_date for r in arrived.select("run_date").distinct().collect()]
        kept = self._stored("kept", dates).select(*KEY, F.lit(None).cast("date").alias("day"), copy)
        copies = kept.unionByName(arrived)

        # A brewery has one row for each day on which copies of it arrived; stored copies come first.
        days = Window.partitionBy(*KEY).orderBy(F.col("day").asc_nulls_first())
        best = F.min("copy").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        moved = (copies.withColumn("new", best).withColumn("old", F.lag("new").over(days))
                 .where(F.col("day").isNotNull() & (F.col("old").isNull() | (F.struct("old.page", "old.pos") != F.struct("new.page", "new.pos")))))
        gain = F.struct("new.brewery_type", f"new.{LOCATION}", F.lit(1).alias("change"))
        loss = F.when(F.col("old").isNotNull(), F.struct("old.brewery_type", f"old.{LOCATION}", F.lit(-1).alias("change")))
        changes = (moved.select(*SNAPSHOT, "day", F.inline(F.array_compact(F.array(gain, loss))))
                   .groupBy("day", *GROUP).agg(F.sum("change").alias("change")).where(F.col("change") != 0))

        held = copies.groupBy(*KEY).agg(F.min("copy").alias("copy")).select(*KEY, "copy.*", F.lit("kept").alias("content"))
        rows = (held.unionByName(changes.withColumn("content", F.lit("changes")), allowMissingColumns=True)
                .unionByName(self._stored("changes", dates)))
        self.table.replace(rows.select(*STORED.fieldNames()), [(d,) for d in dates], partition_by=("content",))

    def changes(self) -> DataFrame:
        """Per day and group the change of its count, never 0, and ``qtd_breweries``, the count after that day."""
        daily = self._stored("changes").groupBy("day", *GROUP).agg(F.sum("change").alias("change")).where(F.col("change") != 0)
        so_far = Window.partitionBy(*GROUP).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return daily.select("day", *GROUP, "change", F.sum("change").over(so_far).alias("qtd_breweries"))

    def summary(self) -> DataFrame:
        """The current counts, without groups that have none left."""
        counts = self._stored("changes").groupBy(*GROUP).agg(F.sum("change").alias("qtd_breweries"))
        return counts.where(F.col("qtd_breweries") != 0).select(*SUMMARY_COLUMNS)
