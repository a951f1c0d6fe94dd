"""A stored table of current breweries, merged snapshot by snapshot.

Each merge writes the table anew and then records it as current, so the previous one stays
readable until then and a failed merge leaves the table as it was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestrata.operators.history import merge_current
from lakestrata.plans.versions import Versions


class CurrentTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = Versions(spark, root)

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table after its latest merge, or after merge number ``version``."""
        folders = self.versions.recorded()[:version]
        if not folders:
            return None
        return self.spark.read.parquet(f"{self.versions.root}/{folders[-1]}")

    def merge(self, snapshots: DataFrame, in_date_order: bool = False) -> int | None:
        """Merge curated snapshots into the table; returns the number of the last merge.

        With ``in_date_order`` each run date is merged on its own, oldest first; otherwise all
        run dates are merged in one pass, which gives the same table."""
        if not in_date_order:
            return self.versions.add(merge_current(self.read(), snapshots))
        version = len(self.versions.recorded()) or None
        for (day,) in snapshots.select("run_date").distinct().orderBy("run_date").collect():
            version = self.versions.add(merge_current(self.read(), snapshots.where(snapshots.run_date == day)))
        return version
