"""Folders of a stored table, recorded one by one as its changes finish.

A change writes a folder with a name of its own and is recorded after the write. One that is
interrupted leaves a folder that no reader looks at and that no later change runs into."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakestrata.sources.lake import path_exists


class Versions:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def recorded(self) -> list[str]:
        """Names of the recorded folders, oldest first."""
        path = f"{self.root}/_current"
        if not path_exists(self.spark, path):
            return []
        rows = self.spark.read.schema("version int, folder string").parquet(path)
        return [r.folder for r in rows.orderBy("version").collect()]

    def add(self, df: DataFrame, partition_by: tuple[str, ...] = (), prefix: str = "v") -> int:
        """Write ``df`` as the next folder and record it; returns its number, from 1. ``prefix`` begins its name."""
        version = len(self.recorded()) + 1
        folder = f"change={prefix}{version}-{uuid.uuid4().hex[:12]}"
        df.write.mode("error").partitionBy(*partition_by).parquet(f"{self.root}/{folder}")
        (self.spark.createDataFrame([(version, folder)], "version int, folder string").coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_current"))
        return version
