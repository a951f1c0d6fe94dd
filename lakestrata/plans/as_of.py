"""The curated layer as it stood on any past day.

Records may arrive days after their run date. At the end of each day, every snapshot that received
records is curated again over all it has so far, and stored as its next version. All versions of one
day form one part of the table, which readers see whole or not at all; other snapshots stay as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.operators.curate import as_read_back, fill_fallback, first_arrival
from lakestrata.operators.joins import join_small
from lakestrata.schema import CURATED_FIELDS, CURATED_SCHEMA, RECORD_FIELDS, SLOT, SNAPSHOT
from lakestrata.sources.lake import parse_run_date
from lakestrata.sources.versioned import VersionedTable

STORED_SCHEMA = T.StructType([*CURATED_SCHEMA.fields, T.StructField("version", T.LongType()),
                              T.StructField("stored_on", T.DateType())])


def snapshot_versions(landed: DataFrame) -> DataFrame:
    """(source, run_date, stored_on, version): the days on which each snapshot received records, numbered from 1."""
    days = landed.select(*SNAPSHOT, F.to_date("fetched_at").alias("stored_on")).distinct()
    return days.withColumn("version", F.row_number().over(Window.partitionBy(*SNAPSHOT).orderBy("stored_on")).cast("long"))


class CuratedVersions:
    """Every version of every curated snapshot, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root, ("stored_on",))

    def store(self, landed: DataFrame, days: Iterable | None = None) -> None:
        """Curate and store the snapshots that received records on ``days`` (default: all days not stored yet).

        ``landed`` holds all records so far; later ones than a day don't count for it. Storing a day
        again replaces what was stored for it."""
        versions = snapshot_versions(landed)
        arrived = {r.stored_on for r in versions.select("stored_on").distinct().collect()}
        if days is None:
            days = {d for d in arrived if self.table.part((d,)) not in self.table.versions()}
        chosen = sorted({parse_run_date(d) for d in days} & arrived)
        if not chosen:
            return
        # Each record is shuffled once, to the place of its brewery, where all versions are then formed and
        # written. Records without an id are one group, so only the first of each day goes there.
        payload = [f for f in RECORD_FIELDS if f != "id"]
        records = fill_fallback(landed.select(*SLOT, F.to_date("fetched_at").alias("day"), *RECORD_FIELDS))
        nameless = first_arrival(records.where("id IS NULL"), [*SNAPSHOT, "day", "id"], ["page", "pos"], payload)
        placed = records.where("id IS NOT NULL").unionByName(nameless).repartition(*SNAPSHOT, "id")
        known = join_small(placed, versions.where(F.col("stored_on").isin(chosen)), SNAPSHOT).where("day <= stored_on")
        curated = first_arrival(known, [*SNAPSHOT, "stored_on", "version", "id"], ["page", "pos"], payload)
        self.table.replace(as_read_back(curated).select(*SNAPSHOT, *CURATED_FIELDS, "version", "stored_on"), [(d,) for d in chosen])

    def read(self, day: dt.date | str) -> DataFrame:
        """Of each snapshot the latest version stored by the end of ``day``."""
        last = f"stored_on={parse_run_date(day)}"
        rows = self.table.read(STORED_SCHEMA, [part for part in self.table.versions() if part <= last])
        latest = rows.groupBy(*SNAPSHOT).agg(F.max("version").alias("version"))
        return join_small(rows, latest, [*SNAPSHOT, "version"]).select(*STORED_SCHEMA.fieldNames())
