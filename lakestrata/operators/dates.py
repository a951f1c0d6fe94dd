"""Links between a source's consecutive run dates (tables of one row per snapshot)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.schema import SNAPSHOT


def snapshot_dates(df: DataFrame) -> DataFrame:
    """(source, run_date, prev_date, next_date, date_index) for every snapshot in ``df``.

    prev_date and next_date are the neighbouring run dates of the same source present in
    ``df``; date_index numbers a source's run dates from 1. The window runs over one row per
    snapshot, so its groups are as small as a source's list of dates.
    """
    snaps = df.select(*SNAPSHOT).distinct()
    w = Window.partitionBy("source").orderBy("run_date")
    return snaps.select(
        *SNAPSHOT,
        F.lag("run_date").over(w).alias("prev_date"),
        F.lead("run_date").over(w).alias("next_date"),
        F.row_number().over(w).alias("date_index"),
    )
