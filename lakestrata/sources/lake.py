"""The dated lake: bronze, silver and gold folders with one sub-folder per run date.

Layout under a lake root (any Hadoop filesystem URI)::

    bronze/breweries/run_date=YYYY-MM-DD/_version=…/                     JSON lines {source, page, pos, record}
    silver/breweries/run_date=YYYY-MM-DD/_version=…/state_province=…/    Parquet
    gold/brewery_summary/run_date=YYYY-MM-DD/_version=…/                 Parquet, unpartitioned

A rerun writes a new version of each of its dates and then switches to it (see ``versioned``), so a
date is replaced whole or not at all, no stale location partitions survive, and other dates are
never touched. Dates are validated before any path is formed.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.functions import json as J
from lakestrata.schema import CURATED_SCHEMA, SUMMARY_SCHEMA
from lakestrata.sources.versioned import VersionedTable

_DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")

BRONZE = ("bronze", "breweries")
SILVER = ("silver", "breweries")
GOLD = ("gold", "brewery_summary")
ROWS_PER_FILE = 1_000_000


def parse_run_date(value) -> dt.date:
    """A run date from a date or ``YYYY-MM-DD`` text; anything else raises ValueError."""
    if isinstance(value, dt.datetime):
        raise ValueError(f"run date must be a calendar date, got {value!r}")
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not _DATE_RE.match(value):
        raise ValueError(f"run date must be YYYY-MM-DD, got {value!r}")
    return dt.date.fromisoformat(value)


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


class Lake:
    """Paths and readers/writers of one lake root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def dataset(self, layer_dataset: tuple[str, str]) -> str:
        return f"{self.root}/{layer_dataset[0]}/{layer_dataset[1]}"

    def date_path(self, layer_dataset: tuple[str, str], run_date) -> str:
        d = parse_run_date(run_date)
        return f"{self.dataset(layer_dataset)}/run_date={d.isoformat()}"

    def table(self, layer_dataset: tuple[str, str]) -> VersionedTable:
        return VersionedTable(self.spark, self.dataset(layer_dataset))

    def finished(self, layer_dataset: tuple[str, str]) -> list[dt.date]:
        """Run dates of which some version was completed."""
        parts = self.table(layer_dataset).versions()
        return sorted(dt.date.fromisoformat(part.removeprefix("run_date=")) for part in parts)

    def write_dates(self, df: DataFrame, layer_dataset: tuple[str, str], dates, fmt: str = "parquet",
                    partition_by: tuple[str, ...] = ()) -> None:
        """Replace ``dates`` by the rows of ``df``, which must hold only those dates, in one job.
        Other dates are left alone."""
        dates = sorted({parse_run_date(d) for d in dates})
        if dates:
            self.table(layer_dataset).replace(df, [(d,) for d in dates], fmt, partition_by)

    def read_dates(self, layer_dataset: tuple[str, str], schema: T.StructType, run_dates=None, fmt: str = "parquet",
                   version: int | None = None) -> DataFrame:
        """Rows of the given (default: all finished) dates. ``version`` reads an older state, 1 being the
        first that a date had; dates that had no such version give no rows."""
        parts = None if run_dates is None else [f"run_date={d}" for d in sorted({parse_run_date(d) for d in run_dates})]
        return self.table(layer_dataset).read(schema, parts, fmt, version)

    def write_bronze(self, records: DataFrame, dates) -> None:
        """Replace the given dates of bronze with ``records`` (source, run_date, page, pos,
        record VARIANT of an object), one JSON object per line with every field, nulls included."""
        # As a map, a record has its keys written by the line's own JSON writer; a VARIANT starts a new one for each text.
        line = F.to_json(F.struct("source", "page", "pos", J.object_entries(F.col("record")).alias("record")))
        self.write_dates(records.select("run_date", line.alias("value")), BRONZE, dates, "text")

    def read_bronze(self, run_dates=None) -> DataFrame:
        """Bronze lines of the given (default: all finished) dates as source, run_date, page,
        pos and record (VARIANT)."""
        schema = T.StructType([T.StructField("value", T.StringType()),
                               T.StructField("run_date", T.DateType())])
        line = F.from_json("value", "source string, page int, pos int, record variant", {"mode": "FAILFAST"})
        return self.read_dates(BRONZE, schema, run_dates, "text").select("run_date", line.alias("line")).select(
            "line.source", "run_date", "line.page", "line.pos", "line.record")

    def write_silver(self, curated: DataFrame, dates, rows: int | None = None) -> None:
        """Replace the given dates of silver with all columns of ``curated``, partitioned by location.

        Rows are rebalanced on (run_date, location) first so that each location folder is
        written by few tasks; adaptive execution splits a hot location into several files
        instead of one oversized task. When the row count is known, it sets the number of
        write tasks (about a million rows each, at least one per core)."""
        hint = ["run_date", "state_province"]
        if rows is not None:
            tasks = max(self.spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_FILE))
            hint = [tasks, *hint]
        self.write_dates(curated.hint("rebalance", *hint), SILVER, dates, partition_by=("state_province",))

    def read_silver(self, run_dates=None, schema: T.StructType = CURATED_SCHEMA, version: int | None = None) -> DataFrame:
        """Curated rows of the given (default: all finished) dates, partition values as text.
        A ``schema`` with further fields reads those too; dates without them give null."""
        return self.read_dates(SILVER, schema, run_dates, version=version)

    def write_gold(self, summary: DataFrame, dates) -> None:
        """Replace the given dates of the summary, unpartitioned within a date and sorted by
        source, location and type."""
        df = (summary.select(*SUMMARY_SCHEMA.fieldNames()).repartition("run_date")
              .sortWithinPartitions("run_date", "source", F.col("state_province").asc_nulls_first(),
                                    F.col("brewery_type").asc_nulls_first()))
        self.write_dates(df, GOLD, dates)

    def read_gold(self, run_dates=None, version: int | None = None) -> DataFrame:
        return self.read_dates(GOLD, SUMMARY_SCHEMA, run_dates, version=version)
