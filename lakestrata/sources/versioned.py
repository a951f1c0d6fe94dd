"""Tables whose parts are replaced whole, one switch at a time.

A table is partitioned by its ``keys``. Replacing some of its parts writes new folders beside the old
ones, which nobody reads yet. Creating one empty file for a part then switches its readers over::

    run_date=2026-12-01/_version=v1f…/          written first
    run_date=2026-12-01/_version=v9c…/          written by a later change
    _versions/run_date=2026-12-01@000002@v9c…   the highest number is in force

A change that stops before its switch leaves the part as it was. Folders are never changed, so older
versions stay readable, and a change may read the parts that it replaces. One change at a time
may write to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = "_version"
NO_ROWS = "none"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, keys: tuple[str, ...] = ("run_date",)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def part(self, value: Iterable) -> str:
        """Folder name of a part, such as ``run_date=2026-12-01``."""
        return "/".join(f"{k}={v}" for k, v in zip(self.keys, value, strict=True))

    def versions(self) -> dict[str, list[str]]:
        """The recorded versions of every part, oldest first."""
        log = self._path(f"{self.root}/_versions")
        if not self._files.exists(log):
            return {}
        names = sorted(s.getPath().getName().split("@") for s in self._files.listStatus(log))
        out: dict[str, list[str]] = {}
        for part, _, version in names:
            out.setdefault(part.replace(",", "/"), []).append(version)
        return out

    def replace(self, df: DataFrame, values: Iterable[tuple], fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
        """Replace the parts ``values`` by the rows of ``df``, which holds no others. A part without rows
        becomes empty."""
        version = f"v{uuid.uuid4().hex[:12]}"
        (df.withColumn(VERSION, F.lit(version)).write.mode("append").partitionBy(*self.keys, VERSION, *partition_by)
         .format(fmt).save(self.root))
        self._switch([self.part(v) for v in values], version)

    def _switch(self, parts: list[str], version: str) -> None:
        known = self.versions()
        for part in parts:
            written = self._files.exists(self._path(f"{self.root}/{part}/{VERSION}={version}"))
            name = f"{part.replace('/', ',')}@{len(known.get(part, [])) + 1:06d}@{version if written else NO_ROWS}"
            self._files.create(self._path(f"{self.root}/_versions/{name}"), False).close()

    def read(self, schema: T.StructType, parts: Iterable[str] | None = None, fmt: str = "parquet",
             number: int | None = None) -> DataFrame:
        """Rows of the given (default: all) parts, as they are now or as version ``number`` from 1 held them."""
        known = self.versions()
        chosen = []
        for part in known if parts is None else parts:
            recorded = known.get(part, [])
            if recorded and (number is None or number <= len(recorded)):
                version = recorded[-1 if number is None else number - 1]
                if version != NO_ROWS:
                    chosen.append(f"{self.root}/{part}/{VERSION}={version}")
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", self.root).format(fmt).load(chosen)
                .select(*[F.col(f"`{n}`") for n in schema.fieldNames()]))
