"""Streaming operators on small made-up streams, one file per micro-batch."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from lakestrata.schema import LANDED_SCHEMA
from lakestrata.streaming.gold import GoldStream

FEED = "source string, run_date date, page int, fetched_at timestamp_ntz, status int, body string"


def write_batches(spark, root, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/b{i:03d}")
    return root


def stream(spark, root, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(root))


def at(day, hour=1):
    return dt.datetime(2026, 12, day, hour, 0, 0)


def rec(i, name=None):
    return {"id": str(i), "name": name or f"b{i}", "brewery_type": "micro"}


def landed_row(page, pos, name, loc="A", id_="1"):
    r = {f.name: None for f in LANDED_SCHEMA.fields}
    r.update(source="s", run_date=dt.date(2026, 12, 1), page=page, pos=pos, fetched_at=at(1),
             id=id_, name=name, brewery_type="micro", state_province=loc)
    return tuple(r[f.name] for f in LANDED_SCHEMA.fields)


def files_per_folder(table):
    folders = [f.parent for f in table.rglob("*.parquet")]
    return {folder: folders.count(folder) for folder in folders}


def test_a_batch_of_pages_is_fetched_from_its_source_once(spark, tmp_path):
    rows = [("a", dt.date(2026, 12, 1), 1, at(1), 200, json.dumps([rec(1)])), ("a", dt.date(2026, 12, 1), 2, at(1), 200, "[]")]
    fetched = spark.sparkContext.accumulator(0)

    def fetch(row):
        fetched.add(1)
        return row

    gold = GoldStream(spark, str(tmp_path / "stream"))
    gold.process(spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(fetch), FEED), 0)
    assert fetched.value == len(rows)
    assert [r.qtd_breweries for r in gold.summary().collect()] == [1]
