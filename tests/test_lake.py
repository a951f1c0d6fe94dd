"""Lake layout: partition values read back exactly, dates replaced whole, reruns and
restarts equal to one clean run."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from table_rows import rows_of, shuffles
from lakestrata.schema import CURATED_SCHEMA
from lakestrata.sources.lake import SILVER, Lake
from lakestrata.sources.snapshots import read_location, read_partitioned, write_by_location, write_partitioned

D1, D2 = dt.date(2026, 12, 1), dt.date(2026, 12, 2)


def curated_rows(spark, locs, run_date=D1):
    rows = []
    for i, loc in enumerate(locs):
        r = {f.name: None for f in CURATED_SCHEMA.fields}
        r.update(source="api-t", run_date=run_date, id=str(i), name=f"n{i}", state_province=loc)
        rows.append(tuple(r[f.name] for f in CURATED_SCHEMA.fields))
    return spark.createDataFrame(rows, CURATED_SCHEMA)


ODD_LOCATIONS = ["01", "1", "a/b=c", "Kärnten", "서울", " padded ", "Valmora", "valmora", None]


def test_partition_values_read_back_exactly(spark, tmp_path):
    df = curated_rows(spark, ODD_LOCATIONS)
    root = str(tmp_path / "by_loc")
    write_by_location(df, root)
    for loc in ODD_LOCATIONS[:-1]:
        got = [r.state_province for r in read_location(spark, root, loc).collect()]
        assert got == [loc]
    root2 = str(tmp_path / "by_date_loc")
    write_partitioned(df, root2)
    got = sorted(rows_of(read_partitioned(spark, root2).select("state_province")), key=repr)
    assert got == sorted([(x,) for x in ODD_LOCATIONS], key=repr)


def test_partition_read_prunes_to_one_folder(spark, tmp_path):
    root = str(tmp_path / "by_loc")
    write_by_location(curated_rows(spark, ["x", "y", "z"]), root)
    plan = read_location(spark, root, "y")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(state_province" in plan and "= y)" in plan


def test_silver_rerun_replaces_the_whole_date(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.write_silver(curated_rows(spark, ["A", "B"], D1).unionByName(
        curated_rows(spark, ["C"], D2)), [D1, D2])
    lake.write_silver(curated_rows(spark, ["A"], D1), [D1])
    got = sorted((r.run_date, r.state_province) for r in lake.read_silver().collect())
    assert got == [(D1, "A"), (D2, "C")]
    assert not os.path.exists(tmp_path / "lake/silver/breweries/run_date=2026-12-01/state_province=B")


def test_older_versions_and_emptied_dates(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    for locations in (["A"], ["B", "C"], []):
        lake.write_silver(curated_rows(spark, locations), [D1])
    lake.write_silver(curated_rows(spark, ["D"], D2), [D2])
    assert [r.state_province for r in lake.read_silver().collect()] == ["D"]
    assert lake.finished(SILVER) == [D1, D2]
    old = [sorted(r.state_province for r in lake.read_silver(version=n).collect()) for n in (1, 2, 3)]
    assert old == [["A", "D"], ["B", "C"], []]
    # A rewrite may read what it replaces.
    lake.write_silver(lake.read_silver([D2]).withColumn("name", F.lit("again")), [D2])
    assert [r.name for r in lake.read_silver([D2]).collect()] == ["again"]


def test_blank_location_reads_back_as_null(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.write_silver(curated_rows(spark, ["", "x"]), [D1])
    assert sorted(rows_of(lake.read_silver().select("state_province")), key=repr) == [("x",), (None,)]


def test_json_array_documents_round_trip_and_truncation_fails(spark, tmp_path):
    import glob

    from py4j.protocol import Py4JJavaError

    from lakestrata.sources.raw_json import read_json_arrays, write_json_arrays
    rows = [("2026-12-01", "s", 1, i, f"n{i}", None if i % 2 else "Kärnten") for i in range(5)]
    # Copies of the first and the last element, and a third element with the slot of another.
    rows += [rows[0], rows[4], rows[4], ("2026-12-01", "s", 1, 0, "other", None)]
    df = spark.createDataFrame(rows, "run_date string, source string, page int, pos int, "
                                     "name string, state string")
    root = str(tmp_path / "arrays")
    write_json_arrays(df, root, ["run_date", "source"], ["page", "pos"])
    docs = [p for p in glob.glob(f"{root}/**/*.txt", recursive=True)]
    assert len(docs) == 1
    text = open(docs[0], encoding="utf-8").read()
    assert text.startswith("[") and text.rstrip().endswith("]") and "Kärnten" in text
    back = read_json_arrays(spark, root)
    assert sorted((r.pos, r.name, r.state) for r in back.collect()) == sorted(r[3:] for r in rows)
    # Deliberately corrupted copy of the document, cut in the middle, made up for this test.
    broken = tmp_path / "broken" / "doc.txt"
    broken.parent.mkdir()
    broken.write_text(text[: len(text) // 2], encoding="utf-8")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_json_arrays(spark, str(broken.parent)).collect()


def test_json_array_elements_are_shuffled_only_to_their_document(spark, tmp_path, monkeypatch):
    from lakestrata.sources import raw_json
    plans, small = [], raw_json.checked_small
    monkeypatch.setattr(raw_json, "checked_small", lambda df: plans.extend(shuffles(df)) or small(df))
    df = spark.range(20).selectExpr("'2026-12-01' run_date", "'s' source", "id page", "id pos")
    raw_json.write_json_arrays(df, str(tmp_path / "arrays"), ["run_date", "source"], ["page", "pos"])
    assert raw_json.read_json_arrays(spark, str(tmp_path / "arrays")).count() == 20
    assert plans and not any("_pos" in line for line in plans)


def test_json_lines_are_written_where_they_are_read(spark, tmp_path):
    from lakestrata.sources.raw_json import read_json_lines, write_json_lines
    df = spark.range(0, 90, 1, 3).selectExpr("id", "date_add(date'2026-12-01', cast(id % 2 as int)) run_date")
    write_json_lines(df, str(tmp_path / "lines"))
    assert [len(list(day.glob("*.json"))) for day in (tmp_path / "lines").glob("run_date=*")] == [3, 3]
    assert sorted(rows_of(read_json_lines(spark, str(tmp_path / "lines"), df.schema))) == sorted(rows_of(df))
