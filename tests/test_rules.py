"""Edge cases of the ingest, curation and summary rules, on small rows built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakestrata.functions import json as J
from lakestrata.operators.curate import as_read_back, curate, fill_fallback
from lakestrata.operators.summarize import sort_summary, summarize, top_k
from lakestrata.schema import LANDED_SCHEMA
from lakestrata.sources.lake import Lake, parse_run_date

D = dt.date(2026, 3, 16)
T0 = dt.datetime(2026, 3, 16, 1, 0, 0)
FEED = "source string, run_date date, page int, fetched_at timestamp_ntz, status int, body string"


def pages_df(spark, pages, source="api-t", run_date=D):
    rows = [(source, run_date, p, T0, st, body) for p, (st, body) in pages.items()]
    return spark.createDataFrame(rows, FEED)


def rec(i, **kw):
    r = {"id": str(i), "name": f"Brewery {i}", "brewery_type": "micro"}
    r.update(kw)
    return r


def test_body_kinds_and_falsy(spark):
    bodies = ["[]", " [1,2] ", "[1] x", "", '""', "0", "-0.0", "0e5", "false", "true", "{}",
              "\t{ }\n", "null", "[{", "upstream error", '{"a":1}', "1.5", "01"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    kind = J.body_kind(F.col("body"))
    got = {r.body: (r.kind, r.falsy) for r in
           df.select("body", kind.alias("kind"), J.is_falsy(F.col("body"), kind).alias("falsy"))
           .collect()}
    assert got["[]"] == ("array", True)
    assert got[" [1,2] "] == ("array", False)
    assert got["[1] x"][0] is None
    assert got[""][0] is None
    assert got['""'] == ("string", True)
    assert got["0"] == ("number", True) and got["-0.0"] == ("number", True)
    assert got["0e5"] == ("number", True)
    assert got["false"] == ("boolean", True) and got["true"] == ("boolean", False)
    assert got["{}"] == ("object", True) and got["\t{ }\n"] == ("object", True)
    assert got["null"] == ("null", True)
    assert got["[{"][0] is None and got["upstream error"][0] is None
    assert got['{"a":1}'] == ("object", False) and got["1.5"] == ("number", False)
    assert got["01"][0] is None


def landed_df(spark, rows):
    base = {f.name: None for f in LANDED_SCHEMA.fields}
    full = []
    for i, r in enumerate(rows):
        row = dict(base, source="api-t", run_date=D, page=1, pos=i, fetched_at=T0)
        row.update(r)
        full.append(tuple(row[f.name] for f in LANDED_SCHEMA.fields))
    return spark.createDataFrame(full, LANDED_SCHEMA)


def test_fallback_fills_only_nulls(spark):
    df = landed_df(spark, [{"state_province": "CA", "state": "TX"},
                           {"state_province": None, "state": "TX"},
                           {"state_province": None, "state": None},
                           {"state_province": "", "state": "TX"},
                           {"state_province": "unknown", "state": "TX"}])
    got = [r.state_province for r in fill_fallback(df).orderBy("pos").collect()]
    assert got == ["CA", "TX", "Unknown", "", "unknown"]


def test_dedup_keeps_first_arrival_and_one_null_id(spark):
    df = landed_df(spark, [{"id": "a", "name": "late", "page": 2, "pos": 0},
                           {"id": "a", "name": "early", "page": 1, "pos": 3},
                           {"id": None, "name": "n1", "page": 1, "pos": 1},
                           {"id": None, "name": "n2", "page": 1, "pos": 0},
                           {"id": "A", "name": "upper", "page": 3, "pos": 0}])
    got = {r.id: r.name for r in curate(df).collect()}
    assert got == {"a": "early", None: "n2", "A": "upper"}


def test_summary_counts_non_null_ids_and_sorts_nulls_first(spark):
    df = landed_df(spark, [{"id": None, "brewery_type": "micro", "state_province": "b"},
                           {"id": "1", "brewery_type": None, "state_province": "b"},
                           {"id": "2", "brewery_type": "micro", "state_province": "B"},
                           {"id": "3", "brewery_type": "micro", "state_province": "a"},
                           {"id": "4", "brewery_type": "micro", "state": None}])
    s = summarize(as_read_back(curate(df)))
    got = [(r.state_province, r.brewery_type, r.qtd_breweries) for r in sort_summary(s).collect()]
    assert got == [("B", "micro", 1), ("Unknown", "micro", 1), ("a", "micro", 1),
                   ("b", None, 1), ("b", "micro", 0)]
    first = [r.rank for r in top_k(s, 2).collect()]
    assert sorted(first) == [1, 2]


def test_run_date_is_checked_before_any_path(spark, tmp_path):
    for bad in ["../x", "2026-02-30", "2026-3-16", "20260316", "", None, dt.datetime(2026, 1, 1)]:
        with pytest.raises(ValueError):
            parse_run_date(bad)
    lake = Lake(spark, str(tmp_path / "lake"))
    with pytest.raises(ValueError):
        lake.date_path(("silver", "breweries"), "../../etc")
    assert not (tmp_path / "lake").exists()


def test_running_total_crosses_blocks(spark):
    from lakestrata.operators.pages import running_total
    rows = [("s", D, p, p % 7) for p in range(1, 300)]
    df = spark.createDataFrame(rows, "source string, run_date date, page int, n bigint")
    got = {r.page: r.total for r in running_total(df, ["source", "run_date"], "page", "n", "total",
                                                   block=16).collect()}
    acc = 0
    for p in range(1, 300):
        acc += p % 7
        assert got[p] == acc
