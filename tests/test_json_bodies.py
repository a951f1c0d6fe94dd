"""Response bodies that are not exactly one JSON value, and what ingest makes of them."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lakestrata.functions import json as J
from lakestrata.operators.pages import schema_report
from lakestrata.sources.feed import decoded_pages, page_meta
from lakestrata.session import python_json_semantics
from lakestrata.sources.lake import Lake

# Made-up bodies, some deliberately broken.
VALID = ["[]", " [1, 2]\n", '{"a":1}', '{"a":1,"a":2}', '"x"', "0", "-1.5e3", "true", "null", '[{"a":[1]}]']
BROKEN = ["", " ", "[1] [2]", "[1]]", "['a']", '"a" "b"', '{"a":1} {"b":2}', '["a\tb"]', "[1", "1,2", "1,0]", "1]",
          '1,"e":0}', "nul", "01", "[1,]", "{a:1}", "<html>"]


def test_kinds(spark):
    python_json_semantics(spark)
    df = spark.createDataFrame([(b,) for b in VALID + BROKEN], "body string")
    got = {r.body: r.kind for r in df.select("body", J.body_kind(F.col("body")).alias("kind")).collect()}
    names = {list: "array", dict: "object", str: "string", bool: "boolean", type(None): "null"}
    assert got == {b: names.get(type(json.loads(b)), "number") for b in VALID} | {b: None for b in BROKEN}


def pages(spark, bodies):
    rows = [("s", date(2026, 1, 1), i + 1, datetime(2026, 1, 1), 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "source string, run_date date, page int, fetched_at timestamp_ntz, "
                                       "status int, body string")


def record(name, **more):
    return json.dumps({"id": name, "name": name, "brewery_type": "micro"} | more)


def test_numbers_with_a_fraction_are_double(spark):
    df = pages(spark, ["[%s,%s]" % (record("a", whole=3, part=10.0), record("b", whole=2**70, part=1)), "[]"])
    got = {r.field: r.data_type for r in schema_report(df).collect()}
    assert (got["whole"], got["part"]) == ("bigint", "double")


def test_a_body_is_parsed_in_one_place(spark):
    plan = decoded_pages(pages(spark, ["[1]"]))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("parse_json" in step.lower() or "parsejson" in step.lower() for step in plan.splitlines()) == 1


def test_elements_do_not_carry_their_whole_page(spark):
    plan = decoded_pages(pages(spark, ["[1]"]))._jdf.queryExecution().sparkPlan().toString()
    (explode,) = [step for step in plan.splitlines() if "Generate posexplode" in step]
    assert "body#" not in explode and explode.count("list#") == 1


def test_bronze_lines_keep_every_value(spark, tmp_path):
    """Made-up records with numbers, texts and keys that are hard to keep."""
    python_json_semantics(spark)
    d = date(2026, 1, 1)
    texts = ['{"a":1.234567890123456789012,"b":123456789012345678901234567890,"c":null,"d":[1,{"e":null}],"f":true}',
             '{"":"","a\\"b":"\\u0001 \\n \u00e9 \\"","k.x":"\U0001f37a"}', "{}"]
    rows = spark.createDataFrame([("s", d, 1, i, t) for i, t in enumerate(texts)], "source string, run_date date, page int, pos int, t string")
    lake = Lake(spark, str(tmp_path))
    lake.write_bronze(rows.select("source", "run_date", "page", "pos", F.parse_json("t").alias("record")), [d])
    stored = lake.read_bronze().orderBy("pos").select("source", "run_date", "page", "pos", F.to_json("record")).collect()
    assert [tuple(r)[:4] for r in stored] == [("s", d, 1, i) for i in range(3)]
    exact = lambda t: json.loads(t, parse_float=str)
    assert [exact(r[4]) for r in stored] == [exact(t) for t in texts]


def test_decoded_pages_agree_with_page_metadata(spark):
    bodies = ["[1, null, {}]", "[]", " [ ] ", "{}", '{"a": 1}', "null", '""', '"x"', "0", "-0.0", "7", "false", "true", "[1", "[1] 2", ""]
    rows = pages(spark, bodies)
    decoded = decoded_pages(rows.union(rows))
    described = decoded.where("pos IS NULL OR pos = 0").drop("pos", "elem")
    assert sorted(map(tuple, described.collect())) == sorted(map(tuple, page_meta(rows).select(*described.columns).collect()))
    assert [(r.page, r.pos) for r in decoded.where("pos IS NOT NULL").orderBy("page", "pos").collect()] == [(1, 0), (1, 1), (1, 2)]
