"""Summaries kept from changes, range sketches, spellings and values at fetch time against recounts in plain Python."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F
from table_rows import rows_of

from lakestrata.jobs import curated, landed
from lakestrata.operators.curate import as_read_back, curate
from lakestrata.operators.history import VALUE_FIELDS, scd2_history, values_at_fetch
from lakestrata.operators.spelling import misspelt_values
from lakestrata.operators.summarize import summarize
from lakestrata.plans.changes import ChangingSummary
from lakestrata.plans.distinct import DistinctByRange
from lakestrata.tables import curated_breweries, landed_records


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    return f"{data_root}/{request.param}"


def place(row):
    return next(v for v in (row["state_province"], row["state"], "Unknown") if v is not None) or None


def test_summary_from_changes(spark, data):
    rows = [r.asDict() for r in landed_records(spark, data).collect()]
    expected, before = set(), collections.Counter()
    for day in sorted({r["fetched_at"].date() for r in rows}):
        kept = {}
        for r in sorted((r for r in rows if r["fetched_at"].date() <= day and r["id"] is not None), key=lambda r: (r["page"], r["pos"])):
            kept.setdefault((r["source"], r["run_date"], r["id"]), (r["brewery_type"], place(r)))
        after = collections.Counter((k[0], k[1], *group) for k, group in kept.items())
        expected |= {(day, *g, after[g] - before[g], after[g]) for g in after.keys() | before.keys() if after[g] != before[g]}
        before = after
    got = rows_of(landed.summary_from_changes(spark, data))
    assert len(got) == len(expected) and set(got) == expected


def test_days_applied_one_by_one_and_twice(spark, small, tmp_path):
    rows = landed_records(spark, small).where("run_date <= '2026-12-03'")
    step, whole = (ChangingSummary(spark, str(tmp_path / n)) for n in ("step", "whole"))
    whole.apply(rows)
    for (day,) in rows.select(F.to_date("fetched_at").alias("day")).distinct().orderBy("day").collect():
        step.apply(rows.where(F.to_date("fetched_at") == F.lit(day)))
    step.apply(rows.where(F.to_date("fetched_at") == F.lit(day)))
    assert sorted(rows_of(step.changes()), key=repr) == sorted(rows_of(whole.changes()), key=repr)
    recount = summarize(as_read_back(curate(rows))).where("qtd_breweries > 0")
    assert sorted(rows_of(step.summary()), key=repr) == sorted(rows_of(recount), key=repr)


def check_ranges(rows, got):
    ids = collections.defaultdict(set)
    for source, day, key in rows:
        ids[source, day] |= {key} - {None}
    seen = set()
    for r in got:
        seen.add((r.source, r.first_date, r.last_date))
        every = set().union(*(v for (s, d), v in ids.items() if s == r.source and r.first_date <= d <= r.last_date))
        allowed = 0.03 * len(every)
        assert abs(r.est_ids - len(every)) <= allowed and r.est_gone <= r.est_ids
        assert abs(r.est_gone - len(every - ids[r.source, r.last_date])) <= allowed
    assert len(seen) == len(got) and seen == {(s, a, b) for s, a in ids for t, b in ids if s == t and a <= b}


def test_distinct_by_range(spark, data):
    rows = rows_of(curated_breweries(spark, data).select("source", "run_date", "id"))
    check_ranges(rows, curated.distinct_breweries_by_range(spark, data).collect())


def test_large_ranges_date_by_date(spark, tmp_path):
    """More ids than a sketch holds exactly, some dates with null ids only, and dates added singly."""
    ids = F.when(F.col("d") != 3, (F.col("id") + F.col("d") * 9_000).cast("string"))
    rows = spark.range(60_000).crossJoin(spark.range(6).withColumnRenamed("id", "d")).select(
        F.lit("s").alias("source"), F.expr("date_add(DATE'2026-01-01', int(d * d))").alias("run_date"), ids.alias("id"))
    table = DistinctByRange(spark, str(tmp_path / "sketches"))
    table.add(rows.where("run_date > '2026-01-02'"))
    table.add(rows.where("run_date <= '2026-01-02'"))
    check_ranges(rows_of(rows), table.ranges().collect())


def edits(a, b):
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, line[0] = line[0], i
        for j, y in enumerate(b, 1):
            last, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, last + (x != y))
    return line[-1]


def expected_spellings(counts):
    out = set()
    for value, rows in counts.items():
        fits = [(d, -n, other) for other, n in counts.items() if n >= 10 * rows and abs(len(other) - len(value)) < 3
                and (d := edits(value, other)) <= min(2, len(value) // 4)]
        if fits:
            d, n, other = min(fits)
            out.add((value, other, d, rows, -n))
    return out


def test_misspelt_locations(spark, data):
    slots = {(r["source"], r["run_date"], r["page"], r["pos"], r["state_province"]) for r in landed_records(spark, data).collect()}
    counts = collections.Counter(s[-1] for s in slots if s[-1] is not None)
    assert set(rows_of(landed.misspelt_locations(spark, data))) == expected_spellings(counts)


def test_spellings(spark):
    """Made-up names with up to three edits, of any length and with characters outside the basic plane."""
    rng = random.Random(1)
    counts = {}
    for _ in range(60):
        name = "".join(rng.choices("abcé🍺 ", k=rng.randint(1, 14)))
        counts[name] = rng.choice([10, 50, 400])
        for _ in range(8):
            typo = list(name)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(typo) + 1)
                typo[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "x"])
            counts.setdefault("".join(typo), rng.randint(1, 5))
    counts |= {"": 900, "long" * 300: 40, "long" * 299 + "lng": 2}
    got = rows_of(misspelt_values(spark.createDataFrame(list(counts.items()), "value string, rows long")))
    expected = expected_spellings(counts)
    assert len(expected) > 100 and len(got) == len(expected) and set(got) == expected


def test_values_at_fetch_time(spark, data):
    table = landed_records(spark, data)
    versions = collections.defaultdict(list)
    for v in scd2_history(as_read_back(curate(table))).collect():
        versions[v.source, v.id].append(v)
    expected = set()
    for r in table.collect():
        if r.id is None:
            continue
        day = r.fetched_at.date()
        valid = [v for v in versions[r.source, r.id] if v.valid_from <= day and (v.valid_to is None or day < v.valid_to)]
        assert len(valid) < 2
        outcome = "absent"
        if valid:
            own = r.asDict() | {"state_province": place(r.asDict())}
            outcome = "current" if all(own[f] == valid[0][f] for f in VALUE_FIELDS) else "outdated"
        expected.add((r.source, r.run_date, r.page, r.pos, r.id, valid[0].valid_from if valid else None, outcome))
    got = rows_of(landed.values_at_fetch_time(spark, data))
    assert len(got) == len(expected) and set(got) == expected
    assert {r[-1] for r in got} >= {"current", "outdated"}


def test_records_are_compared_with_versions_by_hashes(spark, data):
    records = landed_records(spark, data)
    history = spark.createDataFrame([], scd2_history(as_read_back(curate(records))).schema)
    plan = values_at_fetch(records, history)._jdf.queryExecution().executedPlan().toString()
    # Copies of a record are dropped once only its hashes are left.
    assert "first(own" in plan and "first(website_url" not in plan
