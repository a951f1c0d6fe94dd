"""Feed-page jobs against a plain-Python model of the paging and validation rules."""

from __future__ import annotations

import pytest

import feed_model as FM
from table_rows import rows_of
from lakestrata.jobs import feed


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    rows = [r.asDict() for r in spark.read.parquet(f"{data_dir}/feed_pages.parquet").collect()]
    return data_dir, FM.snapshots(rows)


def test_ingest_outcome(spark, case):
    data_dir, snaps = case
    expected = {k: FM.outcome(p)[:4] for k, p in snaps.items()}
    got = {(r.source, r.run_date): (r.status, r.records, r.first_bad, r.reason)
           for r in feed.ingest_outcome(spark, data_dir).collect()}
    assert got == expected


def test_paged_scan_and_union(spark, case):
    data_dir, snaps = case
    scan, union = set(), set()
    for k, pages in snaps.items():
        r = FM.readable(pages)
        if r is None:
            continue
        end, vals = r
        for p in range(1, end):
            for i, e in enumerate(vals[p]):
                obj = isinstance(e, dict)
                scan.add((k[0], k[1], p, i, obj, FM.text_of(e.get("id")) if obj else None,
                          FM.text_of(e.get("name")) if obj else None))
                if obj:
                    union.add((k[0], k[1], p, i) + tuple(FM.text_of(e.get(f)) for f in
                              ["id", "name", "state", "state_province", "address_3", "street"]))
    assert set(rows_of(feed.paged_scan(spark, data_dir))) == scan
    assert set(rows_of(feed.page_union(spark, data_dir))) == union


def test_ingest_bronze(spark, case):
    data_dir, snaps = case
    expected = set()
    for k, pages in snaps.items():
        st, _, _, _, recs = FM.outcome(pages)
        if st == "written":
            for p, i, e in recs:
                expected.add((k[0], k[1], p, i) + tuple(FM.text_of(e.get(f)) for f in feed.BRONZE_FIELDS))
    assert set(rows_of(feed.ingest_bronze(spark, data_dir))) == expected


def test_page_level_reports(spark, case):
    data_dir, snaps = case
    assert set(rows_of(feed.page_progress(spark, data_dir))) == FM.page_progress(snaps)
    assert set(rows_of(feed.validate_shape(spark, data_dir))) == FM.shape_violations(snaps)
    assert set(rows_of(feed.json_decode(spark, data_dir))) == FM.decode_report(snaps)
    assert set(rows_of(feed.short_pages(spark, data_dir))) == FM.short_pages(snaps)
    assert set(rows_of(feed.pages_after_end(spark, data_dir))) == FM.pages_after_end(snaps)


def test_json_profiles(spark, case):
    data_dir, snaps = case
    assert set(rows_of(feed.schema_report(spark, data_dir))) == FM.schema_report(snaps)
    assert set(rows_of(feed.field_type_profile(spark, data_dir))) == FM.field_type_profile(snaps)
    got = {(s, d, f, tuple(k), tuple(p)) for s, d, f, k, p in
           rows_of(feed.schema_drift_report(spark, data_dir))}
    assert got == FM.schema_drift(snaps)
