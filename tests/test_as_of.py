"""Past states of the curated layer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from table_rows import rows_of, shuffles

from lakestrata.operators.curate import as_read_back, curate
from lakestrata.plans.as_of import CuratedVersions
from lakestrata.schema import CURATED_SCHEMA
from lakestrata.sources.versioned import VersionedTable
from lakestrata.tables import landed_records

FIELDS = CURATED_SCHEMA.fieldNames()


def ordered(df):
    return sorted(rows_of(df), key=repr)


def arrival_days(rows):
    return [r[0] for r in rows.select(F.to_date("fetched_at").alias("d")).distinct().orderBy("d").collect()]


def test_every_day_equals_curating_what_had_arrived(spark, odd, tmp_path):
    landed = landed_records(spark, odd)
    versions = CuratedVersions(spark, str(tmp_path / "v"))
    versions.store(landed)
    days = arrival_days(landed)
    for day in (days[0], days[len(days) // 2], days[-1]):
        known = landed.where(F.to_date("fetched_at") <= F.lit(day))
        assert ordered(versions.read(day).select(*FIELDS)) == ordered(as_read_back(curate(known)).select(*FIELDS))
    assert versions.read("2000-01-01").isEmpty()


def test_days_stored_one_by_one_and_again(spark, odd, tmp_path):
    landed = landed_records(spark, odd)
    days = arrival_days(landed)
    whole, steps = CuratedVersions(spark, str(tmp_path / "whole")), CuratedVersions(spark, str(tmp_path / "steps"))
    whole.store(landed)
    for day in [*days, days[1]]:
        steps.store(landed.where(F.to_date("fetched_at") <= F.lit(max(day, days[1]))), [day])
    assert ordered(steps.read(days[-1])) == ordered(whole.read(days[-1]))
    assert whole.read(days[-1]).agg(F.max("version")).first()[0] > 1


def test_a_stop_leaves_the_previous_version(spark, odd, tmp_path, monkeypatch):
    landed = landed_records(spark, odd)
    days = arrival_days(landed)
    versions = CuratedVersions(spark, str(tmp_path / "v"))
    versions.store(landed, days[:-1])
    before = ordered(versions.read(days[-1]))

    def stop(*_):
        raise RuntimeError("stopped after the write")

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_switch", stop)
        with pytest.raises(RuntimeError):
            versions.store(landed)
    assert ordered(versions.read(days[-1])) == before
    versions.store(landed)
    assert ordered(versions.read(days[-1]).select(*FIELDS)) == ordered(as_read_back(curate(landed)).select(*FIELDS))


def test_no_records(spark, odd, tmp_path):
    versions = CuratedVersions(spark, str(tmp_path / "v"))
    versions.store(landed_records(spark, odd).limit(0))
    assert versions.read("2026-12-14").isEmpty()


def test_records_are_shuffled_before_they_are_multiplied_by_versions(spark, odd, tmp_path, monkeypatch):
    stored = []
    monkeypatch.setattr(VersionedTable, "replace", lambda self, df, values: stored.append(shuffles(df)))
    CuratedVersions(spark, str(tmp_path / "v")).store(landed_records(spark, odd))
    assert stored[0] and not any("stored_on" in line or "version" in line for line in stored[0])
