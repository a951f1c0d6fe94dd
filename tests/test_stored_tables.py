"""Stored tables that grow by one run date at a time. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lakestrata.jobs import curated as jobs
from lakestrata.operators.curate import curate
from lakestrata.operators.history import merge_effects, scd2_history
from lakestrata.plans.current import CurrentTable
from lakestrata.plans.history import HistoryTable
from lakestrata.schema import CURATED_SCHEMA


def snapshot(spark, day, **names):
    """Curated rows of one source; an id "none" stands for a null id."""
    none = dict.fromkeys(CURATED_SCHEMA.fieldNames())
    rows = [none | {"source": "s", "run_date": dt.date(2026, 5, day), "id": None if i == "none" else i, "name": n}
            for i, n in names.items()]
    return spark.createDataFrame([tuple(r.values()) for r in rows], CURATED_SCHEMA)


def state(table):
    return {r.id: (r.name, r.last_seen.day, r.active) for r in table.read().collect()}


def test_merges_tell_what_they_did(spark, tmp_path):
    table = CurrentTable(spark, str(tmp_path))
    table.merge(snapshot(spark, 1, a="A", b="B", c="C", d="D"))
    table.merge(snapshot(spark, 2, a="A", b="B", c="C"))
    before = table.merge(snapshot(spark, 2, a="A", b="B", c="C"))
    assert state(table) == {"a": ("A", 2, True), "b": ("B", 2, True), "c": ("C", 2, True), "d": ("D", 1, False)}
    table.merge(snapshot(spark, 3, a="A", b="new", d="D", e="E"))
    effects = merge_effects(table.read(before), table.read())
    assert {r.id: r.change for r in effects.collect()} == {
        "a": "unchanged", "b": "updated", "c": "deactivated", "d": "reactivated", "e": "inserted"}


def test_date_with_only_null_ids_and_corrected_date(spark, tmp_path):
    table = CurrentTable(spark, str(tmp_path))
    table.merge(snapshot(spark, 1, a="A", b="B"))
    table.merge(snapshot(spark, 1, a="right"))
    assert state(table) == {"a": ("right", 1, True), "b": ("B", 1, False)}
    table.merge(snapshot(spark, 2, none="x"))
    assert state(table) == {"a": ("right", 1, False), "b": ("B", 1, False)}


def test_interrupted_merge_does_not_stop_the_next(spark, tmp_path, monkeypatch):
    table = CurrentTable(spark, str(tmp_path))
    table.merge(snapshot(spark, 1, a="A"))

    def stop(*_):
        raise RuntimeError("stopped before the change was recorded")

    with monkeypatch.context() as m:
        m.setattr(spark, "createDataFrame", stop)
        later = as_another_day(table, 2)
        with pytest.raises(RuntimeError):
            table.merge(later)
    assert state(table) == {"a": ("A", 1, True)}
    table.merge(snapshot(spark, 2, a="B"))
    assert state(table) == {"a": ("B", 2, True)}


def as_another_day(table, day):
    """The stored rows as the snapshot of another day."""
    return table.read().selectExpr("source", f"date'2026-05-0{day}' AS run_date", "id", *[
        f for f in CURATED_SCHEMA.fieldNames() if f not in ("source", "run_date", "id")])


def test_extending_leaves_closed_versions_in_place(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path))
    table.build(snapshot(spark, 1, a="A", b="B").union(snapshot(spark, 2, a="A2", b="B")))

    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
                for d, _, names in os.walk(tmp_path) if "current=false" in d for f in names}

    old = files()
    for _ in range(2):
        table.extend(snapshot(spark, 3, a="A2", c="C"))
        assert old.items() <= files().items()
        assert {(r.id, r.name, r.valid_from.day, r.valid_to and r.valid_to.day) for r in table.read().collect()} == {
            ("a", "A", 1, 2), ("a", "A2", 2, None), ("b", "B", 1, 3), ("c", "C", 3, None)}


def test_corrected_and_earlier_dates(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path / "history"))
    table.extend(snapshot(spark, 1, a="A", b="B"))
    table.extend(snapshot(spark, 3, a="A", b="B2", c="C"))
    table.extend(snapshot(spark, 3, a="A3", b="B"))
    whole = scd2_history(snapshot(spark, 1, a="A", b="B").unionByName(snapshot(spark, 3, a="A3", b="B")))
    assert sorted(map(str, table.read().collect())) == sorted(map(str, whole.collect()))
    with pytest.raises(ValueError):
        table.extend(snapshot(spark, 2, a="A2"))
    table.extend(snapshot(spark, 5, b="B"))
    assert {(r.id, r.valid_from.day, r.valid_to and r.valid_to.day) for r in table.read().collect()} == {
        ("a", 1, 3), ("a", 3, 5), ("b", 1, None)}


def test_one_more_date_equals_all_dates_at_once(spark, data_root):
    folder = f"{data_root}/sf0.01"
    for extended, whole in ((jobs.scd2_extend, jobs.scd2_history),
                            (jobs.current_breweries_daily_merge, jobs.current_breweries_upsert)):
        rows = whole(spark, folder)
        assert sorted(map(str, extended(spark, folder).select(rows.columns).collect())) == \
            sorted(map(str, rows.collect()))


def test_records_may_lack_fields_and_bring_others(spark):
    rows = [("s", dt.date(2026, 5, 1), 1, n, i, "Valmora", street) for n, (i, street) in
            enumerate([("a", "x"), ("a", "y"), ("b", None)])]
    landed = spark.createDataFrame(rows, "source string, run_date date, page int, pos int, id string, "
                                         "state string, street string")
    assert {(r.id, r.state_province, r.brewery_type, r.street) for r in curate(landed).collect()} == {
        ("a", "Valmora", None, "x"), ("b", "Valmora", None, None)}
