"""History and matching operators against brute-force Python over the same rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

import pytest

from table_rows import rows_of
from lakestrata.operators import history as H
from lakestrata.operators.impute import fit_type_model, predict_types, _prepared
from lakestrata.plans.current import CurrentTable
from lakestrata.schema import CURATED_SCHEMA
from lakestrata.tables import curated_breweries

FIELDS = CURATED_SCHEMA.fieldNames()


def make(spark, rows):
    full = []
    for r in rows:
        base = {f: None for f in FIELDS}
        base.update(r)
        full.append(tuple(base[f] for f in FIELDS))
    return spark.createDataFrame(full, CURATED_SCHEMA)


def day(n):
    return dt.date(2026, 12, n)


@pytest.fixture(scope="module")
def history_rows():
    rnd = random.Random(5)
    rows = []
    for src in ("s1", "s2"):
        dates = [day(d) for d in (1, 2, 3, 5, 6)]
        for d in dates:
            for i in range(12):
                if rnd.random() < 0.25:
                    continue
                rows.append({"source": src, "run_date": d, "id": f"id{i:02d}",
                             "name": f"n{i}" + ("x" if rnd.random() < 0.2 else ""),
                             "city": rnd.choice(["c1", None]),
                             "state_province": rnd.choice(["A", "B", None])})
            rows.append({"source": src, "run_date": d, "id": None, "name": "no id"})
    return rows


def by_snapshot(rows):
    snaps = {}
    for r in rows:
        if r.get("id") is not None:
            snaps.setdefault((r["source"], r["run_date"]), {})[r["id"]] = r
    return snaps


def source_dates(rows):
    out = {}
    for r in rows:
        out.setdefault(r["source"], set()).add(r["run_date"])
    return {s: sorted(d) for s, d in out.items()}


def values(r):
    return tuple(r.get(f) for f in FIELDS[2:])


def test_snapshot_diff_name_changes_and_churn(spark, history_rows):
    df = make(spark, history_rows)
    snaps, dates = by_snapshot(history_rows), source_dates(history_rows)
    diff, names, churn = set(), set(), {}
    for s, ds in dates.items():
        for prev, cur in zip(ds, ds[1:]):
            a, b = snaps.get((s, cur), {}), snaps.get((s, prev), {})
            for i in set(a) | set(b):
                if i not in b:
                    diff.add((s, cur, i, "added"))
                    k = (s, cur, a[i].get("state_province"))
                    churn[k] = (churn.get(k, (0, 0))[0] + 1, churn.get(k, (0, 0))[1])
                elif i not in a:
                    diff.add((s, cur, i, "removed"))
                    k = (s, cur, b[i].get("state_province"))
                    churn[k] = (churn.get(k, (0, 0))[0], churn.get(k, (0, 0))[1] + 1)
                elif values(a[i]) != values(b[i]):
                    diff.add((s, cur, i, "changed"))
                if i in a and i in b and a[i].get("name") != b[i].get("name"):
                    names.add((s, i, cur, b[i].get("name"), a[i].get("name")))
    assert set(rows_of(H.snapshot_diff(df))) == diff
    assert set(rows_of(H.name_changes(df))) == names
    assert set(rows_of(H.churn_by_location(df))) == {k + v for k, v in churn.items()}


def test_presence_and_scd2(spark, history_rows):
    df = make(spark, history_rows)
    snaps, dates = by_snapshot(history_rows), source_dates(history_rows)
    presence, versions = set(), set()
    for s, ds in dates.items():
        ids = {i for d in ds for i in snaps.get((s, d), {})}
        for i in ids:
            seen = [k for k, d in enumerate(ds) if i in snaps.get((s, d), {})]
            presence.add((s, i, ds[seen[0]], ds[seen[-1]], len(seen),
                          seen[-1] - seen[0] + 1 - len(seen)))
            start = None
            for k, d in enumerate(ds):
                r = snaps.get((s, d), {}).get(i)
                prev = snaps.get((s, ds[k - 1]), {}).get(i) if k else None
                if r is not None and (prev is None or values(prev) != values(r)):
                    start = k
                nxt = snaps.get((s, ds[k + 1]), {}).get(i) if k + 1 < len(ds) else None
                if r is not None and (nxt is None or values(nxt) != values(r)):
                    to = ds[k + 1] if k + 1 < len(ds) else None
                    versions.add((s, i, ds[start], to, to is None, r.get("name")))
    assert set(rows_of(H.brewery_presence(df))) == presence
    got = {(r.source, r.id, r.valid_from, r.valid_to, r.current, r.name)
           for r in H.scd2_history(df).collect()}
    assert got == versions


def test_current_table_merges_are_order_free_and_idempotent(spark, history_rows, tmp_path):
    df = make(spark, history_rows)
    one = CurrentTable(spark, str(tmp_path / "one"))
    one.merge(df)
    daily = CurrentTable(spark, str(tmp_path / "daily"))
    daily.merge(df, in_date_order=True)
    daily.merge(df.where("run_date = DATE '2026-12-03'"))
    cols = ["source", "id", *H.CURRENT_FIELDS, "last_seen", "active"]
    assert sorted(rows_of(one.read().select(cols)), key=repr) == \
        sorted(rows_of(daily.read().select(cols)), key=repr)


def keyed(text):
    return re.sub(r"\s+", " ", text.strip()).lower() if text is not None else None


def grams(t):
    return {t[i:i + 3] for i in range(len(t) - 2)}


@pytest.fixture(scope="module")
def match_rows():
    # Made-up breweries: near-identical names in shared cities, and shared contacts.
    rnd = random.Random(9)
    stems = ["Black Hearth", "Brave Mill", "Copper Kettle", "Iron Goat", "Old Harbor"]
    rows = []
    for i in range(60):
        stem = rnd.choice(stems)
        name = stem + rnd.choice([" Brewing", " Brewing Co", " Brewery", "  brewing", " Taproom"])
        rows.append({"source": rnd.choice(["s1", "s2"]), "run_date": day(rnd.choice([1, 2])),
                     "id": f"b{i:02d}", "name": name if rnd.random() > 0.1 else name.upper(),
                     "city": rnd.choice(["Portburg", " portburg", "Stanford", ""]),
                     "phone": rnd.choice([None, "555", "556", "557", f"9{i}"]),
                     "website_url": rnd.choice([None, "http://a", f"http://x{i}"])})
    return rows


def test_type_model_beats_the_majority_class_on_held_out_rows(spark, data_root):
    cur = _prepared(curated_breweries(spark, f"{data_root}/sf0.01")).where("type_key IS NOT NULL")
    train, test = cur.randomSplit([0.8, 0.2], seed=3)
    model = fit_type_model(train)
    pred = predict_types(model, test)
    acc = pred.where("predicted_type = type_key").count() / pred.count()
    majority = test.groupBy("type_key").count().agg({"count": "max"}).first()[0] / test.count()
    assert acc > majority


def test_extending_history_equals_building_it_at_once(spark, history_rows, tmp_path):
    from lakestrata.plans.history import HistoryTable
    df = make(spark, history_rows)
    once = HistoryTable(spark, str(tmp_path / "once"))
    once.build(df)
    daily = HistoryTable(spark, str(tmp_path / "daily"))
    daily.build(df.where("run_date <= DATE '2026-12-02'"))
    for d in ("2026-12-03", "2026-12-05", "2026-12-06"):
        daily.extend(df.where(f"run_date = DATE '{d}'"))
    assert sorted(rows_of(once.read()), key=repr) == sorted(rows_of(daily.read()), key=repr)
