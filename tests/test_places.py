"""Nearest located breweries against measuring the distance to every one."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from lakestrata.operators.places import nearest_known_location
from lakestrata.tables import curated_breweries

DAY = dt.date(2026, 12, 1)
SCHEMA = "source string, run_date date, id string, state_province string, latitude double, longitude double"


def usable(lat, lon):
    return lat is not None and lon is not None and -90 <= lat <= 90 and -180 <= lon <= 180


def haversine(a, b):
    la, lo, lb, lp = map(math.radians, (*a, *b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def compare(df):
    rows = [tuple(r) for r in df.select(*[c.split()[0] for c in SCHEMA.split(", ")]).collect()]
    located, lost = {}, {}
    for source, day, key, place, *at in rows:
        if usable(*at) and place in (None, "Unknown"):
            lost[source, day, key] = at
        elif usable(*at):
            located.setdefault((source, day), []).append((at, place))
    got = nearest_known_location(df).collect()
    assert len(got) == len(lost)
    for r in got:
        away = [(haversine(lost[r.source, r.run_date, r.id], at), place) for at, place in located.get((r.source, r.run_date), [])]
        if not away:
            assert r.proposed is None and r.distance_km is None
            continue
        least = min(away)[0]
        assert r.distance_km == pytest.approx(least, rel=1e-6, abs=1e-3)
        assert r.proposed == min(place for d, place in away if d <= least + 1e-7)
    return len(got)


def test_anywhere_on_the_sphere(spark):
    rng = random.Random(2)
    rows = []
    for n in range(700):
        # Towns with many breweries, single ones anywhere, and some near the poles and the 180th meridian.
        lat, lon = rng.choice([(52.1, 13.2), (-17.8, 179.99), (-16.9, -179.95), (89.99, 10.0), (-89.5, -120.0), (12.0, 77.0)])
        if n % 3:
            lat, lon = lat + rng.gauss(0, 0.01) % 0.01, lon + rng.gauss(0, 0.005) % 0.01
        elif n % 2:
            lat, lon = math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)
        rows.append((f"s{n % 2}", DAY, str(n), rng.choice([None, "Unknown", "", " ", "unknown", "Ohio", "Utah"]), lat, lon))
    rows += [("s0", DAY, "a", None, 90.0, 5.0), ("s0", DAY, "b", None, 0.0, 180.0), ("s0", DAY, "c", "East", 0.0, -180.0),
             ("s0", DAY, "d", "Pole", 90.0, -77.0), ("s0", DAY, None, "Unknown", -0.0, 0.0),
             ("s0", DAY, "e", None, 91.0, 0.0), ("s0", DAY, "f", None, float("nan"), 0.0), ("s0", DAY, "g", None, None, 0.0),
             ("s0", DAY, "h", "Nowhere", 1.0, 181.0), ("s2", DAY, "i", None, 1.0, 1.0), ("s2", DAY, "j", "Here", None, 1.0),
             ("s3", DAY, "k", None, 1.0, 1.0), ("s3", DAY, "l", "Opposite", -1.0, -179.0)]
    assert compare(spark.createDataFrame(rows, SCHEMA)) > 150


def test_equally_near_locations(spark):
    rows = [("s", DAY, "q", None, 0.0, 0.0)]
    rows += [("s", DAY, str(n), place, *at) for n, (place, at) in enumerate(
        {"d": (0.0, 1.0), "c": (0.0, -1.0), "b": (1.0, 0.0), "e": (-1.0, 0.0), "a": (1.0, 1.0)}.items())]
    assert [r.proposed for r in nearest_known_location(spark.createDataFrame(rows, SCHEMA)).collect()] == ["b"]


def test_stored_snapshots(spark, small):
    assert compare(curated_breweries(spark, small)) > 10


def test_no_rows(spark):
    assert nearest_known_location(spark.createDataFrame([], SCHEMA)).collect() == []
