"""Reports on streamed lists against a plain Python version that sees all pages at once."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest

from lakestrata.streaming.deadlines import ListDeadlines

FEED = "source string, run_date date, page int, fetched_at timestamp_ntz, status int, body string"
START = dt.datetime(2026, 12, 1)


def expected(rows, delay=dt.timedelta(hours=24)):
    lists = collections.defaultdict(dict)
    for source, day, page, at, status, body in rows:
        first, ends = lists[source, day].get(page, (at, False))
        lists[source, day][page] = min(first, at), ends or (status == 200 and body.strip() in ("[]", "{}", "null", '""', "0", "false"))
    latest, out = max(r[3] for r in rows), set()
    for key, pages in lists.items():
        due = min(at for at, _ in pages.values()) + delay
        end = min((p for p, (_, ends) in pages.items() if ends and p >= 1), default=None)
        timely = {p for p, (at, _) in pages.items() if at <= due}
        if end and timely >= set(range(1, end + 1)):
            out.add((*key, "complete", max(pages[p][0] for p in range(1, end + 1)), None))
        elif due <= latest:
            out.add((*key, "overdue", due, next(p for p in range(1, len(timely) + 2) if p not in timely)))
    return out


def run(spark, root, batches, stop_in=None):
    """Feed batches one by one, each with a new watcher; the batch ``stop_in`` is taken up twice."""
    for n, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, FEED)
        for _ in range(2 if n == stop_in else 1):
            ListDeadlines(spark, root).process(batch, n)
    return [tuple(r) for r in ListDeadlines(spark, root).read().collect()]


def made_up_pages(seed):
    """Lists of up to 6 pages with gaps, error pages, late pages, copies and pages behind the end."""
    rng, rows = random.Random(seed), []
    for n in range(40):
        begin, end = START + dt.timedelta(hours=rng.randrange(0, 120)), rng.randint(1, 6)
        for page in range(1, end + rng.randint(0, 2) + 1):
            at = begin + dt.timedelta(hours=rng.choice([0, 0, 1, 5, 24, 30]), minutes=page)
            body = rng.choice(["[]", " {} ", "null", "0", "false", '""']) if page >= end else rng.choice(["[1]", "[2", ""])
            row = (f"s{n % 7}", (START + dt.timedelta(days=n)).date(), page, at, rng.choice([200, 200, 200, 500]), body)
            rows += [row] * rng.choice([0, 1, 1, 1, 1, 2])
    return sorted(rows, key=lambda r: r[3])


@pytest.mark.parametrize("seed", [1, 2])
def test_any_batches_give_the_same_reports(spark, tmp_path, seed):
    rows = made_up_pages(seed)
    wanted = expected(rows)
    assert {w[2] for w in wanted} == {"complete", "overdue"}
    rng = random.Random(seed)
    # Up to an hour behind others.
    late = sorted(rows, key=lambda r: r[3] + dt.timedelta(minutes=rng.randrange(60)))
    for name, order, cuts, stop_in in (("one", rows, 1, None), ("several", late, 4, 2)):
        size = -(-len(order) // cuts)
        got = run(spark, str(tmp_path / name), [order[i:i + size] for i in range(0, len(order), size)], stop_in)
        assert len(got) == len(wanted) and set(got) == wanted


def test_a_silent_list_becomes_overdue_and_stays_so(spark, tmp_path):
    day, hour = START.date(), dt.timedelta(hours=1)
    first = ("quiet", day, 2, START, 200, "[]")
    other = ("other", day, 1, START + 26 * hour, 200, "[]")
    late = ("quiet", day, 1, START + 27 * hour, 200, "[1]")
    overdue = ("quiet", day, "overdue", START + 24 * hour, 1)
    complete = ("other", day, "complete", START + 26 * hour, None)
    assert set(run(spark, str(tmp_path / "a"), [[first]])) == set()
    assert sorted(run(spark, str(tmp_path / "b"), [[first], [other], [late], [late]])) == [complete, overdue]


def test_no_pages(spark, tmp_path):
    assert ListDeadlines(spark, str(tmp_path)).read().collect() == []
    assert run(spark, str(tmp_path), [[]]) == []
