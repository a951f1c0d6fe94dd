"""A plain-Python model of the feed rules, used by the tests as a brute-force check.

It reads every page into memory and applies the rules one snapshot at a time with the
standard ``json`` module, which is only sensible for the small test tables."""

from __future__ import annotations

import json
from collections import defaultdict

REQUIRED = ["id", "name", "brewery_type"]
_WS = " \t\n\r"


def decode(body):
    """(valid, value): valid when the text is exactly one JSON value."""
    try:
        return True, json.loads(body)
    except (ValueError, TypeError):
        return False, None


def kind_of(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def text_of(v):
    """A record value as the engine reports it: text exact, numbers as decimal text."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False, sort_keys=True)
    return str(v)


def snapshots(rows):
    """{(source, run_date): {page: (status, fetched_at, body)}} with copies collapsed."""
    snaps = defaultdict(dict)
    for r in rows:
        snaps[(r["source"], r["run_date"])][r["page"]] = (r["status"], r["fetched_at"], r["body"])
    return snaps


def end_page(pages):
    ends = []
    for p, (st, _, body) in pages.items():
        ok, v = decode(body)
        if st == 200 and ok and not v:
            ends.append(p)
    return min(ends) if ends else None


def outcome(pages):
    """(status, records, first_bad, reason, records_list) for one snapshot."""
    end = end_page(pages)
    if end is None:
        return "fetch_failed", None, None, None, []
    decoded = []
    for p in range(1, end):
        if p not in pages:
            return "fetch_failed", None, None, None, []
        st, _, body = pages[p]
        ok, v = decode(body)
        if st != 200 or not ok:
            return "fetch_failed", None, None, None, []
        decoded.append((p, v))
    n = 0
    first = None
    out = []
    for p, v in decoded:
        if not isinstance(v, list):
            if first is None:
                first = (n + 1, "page_not_array")
            continue
        for i, e in enumerate(v):
            n += 1
            out.append((p, i, e))
            if first is not None:
                continue
            if not isinstance(e, dict):
                first = (n, "not_an_object")
            elif any(f not in e or e[f] in (None, "") for f in REQUIRED):
                first = (n, "missing_fields")
    if first is not None:
        return "rejected", n, first[0], first[1], out
    if n == 0:
        return "skipped_empty", 0, None, None, out
    return "written", n, None, None, out


def readable(pages):
    """(end, decoded pages) when the list is fully fetched and all pages are arrays."""
    st, n, fb, reason, recs = outcome(pages)
    end = end_page(pages)
    if st == "fetch_failed":
        return None
    vals = {p: decode(pages[p][2])[1] for p in range(1, end)}
    if not all(isinstance(v, list) for v in vals.values()):
        return None
    return end, vals


def page_progress(snaps):
    out = set()
    for k, pages in snaps.items():
        r = readable(pages)
        if r is None:
            continue
        end, vals = r
        total = 0
        for p in range(1, end):
            total += len(vals[p])
            out.add((k[0], k[1], p, len(vals[p]), total))
    return out


def shape_violations(snaps):
    out = set()
    for k, pages in snaps.items():
        end = end_page(pages)
        if end is None:
            continue
        for p, (st, _, body) in pages.items():
            if p >= end or st != 200:
                continue
            ok, v = decode(body)
            if not ok:
                continue
            if not isinstance(v, list):
                out.add((k[0], k[1], p, None, "page_not_array"))
            else:
                for i, e in enumerate(v):
                    if not isinstance(e, dict):
                        out.add((k[0], k[1], p, i, "not_an_object"))
    return out


def decode_report(snaps):
    out = set()
    for k, pages in snaps.items():
        for p, (st, _, body) in pages.items():
            ok, v = decode(body)
            kind = kind_of(v) if ok else None
            out.add((k[0], k[1], p, ok, kind, len(v) if kind == "array" else None))
    return out


def short_pages(snaps, size=50):
    out = set()
    for k, pages in snaps.items():
        end = end_page(pages)
        if end is None:
            continue
        for p, (st, _, body) in pages.items():
            ok, v = decode(body)
            if p < end - 1 and ok and isinstance(v, list) and len(v) < size:
                out.add((k[0], k[1], p, len(v)))
    return out


def pages_after_end(snaps):
    out = set()
    for k, pages in snaps.items():
        end = end_page(pages)
        if end is None:
            continue
        out |= {(k[0], k[1], p, st) for p, (st, _, _) in pages.items() if p > end}
    return out


def objects(snaps):
    """Every object element of every valid array body: (source, run_date, page, pos, obj)."""
    for k, pages in snaps.items():
        for p, (st, _, body) in pages.items():
            ok, v = decode(body)
            if ok and isinstance(v, list):
                for i, e in enumerate(v):
                    if isinstance(e, dict):
                        yield k[0], k[1], p, i, e


def schema_report(snaps):
    kinds = defaultdict(set)
    for *_, e in objects(snaps):
        for f, v in e.items():
            if v is None:
                kinds[f]
                continue
            kk = kind_of(v)
            if kk == "number":
                kk = "int" if isinstance(v, int) and not isinstance(v, bool) else "float"
            kinds[f].add(kk)
    out = set()
    for f, ks in kinds.items():
        if ks and ks <= {"int"}:
            t = "bigint"
        elif ks and ks <= {"int", "float"}:
            t = "double"
        elif ks == {"boolean"}:
            t = "boolean"
        else:
            t = "string"
        out.add((f, t))
    return out


def field_type_profile(snaps):
    counts = defaultdict(int)
    fields = defaultdict(set)
    per_source = defaultdict(int)
    objs = list(objects(snaps))
    for s, d, p, i, e in objs:
        per_source[s] += 1
        for f, v in e.items():
            counts[(s, f, kind_of(v))] += 1
            fields[s].add(f)
    for s, d, p, i, e in objs:
        for f in fields[s]:
            if f not in e:
                counts[(s, f, "absent")] += 1
    return {(s, f, k, n) for (s, f, k), n in counts.items()}


def schema_drift(snaps):
    by_date = defaultdict(lambda: defaultdict(set))
    dates = defaultdict(set)
    for (s, d) in snaps:
        dates[s].add(d)
    for s, d, p, i, e in objects(snaps):
        for f, v in e.items():
            by_date[(s, d)][f].add(kind_of(v))
    out = set()
    for s, ds in dates.items():
        ds = sorted(ds)
        for prev, cur in zip(ds, ds[1:]):
            a, b = by_date[(s, cur)], by_date[(s, prev)]
            for f in set(a) | set(b):
                if a.get(f, set()) != b.get(f, set()):
                    out.add((s, cur, f, tuple(sorted(a.get(f, set()))), tuple(sorted(b.get(f, set())))))
    return out
