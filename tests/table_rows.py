"""Plain rows of tables, to compare results with."""

from __future__ import annotations

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    for t in ("feed_pages", "landed_records", "curated_breweries"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def normalize(rows):
    out = []
    for r in rows:
        out.append(tuple(tuple(x) if isinstance(x, (list, tuple)) else
                         (round(x, 9) if isinstance(x, float) else x) for x in r))
    return sorted(out, key=repr)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def shuffles(df):
    """The lines of the plan of ``df`` that shuffle rows by keys."""
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
