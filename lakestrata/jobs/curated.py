"""Jobs over curated (silver) snapshots: summaries, reports, history and matching."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.functions.text import canonical_key
from lakestrata.operators import history as H
from lakestrata.operators import matching as M
from lakestrata.operators import places
from lakestrata.operators import summarize as S
from lakestrata.operators.dependencies import field_dependencies as _field_dependencies
from lakestrata.operators.impute import impute_missing_type as _impute
from lakestrata.operators.quality import silver_key_check as _silver_key_check
from lakestrata.operators.sketches import distinct_count
from lakestrata.plans.distinct import DistinctByRange
from lakestrata.schema import CURATED_SCHEMA, LOCATION, RECORD_FIELDS, SNAPSHOT
from lakestrata.session import scratch_path
from lakestrata.sources.lake import Lake, parse_run_date
from lakestrata.tables import curated_breweries


def _latest_date(curated: DataFrame) -> dt.date:
    return curated.agg(F.max("run_date")).first()[0]


def summarize_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries per type and location for each curated snapshot, write each run
    date's summary to gold, and return the stored rows in summary order."""
    curated = curated_breweries(spark, data_dir)
    lake = Lake(spark, scratch_path(spark, "summarize-gold"))
    dates = [r[0] for r in curated.select("run_date").distinct().collect()]
    lake.write_gold(S.summarize(curated), dates)
    return S.sort_summary(lake.read_gold())


SUMMARIZE_GOLD_SQL = """
SELECT source, run_date, brewery_type, state_province, CAST(COUNT(id) AS BIGINT) AS qtd_breweries
FROM curated_breweries GROUP BY source, run_date, brewery_type, state_province
ORDER BY source, run_date, state_province NULLS FIRST, brewery_type NULLS FIRST
"""


def sort_summary(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """The summary of one run date (default: the latest) in location-then-type order."""
    curated = curated_breweries(spark, data_dir)
    d = parse_run_date(run_date) if run_date is not None else _latest_date(curated)
    day = curated.where(F.col("run_date") == F.lit(d))
    return S.sort_summary(S.summarize(day))


SORT_SUMMARY_SQL = """
SELECT source, run_date, brewery_type, state_province, CAST(COUNT(id) AS BIGINT) AS qtd_breweries
FROM curated_breweries WHERE run_date = (SELECT MAX(run_date) FROM curated_breweries)
GROUP BY source, run_date, brewery_type, state_province
ORDER BY source, state_province NULLS FIRST, brewery_type NULLS FIRST
"""


def top_k_summary(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The first k summary rows of each snapshot in location-then-type order."""
    return S.top_k(S.summarize(curated_breweries(spark, data_dir)), k)


TOP_K_SUMMARY_SQL = """
SELECT source, run_date, CAST(rank AS INTEGER) AS rank, brewery_type, state_province, qtd_breweries FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY source, run_date
                               ORDER BY state_province NULLS FIRST, brewery_type NULLS FIRST) AS rank
  FROM (SELECT source, run_date, brewery_type, state_province, CAST(COUNT(id) AS BIGINT) AS qtd_breweries
        FROM curated_breweries GROUP BY ALL)) WHERE rank <= 10
"""


def largest_locations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k locations of each snapshot with the most breweries."""
    return S.largest_locations(curated_breweries(spark, data_dir), k)


LARGEST_LOCATIONS_SQL = """
SELECT source, run_date, CAST(rank AS INTEGER) AS rank, state_province, breweries FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY source, run_date
                               ORDER BY breweries DESC, state_province NULLS FIRST) AS rank
  FROM (SELECT source, run_date, state_province, CAST(COUNT(id) AS BIGINT) AS breweries
        FROM curated_breweries GROUP BY ALL)) WHERE rank <= 10
"""


def type_share_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each type's share of the breweries of its location."""
    return S.type_share(curated_breweries(spark, data_dir))


TYPE_SHARE_BY_LOCATION_SQL = """
SELECT source, run_date, state_province, brewery_type, breweries,
       CASE WHEN SUM(breweries) OVER w > 0 THEN breweries / SUM(breweries) OVER w END AS share
FROM (SELECT source, run_date, state_province, brewery_type, CAST(COUNT(id) AS BIGINT) AS breweries
      FROM curated_breweries GROUP BY ALL)
WINDOW w AS (PARTITION BY source, run_date, state_province)
"""


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per pair, location, type and snapshot total."""
    return S.summary_rollup(curated_breweries(spark, data_dir))


SUMMARY_ROLLUP_SQL = """
SELECT source, run_date,
       CASE GROUPING(brewery_type, state_province) WHEN 0 THEN 'pair' WHEN 2 THEN 'location'
            WHEN 1 THEN 'type' ELSE 'all' END AS level,
       brewery_type, state_province, CAST(COUNT(id) AS BIGINT) AS breweries
FROM curated_breweries
GROUP BY GROUPING SETS ((source, run_date, brewery_type, state_province),
                        (source, run_date, state_province), (source, run_date, brewery_type),
                        (source, run_date))
"""


def location_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per snapshot and location with one count column per brewery type.

    Types are keyed trimmed and lower-cased; null or blank types form the column
    ``unspecified``. The type list is read from the data first (one small aggregate)."""
    curated = curated_breweries(spark, data_dir)
    t = canonical_key(F.col("brewery_type"))
    keyed = curated.withColumn("type_key", F.when(t != "", t).otherwise(F.lit("unspecified")))
    types = sorted(r[0] for r in keyed.select("type_key").distinct().collect())
    return (keyed.groupBy(*SNAPSHOT, LOCATION).pivot("type_key", types)
            .agg(F.count(F.col("id"))).fillna(0, subset=types))


def unknown_location_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows whose location is exactly "Unknown"."""
    curated = curated_breweries(spark, data_dir)
    return curated.where(F.col(LOCATION) == "Unknown").select(*SNAPSHOT, "id", "name")


UNKNOWN_LOCATION_ROWS_SQL = """
SELECT source, run_date, id, name FROM curated_breweries WHERE state_province = 'Unknown'
"""


def silver_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids held by more than one row of a curated snapshot."""
    return _silver_key_check(curated_breweries(spark, data_dir))


SILVER_KEY_CHECK_SQL = """
SELECT source, run_date, id, CAST(COUNT(*) AS BIGINT) AS rows FROM curated_breweries
GROUP BY source, run_date, id HAVING COUNT(*) >= 2
"""


def approx_distinct_ids_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct breweries per source and location over all run dates (within 5%, here
    exact: many locations hold only a few breweries)."""
    return distinct_count(curated_breweries(spark, data_dir), ["source", LOCATION])


APPROX_DISTINCT_IDS_BY_LOCATION_SQL = """
SELECT source, state_province, CAST(COUNT(DISTINCT id) AS BIGINT) AS est_ids
FROM curated_breweries GROUP BY source, state_province
"""


def brewery_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last run date of every brewery, days present and gaps."""
    return H.brewery_presence(curated_breweries(spark, data_dir))


BREWERY_PRESENCE_SQL = """
WITH d AS (SELECT source, run_date, ROW_NUMBER() OVER (PARTITION BY source ORDER BY run_date) AS i
           FROM (SELECT DISTINCT source, run_date FROM curated_breweries)),
k AS (SELECT DISTINCT c.source, c.id, c.run_date, d.i FROM curated_breweries c
      JOIN d USING (source, run_date) WHERE c.id IS NOT NULL)
SELECT source, id, MIN(run_date) AS first_seen, MAX(run_date) AS last_seen,
       CAST(COUNT(*) AS BIGINT) AS days_present,
       CAST(MAX(i) - MIN(i) + 1 - COUNT(*) AS BIGINT) AS gaps
FROM k GROUP BY source, id
"""

_PREV_SQL = """
WITH d AS (SELECT source, run_date, LAG(run_date) OVER (PARTITION BY source ORDER BY run_date) AS prev
           FROM (SELECT DISTINCT source, run_date FROM curated_breweries)),
k AS (SELECT DISTINCT ON (source, run_date, id) * FROM curated_breweries WHERE id IS NOT NULL)
"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Added, removed and changed breweries against the previous run date."""
    return H.snapshot_diff(curated_breweries(spark, data_dir))


_FIELDS_DIFFER = " OR ".join(
    f"c.{f} IS DISTINCT FROM p.{f}" for f in CURATED_SCHEMA.fieldNames()[3:])

SNAPSHOT_DIFF_SQL = _PREV_SQL + """,
cur AS (SELECT k.* FROM k JOIN d USING (source, run_date) WHERE d.prev IS NOT NULL),
prv AS (SELECT k.*, d2.run_date AS later FROM k JOIN d d2 ON d2.source = k.source AND d2.prev = k.run_date)
SELECT COALESCE(c.source, p.source) AS source, COALESCE(c.run_date, p.later) AS run_date,
       COALESCE(c.id, p.id) AS id,
       CASE WHEN p.id IS NULL THEN 'added' WHEN c.id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur c FULL OUTER JOIN prv p ON c.source = p.source AND c.run_date = p.later AND c.id = p.id
WHERE p.id IS NULL OR c.id IS NULL OR """ + _FIELDS_DIFFER + "\n"


def name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breweries whose name differs from the previous run date."""
    return H.name_changes(curated_breweries(spark, data_dir))


NAME_CHANGES_SQL = _PREV_SQL + """
SELECT c.source, c.id, c.run_date, p.name AS old_name, c.name AS new_name
FROM k c JOIN d ON c.source = d.source AND c.run_date = d.run_date
JOIN k p ON p.source = c.source AND p.run_date = d.prev AND p.id = c.id
WHERE p.name IS DISTINCT FROM c.name
"""


def changed_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field, the breweries whose value changed since the previous run date."""
    return H.changed_field_counts(curated_breweries(spark, data_dir))


_CURATED_FIELDS = CURATED_SCHEMA.fieldNames()[2:]

CHANGED_FIELD_COUNTS_SQL = _PREV_SQL + """,
j AS (SELECT c.source, c.run_date, """ + ", ".join(
    f"CAST(c.{f} IS DISTINCT FROM p.{f} AS INTEGER) AS ch_{f}" for f in _CURATED_FIELDS) + """
      FROM k c JOIN d ON c.source = d.source AND c.run_date = d.run_date
      JOIN k p ON p.source = c.source AND p.run_date = d.prev AND p.id = c.id),
sums AS (SELECT source, run_date, """ + ", ".join(
    f"SUM(ch_{f}) AS {f}" for f in _CURATED_FIELDS) + """ FROM j GROUP BY source, run_date),
later AS (SELECT source, run_date FROM d WHERE prev IS NOT NULL)
""" + " UNION ALL ".join(
    f"SELECT later.source, later.run_date, '{f}' AS field, "
    f"CAST(COALESCE(sums.{f}, 0) AS BIGINT) AS changed FROM later LEFT JOIN sums USING (source, run_date)"
    for f in _CURATED_FIELDS) + "\n"


def churn_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breweries opened and closed per location between consecutive run dates."""
    return H.churn_by_location(curated_breweries(spark, data_dir))


CHURN_BY_LOCATION_SQL = _PREV_SQL + """,
cur AS (SELECT k.* FROM k JOIN d USING (source, run_date) WHERE d.prev IS NOT NULL),
prv AS (SELECT k.*, d2.run_date AS later FROM k JOIN d d2 ON d2.source = k.source AND d2.prev = k.run_date),
opened AS (SELECT c.source, c.run_date, c.state_province, 1 AS o, 0 AS x FROM cur c
           LEFT JOIN prv p ON c.source = p.source AND c.run_date = p.later AND c.id = p.id
           WHERE p.id IS NULL),
closed AS (SELECT p.source, p.later AS run_date, p.state_province, 0 AS o, 1 AS x FROM prv p
           LEFT JOIN cur c ON c.source = p.source AND c.run_date = p.later AND c.id = p.id
           WHERE c.id IS NULL)
SELECT source, run_date, state_province, CAST(SUM(o) AS BIGINT) AS opened, CAST(SUM(x) AS BIGINT) AS closed
FROM (SELECT * FROM opened UNION ALL SELECT * FROM closed) GROUP BY source, run_date, state_province
"""


def type_location_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (type, location) count with the previous run date's count and the change."""
    return H.type_location_trend(curated_breweries(spark, data_dir))


TYPE_LOCATION_TREND_SQL = """
WITH s AS (SELECT source, run_date, brewery_type, state_province, CAST(COUNT(id) AS BIGINT) AS q
           FROM curated_breweries GROUP BY ALL),
d AS (SELECT source, run_date, LAG(run_date) OVER (PARTITION BY source ORDER BY run_date) AS prev
      FROM (SELECT DISTINCT source, run_date FROM curated_breweries)),
t AS (SELECT s.source, s.run_date, s.brewery_type, s.state_province, s.q AS qtd_breweries,
             CASE WHEN d.prev IS NULL THEN NULL ELSE CAST(COALESCE(p.q, 0) AS BIGINT) END AS prev_qtd
      FROM s JOIN d ON s.source = d.source AND s.run_date = d.run_date
      LEFT JOIN s p ON p.source = s.source AND p.run_date = d.prev
                   AND p.brewery_type IS NOT DISTINCT FROM s.brewery_type
                   AND p.state_province IS NOT DISTINCT FROM s.state_province)
SELECT *, qtd_breweries - prev_qtd AS delta FROM t
"""


def min_count_alerts(spark: SparkSession, data_dir: str, min_rows: int = 1,
                     max_drop: float = 0.1) -> DataFrame:
    """Snapshots missing, too small, or shrunk too much since the previous calendar date."""
    curated = curated_breweries(spark, data_dir)
    lo, hi = curated.agg(F.min("run_date"), F.max("run_date")).first()
    return H.min_count_alerts(curated, lo, hi, min_rows, max_drop)


MIN_COUNT_ALERTS_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(MIN(run_date), MAX(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date
              FROM curated_breweries),
grid AS (SELECT s.source, days.run_date FROM (SELECT DISTINCT source FROM curated_breweries) s, days),
c AS (SELECT grid.source, grid.run_date, CAST(COUNT(cb.source) AS BIGINT) AS rows
      FROM grid LEFT JOIN curated_breweries cb USING (source, run_date) GROUP BY ALL),
p AS (SELECT *, LAG(rows) OVER (PARTITION BY source ORDER BY run_date) AS prev_rows FROM c)
SELECT * FROM (
  SELECT source, run_date, rows, prev_rows,
         CASE WHEN rows = 0 THEN 'missing' WHEN rows < 1 THEN 'below_minimum'
              WHEN prev_rows > 0 AND rows < 0.9 * prev_rows THEN 'dropped' END AS reason
  FROM p) WHERE reason IS NOT NULL
"""


def current_breweries_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every curated snapshot, in run-date order, into a stored current table."""
    from lakestrata.plans.current import CurrentTable
    table = CurrentTable(spark, scratch_path(spark, "current-breweries"))
    table.merge(curated_breweries(spark, data_dir))
    return table.read().select("source", "id", *H.CURRENT_FIELDS, "last_seen", "active")


def current_breweries_daily_merge(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Merge one run date (by default the latest) into the stored current table of all earlier
    ones, and tell what that did to each brewery."""
    from lakestrata.plans.current import CurrentTable
    curated = curated_breweries(spark, data_dir)
    day = F.lit(run_date or _latest_date(curated)).cast("date")
    table = CurrentTable(spark, scratch_path(spark, "current-daily"))
    before = table.merge(curated.where(F.col("run_date") < day))
    table.merge(curated.where(F.col("run_date") == day))
    return H.merge_effects(table.read(before), table.read()).select(
        "source", "id", *[f for f in RECORD_FIELDS if f != "id"], "last_seen", "active", "change")


CURRENT_BREWERIES_UPSERT_SQL = """
WITH k AS (SELECT DISTINCT ON (source, run_date, id) * FROM curated_breweries WHERE id IS NOT NULL),
l AS (SELECT source, MAX(run_date) AS latest FROM curated_breweries GROUP BY source)
SELECT source, id, name, brewery_type, city, state_province, state, phone, website_url,
       run_date AS last_seen, run_date = l.latest AS active
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY source, id ORDER BY run_date DESC) AS rn FROM k)
JOIN l USING (source) WHERE rn = 1
"""


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned history of every curated brewery, written as a table and read back.

    All run dates but the last are built in one pass; the last date then extends the stored
    table, the way each later daily run does."""
    from lakestrata.plans.history import HistoryTable
    curated = curated_breweries(spark, data_dir)
    last = _latest_date(curated)
    table = HistoryTable(spark, scratch_path(spark, "history"))
    table.build(curated.where(F.col("run_date") < F.lit(last)))
    table.extend(curated.where(F.col("run_date") == F.lit(last)))
    return table.read().select("source", "id", "valid_from", "valid_to", "current", *H.SCD_FIELDS)


def scd2_extend(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Extend the stored history of all earlier run dates with one more (by default the latest),
    and tell which versions it opened and closed."""
    from lakestrata.plans.history import HistoryTable
    curated = curated_breweries(spark, data_dir)
    day = F.lit(run_date or _latest_date(curated)).cast("date")
    table = HistoryTable(spark, scratch_path(spark, "history-extended"))
    table.build(curated.where(F.col("run_date") < day))
    table.extend(curated.where(F.col("run_date") == day))
    change = F.when(F.col("valid_from") == day, "opened").when(F.col("valid_to") == day, "closed").otherwise("kept")
    return table.read().select("source", "id", "valid_from", "valid_to", "current", change.alias("change"),
                               *[f for f in RECORD_FIELDS if f != "id"])


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated records as JSON text with nulls kept and non-ASCII text unescaped."""
    from lakestrata.functions.records import record_json
    curated = curated_breweries(spark, data_dir)
    fields = ["id", "name", "brewery_type", "city", LOCATION, "state"]
    return curated.select(*SNAPSHOT, "id", record_json(fields).alias("body"))


def dated_snapshot_read(spark: SparkSession, data_dir: str, run_date="2026-12-07") -> DataFrame:
    """Write curated rows as one folder per run date, then read back one date."""
    from lakestrata.sources.snapshots import read_dated, write_dated
    d = parse_run_date(run_date)
    curated = curated_breweries(spark, data_dir)
    root = scratch_path(spark, "dated-snapshots")
    write_dated(curated, root)
    return read_dated(spark, root, CURATED_SCHEMA, d)


DATED_SNAPSHOT_READ_SQL = """
SELECT * FROM curated_breweries WHERE run_date = DATE '2026-12-07'
"""


def partition_read(spark: SparkSession, data_dir: str, loc: str = "Valmora") -> DataFrame:
    """Write curated rows partitioned by location and read back one location's partition."""
    from lakestrata.sources.snapshots import read_location, write_by_location
    root = scratch_path(spark, "by-location")
    write_by_location(curated_breweries(spark, data_dir), root)
    return read_location(spark, root, loc)


PARTITION_READ_SQL = """
SELECT * FROM curated_breweries WHERE state_province = 'Valmora'
"""


def partitioned_sink_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write curated rows partitioned by run date and location; count rows per folder."""
    from lakestrata.sources.snapshots import read_partitioned, write_partitioned
    root = scratch_path(spark, "by-date-location")
    write_partitioned(curated_breweries(spark, data_dir), root)
    back = read_partitioned(spark, root)
    return back.groupBy("run_date", LOCATION).agg(F.count(F.lit(1)).alias("row_count"))


PARTITIONED_SINK_COUNTS_SQL = """
SELECT run_date, state_province, CAST(COUNT(*) AS BIGINT) AS row_count FROM curated_breweries
GROUP BY ALL
"""


def summary_overwrite(spark: SparkSession, data_dir: str, run_date="2026-12-07") -> DataFrame:
    """Store an older summary under a date, overwrite it with the date's own summary, and
    read the date back."""
    d = parse_run_date(run_date)
    curated = curated_breweries(spark, data_dir)
    summary = S.summarize(curated)
    lake = Lake(spark, scratch_path(spark, "summary-overwrite"))
    dates = [r[0] for r in curated.select("run_date").distinct().collect()]
    lake.write_gold(summary, dates)
    older = H.shift_to_next(summary, H._dates(curated)).where(F.col("run_date") == F.lit(d))
    lake.write_gold(older, [d])
    lake.write_gold(summary.where(F.col("run_date") == F.lit(d)), [d])
    return lake.read_gold([d])


SUMMARY_OVERWRITE_SQL = """
SELECT source, run_date, brewery_type, state_province, CAST(COUNT(id) AS BIGINT) AS qtd_breweries
FROM curated_breweries WHERE run_date = DATE '2026-12-07' GROUP BY ALL
"""


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of breweries of a source with the same normalized name and city."""
    return M.near_duplicate_names(curated_breweries(spark, data_dir))


def fuzzy_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of breweries of a source and city with similar names (3-gram Jaccard >= 0.8)."""
    return M.fuzzy_name_matches(curated_breweries(spark, data_dir))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of breweries linked by a shared phone number or website."""
    return M.duplicate_clusters(curated_breweries(spark, data_dir))


def impute_missing_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted types for curated records whose type is null or blank."""
    return _impute(curated_breweries(spark, data_dir))


def nearest_known_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proposed location for every curated brewery without one, from the nearest brewery that has one."""
    return places.nearest_known_location(curated_breweries(spark, data_dir))


def distinct_breweries_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct breweries of every source over every range of its run dates, and those gone at its end."""
    sketches = DistinctByRange(spark, scratch_path(spark, "distinct-sketches"))
    sketches.add(curated_breweries(spark, data_dir))
    return sketches.ranges()


def field_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest sets of brewery fields that determine a further field, with their exceptions."""
    return _field_dependencies(curated_breweries(spark, data_dir))
