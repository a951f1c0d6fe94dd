"""Jobs over landed (bronze) records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.operators import curate as C
from lakestrata.operators import quality as Q
from lakestrata.operators.history import scd2_history, values_at_fetch
from lakestrata.operators.sketches import approx_distinct, frequent_values
from lakestrata.operators.spelling import misspelt_values
from lakestrata.operators.summarize import group_count
from lakestrata.plans.as_of import CuratedVersions
from lakestrata.plans.changes import ChangingSummary
from lakestrata.schema import CURATED_SCHEMA, LOCATION, SLOT, SNAPSHOT
from lakestrata.session import scratch_path
from lakestrata.sources.lake import Lake
from lakestrata.tables import landed_records


def fill_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row with its location filled from state, then "Unknown"."""
    landed = landed_records(spark, data_dir).select(*SLOT, "id", LOCATION, "state")
    return C.fill_fallback(landed).select(*SLOT, "id", LOCATION)


FILL_FALLBACK_SQL = """
SELECT source, run_date, page, pos, id, COALESCE(state_province, state, 'Unknown') AS state_province
FROM landed_records
"""


def dedup_first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landed row per id and snapshot: the first by (page, pos)."""
    landed = landed_records(spark, data_dir).select(*SLOT, "id", "name")
    return C.dedup_first_arrival(landed, payload=["name"]).select(*SLOT, "id", "name")


DEDUP_FIRST_ARRIVAL_SQL = """
SELECT source, run_date, page, pos, id, name FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY source, run_date, id ORDER BY page, pos) AS rn
  FROM landed_records) WHERE rn = 1
"""


def null_location_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed slots that arrive without a location."""
    return Q.null_location_rows(landed_records(spark, data_dir))


NULL_LOCATION_ROWS_SQL = """
SELECT DISTINCT source, run_date, page, pos, id, state FROM landed_records
WHERE state_province IS NULL
"""


def blank_location_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed slots whose location is empty or only white space."""
    return Q.blank_location_rows(landed_records(spark, data_dir))


BLANK_LOCATION_ROWS_SQL = """
SELECT DISTINCT source, run_date, page, pos, id, state_province,
       CASE WHEN state_province = '' THEN 'empty' ELSE 'blank' END AS kind
FROM landed_records
WHERE state_province IS NOT NULL AND regexp_replace(state_province, '^\\s+|\\s+$', '', 'g') = ''
"""


def location_fallback_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, how each slot's location would be filled."""
    return Q.location_fallback_usage(landed_records(spark, data_dir))


LOCATION_FALLBACK_USAGE_SQL = """
SELECT source, run_date,
       CAST(COUNT(*) FILTER (WHERE state_province IS NOT NULL) AS BIGINT) AS own,
       CAST(COUNT(*) FILTER (WHERE state_province IS NULL AND state IS NOT NULL) AS BIGINT) AS from_state,
       CAST(COUNT(*) FILTER (WHERE state_province IS NULL AND state IS NULL) AS BIGINT) AS defaulted
FROM (SELECT DISTINCT ON (source, run_date, page, pos) * FROM landed_records)
GROUP BY source, run_date
"""


def location_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location values that differ only by case or surrounding white space."""
    return Q.location_variants(landed_records(spark, data_dir))


LOCATION_VARIANTS_SQL = """
WITH v AS (SELECT state_province, COUNT(*) AS rows FROM landed_records
           WHERE state_province IS NOT NULL GROUP BY state_province),
c AS (SELECT lower(regexp_replace(state_province, '^\\s+|\\s+$', '', 'g')) AS canonical,
             state_province, CAST(rows AS BIGINT) AS rows FROM v)
SELECT canonical, state_province, rows FROM c
WHERE canonical <> '' AND canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING COUNT(*) >= 2)
"""


def group_count_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null ids per brewery type in each raw snapshot."""
    landed = landed_records(spark, data_dir)
    return group_count(landed, [*SNAPSHOT, "brewery_type"], name="record_count")


GROUP_COUNT_RAW_SQL = """
SELECT source, run_date, brewery_type, CAST(COUNT(id) AS BIGINT) AS record_count
FROM landed_records GROUP BY source, run_date, brewery_type
"""


def required_field_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, slots missing each required field."""
    return Q.required_field_rates(landed_records(spark, data_dir))


REQUIRED_FIELD_RATES_SQL = """
SELECT source, run_date, CAST(COUNT(*) AS BIGINT) AS records,
       CAST(COUNT(*) FILTER (WHERE id IS NULL OR id = '') AS BIGINT) AS missing_id,
       CAST(COUNT(*) FILTER (WHERE name IS NULL OR name = '') AS BIGINT) AS missing_name,
       CAST(COUNT(*) FILTER (WHERE brewery_type IS NULL OR brewery_type = '') AS BIGINT) AS missing_type,
       CAST(COUNT(*) FILTER (WHERE name <> '' AND regexp_replace(name, '^\\s+|\\s+$', '', 'g') = '')
            AS BIGINT) AS blank_name
FROM (SELECT DISTINCT ON (source, run_date, page, pos) * FROM landed_records)
GROUP BY source, run_date
"""


def validate_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed slots missing a required field, naming the fields."""
    return Q.validate_required(landed_records(spark, data_dir))


VALIDATE_REQUIRED_SQL = """
SELECT * FROM (
  SELECT source, run_date, page, pos,
         list_filter([CASE WHEN id IS NULL OR id = '' THEN 'id' END,
                      CASE WHEN name IS NULL OR name = '' THEN 'name' END,
                      CASE WHEN brewery_type IS NULL OR brewery_type = '' THEN 'brewery_type' END],
                     lambda x: x IS NOT NULL) AS missing
  FROM (SELECT DISTINCT ON (source, run_date, page, pos) * FROM landed_records))
WHERE len(missing) > 0
"""


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, the first record that would reject the whole snapshot."""
    return Q.validation_gate(landed_records(spark, data_dir))


VALIDATION_GATE_SQL = """
WITH slots AS (
  SELECT DISTINCT ON (source, run_date, page, pos) * FROM landed_records),
ranked AS (
  SELECT source, run_date, page, pos,
         CAST(ROW_NUMBER() OVER (PARTITION BY source, run_date ORDER BY page, pos) AS BIGINT) AS position,
         list_filter([CASE WHEN id IS NULL OR id = '' THEN 'id' END,
                      CASE WHEN name IS NULL OR name = '' THEN 'name' END,
                      CASE WHEN brewery_type IS NULL OR brewery_type = '' THEN 'brewery_type' END],
                     lambda x: x IS NOT NULL) AS missing
  FROM slots)
SELECT source, run_date, page, pos, position, missing FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY source, run_date ORDER BY page, pos) AS k
  FROM ranked WHERE len(missing) > 0) WHERE k = 1
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five landed slots of each snapshot."""
    return Q.preview_rows(landed_records(spark, data_dir))


PREVIEW_ROWS_SQL = """
SELECT source, run_date, page, pos, id, name, state_province, state FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY source, run_date ORDER BY page, pos) AS k
  FROM (SELECT DISTINCT ON (source, run_date, page, pos) * FROM landed_records)) WHERE k <= 5
"""


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids arriving in more than one slot of a snapshot, and whether copies disagree."""
    return Q.duplicate_id_report(landed_records(spark, data_dir))


_RECORD_COLUMNS = ("id, name, brewery_type, address_1, address_2, address_3, city, state_province, "
                   "postal_code, country, longitude, latitude, phone, website_url, state")

DUPLICATE_ID_REPORT_SQL = f"""
WITH s AS (SELECT DISTINCT ON (source, run_date, page, pos) * FROM landed_records WHERE id IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY source, run_date, id ORDER BY page, pos) AS rn FROM s),
g AS (SELECT source, run_date, id, CAST(COUNT(*) AS BIGINT) AS copies,
             CAST(COUNT(DISTINCT ({_RECORD_COLUMNS})) AS BIGINT) AS variants
      FROM s GROUP BY source, run_date, id HAVING COUNT(*) >= 2)
SELECT g.source, g.run_date, g.id, g.copies, g.variants, r.page AS first_page, r.pos AS first_pos
FROM g JOIN r ON r.source = g.source AND r.run_date = g.run_date AND r.id = g.id AND r.rn = 1
"""


def resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots that deduplication drops, written to a quarantine table and read back."""
    dropped = Q.resent_records(landed_records(spark, data_dir))
    path = scratch_path(spark, "quarantine") + "/resent_records"
    dropped.write.mode("overwrite").partitionBy("run_date").parquet(path)
    return spark.read.schema(dropped.schema).parquet(path).select(
        "source", "run_date", "page", "pos", "id", "kept_page", "kept_pos", "differs")


RESENT_RECORDS_SQL = """
WITH s AS (SELECT DISTINCT ON (source, run_date, page, pos) * FROM landed_records),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY source, run_date, id ORDER BY page, pos) AS rn FROM s),
k AS (SELECT * FROM r WHERE rn = 1)
SELECT d.source, d.run_date, d.page, d.pos, d.id, k.page AS kept_page, k.pos AS kept_pos,
       (""" + " OR ".join(f"d.{c} IS DISTINCT FROM k.{c}" for c in _RECORD_COLUMNS.split(", ")) + """) AS differs
FROM r d JOIN k ON d.source = k.source AND d.run_date = k.run_date AND d.id IS NOT DISTINCT FROM k.id
WHERE d.rn > 1
"""


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per snapshot in the landed, curated and summarized layers."""
    return Q.stage_row_counts(landed_records(spark, data_dir))


STAGE_ROW_COUNTS_SQL = """
SELECT source, run_date, CAST(COUNT(*) AS BIGINT) AS landed_rows,
       CAST(COUNT(DISTINCT id) + MAX(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS curated_rows,
       CAST(COUNT(DISTINCT id) AS BIGINT) AS summarized
FROM landed_records GROUP BY source, run_date
"""


def silver_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curation's total, null-location and Unknown counts per snapshot."""
    return Q.silver_quality_counts(landed_records(spark, data_dir))


SILVER_QUALITY_COUNTS_SQL = """
WITH filled AS (
  SELECT *, COALESCE(state_province, state, 'Unknown') AS loc FROM landed_records),
kept AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY source, run_date, id ORDER BY page, pos) AS rn
                 FROM filled) WHERE rn = 1)
SELECT source, run_date, CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(*) FILTER (WHERE loc IS NULL) AS BIGINT) AS null_rows,
       CAST(COUNT(*) FILTER (WHERE loc = 'Unknown') AS BIGINT) AS unknown_rows
FROM kept GROUP BY source, run_date
"""


def approx_distinct_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct brewery ids per source over all landed snapshots (2% bound)."""
    return approx_distinct(landed_records(spark, data_dir), ["source"], rsd=0.007)


def approx_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations holding at least 1% of all landed rows, with their row counts."""
    return frequent_values(landed_records(spark, data_dir), LOCATION, 0.01)


APPROX_TOP_LOCATIONS_SQL = """
SELECT state_province, CAST(COUNT(*) AS BIGINT) AS est_rows FROM landed_records
WHERE state_province IS NOT NULL GROUP BY state_province
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM landed_records)
"""


def curate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate every landed snapshot into the silver layer and read it back."""
    from lakestrata.plans.daily import curate_all
    lake = Lake(spark, scratch_path(spark, "curate-silver"))
    curate_all(spark, landed_records(spark, data_dir), lake)
    return lake.read_silver().select(*CURATED_SCHEMA.fieldNames())


CURATE_SILVER_SQL = """
WITH filled AS (
  SELECT *, COALESCE(state_province, state, 'Unknown') AS loc FROM landed_records),
kept AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY source, run_date, id ORDER BY page, pos) AS rn
                 FROM filled) WHERE rn = 1)
SELECT source, run_date, id, name, brewery_type, address_1, address_2, address_3, city,
       postal_code, country, longitude, latitude, phone, website_url, state,
       NULLIF(loc, '') AS state_province
FROM kept
"""


def backfill_range(spark: SparkSession, data_dir: str, first: str = "2026-12-01",
                   last: str = "2026-12-14") -> DataFrame:
    """Curate and summarize every run date in [first, last]; returns the stored summaries."""
    from lakestrata.plans.daily import backfill
    lake = Lake(spark, scratch_path(spark, "backfill"))
    backfill(spark, landed_records(spark, data_dir), lake, first, last)
    return lake.read_gold().where(F.col("run_date").between(first, last))


BACKFILL_RANGE_SQL = """
WITH filled AS (
  SELECT *, COALESCE(state_province, state, 'Unknown') AS loc FROM landed_records
  WHERE run_date BETWEEN DATE '2026-12-01' AND DATE '2026-12-14'),
kept AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY source, run_date, id ORDER BY page, pos) AS rn
                 FROM filled) WHERE rn = 1)
SELECT source, run_date, brewery_type, NULLIF(loc, '') AS state_province,
       CAST(COUNT(id) AS BIGINT) AS qtd_breweries
FROM kept GROUP BY source, run_date, brewery_type, NULLIF(loc, '')
"""


def raw_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every landed row as JSON lines under its run date and read them back."""
    from lakestrata.schema import LANDED_SCHEMA
    from lakestrata.sources.raw_json import read_json_lines, write_json_lines
    root = scratch_path(spark, "raw-json") + "/landed"
    landed = landed_records(spark, data_dir).select(*LANDED_SCHEMA.fieldNames())
    write_json_lines(landed, root)
    return read_json_lines(spark, root, LANDED_SCHEMA)


RAW_JSON_ROUNDTRIP_SQL = """
SELECT source, run_date, page, pos, fetched_at, id, name, brewery_type, address_1, address_2,
       address_3, city, state_province, postal_code, country, longitude, latitude, phone,
       website_url, state
FROM landed_records
"""


def json_array_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each landed snapshot as one indented JSON array document and read it back."""
    from lakestrata.schema import LANDED_SCHEMA
    from lakestrata.sources.raw_json import read_json_arrays, write_json_arrays
    root = scratch_path(spark, "json-arrays") + "/landed"
    landed = landed_records(spark, data_dir).select(*LANDED_SCHEMA.fieldNames())
    rows = landed.withColumn("run_date", F.date_format("run_date", "yyyy-MM-dd"))
    write_json_arrays(rows, root, ["run_date", "source"], ["page", "pos"])
    back = read_json_arrays(spark, root)
    return back.select("source", "run_date", "page", "pos", "id", "name", "brewery_type",
                       LOCATION, "state", "longitude", "latitude")


JSON_ARRAY_ROUNDTRIP_SQL = """
SELECT source, strftime(run_date, '%Y-%m-%d') AS run_date, CAST(page AS BIGINT) AS page,
       CAST(pos AS BIGINT) AS pos, id, name, brewery_type, state_province, state, longitude, latitude
FROM landed_records
"""


def values_at_fetch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each landed record's values were still current on the day it arrived."""
    landed = landed_records(spark, data_dir)
    return values_at_fetch(landed, scd2_history(C.as_read_back(C.curate(landed))))


def summary_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's new and corrected records changed the stored brewery counts."""
    summary = ChangingSummary(spark, scratch_path(spark, "changing-summary"))
    summary.apply(landed_records(spark, data_dir))
    return summary.changes()


def misspelt_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare spellings of locations with the common spelling that they most likely stand for."""
    rows = landed_records(spark, data_dir).select(*SLOT, F.col(LOCATION).alias("value")).distinct()
    counts = rows.where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    return misspelt_values(counts).withColumnRenamed("value", LOCATION)


def silver_as_of_day(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """The curated layer as it stood at the end of ``day`` (default: the latest run date)."""
    landed = landed_records(spark, data_dir)
    versions = CuratedVersions(spark, scratch_path(spark, "curated-versions"))
    versions.store(landed)
    last = day or landed.agg(F.max("run_date")).first()[0]
    return versions.read(last or "0001-01-01")


SILVER_AS_OF_DAY_SQL = """
WITH days AS (SELECT DISTINCT source, run_date, CAST(fetched_at AS DATE) AS stored_on FROM landed_records),
versions AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY source, run_date ORDER BY stored_on) AS version FROM days),
latest AS (SELECT source, run_date, MAX(stored_on) AS stored_on, MAX(version) AS version FROM versions
           WHERE stored_on <= (SELECT MAX(run_date) FROM landed_records) GROUP BY source, run_date),
kept AS (
  SELECT r.*, v.version, v.stored_on,
         ROW_NUMBER() OVER (PARTITION BY r.source, r.run_date, r.id ORDER BY r.page, r.pos) AS rn
  FROM landed_records r JOIN latest v ON r.source = v.source AND r.run_date = v.run_date
  WHERE CAST(r.fetched_at AS DATE) <= v.stored_on)
SELECT source, run_date, id, name, brewery_type, address_1, address_2, address_3, city,
       postal_code, country, longitude, latitude, phone, website_url, state,
       NULLIF(COALESCE(state_province, state, 'Unknown'), '') AS state_province, version, stored_on
FROM kept WHERE rn = 1
"""
