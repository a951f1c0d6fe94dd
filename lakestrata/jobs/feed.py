"""Jobs over raw feed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestrata.operators import pages as P
from lakestrata.operators.curate import curate
from lakestrata.plans.ingest import bronze_columns, stage_ingest
from lakestrata.schema import LOCATION
from lakestrata.session import scratch_path
from lakestrata.sources.lake import Lake
from lakestrata.tables import feed_pages

BRONZE_FIELDS = ["id", "name", "brewery_type", "city", "state_province", "state"]


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of each fully fetched list, up to its first empty page."""
    return P.paged_scan(feed_pages(spark, data_dir))


def page_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements per page before the end and the running total."""
    return P.page_progress(feed_pages(spark, data_dir))


def page_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object elements of all pages as one table; absent fields are null."""
    return P.page_union(feed_pages(spark, data_dir),
                        ["id", "name", "state", "state_province", "address_3", "street"])


def curate_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw records with every field the feed sends, written to silver and read back."""
    pages = feed_pages(spark, data_dir)
    curated = curate(P.all_fields(pages))
    lake = Lake(spark, scratch_path(spark, "all-fields"))
    dates = [r.run_date for r in pages.select("run_date").distinct().collect()]
    lake.write_silver(curated, dates)
    return lake.read_silver(schema=curated.schema).select(
        *[c for c in curated.columns if c != LOCATION], LOCATION)


def validate_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages before the end that are not arrays, and elements that are not objects."""
    return P.shape_violations(feed_pages(spark, data_dir))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct page body classified as valid or invalid JSON, with kind and size."""
    return P.decode_report(feed_pages(spark, data_dir))


def short_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages inside a list with fewer than 50 elements (which do not end paging)."""
    return P.short_pages(feed_pages(spark, data_dir))


def pages_after_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages captured after a snapshot's end page."""
    return P.pages_after_end(feed_pages(spark, data_dir))


def late_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that arrived on a later calendar day than their run date."""
    return P.late_pages(feed_pages(spark, data_dir))


LATE_PAGES_SQL = """
SELECT DISTINCT source, run_date, page, fetched_at, status,
       CAST(CAST(fetched_at AS DATE) - run_date AS INTEGER) AS days_late
FROM feed_pages WHERE CAST(fetched_at AS DATE) > run_date
"""


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record field name with the type that holds all of its values."""
    return P.schema_report(feed_pages(spark, data_dir))


def field_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and field, objects by JSON kind of the value (or absent)."""
    return P.field_type_profile(feed_pages(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields whose kinds changed since the source's previous run date."""
    return P.schema_drift(feed_pages(spark, data_dir))


def ingest_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: written, skipped_empty, rejected or fetch_failed, with counts."""
    return stage_ingest(feed_pages(spark, data_dir)).outcomes


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every snapshot and write the accepted ones to bronze; read bronze back."""
    from lakestrata.plans.daily import ingest_to_bronze
    lake = Lake(spark, scratch_path(spark, "ingest-bronze"))
    ingest_to_bronze(spark, feed_pages(spark, data_dir), lake)
    return bronze_columns(lake.read_bronze(), BRONZE_FIELDS)
