"""Readers for the three project tables, addressed by the folder that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_PAGES = "feed_pages"
LANDED_RECORDS = "landed_records"
CURATED_BREWERIES = "curated_breweries"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw responses: source, run_date, page, fetched_at, status, body."""
    return read_table(spark, data_dir, FEED_PAGES)


def landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze records: one row per record landed from a page."""
    return read_table(spark, data_dir, LANDED_RECORDS)


def curated_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows: one curated row per brewery and snapshot."""
    return read_table(spark, data_dir, CURATED_BREWERIES)
