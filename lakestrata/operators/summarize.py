"""Gold summaries: grouped counts, sort orders, previews, rollups and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.schema import LOCATION, SNAPSHOT, SUMMARY_COLUMNS


def group_count(df: DataFrame, keys: list[str], counted: str = "id",
                name: str = "qtd_breweries") -> DataFrame:
    """Rows per group with a non-null ``counted`` value (not distinct). Null keys group."""
    return df.groupBy(*keys).agg(F.count(F.col(counted)).alias(name))


def summarize(curated: DataFrame) -> DataFrame:
    """Breweries per snapshot, type and location: the gold summary."""
    return group_count(curated, [*SNAPSHOT, "brewery_type", LOCATION]).select(*SUMMARY_COLUMNS)


SUMMARY_ORDER = ["source", "run_date", LOCATION, "brewery_type"]


def sort_summary(summary: DataFrame) -> DataFrame:
    """Ascending by source, run date, location then type; nulls first, text by code point."""
    return summary.orderBy(*[F.col(c).asc_nulls_first() for c in SUMMARY_ORDER])


def top_k(summary: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` summary rows of each snapshot in location-then-type order.

    Spark pushes the rank limit below the shuffle (a per-partition group limit), so each
    task forwards at most ``k`` rows per snapshot."""
    w = Window.partitionBy(*SNAPSHOT).orderBy(F.col(LOCATION).asc_nulls_first(),
                                              F.col("brewery_type").asc_nulls_first())
    ranked = summary.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        *SNAPSHOT, "rank", "brewery_type", LOCATION, "qtd_breweries")


def largest_locations(curated: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` locations of each snapshot with most breweries (ties by location)."""
    counts = group_count(curated, [*SNAPSHOT, LOCATION], name="breweries")
    w = Window.partitionBy(*SNAPSHOT).orderBy(F.col("breweries").desc(),
                                              F.col(LOCATION).asc_nulls_first())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(*SNAPSHOT, "rank", LOCATION, "breweries")


def quality_counts(curated: DataFrame, column: str = LOCATION, default: str = "Unknown") -> DataFrame:
    """Per snapshot: all rows, rows with a null location and rows equal to the default."""
    return curated.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(column).isNull()).alias("null_rows"),
        F.count_if(F.col(column) == default).alias("unknown_rows"),
    )


def summary_rollup(curated: DataFrame) -> DataFrame:
    """Counts per (type, location) pair, per location, per type and per snapshot."""
    t, loc = F.col("brewery_type"), F.col(LOCATION)
    g = curated.groupingSets(
        [[*SNAPSHOT, t, loc], [*SNAPSHOT, loc], [*SNAPSHOT, t], [*SNAPSHOT]],
        *SNAPSHOT, t, loc,
    ).agg(F.count(F.col("id")).alias("breweries"),
          F.grouping("brewery_type").alias("_gt"), F.grouping(LOCATION).alias("_gl"))
    level = (F.when((F.col("_gt") == 0) & (F.col("_gl") == 0), "pair")
             .when((F.col("_gt") == 1) & (F.col("_gl") == 0), "location")
             .when((F.col("_gt") == 0) & (F.col("_gl") == 1), "type")
             .otherwise("all"))
    return g.select(*SNAPSHOT, level.alias("level"), "brewery_type", LOCATION, "breweries")


def type_share(curated: DataFrame) -> DataFrame:
    """Each type's share of the breweries of its location, per snapshot."""
    counts = group_count(curated, [*SNAPSHOT, LOCATION, "brewery_type"], name="breweries")
    total = F.sum("breweries").over(Window.partitionBy(*SNAPSHOT, LOCATION))
    return counts.select(*SNAPSHOT, LOCATION, "brewery_type", "breweries",
                         F.when(total > 0, F.col("breweries") / total).alias("share"))
