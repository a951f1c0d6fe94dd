"""Data-quality reports over landed records and curated snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.functions.compare import any_differs, null_safe_keys
from lakestrata.functions.text import (canonical_location, is_blank_text, is_missing,
                                       missing_fields, strip_ws)
from lakestrata.operators.curate import dedup_first_arrival, distinct_slots, fill_fallback, first_arrival
from lakestrata.operators.joins import checked_small
from lakestrata.schema import LOCATION, RECORD_FIELDS, REQUIRED_FIELDS, SLOT, SNAPSHOT


def validate_required(landed: DataFrame) -> DataFrame:
    """Distinct slots missing id, name or brewery_type, naming the missing fields."""
    slots = distinct_slots(landed.select(*SLOT, *REQUIRED_FIELDS))
    return (slots.select(*SLOT, missing_fields(REQUIRED_FIELDS).alias("missing"))
            .where(F.size("missing") > 0))


def validation_gate(landed: DataFrame) -> DataFrame:
    """Per snapshot, the first slot in (page, pos) order that would reject the snapshot,
    with its 1-based position among the snapshot's distinct slots."""
    bad = validate_required(landed)
    first = bad.groupBy(*SNAPSHOT).agg(F.min(F.struct("page", "pos", "missing")).alias("o"))
    first = checked_small(first.select(*SNAPSHOT, F.col("o.page").alias("page"),
                                       F.col("o.pos").alias("pos"),
                                       F.col("o.missing").alias("missing")))
    slots = landed.select(*SLOT).alias("s")
    f = first.alias("f")
    upto = (slots.join(f, SNAPSHOT)
            .where(F.struct(F.col("s.page"), F.col("s.pos")) <= F.struct(F.col("f.page"), F.col("f.pos")))
            .groupBy(*SNAPSHOT)
            .agg(F.count_distinct(F.col("s.page"), F.col("s.pos")).alias("position")))
    return first.join(upto, SNAPSHOT).select(*SLOT, F.col("position").cast("bigint"), "missing")


def required_field_rates(landed: DataFrame) -> DataFrame:
    """Per snapshot: distinct slots and how many miss each required field; blank_name counts
    names of only white space, which pass validation."""
    slots = distinct_slots(landed.select(*SLOT, *REQUIRED_FIELDS))
    name = F.col("name")
    return slots.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_missing(F.col("id"))).alias("missing_id"),
        F.count_if(is_missing(name)).alias("missing_name"),
        F.count_if(is_missing(F.col("brewery_type"))).alias("missing_type"),
        F.count_if((name != "") & (strip_ws(name) == "")).alias("blank_name"),
    )


def null_location_rows(landed: DataFrame) -> DataFrame:
    return distinct_slots(landed.where(F.col(LOCATION).isNull()).select(*SLOT, "id", "state"))


def blank_location_rows(landed: DataFrame) -> DataFrame:
    """Slots whose location is empty or only white space; they survive the fallback and
    lose their value in the location-partitioned layer."""
    loc = F.col(LOCATION)
    rows = landed.where(is_blank_text(loc)).select(
        *SLOT, "id", LOCATION, F.when(loc == "", "empty").otherwise("blank").alias("kind"))
    return distinct_slots(rows)


def location_fallback_usage(landed: DataFrame) -> DataFrame:
    """Per snapshot, slots whose location is their own, taken from state, or defaulted."""
    slots = distinct_slots(landed.select(*SLOT, LOCATION, "state"))
    own = F.col(LOCATION).isNotNull()
    return slots.groupBy(*SNAPSHOT).agg(
        F.count_if(own).alias("own"),
        F.count_if(~own & F.col("state").isNotNull()).alias("from_state"),
        F.count_if(~own & F.col("state").isNull()).alias("defaulted"),
    )


def location_variants(landed: DataFrame) -> DataFrame:
    """Raw location values that share a trimmed, lower-cased form with another raw value."""
    per_value = landed.where(F.col(LOCATION).isNotNull()).groupBy(LOCATION).agg(
        F.count(F.lit(1)).alias("rows"))
    canon = per_value.select(canonical_location(F.col(LOCATION)).alias("canonical"),
                             LOCATION, "rows").where(F.col("canonical").isNotNull())
    n = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return canon.withColumn("_n", n).where(F.col("_n") >= 2).drop("_n")


def duplicate_id_report(landed: DataFrame) -> DataFrame:
    """Ids found in two or more distinct slots of a snapshot, with the number of distinct
    record variants and the first slot."""
    slots = distinct_slots(landed.where(F.col("id").isNotNull()).select(*SLOT, *RECORD_FIELDS))
    g = slots.groupBy(*SNAPSHOT, "id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*RECORD_FIELDS)).alias("variants"),
        F.min(F.struct("page", "pos")).alias("first"),
    )
    return g.where(F.col("copies") >= 2).select(
        *SNAPSHOT, "id", "copies", "variants",
        F.col("first.page").alias("first_page"), F.col("first.pos").alias("first_pos"))


def resent_records(landed: DataFrame) -> DataFrame:
    """Slots that first-arrival deduplication drops, with the kept slot and whether any
    record field differs from it (null equals null).

    Ids with more than one slot are found from narrow columns first; only their rows are shuffled whole."""
    place, keys = F.struct("page", "pos"), [*SNAPSHOT, "id"]
    repeated = checked_small(landed.groupBy(*keys).agg(F.min(place).alias("first"), F.max(place).alias("last"))
                             .where("first <> last").select(*[F.col(k).alias(f"_{k}") for k in keys]))
    slots = distinct_slots(landed.select(*SLOT, *RECORD_FIELDS).join(
        repeated, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_semi"))
    payload = [f for f in RECORD_FIELDS if f != "id"]
    kept = first_arrival(slots, [*SNAPSHOT, "id"], ["page", "pos"], payload)
    s, k = slots.alias("s"), kept.alias("k")
    joined = s.join(k, null_safe_keys(s, k, [*SNAPSHOT, "id"]))
    dropped = joined.where((F.col("s.page") != F.col("k.page")) | (F.col("s.pos") != F.col("k.pos")))
    return dropped.select(
        *[F.col(f"s.{c}").alias(c) for c in SLOT], F.col("s.id").alias("id"),
        F.col("k.page").alias("kept_page"), F.col("k.pos").alias("kept_pos"),
        any_differs("s", "k", RECORD_FIELDS).alias("differs"))


def stage_row_counts(landed: DataFrame) -> DataFrame:
    """Per snapshot: landed rows, curated rows (distinct ids plus one null-id row) and rows
    the summary counts (distinct non-null ids)."""
    g = landed.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct("id").alias("summarized"),
        F.max(F.col("id").isNull().cast("int")).alias("_null_id"),
    )
    return g.select(*SNAPSHOT, "landed_rows",
                    (F.col("summarized") + F.col("_null_id")).alias("curated_rows"),
                    "summarized")


def silver_quality_counts(landed: DataFrame) -> DataFrame:
    """Curation's own counts per snapshot, taken before the partitioned write."""
    cur = dedup_first_arrival(fill_fallback(landed), payload=[LOCATION])
    return cur.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(LOCATION).isNull()).alias("null_rows"),
        F.count_if(F.col(LOCATION) == "Unknown").alias("unknown_rows"),
    )


def silver_key_check(curated: DataFrame) -> DataFrame:
    """Ids (null included) held by two or more rows of a curated snapshot."""
    return (curated.groupBy(*SNAPSHOT, "id").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") >= 2))


def preview_rows(landed: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` distinct slots of each snapshot in arrival order, untruncated.

    dense_rank lets Spark cut each snapshot to ``n`` slots before the shuffle; exact copies
    share a rank and collapse afterwards."""
    w = Window.partitionBy(*SNAPSHOT).orderBy("page", "pos")
    cols = [*SLOT, "id", "name", LOCATION, "state"]
    ranked = landed.select(*cols).withColumn("_r", F.dense_rank().over(w))
    return distinct_slots(ranked.where(F.col("_r") <= n).drop("_r"))
