"""Curation: location fallback and first-arrival deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.schema import (CURATED_FIELDS, DEFAULT_LOCATION, FALLBACK, LOCATION,
                               RECORD_FIELDS, SLOT, SNAPSHOT, record_struct)


def fill_fallback(df: DataFrame, target: str = LOCATION, fallbacks: tuple[str, ...] = (FALLBACK,),
                  default: str = DEFAULT_LOCATION) -> DataFrame:
    """Replace ``target`` with the first non-null of itself, the fallbacks and ``default``.

    Only null is replaced: empty and blank text, and other spellings of the default, stay.
    Inputs are cast to text first, since mixing text with numbers is an error under ANSI.
    """
    chain = [F.col(c).cast("string") for c in (target, *fallbacks)]
    return df.withColumn(target, F.coalesce(*chain, F.lit(default)))


def fallback_source(location: str = LOCATION, fallback: str = FALLBACK) -> Column:
    """How a location would be filled: own, from_state or defaulted."""
    return (F.when(F.col(location).isNotNull(), "own")
            .when(F.col(fallback).isNotNull(), "from_state")
            .otherwise("defaulted"))


def distinct_slots(df: DataFrame) -> DataFrame:
    """One row per (source, run_date, page, pos); exact repeats of a slot are copies."""
    return df.dropDuplicates(SLOT)


def first_arrival(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the one with the smallest ``order`` values.

    Implemented as an aggregate (min of a struct led by the order columns), so each task
    reduces its rows before the shuffle and a hot key (such as the null id) cannot pile a
    whole group into one task. Null keys form one group.
    """
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order, *payload)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + payload
                                  if c not in keys])


def dedup_first_arrival(landed: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """Per snapshot, the landed row of each id with the lowest (page, pos)."""
    payload = [c for c in (payload if payload is not None else RECORD_FIELDS) if c != "id"]
    out = first_arrival(landed, [*SNAPSHOT, "id"], ["page", "pos"], payload)
    return out


def curate(landed: DataFrame) -> DataFrame:
    """Curated rows of landed records: location filled before deduplication, then the first
    arrival of every id per snapshot. Record fields that ``landed`` lacks count as null, and
    columns beyond the record fields are carried along. Page, pos and fetched_at are dropped."""
    types = record_struct()
    whole = landed.withColumns({f.name: F.lit(None).cast(f.dataType) for f in types if f.name not in landed.columns})
    further = [c for c in landed.columns if c not in (*SLOT, "fetched_at", *RECORD_FIELDS)]
    filled = fill_fallback(whole.select(*SLOT, *RECORD_FIELDS, *further))
    kept = dedup_first_arrival(filled, [*RECORD_FIELDS, *further])
    return kept.select(*SNAPSHOT, *CURATED_FIELDS, *further)


def as_read_back(curated: DataFrame) -> DataFrame:
    """The curated rows as the location-partitioned layer returns them: a location of
    exactly "" is stored in the default partition and reads back as null."""
    return curated.withColumn(LOCATION, F.when(F.col(LOCATION) != "", F.col(LOCATION)))
