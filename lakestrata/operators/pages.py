"""Operators over raw feed pages: listing, progress, shape checks and JSON profiling."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.functions import json as J
from lakestrata.operators.dates import snapshot_dates
from lakestrata.operators.joins import checked_small
from lakestrata.schema import PAGE_KEY, PAGE_SIZE, RECORD_FIELDS, SLOT, SNAPSHOT
from lakestrata.session import materialize
from lakestrata.sources.feed import (decoded_objects, end_pages, page_elements, page_meta,
                                     snapshot_bounds)


def readable_snapshots(pages: DataFrame, meta: DataFrame | None = None) -> DataFrame:
    """Snapshots fetched completely whose pages before the end are all arrays. ``meta`` is what
    ``page_meta`` gives for the pages, where the caller has it already."""
    bounds = snapshot_bounds(page_meta(pages) if meta is None else meta)
    return bounds.where(F.col("fetch_ok") & F.col("first_not_array").isNull())


def paged_scan(pages: DataFrame) -> DataFrame:
    """Every element of every readable snapshot's list, in page and position order,
    without validating records: page, pos, is_object, id and name."""
    elems = page_elements(pages, readable_snapshots(pages))
    e = F.col("elem")
    out = elems.select(*SLOT, J.is_object(e).alias("is_object"),
                       J.field_text(e, "id").alias("id"), J.field_text(e, "name").alias("name"))
    return out.dropDuplicates(SLOT)


def page_union(pages: DataFrame, fields: list[str]) -> DataFrame:
    """Object elements of the readable lists as one table with the given fields; a field
    absent from an element, or JSON null, is null."""
    elems = page_elements(pages, readable_snapshots(pages))
    e = F.col("elem")
    out = elems.where(J.is_object(e)).select(*SLOT, *[J.field_text(e, f).alias(f) for f in fields])
    return out.dropDuplicates(SLOT)


def further_fields(records: DataFrame, column: str = "record") -> list[Column]:
    """A text column for each field that occurs in any record beyond the known record fields.

    Only the distinct names reach Spark's driver, which needs them as the table's columns. A name that
    another column has already, in any letter case, gets underscores at its end."""
    record = F.col(column)
    further = F.array_except(J.object_keys(record), F.array(*[F.lit(f) for f in RECORD_FIELDS]))
    names = records.select(F.explode(further).alias("name")).distinct().orderBy("name")
    taken, out = {*SLOT, "fetched_at", *RECORD_FIELDS}, []
    for (name,) in names.collect():
        alias = name or "_"
        while alias.lower() in taken:
            alias += "_"
        taken.add(alias.lower())
        # A path can't hold every name; the others are looked up among the record's entries.
        value = (J.field_text(record, name) if re.fullmatch(r"\w+", name, re.ASCII)
                 else F.try_variant_get(F.try_element_at(J.object_entries(record), F.lit(name)), "$", "string"))
        out.append(value.alias(alias))
    return out


def all_fields(pages: DataFrame) -> DataFrame:
    """The object elements that ``paged_scan`` reads, with every field of any record as text."""
    elems = page_elements(pages, readable_snapshots(pages)).where(J.is_object(F.col("elem")))
    known = [J.field_text(F.col("elem"), f).alias(f) for f in RECORD_FIELDS]
    return elems.select(*SLOT, *known, *further_fields(elems, "elem"))


def running_total(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                  block: int = 4096) -> DataFrame:
    """Add ``out``, the sum of ``value`` over rows of the same ``keys`` with ``order`` up to
    the current row (``order`` is an integer, unique within a group).

    A two-level prefix sum, so no task ever holds a whole group: rows are cut into blocks of
    ``block`` consecutive ``order`` values; block totals are summed by a window over one row
    per block, and each row adds the running sum inside its own block."""
    blk = F.floor(F.col(order) / block).alias("_blk")
    with_blk = df.withColumn("_blk", blk)
    totals = with_blk.groupBy(*keys, "_blk").agg(F.sum(value).alias("_bt"))
    before = F.sum("_bt").over(Window.partitionBy(*keys).orderBy("_blk")
                               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, "_blk", F.coalesce(before, F.lit(0)).alias("_off"))
    inside = F.sum(value).over(Window.partitionBy(*keys, "_blk").orderBy(order)
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (with_blk.join(offsets, [*keys, "_blk"])
            .withColumn(out, (F.col("_off") + inside).cast("bigint"))
            .drop("_blk", "_off"))


def page_progress(pages: DataFrame) -> DataFrame:
    """Elements per page before the end of each readable snapshot and the running total."""
    meta = materialize(page_meta(pages))
    ok = checked_small(readable_snapshots(pages, meta).select(*SNAPSHOT, "end_page"))
    listed = (meta.join(ok, SNAPSHOT).where(F.col("page") < F.col("end_page"))
              .select(*PAGE_KEY, F.col("elements").cast("bigint").alias("page_rows")))
    return running_total(listed, SNAPSHOT, "page", "page_rows", "running_rows").select(
        *PAGE_KEY, "page_rows", "running_rows")


def shape_violations(pages: DataFrame) -> DataFrame:
    """Pages before the end (status 200, valid JSON) that are not arrays, and array elements
    that are not objects: page, pos (null for a page) and reason."""
    meta = materialize(page_meta(pages))
    ends = checked_small(end_pages(meta).where(F.col("end_page").isNotNull()))
    page_rows = (meta.join(ends, SNAPSHOT)
                 .where((F.col("page") < F.col("end_page")) & (F.col("status") == 200)
                        & F.col("kind").isNotNull() & (F.col("kind") != "array"))
                 .select(*PAGE_KEY, F.lit(None).cast("int").alias("pos"),
                         F.lit("page_not_array").alias("reason")))
    elems = page_elements(pages, ends)
    elem_rows = (elems.where(~J.is_object(F.col("elem")))
                 .select(*SLOT, F.lit("not_an_object").alias("reason"))
                 .dropDuplicates(SLOT))
    return page_rows.unionByName(elem_rows)


def decode_report(pages: DataFrame) -> DataFrame:
    """Per distinct page: whether the body is one valid JSON value, its kind and size."""
    meta = page_meta(pages)
    return meta.select(*PAGE_KEY, F.col("kind").isNotNull().alias("valid"), "kind",
                       F.col("elements").cast("int").alias("elements"))


def short_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Array pages inside a list, other than its last page, with fewer than ``page_size``
    elements. Such pages do not end paging."""
    meta = materialize(page_meta(pages))
    ends = checked_small(end_pages(meta).where(F.col("end_page").isNotNull()))
    return (meta.join(ends, SNAPSHOT)
            .where((F.col("page") < F.col("end_page") - 1) & (F.col("kind") == "array")
                   & (F.col("elements") < page_size))
            .select(*PAGE_KEY, F.col("elements").cast("int").alias("elements")))


def pages_after_end(pages: DataFrame) -> DataFrame:
    """Pages captured after a snapshot's end page."""
    meta = materialize(page_meta(pages))
    ends = checked_small(end_pages(meta).where(F.col("end_page").isNotNull()))
    return (meta.join(ends, SNAPSHOT).where(F.col("page") > F.col("end_page"))
            .select(*PAGE_KEY, "status"))


def late_pages(pages: DataFrame) -> DataFrame:
    """Pages that arrived on a later calendar day than their run date."""
    days = F.datediff(F.to_date(F.col("fetched_at")), F.col("run_date"))
    return (pages.select(*PAGE_KEY, "fetched_at", "status", days.alias("days_late"))
            .where(F.col("days_late") >= 1)
            .dropDuplicates(PAGE_KEY))


def _object_fields(pages: DataFrame) -> DataFrame:
    """(slot, field, kind, integer) for every key of every decoded object."""
    entries = J.object_entries(F.col("elem"))
    exploded = decoded_objects(pages).select(*SLOT, F.explode(entries).alias("field", "value"))
    return exploded.select(*SLOT, "field", J.value_kind(F.col("value")).alias("kind"),
                           J.is_integer_number(F.col("value")).alias("integer"))


def schema_report(pages: DataFrame) -> DataFrame:
    """Every field name of the decoded records with the type that holds all its values."""
    f = _object_fields(pages)
    kinds = f.groupBy("field").agg(
        F.count_if(F.col("kind") == "string").alias("n_string"),
        F.count_if(F.col("kind") == "number").alias("n_number"),
        F.count_if((F.col("kind") == "number") & ~F.col("integer")).alias("n_fraction"),
        F.count_if(F.col("kind") == "boolean").alias("n_boolean"),
        F.count_if(F.col("kind").isin("object", "array")).alias("n_nested"),
        F.count_if(F.col("kind") != "null").alias("n_values"),
    )
    def only(c: str):
        return (F.col(c) > 0) & (F.col(c) == F.col("n_values"))

    data_type = (F.when(only("n_number") & (F.col("n_fraction") == 0), "bigint")
                 .when(only("n_number"), "double")
                 .when(only("n_boolean"), "boolean")
                 .otherwise("string"))
    return kinds.select("field", data_type.alias("data_type"))


# A field name no JSON key can collide with in these maps; each object contributes one
# entry under it, so the same aggregate also counts objects per source.
_OBJECT_MARK = "\u0000object"


def field_type_profile(pages: DataFrame) -> DataFrame:
    """Per source, field and JSON kind, the number of decoded objects; ``absent`` counts a
    source's objects lacking a field that another of its objects has.

    Bodies are decoded once. Each object becomes one row holding a map from field to kind
    plus a marker entry, repeated copies are dropped on the slot (one small row per object
    crosses the shuffle), and a single partial aggregate counts fields, kinds and objects."""
    kinds = F.map_concat(
        F.transform_values(J.object_entries(F.col("elem")), lambda k, v: J.value_kind(v)),
        F.create_map(F.lit(_OBJECT_MARK), F.lit("object")))
    objs = decoded_objects(pages).select(*SLOT, kinds.alias("kinds")).dropDuplicates(SLOT)
    counts = (objs.select("source", F.explode("kinds").alias("field", "kind"))
              .groupBy("source", "field", "kind").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.where(F.col("field") == _OBJECT_MARK).select(
        "source", F.col("n").alias("objects"))
    present = counts.where(F.col("field") != _OBJECT_MARK)
    having = present.groupBy("source", "field").agg(F.sum("n").alias("with_field"))
    absent = (having.join(totals, "source")
              .select("source", "field", F.lit("absent").alias("kind"),
                      (F.col("objects") - F.col("with_field")).alias("n"))
              .where(F.col("n") > 0))
    return present.unionByName(absent)


def schema_drift(pages: DataFrame) -> DataFrame:
    """Fields whose set of JSON kinds on a run date differs from the source's previous run
    date present in the pages; new and vanished fields count with an empty set."""
    f = _object_fields(pages)
    sets = f.groupBy(*SNAPSHOT, "field").agg(F.array_sort(F.collect_set("kind")).alias("kinds"))
    links = checked_small(snapshot_dates(pages).select(*SNAPSHOT, "next_date"))
    cur = sets.alias("c")
    prev = (sets.join(links, SNAPSHOT).where(F.col("next_date").isNotNull())
            .select("source", F.col("next_date").alias("run_date"), "field",
                    F.col("kinds").alias("prev_kinds")).alias("p"))
    joined = cur.join(prev, ["source", "run_date", "field"], "full_outer")
    with_prev = joined.join(checked_small(snapshot_dates(pages)
                                          .where(F.col("prev_date").isNotNull())
                                          .select(*SNAPSHOT)), SNAPSHOT)
    empty = F.array().cast("array<string>")
    out = with_prev.select("source", "run_date", "field",
                           F.coalesce(F.col("kinds"), empty).alias("kinds"),
                           F.coalesce(F.col("prev_kinds"), empty).alias("prev_kinds"))
    return out.where(F.col("kinds") != F.col("prev_kinds"))
