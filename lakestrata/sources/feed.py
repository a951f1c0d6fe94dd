"""Decoding of raw feed pages.

A snapshot is one (source, run_date): the pages one source served on one logical date.
Paging ends at the first status-200 page whose body is a falsy JSON value; that page and all
later ones are ignored. A snapshot is fetched completely when it has such an end and every
page before it is present, has status 200 and holds valid JSON.

The work is split so that response bodies are never shuffled:

* :func:`page_meta` reduces every page to a few scalars (kind, element count, falsy),
* :func:`snapshot_bounds` aggregates those per snapshot (one small row each),
* :func:`page_elements` decodes and explodes only the bodies before each end, after a
  broadcast join with the bounds when their size allows.

Jobs that need both the scalars and the elements of all pages parse each body only once, with
:func:`decoded_pages`, and store its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.functions import json as J
from lakestrata.operators.joins import checked_small
from lakestrata.schema import PAGE_KEY, SNAPSHOT
from lakestrata.session import python_json_semantics


def page_meta(pages: DataFrame) -> DataFrame:
    """One row per distinct page: status, fetched_at, kind, elements and falsy.

    ``kind`` is null for a body that is not valid JSON; ``elements`` is set for arrays.
    Identical repeated rows collapse into one.
    """
    python_json_semantics(pages.sparkSession)
    typed = pages.select(*PAGE_KEY, "status", "fetched_at", "body",
                         J.body_kind(F.col("body")).alias("kind"))
    meta = typed.select(
        *PAGE_KEY, "status", "fetched_at", "kind",
        F.when(F.col("kind") == "array", J.array_elements(F.col("body"))).alias("elements"),
        J.is_falsy(F.col("body"), F.col("kind")).alias("falsy"),
    )
    return meta.dropDuplicates(PAGE_KEY)


def decoded_pages(pages: DataFrame) -> DataFrame:
    """The columns of :func:`page_meta` with one row for each element of an array body (``pos`` from 0 and
    ``elem``) and one row, with a null ``pos``, for any other page.

    Identical page copies are dropped first, which shuffles the bodies; each is then parsed once."""
    python_json_semantics(pages.sparkSession)
    body = F.col("body")
    parsed = pages.select(*PAGE_KEY, "status", "fetched_at", "body").dropDuplicates(PAGE_KEY).withColumn("value", J.parse_body(body))
    kinds = parsed.select(*PAGE_KEY, "status", "fetched_at", "body", J.body_kind(body, F.col("value")).alias("kind"),
                          F.try_variant_get("value", "$", "array<variant>").alias("list"))
    is_array = F.col("kind") == "array"
    # All that needs the body comes before the list is taken apart; otherwise each element would carry the whole page.
    described = kinds.select(
        *PAGE_KEY, "status", "fetched_at", "kind", F.when(is_array, F.size("list")).alias("elements"),
        F.when(is_array, F.size("list") == 0).otherwise(J.is_falsy(body, F.col("kind"))).alias("falsy"), "list")
    return described.select(*[c for c in described.columns if c != "list"], F.posexplode_outer("list").alias("pos", "elem"))


def end_pages(meta: DataFrame, keys: list[str] = SNAPSHOT) -> DataFrame:
    """Per snapshot, the first status-200 page with a falsy body (null when none)."""
    is_end = (F.col("status") == 200) & F.col("falsy")
    return meta.groupBy(*keys).agg(F.min(F.when(is_end, F.col("page"))).alias("end_page"))


def snapshot_bounds(meta: DataFrame, keys: list[str] = SNAPSHOT) -> DataFrame:
    """One row per snapshot (or other set of pages with the same ``keys``) describing its list.

    Columns: end_page (null without end), fetch_ok, pages_before, first_not_array (first
    valid page before the end whose body is not an array), records (array elements before
    the end) and elements_before_not_array (elements on array pages before that page).
    """
    # Both sides hold one small row per page or snapshot (no bodies), so a plain join is
    # cheap at any size.
    m = meta.join(end_pages(meta, keys), keys)
    before = (F.col("page") >= 1) & (F.col("page") < F.col("end_page"))
    bad = (F.col("status") != 200) | F.col("kind").isNull()
    agg = m.groupBy(*keys).agg(
        F.first("end_page").alias("end_page"),
        F.count_if(before).alias("pages_before"),
        F.max(before & bad).alias("any_bad"),
        F.min(F.when(before & ~bad & (F.col("kind") != "array"), F.col("page")))
         .alias("first_not_array"),
        F.sum(F.when(before & (F.col("kind") == "array"), F.col("elements")).otherwise(0))
         .cast("bigint").alias("records"),
    )
    fetch_ok = (F.col("end_page").isNotNull()
                & (F.col("pages_before") == F.col("end_page") - 1)
                & ~F.coalesce(F.col("any_bad"), F.lit(False)))
    return agg.select(*keys, "end_page", fetch_ok.alias("fetch_ok"), "pages_before",
                      "first_not_array", "records")


def page_elements(pages: DataFrame, ends: DataFrame, *, extra: list[str] | None = None,
                  dedup_pages: bool = False, ends_materialized: bool = False) -> DataFrame:
    """Elements of the status-200 array pages before each snapshot's end.

    ``ends`` holds (source, run_date, end_page) for the snapshots to read and is joined as
    a checked broadcast (``ends_materialized`` when it already reads a checkpoint). Returns
    source, run_date, page, pos (0-based) and ``elem`` (VARIANT)
    plus any ``extra`` page columns. With ``dedup_pages`` identical page copies are dropped
    before decoding (a shuffle of the chosen bodies); otherwise copies give repeated elements
    and callers drop them on the slot key after projecting only what they need.
    """
    python_json_semantics(pages.sparkSession)
    extra = extra or []
    small = checked_small(ends.select(*SNAPSHOT, "end_page"), materialized=ends_materialized)
    body = F.col("body")
    chosen = (pages.join(small, SNAPSHOT)
              .where((F.col("page") < F.col("end_page")) & (F.col("status") == 200)))
    if dedup_pages:
        chosen = chosen.dropDuplicates(PAGE_KEY)
    return chosen.select(*PAGE_KEY, *extra,
                         F.posexplode(J.parse_array(body)).alias("pos", "elem"))


def decoded_objects(pages: DataFrame) -> DataFrame:
    """Every JSON object that is an element of a valid array body, whatever the page's status
    or place, identical repeated pages once. Columns: source, run_date, page, pos, elem."""
    python_json_semantics(pages.sparkSession)
    body = F.col("body")
    exploded = pages.select(*PAGE_KEY, F.posexplode(J.parse_array(body)).alias("pos", "elem"))
    return exploded.where(J.is_object(F.col("elem")))
