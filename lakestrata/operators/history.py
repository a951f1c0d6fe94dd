"""Change tracking across a source's run dates: diffs, churn, presence, trends, alerts,
a current-state table and versioned (type 2) history.

Consecutive snapshots are compared by a window over the run dates of each brewery id, next to its
source's own dates (one row per snapshot, broadcast if small), so every comparison is one shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.functions.compare import any_differs, differs, null_safe_keys
from lakestrata.operators.curate import as_read_back, distinct_slots, fill_fallback
from lakestrata.operators.dates import snapshot_dates
from lakestrata.operators.joins import checked_small, join_small
from lakestrata.operators.summarize import summarize
from lakestrata.schema import CURATED_FIELDS, LOCATION, SLOT, SNAPSHOT

VALUE_FIELDS = [f for f in CURATED_FIELDS if f != "id"]


def keyed(curated: DataFrame) -> DataFrame:
    """Curated rows with a non-null id, one per (source, run_date, id)."""
    return curated.where(F.col("id").isNotNull()).dropDuplicates([*SNAPSHOT, "id"])


def _dates(curated: DataFrame) -> DataFrame:
    return checked_small(snapshot_dates(curated))


def shift_to_next(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows of ``df`` moved to their source's next run date (rows of a last date vanish)."""
    nxt = dates.select(*SNAPSHOT, "next_date")
    return (df.join(nxt, SNAPSHOT).where(F.col("next_date").isNotNull())
            .drop("run_date").withColumnRenamed("next_date", "run_date"))


def aligned(curated: DataFrame, how: str = "full_outer", fields: list[str] = VALUE_FIELDS) -> DataFrame:
    """Each (source, run_date after the first, id) with its row ``c`` and the row ``p`` of the
    source's previous run date; ``in_cur`` and ``in_prev`` tell which sides exist. With ``how``
    "inner" only ids on both dates are returned. Only ``fields`` of the rows are read.

    Rows are shuffled once, by source and id: copies are dropped there, and a window over the run
    dates of one id finds its neighbours. An id that the next run date lacks gives a row for that date."""
    rows = (curated.where(F.col("id").isNotNull()).select(*SNAPSHOT, "id", F.struct(*fields).alias("c"))
            .join(_dates(curated).select(*SNAPSHOT, "prev_date", "next_date"), SNAPSHOT)
            .repartition("source", "id").dropDuplicates([*SNAPSHOT, "id"]))
    dates_of_id = Window.partitionBy("source", "id").orderBy("run_date")
    near = rows.withColumns({"before": F.lag(F.struct("run_date", "c")).over(dates_of_id),
                             "after": F.lead("run_date").over(dates_of_id)})
    previous = F.when(F.col("before.run_date") == F.col("prev_date"), F.col("before.c"))
    here = F.when(F.col("prev_date").isNotNull(), F.struct("run_date", "c", previous.alias("p")))
    if how == "inner":
        out = near.select("source", "id", here.alias("pair")).where("pair.p IS NOT NULL")
    else:
        ended = F.col("next_date").isNotNull() & ~F.col("after").eqNullSafe(F.col("next_date"))
        nothing = F.when(F.lit(False), F.col("c"))
        gone = F.when(ended, F.struct(F.col("next_date").alias("run_date"), nothing.alias("c"), F.col("c").alias("p")))
        out = near.select("source", "id", F.explode(F.array_compact(F.array(here, gone))).alias("pair"))
    return (out.select("source", "pair.run_date", "id", "pair.c", "pair.p")
            .withColumn("in_cur", F.col("c").isNotNull())
            .withColumn("in_prev", F.col("p").isNotNull()))


def snapshot_diff(curated: DataFrame) -> DataFrame:
    """Added, removed and changed breweries against the source's previous run date."""
    a = aligned(curated)
    change = (F.when(~F.col("in_prev"), "added").when(~F.col("in_cur"), "removed")
              .when(any_differs("c", "p", VALUE_FIELDS), "changed"))
    return a.select(*SNAPSHOT, "id", change.alias("change")).where(F.col("change").isNotNull())


def name_changes(curated: DataFrame) -> DataFrame:
    """Breweries whose name differs from the source's previous run date."""
    a = aligned(curated, "inner", ["name"])
    return (a.where(differs(F.col("c.name"), F.col("p.name")))
            .select("source", "id", "run_date", F.col("p.name").alias("old_name"),
                    F.col("c.name").alias("new_name")))


def changed_field_counts(curated: DataFrame) -> DataFrame:
    """Per source, later run date and record field, ids whose value changed."""
    a = aligned(curated, "inner")
    fields = ["id", *VALUE_FIELDS]
    sums = a.groupBy(*SNAPSHOT).agg(*[
        (F.lit(0).cast("bigint") if f == "id" else
         F.count_if(differs(F.col(f"c.{f}"), F.col(f"p.{f}")))).alias(f) for f in fields])
    later = _dates(curated).where(F.col("prev_date").isNotNull()).select(*SNAPSHOT)
    full = later.join(sums, SNAPSHOT, "left").fillna(0, subset=fields)
    long = full.unpivot(SNAPSHOT, [f for f in CURATED_FIELDS], "field", "changed")
    return long.select(*SNAPSHOT, "field", F.col("changed").cast("bigint"))


def churn_by_location(curated: DataFrame) -> DataFrame:
    """Ids opened (by their new location) and closed (by their old location) per date."""
    a = aligned(curated, fields=[LOCATION])
    opened = a.where(~F.col("in_prev")).select(*SNAPSHOT, F.col(f"c.{LOCATION}").alias(LOCATION),
                                               F.lit(1).alias("o"), F.lit(0).alias("x"))
    closed = a.where(~F.col("in_cur")).select(*SNAPSHOT, F.col(f"p.{LOCATION}").alias(LOCATION),
                                              F.lit(0).alias("o"), F.lit(1).alias("x"))
    return (opened.unionByName(closed).groupBy(*SNAPSHOT, LOCATION)
            .agg(F.sum("o").cast("bigint").alias("opened"), F.sum("x").cast("bigint").alias("closed")))


def type_location_trend(curated: DataFrame) -> DataFrame:
    """Each (type, location) count with the previous run date's count and the change."""
    counts = summarize(curated)
    dates = _dates(curated)
    prev = shift_to_next(counts, dates).withColumnRenamed("qtd_breweries", "prev_raw")
    keys = [*SNAPSHOT, "brewery_type", LOCATION]
    c, p = counts.alias("c"), prev.alias("p")
    joined = c.join(p, null_safe_keys(c, p, keys), "left").select(
        *[F.col(f"c.{k}").alias(k) for k in keys], F.col("c.qtd_breweries"), F.col("p.prev_raw"))
    first = dates.select(*SNAPSHOT, F.col("prev_date").isNull().alias("_first"))
    out = joined.join(first, SNAPSHOT)
    prev_qtd = F.when(F.col("_first"), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(F.col("prev_raw"), F.lit(0).cast("bigint")))
    return out.select(*keys, "qtd_breweries", prev_qtd.alias("prev_qtd")).withColumn(
        "delta", F.col("qtd_breweries") - F.col("prev_qtd"))


def brewery_presence(curated: DataFrame) -> DataFrame:
    """First and last run date of every brewery, dates present, and gaps between them."""
    dates = _dates(curated).select(*SNAPSHOT, "date_index")
    rows = keyed(curated).select(*SNAPSHOT, "id").join(dates, SNAPSHOT)
    g = rows.groupBy("source", "id").agg(
        F.min("run_date").alias("first_seen"), F.max("run_date").alias("last_seen"),
        F.count(F.lit(1)).alias("days_present"),
        F.min("date_index").alias("_lo"), F.max("date_index").alias("_hi"))
    return g.select("source", "id", "first_seen", "last_seen", "days_present",
                    (F.col("_hi") - F.col("_lo") + 1 - F.col("days_present")).cast("bigint")
                    .alias("gaps"))


def min_count_alerts(curated: DataFrame, first: dt.date, last: dt.date, min_rows: int = 1,
                     max_drop: float = 0.1) -> DataFrame:
    """Alerts for every source and calendar date from ``first`` to ``last``: missing (no
    rows), below_minimum, or dropped by more than ``max_drop`` since the previous date."""
    sources = curated.select("source").distinct()
    grid = sources.select("source", F.explode(F.sequence(F.lit(first), F.lit(last)))
                          .alias("run_date"))
    counts = curated.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("n"))
    full = grid.join(counts, SNAPSHOT, "left").select(
        *SNAPSHOT, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows"))
    prev = F.lag("rows").over(Window.partitionBy("source").orderBy("run_date"))
    full = full.withColumn("prev_rows", prev)
    reason = (F.when(F.col("rows") == 0, "missing")
              .when(F.col("rows") < min_rows, "below_minimum")
              .when((F.col("prev_rows") > 0) & (F.col("rows") < (1 - max_drop) * F.col("prev_rows")),
                    "dropped"))
    return full.withColumn("reason", reason).where(F.col("reason").isNotNull())


CURRENT_FIELDS = ["name", "brewery_type", "city", "state_province", "state", "phone", "website_url"]


def merge_current(current: DataFrame | None, snapshots: DataFrame) -> DataFrame:
    """Merge curated snapshots into the current-breweries table.

    ``current`` has source, id, the record fields, last_seen, source_latest and active. The merge
    is an aggregate per (source, id) keeping the row of the latest run date, so merging dates in
    any grouping, or merging a date again, gives the same table. ``active`` is true when a
    brewery was seen on its source's latest merged run date; a date on which a source sent only
    null ids counts too. A corrected copy of a merged snapshot replaces it: its values win, and
    breweries it no longer holds become inactive.
    """
    incoming = keyed(snapshots).select("source", "id", *VALUE_FIELDS, F.col("run_date").alias("last_seen"),
                                       F.lit(True).alias("seen"), F.lit(1).alias("order"))
    days = snapshots.select("source", "run_date").distinct()
    latest = days.withColumnRenamed("run_date", "source_latest")
    rows = incoming
    if current is not None:
        latest = latest.unionByName(current.select("source", "source_latest"))
        merged = days.select("source", F.col("run_date").alias("last_seen"), F.lit(True).alias("again"))
        known = join_small(current, merged, ["source", "last_seen"], "left").select(
            "source", "id", *VALUE_FIELDS, "last_seen",
            (F.col("active") & F.col("again").isNull()).alias("seen"), F.lit(0).alias("order"))
        rows = known.unionByName(incoming)
    best = rows.groupBy("source", "id").agg(
        F.max_by(F.struct(*VALUE_FIELDS, "last_seen", "seen"), F.struct("last_seen", "order")).alias("r"))
    latest = latest.groupBy("source").agg(F.max("source_latest").alias("source_latest"))
    return best.join(latest, "source").select(
        "source", "id", *[F.col(f"r.{f}").alias(f) for f in [*VALUE_FIELDS, "last_seen"]], "source_latest",
        (F.col("r.seen") & (F.col("r.last_seen") == F.col("source_latest"))).alias("active"))


def merge_effects(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """The merged table with ``change``, what the merge did to each brewery: inserted,
    reactivated, updated, deactivated or unchanged."""
    if before is None:
        return after.withColumn("change", F.lit("inserted"))
    joined = after.alias("a").join(before.alias("b"), ["source", "id"], "left")
    was, now = F.col("b.active"), F.col("a.active")
    change = (F.when(was.isNull(), "inserted").when(~was & now, "reactivated").when(was & ~now, "deactivated")
              .when(was & any_differs("a", "b", VALUE_FIELDS), "updated").otherwise("unchanged"))
    return joined.select(*["source", "id", *[f"a.{f}" for f in after.columns if f not in ("source", "id")]],
                         change.alias("change"))


SCD_FIELDS = ["name", "brewery_type", "city", "state_province", "state", "phone", "website_url"]
HISTORY_COLUMNS = ["source", "id", "valid_from", "valid_to", "current", *VALUE_FIELDS]


def scd2_history(curated: DataFrame) -> DataFrame:
    """Versioned history: a version (run) lasts while the id is present on the source's next
    run date with every record field equal; valid_to is the next source date after the run."""
    dates = _dates(curated)
    idx = dates.select(*SNAPSHOT, "date_index")
    by_index = dates.select("source", F.col("date_index").alias("_next_i"),
                            F.col("run_date").alias("valid_to"))
    rows = keyed(curated).select(*SNAPSHOT, "id", *VALUE_FIELDS).join(idx, SNAPSHOT)
    w = Window.partitionBy("source", "id").orderBy("date_index")
    vals = F.struct(*VALUE_FIELDS)
    prev_i, prev_v = F.lag("date_index").over(w), F.lag(vals).over(w)
    starts = rows.withColumn("_new", (prev_i.isNull() | (prev_i != F.col("date_index") - 1)
                                      | differs(prev_v, vals)).cast("int"))
    runs = starts.withColumn("_run", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    g = runs.groupBy("source", "id", "_run").agg(
        F.min("run_date").alias("valid_from"), F.max("date_index").alias("_end"),
        F.min_by(F.struct(*VALUE_FIELDS), F.col("date_index")).alias("r"))
    g = g.withColumn("_next_i", F.col("_end") + 1)
    g = g.join(checked_small(by_index), ["source", "_next_i"], "left")
    return g.select("source", "id", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("current"),
                    *[F.col(f"r.{f}").alias(f) for f in VALUE_FIELDS])


def extend_open(open_versions: DataFrame, snapshot: DataFrame) -> DataFrame:
    """What becomes of the open versions of a history on one more run date per source.

    ``snapshot`` holds the curated rows of each source's next run date. Versions whose brewery
    is absent or changed on that date are closed there, changed and new breweries open a version,
    and all others, those of sources without rows on the date included, stay open. One join
    yields all of them; versions closed earlier take no part."""
    snap = keyed(snapshot).select("source", "id", "run_date", *VALUE_FIELDS)
    day = snapshot.select("source", F.col("run_date").alias("day")).distinct()
    joined = join_small(open_versions.alias("h").join(snap.alias("s"), ["source", "id"], "full_outer"),
                        day, "source", "left")
    had, has = F.col("h.valid_from").isNotNull(), F.col("s.run_date").isNotNull()
    same = had & has & ~any_differs("h", "s", VALUE_FIELDS)
    stays = F.struct(F.col("h.valid_from").alias("valid_from"), F.when(~same, F.col("day")).alias("valid_to"),
                     *[F.col(f"h.{f}").alias(f) for f in VALUE_FIELDS])
    opens = F.struct(F.col("s.run_date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
                     *[F.col(f"s.{f}").alias(f) for f in VALUE_FIELDS])
    versions = F.array_compact(F.array(F.when(had, stays), F.when(has & ~same, opens)))
    return (joined.select("source", "id", F.explode(versions).alias("v")).select("source", "id", "v.*")
            .withColumn("current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS))


def values_at_fetch(landed: DataFrame, history: DataFrame) -> DataFrame:
    """Whether the values of every landed record with an id were those of the brewery's version that was
    valid on the day the record was fetched.

    ``history`` holds the versions of the same records after curation. ``outcome`` is current, outdated, or
    absent where no version was valid; ``version_from`` names the version. Versions and records of a brewery
    are put in the order of their dates and read once, so no record is paired with all versions. Values are
    compared by 128-bit hashes, so that only these are shuffled."""
    # A null leaves a hash as it was, so the hash also takes in which values are null.
    compared = [*VALUE_FIELDS, *[F.col(f).isNull() for f in VALUE_FIELDS]]
    values = F.struct(F.xxhash64(F.lit(1), *compared), F.xxhash64(F.lit(2), *compared))
    filled = as_read_back(fill_fallback(landed.where(F.col("id").isNotNull())))
    records = distinct_slots(filled.select(*SLOT, "id", F.to_date("fetched_at").alias("day"), values.alias("own"))).select(
        "source", "id", "day", F.struct("run_date", "page", "pos").alias("slot"), "own")
    versions = history.select("source", "id", F.col("valid_from").alias("day"),
                              F.struct("valid_from", "valid_to", values.alias("values")).alias("version"))
    in_order = (Window.partitionBy("source", "id").orderBy("day", F.col("slot").isNotNull())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    met = (records.unionByName(versions, allowMissingColumns=True)
           .withColumn("version", F.last("version", ignorenulls=True).over(in_order)).where(F.col("slot").isNotNull()))
    valid = F.col("version").isNotNull() & (F.col("version.valid_to").isNull() | (F.col("version.valid_to") > F.col("day")))
    outcome = (F.when(~valid, "absent").when(differs(F.col("own"), F.col("version.values")), "outdated").otherwise("current"))
    return met.select("source", "slot.*", "id", F.when(valid, F.col("version.valid_from")).alias("version_from"),
                      outcome.alias("outcome")).select(*SLOT, "id", "version_from", "outcome")
