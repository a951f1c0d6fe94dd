"""The daily job on pages as they arrive: lists whose pages came late are taken up again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.operators.joins import join_small
from lakestrata.plans.daily import run_daily
from lakestrata.schema import SNAPSHOT
from lakestrata.session import materialize
from lakestrata.sources.feed import snapshot_bounds
from lakestrata.sources.lake import Lake, parse_run_date


def catch_up(pages: DataFrame, lake: Lake, first_day=None, last_day=None) -> DataFrame:
    """Handle every list (source, run_date) of which a page arrived from ``first_day`` to ``last_day``.

    One call may stand for one evening or make up for many: a list is judged at the end of each day on
    which pages of it arrived, by all of its pages known by then. A list that fails for lack of pages is taken
    up again with the next ones. Lists that are complete by ``last_day`` are written to bronze, silver and gold
    once; those of which no page arrived keep their stored rows. ``pages`` is the whole feed, including
    pages that arrived earlier; by default all its days are handled.

    Returns source, run_date, run_day, status and records (as ingest reports them) and ``breweries``, the
    number that the stored summary counts, null unless the list was written."""
    day = F.to_date("fetched_at")
    if last_day is not None:
        pages = pages.where(day <= F.lit(parse_run_date(last_day)))
    news = pages if first_day is None else pages.where(day >= F.lit(parse_run_date(first_day)))
    touched = materialize(news.select(*SNAPSHOT, day.alias("run_day")).distinct())
    lists = touched.select(*SNAPSHOT).distinct()
    run = run_daily(pages.sparkSession, join_small(pages, lists, SNAPSHOT, "left_semi"), lake, resume=False)
    # A list is judged once for each of its days, from the few numbers that describe its pages. Once all
    # pages up to its end are there, later ones can't change what it holds, so the run's outcome applies.
    known = run.meta.join(touched, SNAPSHOT).where(day <= F.col("run_day"))
    whole = snapshot_bounds(known, [*SNAPSHOT, "run_day"]).select(*SNAPSHOT, "run_day", "fetch_ok")
    dates = [r.run_date for r in lists.select("run_date").distinct().collect()]
    totals = lake.read_gold(dates).groupBy(*SNAPSHOT).agg(F.sum("qtd_breweries").alias("total"))
    written = F.col("fetch_ok") & (F.col("outcome") == "written")
    outcomes = run.outcomes.select(*SNAPSHOT, F.col("status").alias("outcome"), F.col("records").alias("found"))
    return whole.join(outcomes, SNAPSHOT).join(totals, SNAPSHOT, "left").select(
        *SNAPSHOT, "run_day", F.when(F.col("fetch_ok"), F.col("outcome")).otherwise("fetch_failed").alias("status"),
        F.when(F.col("fetch_ok"), F.col("found")).alias("records"), F.when(written, F.col("total")).alias("breweries"))
