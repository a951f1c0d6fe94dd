"""Each job that states its result as SQL matches DuckDB running that SQL on the same tables."""

from __future__ import annotations

import pytest

from table_rows import duck, normalize, rows_of
from lakestrata.jobs import curated, feed, landed

CASES = [
    (feed, "late_pages"),
    (landed, "fill_fallback"), (landed, "dedup_first_arrival"), (landed, "null_location_rows"),
    (landed, "blank_location_rows"), (landed, "location_fallback_usage"),
    (landed, "group_count_raw"), (landed, "validate_required"), (landed, "validation_gate"),
    (landed, "preview_rows"), (landed, "stage_row_counts"), (landed, "silver_quality_counts"),
    (landed, "curate_silver"), (landed, "silver_as_of_day"), (landed, "backfill_range"), (landed, "raw_json_roundtrip"),
    (landed, "json_array_roundtrip"), (landed, "required_field_rates"),
    (landed, "duplicate_id_report"), (landed, "resent_records"), (landed, "location_variants"),
    (landed, "approx_top_locations"), (curated, "changed_field_counts"),
    (curated, "churn_by_location"), (curated, "type_location_trend"),
    (curated, "approx_distinct_ids_by_location"),
    (curated, "summarize_gold"), (curated, "sort_summary"), (curated, "top_k_summary"),
    (curated, "largest_locations"), (curated, "type_share_by_location"),
    (curated, "summary_rollup"), (curated, "unknown_location_rows"),
    (curated, "silver_key_check"), (curated, "brewery_presence"), (curated, "snapshot_diff"),
    (curated, "name_changes"), (curated, "min_count_alerts"),
    (curated, "current_breweries_upsert"), (curated, "dated_snapshot_read"),
    (curated, "partition_read"), (curated, "partitioned_sink_counts"),
    (curated, "summary_overwrite"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_its_sql(spark, data_root, module, name, folder):
    data_dir = f"{data_root}/{folder}"
    got = rows_of(getattr(module, name)(spark, data_dir))
    sql = getattr(module, name.upper() + "_SQL")
    expected = duck(data_dir).execute(sql).fetchall()
    assert normalize(got) == normalize(expected)


def test_sorted_outputs_keep_their_order(spark, small):
    got = rows_of(curated.summarize_gold(spark, small))
    expected = duck(small).execute(curated.SUMMARIZE_GOLD_SQL).fetchall()
    assert got == [tuple(r) for r in expected]
    got = rows_of(curated.sort_summary(spark, small))
    expected = duck(small).execute(curated.SORT_SUMMARY_SQL).fetchall()
    assert got == [tuple(r) for r in expected]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_distinct_brewery_estimates_within_two_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.source: r.est_ids for r in landed.approx_distinct_breweries(spark, data_dir).collect()}
    exact = dict(duck(data_dir).execute(
        "SELECT source, COUNT(DISTINCT id) FROM landed_records GROUP BY source").fetchall())
    assert got.keys() == exact.keys()
    for s, n in exact.items():
        assert abs(got[s] - n) <= 0.02 * n
