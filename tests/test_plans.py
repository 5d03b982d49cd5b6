"""Plan shape: no Python UDFs, no nested-loop or cartesian joins, filters pushed
to the scans, and results that do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchframe.plans import integrity, load, reports, reshape
from matchframe.sources.catalog import Catalog

REPORT_JOBS = ["match_details", "country_summary", "team_appearances", "team_records", "head_to_head_records",
               "top_scorers", "player_totals", "scorers_from_events", "dashboard_totals", "attendance_by_edition"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_no_python_udf_or_cartesian(spark, sf001, name):
    text = plan_text(getattr(reports, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in text, bad


def test_live_filter_reaches_scan(spark, sf001):
    df = reports.match_details(spark, sf001)
    text = plan_text(df)
    scan = [line for line in text.splitlines() if "matches.parquet" in line or "is_deleted#" in line]
    assert any("NOT is_deleted" in line for line in scan)
    assert any("PushedFilters: [IsNotNull(is_deleted)" in line for line in scan)


def test_scan_reads_only_needed_columns(spark, sf001):
    df = reports.stage_counts(spark, sf001)
    scans = [line for line in plan_text(df).splitlines() if "ReadSchema" in line]
    assert scans and all("created_at" not in s and "venue_id" not in s for s in scans)


def test_integrity_checks_have_no_cartesian(spark, sf001):
    for fn in (integrity.check_references, integrity.check_unique_keys, integrity.duplicate_meetings):
        text = plan_text(fn(spark, sf001))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, sf001, parts):
    base = Catalog(spark, sf001)
    shuffled = base.with_tables(matches=base.matches.repartition(parts, F.rand(seed=parts)),
                                match_events=base.match_events.repartition(parts))
    for fn in (reports.head_to_head_records, reports.team_records, reports.country_summary,
               integrity.duplicate_meetings, reshape.round_trip_check):
        assert sorted(fn(spark, base).collect()) == sorted(fn(spark, shuffled).collect())


def test_head_to_head_records_are_symmetric(spark, sf001):
    base = Catalog(spark, sf001)
    swapped = base.matches.select(
        "match_id", "tournament_id", "venue_id", F.col("away_team_id").alias("home_team_id"),
        F.col("home_team_id").alias("away_team_id"), F.col("away_score").alias("home_score"),
        F.col("home_score").alias("away_score"), "stage", "round_num", "match_date", "attendance", "is_deleted",
        "created_at")
    rows = reports.head_to_head_records(spark, base).collect()
    for r in rows:
        assert r.meetings == r.team_a_wins + r.team_b_wins + r.draws
    flipped = reports.head_to_head_records(spark, base.with_tables(matches=swapped)).collect()
    assert sorted(r.asDict()["team_a"] + r.asDict()["team_b"] for r in flipped) == sorted(
        r.team_a + r.team_b for r in rows)


def test_top_k_per_edition_limits_before_the_shuffle(spark, sf001):
    text = plan_text(reports.edition_top_scorers(spark, sf001))
    assert text.count("WindowGroupLimit") == 2


def test_team_link_has_no_outer_join(spark, sf001):
    text = plan_text(reports.team_appearances(spark, sf001))
    assert "LeftOuter" not in text and "RightOuter" not in text and "FullOuter" not in text
    assert "LeftAnti" in text


def test_reference_checks_broadcast_small_parents(spark, sf001):
    text = plan_text(integrity.check_references(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 5 and "LeftAnti" in text


@pytest.mark.parametrize("job", [load.load_matches, load.load_venues, load.quarantine_match_lines])
def test_match_lines_are_not_shuffled_by_year(spark, sf001, job):
    """A few dozen years would leave a large sheet in as many tasks."""
    joins = [line for line in plan_text(job(spark, sf001)).splitlines() if "SortMergeJoin" in line or "ShuffledHashJoin" in line]
    assert not [line for line in joins if "year_num" in line], joins
