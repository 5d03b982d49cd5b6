"""Each report matches its plain-SQL statement, evaluated by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from matchframe.plans import reference_sql, reports

from tests.compare import assert_same

REPORTS = [
    "recent_matches", "lookup_players",
    "dashboard_totals", "edition_summary", "goals_trend", "title_counts", "title_leaders",
    "attendance_by_edition", "stage_counts", "stage_buckets", "facet_values", "pick_lists",
    "table_counts", "table_preview", "player_totals",
    "top_scorers_top15", "event_feed", "scorers_from_events", "team_appearances", "team_titles",
    "team_records", "head_to_head", "head_to_head_records", "player_careers",
    "edition_standings", "edition_top_scorers", "list_positions",
]

# Reports whose order is part of the result.
ORDERED = {"recent_matches", "edition_summary", "goals_trend", "title_counts", "title_leaders",
           "attendance_by_edition", "facet_values", "pick_lists", "table_preview", "top_scorers_top15",
           "head_to_head", "stage_counts"}


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, scale):
    import os
    from tests.conftest import data_root
    root = os.path.join(data_root(), scale)
    df = getattr(reports, name)(spark, root)
    assert_same(df, reference_sql(name), root, ordered=name in ORDERED)
