"""Published reports: what the JSON files hold, in order, and the views beside them."""

from __future__ import annotations

import json

from matchframe.plans import publish, reports
from matchframe.schemas import TOURNAMENTS
from matchframe.sources.catalog import Catalog


def test_records_match_the_reports(spark, sf001, tmp_path):
    rows = publish.publish_reports(spark, sf001, out=str(tmp_path)).collect()
    found = {(r["report"], r["position"]): json.loads(r["record"]) for r in rows}
    assert len(found) == len(rows)
    wanted = {
        "goals_trend": [{"year": r.year, "avg_goals_per_match": r.avg_goals_per_match} for r in reports.goals_trend(spark, sf001).collect()],
        "top_scorers": [{"player": r.player, "country": r.country, "total_goals": r.total_goals}
                        for r in reports.top_scorers_top15(spark, sf001).orderBy("rank").collect()],
        "winners": [{"country": r.country, "titles": r.titles} for r in reports.title_leaders(spark, sf001, k=12).orderBy("rank").collect()],
        "attendance": [r.asDict() for r in reports.attendance_by_edition(spark, sf001).collect()],
    }
    assert found == {(name, i): record for name, records in wanted.items() for i, record in enumerate(records, 1)}
    assert spark.table("vw_matches").count() == reports.match_details(spark, sf001).count()
    assert spark.table("vw_country_wins").columns == ["country", "titles"]


def test_nulls_quotes_and_empty_reports(spark, sf001, tmp_path):
    """An edition without matches has no average; names keep quotes and line breaks."""
    editions = spark.createDataFrame([(1, 1990, "A", 'The "X"\nteam', None, None, 3, 0, 0)], TOURNAMENTS)
    t = Catalog(spark, sf001)
    found = publish.publish_reports(spark, t.with_tables(tournaments=editions), out=str(tmp_path)).collect()
    by_report = {r["report"]: json.loads(r["record"]) for r in found}
    assert by_report["goals_trend"] == {"year": 1990, "avg_goals_per_match": None}
    assert by_report["winners"] == {"country": 'The "X"\nteam', "titles": 1}
    none = publish.publish_reports(spark, t.with_tables(tournaments=editions.limit(0)), out=str(tmp_path))
    assert none.filter("report <> 'top_scorers'").isEmpty()
