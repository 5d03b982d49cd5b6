"""Joins with tables that grow shuffle both sides, however small the tables are now."""

from __future__ import annotations

import pytest
from matchframe.plans import named_events
from matchframe.plans.load import Load
from matchframe.sources.catalog import catalog


def event_lines(t):
    lines = t.match_events.selectExpr("event_id", "minute AS year", "date_add(date'2000-01-01', minute) AS match_date", "event_type AS home_team",
                                      "event_type AS away_team", "event_type AS player", "event_type AS team", "event_type", "minute")
    return named_events.resolve_lines(t, lines)


def test_player_names_are_shuffled_once(spark, sf0001):
    """The players are looked up before the matches, so lines meet the matches without the names."""
    plan = event_lines(catalog(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("hashpartitioning(_edition") < plan.index("hashpartitioning(player"), plan
