"""Reports on small invented tables with the awkward cases spelled out."""

from __future__ import annotations

import datetime as dt

import pytest

from matchframe.plans import integrity, reports
from matchframe.schemas import COUNTRIES, MATCHES, PLAYERS, PLAYER_STATS, TOURNAMENTS, VENUES
from matchframe.sources.catalog import Catalog

D = dt.date(1990, 6, 10)


@pytest.fixture(scope="module")
def small(spark):
    countries = [(1, "New X", "A", None), (2, "Yland", "B", None), (3, "X Minor", None, None),
                 (4, "Idle", None, None), (5, "Zeta", "A", None)]
    tournaments = [(0, 0, "Career Entry", None, None, None, 0, 0, 0),
                   (1, 1990, "Yland", "new x", None, None, 10, 3, 100),
                   (2, 1994, "Zeta", None, None, None, 0, 0, 0)]
    venues = [(1, "Arena", "North", "Yland", None), (2, "Arena", "South", "Yland", 0)]
    m = [
        (1, 1, 1, 1, 2, 2, 1, "Group A", None, D, 10, False),        # New X beat Yland
        (2, 1, 2, 2, 1, 1, 2, "Group A", None, D, 20, False),        # the same meeting, mirrored
        (3, 1, None, 1, 2, 2, 1, "Group A", None, D, None, False),   # identical to 1 apart from venue
        (4, 1, 1, 3, 3, 0, 0, "Final", 6, D, 5, False),              # a team playing itself
        (5, 1, 1, 3, 2, 4, 4, "Semi-finals", 4, D, 7, True),         # deleted
        (6, 9, 1, 5, 2, 1, 0, "Group B", None, D, 3, False),         # unknown edition
    ]
    matches = [(*r, None) for r in m]
    players = [(1, "Ana", 1, None, None, False), (2, "Ana", 2, None, None, False), (3, "Bo", 1, None, None, True)]
    stats = [(1, 1, 1, 3, 0, 2), (2, 1, 0, 5, 0, 1), (3, 2, 0, 4, 0, 0), (4, 3, 1, 9, 0, 9)]
    frames = {"countries": spark.createDataFrame(countries, COUNTRIES),
              "tournaments": spark.createDataFrame(tournaments, TOURNAMENTS),
              "venues": spark.createDataFrame(venues, VENUES),
              "matches": spark.createDataFrame(matches, MATCHES),
              "players": spark.createDataFrame(players, PLAYERS),
              "player_stats": spark.createDataFrame(stats, PLAYER_STATS)}
    return Catalog(spark, None, frames)


def test_head_to_head_exact_then_substring(spark, small):
    exact = reports.head_to_head(spark, small, "New X", "Yland").collect()
    assert len(exact) == 2  # matches 1 and 3 are the same meeting; 2 is its mirror
    fuzzy = reports.head_to_head(spark, small, "x", "yla").collect()
    assert {(r.home_team, r.away_team) for r in fuzzy} == {("New X", "Yland"), ("Yland", "New X")}
    none = reports.head_to_head(spark, small, "Idle", "Zeta").collect()
    assert none == []


def test_head_to_head_records_symmetric_and_distinct(spark, small):
    rows = {(r.team_a, r.team_b): r for r in reports.head_to_head_records(spark, small).collect()}
    r = rows[("New X", "Yland")]
    assert (r.meetings, r.team_a_wins, r.team_b_wins, r.draws) == (2, 2, 0, 0)
    assert ("X Minor", "X Minor") not in rows


def test_team_records_and_appearances(spark, small):
    rec = {r.country_id: r for r in reports.team_records(spark, small).collect()}
    assert (rec[1].played, rec[1].won, rec[1].lost) == (3, 3, 0)
    assert rec[3].played == 0 and rec[4].played == 0  # self-play and idle teams
    app = reports.team_appearances(spark, small).collect()
    assert [(r.match_id, r.side) for r in app if r.country_id == 3] == [(4, "both")]
    assert [(r.match_id, r.side) for r in app if r.country_id == 4] == [(None, None)]


def test_country_summary_counts_self_play_once_and_titles_by_ascii_case(spark, small):
    cs = {r.country_id: r for r in reports.country_summary(spark, small).collect()}
    assert cs[3].total_matches == 1
    assert cs[1].tournaments_won == 1 and cs[5].tournaments_won == 0


def test_scorers_and_totals(spark, small):
    top = {r.player_id: r for r in reports.top_scorers(spark, small).collect()}
    assert set(top) == {1}  # player 2 has only a career row; player 3 is deleted
    assert (top[1].total_goals, top[1].matches, top[1].goals_per_match) == (3, 2, 1.5)
    tot = {r.player_id: r for r in reports.player_totals(spark, small).collect()}
    assert (tot[1].total_goals, tot[1].total_matches) == (8, 3)
    assert tot[2].goals_per_match is None


def test_duplicate_meetings_mirrored(spark, small):
    rows = integrity.duplicate_meetings(spark, small).collect()
    assert [(r.team_a, r.team_b, r.matches, r.first_match_id, r.mirrored) for r in rows] == [(1, 2, 3, 1, True)]


def test_match_details_drops_unknown_edition_keeps_missing_venue(spark, small):
    ids = {r.match_id: r for r in reports.match_details(spark, small).collect()}
    assert set(ids) == {1, 2, 3, 4}
    assert ids[3].venue is None and ids[1].city == "North"


def test_search_parameters(spark, sf001):
    from pyspark.sql import functions as F
    totals = reports.player_totals(spark, sf001)
    top = [r.player_id for r in totals.orderBy(F.col("total_goals").desc(), "player_id").limit(15).collect()]
    assert [r.player_id for r in reports.search_players(spark, sf001, search=None, country="").collect()] == top
    finals = reports.search_matches(spark, sf001, year=None, team="", stage="Final").collect()
    expected = reports.match_details(spark, sf001).filter(F.col("stage") == "Final").count()
    assert len(finals) == expected and all(r.stage == "Final" for r in finals)
    names = [r.name for r in reports.search_players(spark, sf001, search="a_a", country=None).collect()]
    assert names and all("a" in n.lower() for n in names)
