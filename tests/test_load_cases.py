"""The load on small invented sheets, one awkward shape per line."""

from __future__ import annotations

import pytest

from matchframe.plans import load
from matchframe.schemas import EDITION_SHEET, MATCH_SHEET, ROSTER_SHEET, TEAM_NAMES
from matchframe.sources.catalog import Catalog


def match_line(line_no, year, home, away, mid, *, stadium="Arena", city="North", hg="1", ag="0",
               stage="Group A", when="13 Jul 1930 - 15:00", att="1.000", hcode="AAA", acode="BBB", overflow=None):
    row = dict.fromkeys(MATCH_SHEET.fieldNames())
    row.update(line_no=line_no, year=year, datetime=when, stage=stage, stadium=stadium, city=city,
               home_team_name=home, home_team_goals=hg, away_team_goals=ag, away_team_name=away, attendance=att,
               match_id=mid, home_team_initials=hcode, away_team_initials=acode, overflow=overflow)
    return tuple(row[f] for f in MATCH_SHEET.fieldNames())


def roster_line(line_no, mid, code, name, event=None, position=None, overflow=None):
    row = dict.fromkeys(ROSTER_SHEET.fieldNames())
    row.update(line_no=line_no, match_id=mid, team_initials=code, player_name=name, event=event, position=position,
               overflow=overflow)
    return tuple(row[f] for f in ROSTER_SHEET.fieldNames())


@pytest.fixture(scope="module")
def sheets(spark):
    # Invented teams and editions; the alias row maps a padded spelling to its team.
    editions = [(2, "1930", " Alpha ", "Alpha", "Beta", "Gamma", "nan", "70", "13", "18", "1.045.246"),
                (3, "1930", "Beta", "Beta", None, None, None, "1", "1", "1", "1"),
                (4, "0", "Beta", None, None, None, None, None, None, None, None),
                (5, "1934", "nan", None, None, None, None, None, None, None, None),
                (6, "1938", "Beta", "Alpha FR", None, None, None, "x", None, None, "3,587,538")]
    names = [("Alpha FR", "Alpha", None), ("Alpha FR", "Alpha", None), ("Alpha", None, "North Union"), ("Beta", None, None)]
    matches = [
        match_line(2, "1930", "Alpha", "Beta", "7"),
        match_line(3, "1930", "Alpha", "Beta", " 7 ", hg="5"),                  # repeat of id 7, differs
        match_line(4, "1930", "Beta", "Alpha", None, stadium="Arena", city="South"),  # no id; same stadium elsewhere
        match_line(5, "1938", "Alpha", "Beta", None),                            # second line without id
        match_line(6, "1950", "Alpha", "Beta", "8"),                             # unknown year
        match_line(7, "1938", "Alpha FR", "Beta", "9", stadium=" nan ", hg="2.9", att="0",
                   when="17 June 1938 - 16:00", hcode="bbb "),                   # alias name, code for another team
        match_line(8, "1938", "nan", "Beta", "10"),                              # missing team
        match_line(9, "1938", "Alpha", "Gamma", "11", overflow="extra"),         # over-long line
    ]
    roster = [
        roster_line(2, "7", "AAA", " Ann ", "G23' OG12'", " GK "),
        roster_line(3, "7", "aaa ", "Ann", "Y2R77' X46' G G121'", None),
        roster_line(4, "99", "AAA", "Bob", "G1'"),                                # unknown match
        roster_line(5, "9", "ZZZ", "Cid", "G1'"),                                 # unknown code
        roster_line(6, "9", "BBB", "none", "G1'"),                                # missing name
        roster_line(7, "9", "BBB", "Dee", "P45' PG"),
    ]
    frames = {"edition_sheet": spark.createDataFrame(editions, EDITION_SHEET),
              "team_names": spark.createDataFrame(names, TEAM_NAMES),
              "match_sheet": spark.createDataFrame(matches, MATCH_SHEET),
              "roster_sheet": spark.createDataFrame(roster, ROSTER_SHEET)}
    return Catalog(spark, None, frames)


def test_editions(spark, sheets):
    rows = {r.year: r for r in load.load_editions(spark, sheets).collect()}
    assert set(rows) == {0, 1930, 1938}
    assert (rows[1930].host_country, rows[1930].total_attendance, rows[1930].third_place) == ("Alpha", 1045246, "Gamma")
    assert rows[1938].winner == "Alpha" and rows[1938].total_goals is None and rows[1938].total_attendance == 3587538
    assert rows[0].host_country == "Career Entry"


def test_dedup_and_quarantine(spark, sheets):
    kept = sorted(r.line_no for r in load.dedup_match_sheet(spark, sheets).collect())
    assert kept == [2, 4, 6, 7]
    reasons = {r.line_no: r.reason for r in load.quarantine_match_lines(spark, sheets).collect()}
    assert reasons == {3: "duplicate", 5: "duplicate", 6: "unknown_year", 8: "missing_team", 9: "overflow"}


def test_matches_and_venues(spark, sheets):
    m = {r.line_no: r for r in load.load_matches(spark, sheets).collect()}
    assert set(m) == {2, 4, 7}
    assert (m[7].home_team, m[7].home_score, m[7].attendance, m[7].venue, m[7].city) == ("Alpha", 2, None, None, None)
    assert str(m[7].match_date) == "1938-06-17" and m[2].attendance == 1000 and m[4].source_match_id is None
    venues = {(r.name, r.city): r.country for r in load.load_venues(spark, sheets).collect()}
    assert venues == {("Arena", "North"): "Alpha", ("Arena", "South"): "Alpha"}


def test_codes_players_events_stats(spark, sheets):
    codes = {r.team_code: r.team_name for r in load.team_code_map(spark, sheets).collect()}
    assert codes == {"AAA": "Alpha", "BBB": "Beta"}
    players = {(r.name, r.team): r.position for r in load.load_players(spark, sheets).collect()}
    assert players == {("Ann", "Alpha"): "GK", ("Dee", "Beta"): None}
    events = sorted((r.line_no, r.token_pos, r.event_type, r.minute) for r in load.load_match_events(spark, sheets).collect())
    assert events == [(2, 1, "goal", 23), (2, 2, "own_goal", 12), (3, 1, "red_card", 77), (7, 1, "penalty_goal", 45)]
    bad = sorted((r.line_no, r.token_pos, r.token, r.reason) for r in load.quarantine_roster_lines(spark, sheets).collect())
    assert bad == [(3, 2, "X46", "unknown_code"), (3, 3, "G", "bad_minute"), (3, 4, "G121", "bad_minute"),
                   (4, None, None, "unknown_match"), (5, None, None, "unknown_code"), (6, None, None, "missing_name"),
                   (7, 2, "PG", "bad_minute")]
    stats = {(r.player_name, r.year): (r.goals, r.matches_played) for r in load.load_player_stats(spark, sheets).collect()}
    assert stats == {("Ann", 1930): (2, 2), ("Dee", 1938): (1, 1)}
    report = {(r.step, r.outcome): r.lines for r in load.load_report(spark, sheets).collect()}
    assert report[("roster", "loaded")] == 3 and report[("matches", "duplicate")] == 2
    assert report[("editions", "duplicate")] == 1 and report[("editions", "rejected")] == 2
