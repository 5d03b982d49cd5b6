"""Properties of the team reports over generated match tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st

from matchframe.plans import integrity, reports
from matchframe.schemas import COUNTRIES, MATCHES, TOURNAMENTS, VENUES
from matchframe.sources.catalog import Catalog

match_rows = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 4), st.integers(0, 3), st.integers(0, 3), st.booleans(),
              st.integers(1, 2)),
    min_size=0, max_size=25)


def catalog_of(spark, rows):
    countries = [(i, f"Team {i}", None, None) for i in range(1, 5)]
    tournaments = [(1, 1990, "Team 1", None, None, None, 0, 0, 0), (2, 1994, "Team 2", None, None, None, 0, 0, 0)]
    matches = [(i + 1, ed, None, h, a, hs, as_, "Group A", None, dt.date(1990, 6, 1), None, deleted, None)
               for i, (h, a, hs, as_, deleted, ed) in enumerate(rows)]
    return Catalog(spark, None, {
        "countries": spark.createDataFrame(countries, COUNTRIES),
        "tournaments": spark.createDataFrame(tournaments, TOURNAMENTS),
        "venues": spark.createDataFrame([], VENUES),
        "matches": spark.createDataFrame(matches, MATCHES),
    })


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=match_rows)
def test_team_laws(spark, rows):
    t = catalog_of(spark, rows)
    live = [r for r in rows if not r[4] and r[0] != r[1]]
    rec = {r.country_id: r for r in reports.team_records(spark, t).collect()}
    for cid, r in rec.items():
        assert r.played == r.won + r.drawn + r.lost
        assert r.played == sum((h == cid) + (a == cid) for h, a, *_ in live)
    assert sum(r.goals_for for r in rec.values()) == sum(r.goals_against for r in rec.values())
    for r in reports.head_to_head_records(spark, t).collect():
        assert r.meetings == r.team_a_wins + r.team_b_wins + r.draws and r.team_a < r.team_b
    dup = integrity.duplicate_meetings(spark, t).collect()
    assert all(d.matches >= 2 for d in dup)
    assert sum(d.matches for d in dup) <= sum(1 for r in rows if not r[4])
    keys = {(ed, min(h, a), max(h, a), hs if h <= a else as_, as_ if h <= a else hs)
            for h, a, hs, as_, deleted, ed in rows if not deleted}
    assert len(dup) <= len(keys)
