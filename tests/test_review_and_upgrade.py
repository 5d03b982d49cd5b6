"""Sheets read from CSV, loads compared, older tables upgraded, names looked up. All rows here are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchframe.operators.nearest import nearest_names
from matchframe.plans import load, named_events, reports, reshape, upgrade
from matchframe.schemas import STORED_ORDER
from matchframe.sources.catalog import Catalog
from matchframe.sources.sheets import import_sheets, read_records
from matchframe.sources.tables import current_snapshot


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


RECORDS = ['1930,"Uru, ""guay""", x ', '1934,Italy', '1938,France,Italy,', '1950,"two\nlines",\\n', 'nan,,""', '1954,"a,b","c",d,"e,f"', ',,']


@pytest.mark.parametrize("split", [(7,), (1, 0, 3, 3)])
def test_records_are_numbered_over_all_files(spark, split):
    out, left = folder(), list(RECORDS)
    for i, n in enumerate(split):
        with open(os.path.join(out, f"part-{i}.csv"), "w", newline="") as f:
            f.write("\n".join([" year, country ,note", *left[:n]]) + "\n")
        left = left[n:]
    rows = {r.record_no: r for r in read_records(spark, out, ["country", "year", "note"]).collect()}
    assert [(rows[i].year, rows[i].country, rows[i].note) for i in (1, 2, 4, 5, 7)] == [
        ("1930", 'Uru, "guay"', " x "), ("1934", "Italy", None), ("1950", "two\nlines", "\\n"), ("nan", None, None), (None, None, None)]
    assert {i for i, r in rows.items() if r.overflow is not None} == {3, 6} and set(rows) == set(range(1, 8))
    with pytest.raises(ValueError, match="winner"):
        read_records(spark, out, ["year", "winner"])


def test_imported_sheets_load_like_the_originals(spark, sf0001):
    src, out = Catalog(spark, sf0001), folder()
    for name in ("edition_sheet", "match_sheet", "roster_sheet"):
        table = src.table(name)
        kept = table.filter("overflow is null").drop("overflow") if "overflow" in table.columns else table
        (kept.orderBy("line_no").drop("line_no").coalesce(1).write.option("header", True).option("escape", '"').option("quoteAll", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{out}/{name}"))
    import_sheets(spark, {n: f"{out}/{n}" for n in ("edition_sheet", "match_sheet", "roster_sheet")}, out=f"{out}/raw")
    again = Catalog(spark, f"{out}/raw").with_tables(team_names=src.team_names)
    for job in (load.load_players, load.load_teams, load.load_venues, load.load_player_stats):
        assert Counter(job(spark, again).collect()) == Counter(job(spark, src).collect())


def test_older_tables_give_the_same_reports(spark, sf0001):
    src, old, out = Catalog(spark, sf0001), folder(), folder()
    for name in STORED_ORDER:
        table = src.table(name)
        if "is_deleted" in table.columns:
            table = table.filter("is_deleted = false").drop("is_deleted")
        table.drop("assists").write.parquet(f"{old}/{name}.parquet")
    at = dt.datetime(2020, 1, 2)
    found = {(r.table_name, r.column_name): (r.source, r.filled) for r in upgrade.upgrade_snapshot(spark, old, out, at).collect()}
    assert found["matches", "is_deleted"] == ("default", src.matches.filter("is_deleted = false").count())
    assert found["player_stats", "assists"][0] == "default" and found["venues", "capacity"][0] == "stored"
    for job in (reports.match_details, reports.player_totals, reports.dashboard_totals):
        expected = Counter(job(spark, sf0001).collect())
        assert expected and Counter(job(spark, old).collect()) == expected == Counter(job(spark, current_snapshot(spark, out)).collect())
    again = upgrade.upgrade_snapshot(spark, current_snapshot(spark, out), folder()).collect()
    assert all(r.source == "stored" and r.filled == found[r.table_name, r.column_name][1] for r in again)
    with pytest.raises(ValueError, match="players.name"):
        upgrade.upgrade_snapshot(spark, src.with_tables(players=src.players.drop("name")))


def test_wide_rows_get_their_ids_back(spark, sf0001):
    """The teams, edition and date of each wide match row lead to a match that says the same."""
    flat = reshape.flatten_matches(spark, sf0001, folder())
    lines = flat.select(F.col("match_id").alias("event_id"), "year", "match_date", "home_team", "away_team", F.lit(None).cast("string").alias("player"),
                        F.col("home_team").alias("team"), F.lit("goal").alias("event_type"), F.lit(5).alias("minute"))
    out = folder()
    found = named_events.store_named_events(spark, sf0001, lines, out).collect()
    key = {r.match_id: (r.year, r.match_date, r.home_team, r.away_team) for r in flat.collect()}
    lowest = {}
    for i in sorted(key):
        lowest.setdefault(key[i], i)
    assert len(found) == len(key)
    assert all(r.match_id == (lowest[key[r.event_id]] if key[r.event_id][1] else None) and r.stored == (r.match_id is not None) for r in found)
    assert spark.read.parquet(f"{out}/match_events.parquet").count() == sum(r.stored for r in found)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_nearest_names_equal_brute_force(spark):
    rng = random.Random(4)
    known = ["".join(rng.choice("abcdeéß") for _ in range(rng.randrange(1, 12))) for _ in range(60)] + ["ABC", "abc", "Abd"]
    names = ["".join(rng.choice("abcdeéßxyz") for _ in range(rng.randrange(1, 16))) for _ in range(80)] + ["abC", "zzzz", "q", "w" * 30, ""]
    names += [k[:3] + "x" + k[4:] for k in known[:20]]
    frames = [spark.createDataFrame([(x,) for x in rows], "name string") for rows in (names, known)]
    found = {r.name: (r.distance, r.nearest) for r in nearest_names(*frames).collect()}
    assert found == {x: min(((edits(x.lower(), k.lower()), k) for k in known), key=lambda b: (b[0], b[1].encode())) for x in names}
    assert {(r.distance, r.nearest) for r in nearest_names(frames[0], frames[1].limit(0)).collect()} == {(None, None)}
