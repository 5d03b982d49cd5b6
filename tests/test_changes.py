"""Change-batch jobs agree with a one-post-at-a-time application of the rules."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchframe.plans import changes
from matchframe.schemas import CHANGE_POSTS
from matchframe.sources.catalog import Catalog
from matchframe.sources.tables import current_snapshot
from tests.batch_oracle import simulate
from tests.compare import normalized
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def expected():
    return {s: simulate(os.path.join(data_root(), s)) for s in SCALES}


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("scale", SCALES)
def test_append_matches(spark, expected, scale):
    got = changes.append_matches(spark, os.path.join(data_root(), scale))
    assert rows(got) == normalized(expected[scale]["new_matches"])


@pytest.mark.parametrize("scale", SCALES)
def test_update_matches(spark, expected, scale):
    got = changes.update_matches(spark, os.path.join(data_root(), scale))
    assert rows(got) == normalized(expected[scale]["match_edits"])


@pytest.mark.parametrize("scale", SCALES)
def test_soft_delete(spark, expected, scale):
    got = changes.soft_delete(spark, os.path.join(data_root(), scale))
    assert rows(got) == normalized(expected[scale]["deletes"])


@pytest.mark.parametrize("scale", SCALES)
def test_append_players(spark, expected, scale):
    got = changes.append_players(spark, os.path.join(data_root(), scale))
    assert rows(got) == normalized(expected[scale]["new_players"])


@pytest.mark.parametrize("scale", SCALES)
def test_update_players(spark, expected, scale):
    got = changes.update_players(spark, os.path.join(data_root(), scale))
    assert rows(got) == normalized(expected[scale]["player_edits"])


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_career_stats(spark, expected, scale):
    got = changes.upsert_career_stats(spark, os.path.join(data_root(), scale))
    assert rows(got) == normalized(expected[scale]["career"])


@pytest.mark.parametrize("scale", SCALES)
def test_add_editions(spark, expected, scale):
    got = changes.add_editions(spark, os.path.join(data_root(), scale))
    assert rows(got) == normalized(expected[scale]["new_editions"])


@pytest.mark.parametrize("scale", SCALES)
def test_change_rejects(spark, expected, scale):
    got = changes.change_rejects(spark, os.path.join(data_root(), scale))
    assert rows(got) == normalized(expected[scale]["rejects"])


def _audit_key(r):
    details = r[5] if isinstance(r[5], str) and r[5] == "soft delete" else (
        json.loads(r[5]) if isinstance(r[5], str) else r[5])
    return (r[0], r[1], r[2], r[3], json.dumps(details, sort_keys=True))


@pytest.mark.parametrize("scale", SCALES)
def test_audit_entries(spark, expected, scale):
    got = changes.audit_entries(spark, os.path.join(data_root(), scale)).collect()
    assert all(r.changed_by == "app_user" for r in got)
    g = sorted(_audit_key((r.seq, r.table_name, r.record_id, r.action, r.changed_at, r.details)) for r in got)
    e = sorted(_audit_key(r) for r in expected[scale]["audit"])
    assert g == e


def test_audit_tail_orders_by_time(spark, sf001):
    tail = changes.audit_tail(spark, sf001).collect()
    assert len(tail) == 100
    keys = [(r.changed_at, r.seq) for r in tail]
    assert keys == sorted(keys, reverse=True)
    every = changes.audit_entries(spark, sf001).orderBy(F.col("changed_at").desc(), F.col("seq").desc())
    assert [r.seq for r in every.limit(100).collect()] == [r.seq for r in tail]


@pytest.mark.parametrize("scale", SCALES)
def test_apply_change_posts_counts_and_twice(spark, expected, scale):
    root = os.path.join(data_root(), scale)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    summary = {(r.target, r.action): (r.posts, r.applied, r.rejected)
               for r in changes.apply_change_posts(spark, root, out=out).collect()}
    applied = Counter((a[1], a[3]) for a in expected[scale]["audit"])
    rejected = Counter((r[1], r[2]) for r in expected[scale]["rejects"])
    for key, (posts, a, r) in summary.items():
        assert posts == a + r
        assert (a, r) == (applied.get(key, 0), rejected.get(key, 0))
    first = current_snapshot(spark, out)
    tables = {n: sorted(map(tuple, first.table(n).drop("created_at").collect()), key=repr)
              for n in ("matches", "players", "player_stats", "tournaments")}
    again = {(r.target, r.action): (r.posts, r.applied, r.rejected)
             for r in changes.apply_change_posts(spark, first, out=out).collect()}
    assert summary and again == summary
    second = current_snapshot(spark, out)
    for n, before in tables.items():
        after = sorted(map(tuple, second.table(n).drop("created_at").collect()), key=repr)
        assert after == before, n
    src = Catalog(spark, root)
    assert first.matches.count() == src.matches.count() + len(expected[scale]["new_matches"])


@pytest.mark.parametrize("name", ["append_matches", "update_matches", "soft_delete", "add_editions", "match_history"])
@pytest.mark.parametrize("scale", SCALES)
def test_change_job_matches_sql(spark, name, scale):
    from matchframe.plans import reference_sql
    from tests.compare import assert_same
    root = os.path.join(data_root(), scale)
    assert_same(getattr(changes, name)(spark, root), reference_sql(name), root)


def test_name_uniqueness_with_small_scan_buckets(spark, expected):
    from matchframe.plans.changes import ChangeBatch
    root = os.path.join(data_root(), "sf0.01")
    batch = ChangeBatch(Catalog(spark, root), scan_bits=3)
    got = batch.new_players.drop("_wc_goals", "_wc_matches")
    assert rows(got) == normalized(expected["sf0.01"]["new_players"])
    assert rows(batch.player_edits) == normalized(expected["sf0.01"]["player_edits"])


def test_apply_adds_the_career_edition_when_missing(spark):
    root = os.path.join(data_root(), "sf0.01")
    src = Catalog(spark, root)
    without = src.with_tables(tournaments=src.tournaments.filter(F.col("tournament_id") != 0))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    changes.apply_change_posts(spark, without, out=out).collect()
    snap = current_snapshot(spark, out)
    assert snap.tournaments.filter(F.col("tournament_id") == 0).count() == 1
    career = snap.player_stats.filter(F.col("tournament_id") == 0).count()
    assert career > 0


def test_integers_beyond_64_bits_in_posts(spark):
    """Made-up posts: an id too large to store is unknown, a huge negative total is bad."""
    huge = "9" * 20
    src = Catalog(spark, os.path.join(data_root(), "sf0.01"))
    match = {"tournament_id": "1", "home_team_id": "1", "away_team_id": "2", "stage": "Final"}
    posts = [(1, "matches", {**match, "home_team_id": huge}), (2, "matches", {**match, "venue_id": huge}),
             (3, "matches", {**match, "away_team_id": "2x"}), (4, "matches", {**match, "attendance": huge}),
             (5, "players", {"name": "Somebody New", "country_id": huge}),
             (6, "players", {"name": "Somebody New", "country_id": "1", "wc_goals": "-" + huge})]
    rows_ = [tuple({"seq": seq, "target": target, "action": "INSERT", **fields}.get(c) for c in CHANGE_POSTS.names)
             for seq, target, fields in posts]
    batch = src.with_tables(change_posts=spark.createDataFrame(rows_, CHANGE_POSTS))
    found = {r["seq"]: r["reason"] for r in changes.change_rejects(spark, batch).collect()}
    assert found == {1: "unknown_reference", 2: "unknown_reference", 3: "bad_value", 4: "bad_value",
                     5: "unknown_reference", 6: "bad_value"}


def test_next_batch_goes_on_where_the_last_one_ended(spark):
    root = os.path.join(data_root(), "sf0.01")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {r.seq: r for r in changes.apply_next_posts(spark, root, out=out).collect()}
    src, final = Catalog(spark, root), current_snapshot(spark, out)
    first_folder = min(os.listdir(os.path.join(out, "snapshots")))
    between = Catalog(spark, os.path.join(out, "snapshots", first_folder))
    # New records are numbered on without gaps, over both batches.
    for name, key in (("matches", "match_id"), ("players", "player_id"), ("tournaments", "tournament_id")):
        stored, now = [{r[0] for r in t.table(name).select(key).collect()} for t in (src, final)]
        assert sorted(now - stored) == list(range(max(stored) + 1, max(stored) + 1 + len(now - stored))) and now > stored
    # The second batch, one post at a time on the tables that the first one left.
    plain = lambda df: [r.asDict() for r in df.collect()]
    sent = {r.seq for r in src.change_posts.select("seq").collect()}
    posts = [p for p in plain(src.table("change_posts_next")) if p["seq"] not in sent]
    tables = {n: plain(between.table(n)) for n in ("matches", "players", "tournaments")} | {n: plain(src.table(n)) for n in ("countries", "venues")}
    expected = simulate(tables | {"change_posts": posts})
    assert {s for s, r in got.items() if r.outcome == "repeat"} == {p["seq"] for p in plain(src.table("change_posts_next"))} & sent != set()
    supported = lambda r: r[2] in changes.SUPPORTED.get(r[1], ())
    assert {s: r.reason for s, r in got.items() if r.outcome == "rejected"} == {
        r[0]: r[3] if supported(r) else "unsupported" for r in expected["rejects"]}
    applied = {s: r for s, r in got.items() if r.outcome == "applied"}
    assert set(applied) == {a[0] for a in expected["audit"]}
    assert all(applied[a[0]].record_id == a[2] for a in expected["audit"] if a[3] != "INSERT")
    assert any(a[3] != "INSERT" and a[2] > max(r.match_id for r in src.matches.select("match_id").collect()) for a in expected["audit"] if a[1] == "matches")


def test_a_year_stored_twice_refuses_a_post_once(spark):
    src = Catalog(spark, os.path.join(data_root(), "sf0.01"))
    held = src.tournaments.filter("year > 0").first()
    twice = src.tournaments.unionByName(src.tournaments.filter(F.col("year") == held.year).withColumn("tournament_id", F.lit(999).cast("long")))
    post = {"seq": 1, "target": "tournaments", "action": "INSERT", "year": str(held.year)}  # made up
    posts = spark.createDataFrame([tuple(post.get(c) for c in CHANGE_POSTS.names)], CHANGE_POSTS)
    found = changes.change_rejects(spark, src.with_tables(tournaments=twice, change_posts=posts)).collect()
    assert [(r.seq, r.reason) for r in found] == [(1, "duplicate_key")]


def test_latest_versions_equal_the_edited_matches(spark, sf001):
    history = changes.match_history(spark, sf001)
    latest = {r.match_id: r for r in history.filter("to_seq is null").collect()}
    for r in changes.update_matches(spark, sf001).collect():
        now = latest[r.match_id]
        assert (now.home_score, now.away_score, now.stage, now.attendance, now.match_date, now.is_deleted) == (
            r.home_score, r.away_score, r.stage, r.attendance, r.match_date, r.is_deleted)
    assert history.filter("version = 0").count() == Catalog(spark, sf001).matches.count() == len(latest)
