"""The continuous match-edit job: agrees with a one-by-one application, and a
restart after new posts arrive neither loses nor repeats posts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from matchframe.streaming import match_edits
from tests.batch_oracle import read, simulate
from tests.compare import normalized
from tests.conftest import data_root


def expected_rows(root):
    sim = simulate(root)
    stored = {m["match_id"]: m for m in read(root, "matches")}
    edits = {e[0]: e for e in sim["match_edits"]}
    deleted = {rid for tg, rid, *_ in sim["deletes"] if tg == "matches"}
    out = []
    for mid in set(edits) | deleted:
        m = stored[mid]
        vals = edits[mid][1:6] if mid in edits else (m["home_score"], m["away_score"], m["stage"],
                                                     m["attendance"], m["match_date"])
        out.append((mid, *vals, bool(m["is_deleted"]) or mid in deleted))
    return normalized(out)


def test_stream_matches_one_by_one(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = match_edits.stream_match_edits(spark, sf001, out=out)
    assert normalized([tuple(r) for r in got.collect()]) == expected_rows(sf001)


def test_stream_restart_with_new_posts(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    posts_dir = os.path.join(work, "posts")
    os.makedirs(posts_dir)
    table = pq.read_table(os.path.join(sf001, "change_posts.parquet"))
    half = table.num_rows // 2
    # Posts arrive in two files, the later one also replaying a few earlier posts.
    pq.write_table(table.slice(0, half), os.path.join(posts_dir, "part-0.parquet"))
    out = os.path.join(work, "out")
    matches = spark.read.parquet(os.path.join(sf001, "matches.parquet"))
    match_edits.run_stream(spark, posts_dir, out)
    first = match_edits.latest_state(spark, out).count()
    pq.write_table(table.slice(half - 50, table.num_rows - half + 50), os.path.join(posts_dir, "part-1.parquet"))
    match_edits.compact_state(spark, out)
    match_edits.run_stream(spark, posts_dir, out)
    got = match_edits.current_rows(match_edits.latest_state(spark, out), matches)
    assert first > 0
    assert normalized([tuple(r) for r in got.collect()]) == expected_rows(sf001)
    match_edits.compact_state(spark, out)
    again = match_edits.current_rows(match_edits.latest_state(spark, out), matches)
    assert normalized([tuple(r) for r in again.collect()]) == expected_rows(sf001)


def test_stream_matches_sql(spark):
    from matchframe.plans import reference_sql
    from tests.compare import assert_same
    for scale in ("sf0.01", "odd"):
        root = os.path.join(data_root(), scale)
        out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        assert_same(match_edits.stream_match_edits(spark, root, out=out), reference_sql("stream_match_edits"), root)
