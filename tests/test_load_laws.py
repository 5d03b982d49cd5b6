"""Laws of the full load: a published snapshot with sound keys and references,
counts that reconcile, and an identical rebuild on rerun."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from matchframe.plans import integrity, load, reports
from matchframe.sources.tables import current_snapshot
from tests.conftest import data_root


@pytest.fixture(scope="module")
def loaded(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = os.path.join(data_root(), "odd")
    counts = {r.table_name: r.rows for r in load.load_all_tables(spark, root, out=out).collect()}
    return root, out, counts, current_snapshot(spark, out)


def test_snapshot_has_sound_keys_and_references(spark, loaded):
    _, _, counts, snap = loaded
    assert counts == {n: snap.table(n).count() for n in counts}
    assert integrity.check_references(spark, snap).count() == 0
    assert integrity.check_unique_keys(spark, snap).count() == 0
    rules = integrity.check_rules(spark, snap).collect()
    assert all(r.table_name != "match_events" for r in rules)  # tokens out of range were quarantined


def test_report_law_and_quarantine_agree(spark, loaded):
    root, _, counts, snap = loaded
    rep = {(r.step, r.outcome): r.lines for r in load.load_report(spark, root).collect()}
    for step in ("editions", "matches", "roster"):
        assert rep[(step, "read")] == rep[(step, "duplicate")] + rep[(step, "loaded")] + rep[(step, "rejected")]
    assert rep[("matches", "loaded")] == counts["matches"]
    assert rep[("editions", "loaded")] + 1 == counts["tournaments"]
    q = snap.table("quarantine_match_lines")
    assert q.count() == rep[("matches", "duplicate")] + rep[("matches", "rejected")]
    roster_rejects = snap.table("quarantine_roster_lines").filter(F.col("token_pos").isNull()).count()
    assert roster_rejects == rep[("roster", "rejected")]


def test_reports_run_on_the_loaded_snapshot(spark, loaded):
    _, _, counts, snap = loaded
    assert reports.table_counts(spark, snap).count() == 7
    assert reports.match_details(spark, snap).count() == counts["matches"]


def test_rerun_rebuilds_the_same_tables(spark, loaded):
    root, _, _, snap = loaded
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    load.load_all_tables(spark, root, out=out)
    again = current_snapshot(spark, out)
    for name in ("tournaments", "countries", "venues", "matches", "players", "match_events", "player_stats"):
        a = sorted(map(tuple, snap.table(name).collect()), key=repr)
        b = sorted(map(tuple, again.table(name).collect()), key=repr)
        assert a == b, name


def test_year_search_prunes_match_partitions(spark, loaded):
    _, _, _, snap = loaded
    df = reports.search_matches(spark, snap, year=1994, team=None)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
             if "FileScan parquet" in line and "match_id#" in line]
    assert scans and all("dynamicpruningexpression(tournament_id" in line for line in scans)


def test_repeated_lookup_rows_change_nothing(spark):
    from matchframe.sources.catalog import Catalog
    once = Catalog(spark, os.path.join(data_root(), "odd"))
    twice = once.with_tables(team_names=once.team_names.union(once.team_names))
    for step in ("teams", "matches"):
        a, b = (sorted(map(tuple, getattr(load.Load(c, materialize=False), step).collect()), key=repr) for c in (once, twice))
        assert a and a == b, step
