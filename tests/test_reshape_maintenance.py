"""Reshaping and maintenance jobs: SQL agreement, written outputs and laws."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from matchframe.plans import maintenance, reshape
from matchframe.sources.catalog import Catalog
from matchframe.sources.tables import current_snapshot
from tests.compare import assert_same

JOBS = {
    "flatten_matches": reshape.flatten_matches, "decompose_matches": reshape.decompose_matches,
    "recompose_matches": reshape.recompose_matches, "round_trip_check": reshape.round_trip_check,
    "decompose_players": reshape.decompose_players, "normal_forms": reshape.normal_forms,
    "ensure_sentinel": maintenance.ensure_sentinel, "refresh_edition_totals": maintenance.refresh_edition_totals,
    "cascade_delete_editions": maintenance.cascade_delete_editions,
}


def test_refresh_is_idempotent(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    once = maintenance.refresh_edition_totals(spark, sf001, out=out)
    again_source = Catalog(spark, sf001).with_tables(tournaments=once)
    twice = maintenance.refresh_edition_totals(spark, again_source, out=out)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert current_snapshot(spark, out) is not None


def test_cascade_delete_writes_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    summary = maintenance.cascade_delete_editions(spark, sf001, years=(1942, 2030), out=out).collect()
    snap = current_snapshot(spark, out)
    src = Catalog(spark, sf001)
    removed = {r.tournament_id for r in summary if not r.blocked}
    assert snap.matches.filter(F.col("tournament_id").isin(*removed)).count() == 0 if removed else True
    expected = src.matches.count() - sum(r.matches_removed for r in summary)
    assert snap.matches.count() == expected
    assert snap.match_events.count() == src.match_events.count() - sum(r.events_removed for r in summary)
    blocked = {r.tournament_id for r in summary if r.blocked}
    assert snap.tournaments.filter(F.col("tournament_id").isin(*blocked)).count() == len(blocked)


def test_ensure_sentinel_adds_missing_row_once(spark, sf001):
    src = Catalog(spark, sf001)
    without = src.tournaments.filter(F.col("tournament_id") != 0)
    added = maintenance.with_sentinel(without)
    assert added.filter(F.col("tournament_id") == 0).count() == 1
    assert maintenance.with_sentinel(added).count() == added.count()


def test_round_trip_detects_a_lost_row(spark, sf001):
    t = Catalog(spark, sf001)
    flat = reshape.flat_matches_of(t)
    parts = reshape.decomposed_of(t)
    parts["match_facts"] = parts["match_facts"].filter(F.col("match_id") != 1)
    row = reshape.round_trip_of(flat, reshape.recomposed_of(parts)).first()
    assert (row.missing, row.extra, row.lossless) == (1, 0, False)
