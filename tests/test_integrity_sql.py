"""Integrity checks match their plain-SQL statements on the stored tables."""

from __future__ import annotations

import os

import pytest

from matchframe.plans import integrity, reference_sql
from tests.compare import assert_same
from tests.conftest import data_root

CHECKS = ["check_rules", "check_unique_keys", "check_references", "duplicate_meetings",
          "foreign_team_events", "edition_totals_drift", "match_score_drift"]


@pytest.mark.parametrize("name", CHECKS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_check_matches_sql(spark, name, scale):
    root = os.path.join(data_root(), scale)
    df = getattr(integrity, name)(spark, root)
    assert_same(df, reference_sql(name), root)
