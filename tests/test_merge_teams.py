"""Merging teams: the players it returns, and the tables it leaves."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchframe.plans import integrity, reference_sql
from matchframe.plans.merge_teams import merge_teams
from matchframe.schemas import STORED_ORDER
from matchframe.sources.catalog import Catalog
from matchframe.sources.tables import current_snapshot
from tests.compare import assert_same
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_players_match_sql(spark, scale):
    root = os.path.join(data_root(), scale)
    assert_same(merge_teams(spark, root), reference_sql("merge_teams"), root)


def test_merging_again_changes_nothing(spark, sf0001):
    src, outs = Catalog(spark, sf0001), [tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2)]
    # A made-up namesake in another of the teams, with stats in the same edition and an event.
    player = src.players.filter("country_id = 2").join(src.player_stats, "player_id", "left_semi").orderBy("player_id").first()
    twin = 10 ** 9
    again = lambda df: df.unionByName(df.filter(F.col("player_id") == player.player_id).withColumn("player_id", F.lit(twin).cast("long")))
    named = src.tournaments.withColumn("winner", F.when(F.col("tournament_id") == 1, F.lit(src.countries.filter("country_id = 53").first().name.upper())).otherwise(F.col("winner")))
    doubled = src.with_tables(players=again(src.players).withColumn("country_id", F.when(F.col("player_id") == twin, 53).otherwise(F.col("country_id")).cast("long")),
                              player_stats=again(src.player_stats), match_events=again(src.match_events), tournaments=named)
    rows = merge_teams(spark, doubled, out=outs[0]).collect()
    once = current_snapshot(spark, outs[0])
    assert sum(r.merged for r in rows) == doubled.players.filter("country_id in (2, 53, 71, 95)").count()
    one, = [r for r in rows if r.name == player.name]
    assert one.merged == doubled.players.filter((F.col("name") == player.name) & F.col("country_id").isin(2, 53, 71, 95)).count() >= 2 and once.match_events.count() == doubled.match_events.count()
    assert once.tournaments.filter("tournament_id = 1").first().winner == src.countries.filter("country_id = 2").first().name
    assert once.player_stats.filter(F.col("player_id") == one.player_id).groupBy("tournament_id").count().filter("count > 1").isEmpty()
    broken = lambda t: integrity.check_references(spark, t).count()
    assert broken(once) <= broken(doubled)
    merge_teams(spark, once, gone=(95, 53, 71), out=outs[1])
    twice = current_snapshot(spark, outs[1])
    assert all(Counter(once.table(n).collect()) == Counter(twice.table(n).collect()) for n in STORED_ORDER)
    with pytest.raises(ValueError, match="no team"):
        merge_teams(spark, src, into=12345)
