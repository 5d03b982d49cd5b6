"""Merge teams that are stored under several names into one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from matchframe.functions.text import equals_ascii_ci
from matchframe.sources.catalog import Catalog, catalog
from matchframe.sources.tables import Snapshot, job_root

PODIUM = ("host_country", "winner", "runner_up", "third_place")


def merged_tables(t: Catalog, gone: Sequence[int], into: int) -> dict[str, DataFrame]:
    """The tables after the teams ``gone`` have become the team ``into``, and ``joined``: each
    name in that team with the player who keeps it and how many had it."""
    def moved(name: str) -> Column:
        return F.when(F.col(name).isin(*gone), F.lit(into).cast("long")).otherwise(F.col(name)).alias(name)

    def moving(table: DataFrame, *names: str) -> DataFrame:
        return table.select(*[moved(c) if c in names else F.col(c) for c in table.columns])

    # As many names as teams are given.
    names = {r.country_id: r.name for r in t.countries.filter(F.col("country_id").isin(into, *gone)).select("country_id", "name").collect()}
    if into not in names:
        raise ValueError(f"there is no team {into} to merge into")
    old = [name for i, name in names.items() if i != into]
    renamed = lambda c: (F.when(F.coalesce(F.exists(F.array(*map(F.lit, old)), lambda x: equals_ascii_ci(x, F.col(c))), F.lit(False)), names[into])
                         .otherwise(F.col(c)).alias(c) if old else F.col(c))

    players = moving(t.players, "country_id")
    joined = players.filter((F.col("country_id") == into) & F.col("name").isNotNull()).groupBy("name").agg(
        F.min("player_id").alias("kept"), F.min("is_deleted").alias("all_deleted"), F.count("*").alias("merged"))
    several = joined.filter("merged > 1")
    ids = players.filter(F.col("country_id") == into).join(several, "name").select(F.col("player_id").alias("was"), "kept", "all_deleted")

    def of_kept(table: DataFrame) -> DataFrame:
        """Rows of players who joined another go to that one."""
        return table.join(ids.select("was", "kept"), F.col("player_id") == F.col("was"), "left")

    left = players.join(ids, F.col("player_id") == F.col("was"), "left").filter("kept is null or kept = player_id")
    stats = of_kept(t.player_stats)
    figures = ("goals", "assists", "matches_played")
    summed = stats.filter("kept is not null").groupBy(F.col("kept").alias("player_id"), "tournament_id").agg(
        F.min("stat_id").alias("stat_id"), *[F.sum(c).alias(c) for c in figures])
    return {
        "joined": joined,
        "countries": t.countries.filter(~F.col("country_id").isin(*gone)),
        "tournaments": t.tournaments.select(*[renamed(c) if c in PODIUM else F.col(c) for c in t.tournaments.columns]),
        "matches": moving(t.matches, "home_team_id", "away_team_id"),
        "players": left.withColumn("is_deleted", F.coalesce("all_deleted", "is_deleted")).select(*players.columns),
        "match_events": of_kept(moving(t.match_events, "team_id")).withColumn("player_id", F.coalesce("kept", "player_id")).select(*t.match_events.columns),
        "player_stats": stats.filter("kept is null").select(*t.player_stats.columns).unionByName(summed),
    }


def merge_teams(spark: SparkSession, source, gone: Sequence[int] = (53, 71, 95), into: int = 2, out: str | None = None) -> DataFrame:
    """Merge the teams ``gone`` into the team ``into``, with their matches, players, events and stats.

    Players of the merged team with the same name become one: the lowest id stays, and is
    deleted only if all were. All changed tables are published together. Returns the players
    that the team then has, with the stored players each stands for and its goals, matches and events."""
    t, gone = catalog(spark, source), sorted(set(gone) - {into})
    tables = merged_tables(t, gone, into)
    joined, snap = tables.pop("joined"), Snapshot(spark, job_root(spark, "merge_teams", out))
    written = {name: snap.write_stored(name, df) for name, df in tables.items()}
    snap.keep("venues", t)
    snap.publish()
    team = written["players"].filter(F.col("country_id") == into).select("player_id", "name", "is_deleted")
    totals = written["player_stats"].join(team, "player_id", "left_semi").groupBy("player_id").agg(F.sum("goals").alias("g"), F.sum("matches_played").alias("m"))
    events = written["match_events"].join(team, "player_id", "left_semi").groupBy("player_id").agg(F.count("*").alias("e"))
    count = lambda c, name, default=0: F.coalesce(c, F.lit(default)).cast("long").alias(name)
    return (team.join(joined.select(F.col("kept").alias("player_id"), "merged"), "player_id", "left").join(totals, "player_id", "left")
            .join(events, "player_id", "left")
            .select("player_id", "name", "is_deleted", count("merged", "merged", 1), count("g", "goals"), count("m", "matches_played"), count("e", "events")))
