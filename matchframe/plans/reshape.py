"""Reshaping between one wide match table and its decomposed parts, with a
lossless round-trip check, and the split of player data.

These read the base tables, so soft-deleted rows are included and the flag is
not carried.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from matchframe.plans.reports import event_feed_of
from matchframe.sources.catalog import Catalog, catalog
from matchframe.sources.tables import job_root, write_table

FLAT_COLUMNS = ("match_id", "year", "match_date", "stage", "stadium", "city", "home_team", "home_score",
                "away_score", "away_team", "attendance")
FACT_COLUMNS = ("match_id", "tournament_id", "venue_id", "home_team_id", "away_team_id", "home_score",
                "away_score", "stage", "match_date", "attendance")


def _wide(facts: DataFrame, editions: DataFrame, teams: DataFrame, venues: DataFrame) -> DataFrame:
    home = teams.select(F.col("country_id").alias("home_team_id"), F.trim("name").alias("home_team"))
    away = teams.select(F.col("country_id").alias("away_team_id"), F.trim("name").alias("away_team"))
    v = venues.select("venue_id", F.trim("name").alias("stadium"), F.trim("city").alias("city"))
    return (facts.join(editions.select("tournament_id", "year"), "tournament_id")
            .join(home, "home_team_id").join(away, "away_team_id").join(v, "venue_id", "left")
            .select(*FLAT_COLUMNS))


def flat_matches_of(t: Catalog) -> DataFrame:
    """One wide row per stored match whose edition and teams exist; venue optional."""
    return _wide(t.matches, t.tournaments, t.countries, t.venues)


def decomposed_of(t: Catalog) -> dict[str, DataFrame]:
    """The edition, team, venue and match-fact projections."""
    return {
        "editions": t.tournaments.select("tournament_id", "year", "host_country"),
        "teams": t.countries.select("country_id", "name"),
        "venues": t.venues.select("venue_id", "name", "city"),
        "match_facts": t.matches.select(*FACT_COLUMNS),
    }


def recomposed_of(parts: dict[str, DataFrame]) -> DataFrame:
    """Wide rows joined back from the decomposed tables."""
    return _wide(parts["match_facts"], parts["editions"], parts["teams"], parts["venues"])


def round_trip_of(flat: DataFrame, recomposed: DataFrame) -> DataFrame:
    """Row counts of both sides and the rows of each not matched by an equal row
    of the other, with multiplicity (nulls equal). One aggregate over the tagged
    union of both sides, keyed on the whole row."""
    tagged = (flat.select(*FLAT_COLUMNS, F.lit(1).alias("_f"), F.lit(0).alias("_r"))
              .unionByName(recomposed.select(*FLAT_COLUMNS, F.lit(0).alias("_f"), F.lit(1).alias("_r"))))
    per_row = tagged.groupBy(*FLAT_COLUMNS).agg(F.sum("_f").alias("f"), F.sum("_r").alias("r"))
    out = per_row.agg(
        F.coalesce(F.sum("f"), F.lit(0)).cast("long").alias("flat_rows"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("recomposed_rows"),
        F.coalesce(F.sum(F.greatest(F.col("f") - F.col("r"), F.lit(0))), F.lit(0)).cast("long").alias("missing"),
        F.coalesce(F.sum(F.greatest(F.col("r") - F.col("f"), F.lit(0))), F.lit(0)).cast("long").alias("extra"))
    return out.withColumn("lossless", (F.col("missing") == 0) & (F.col("extra") == 0))


def flatten_matches(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Replace the flat match table with one wide row per stored match."""
    t = catalog(spark, source)
    return write_table(flat_matches_of(t), f"{job_root(spark, 'flatten_matches', out)}/flat_matches")


def decompose_matches(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Write the edition, team, venue and match-fact tables; return the facts."""
    t = catalog(spark, source)
    root = job_root(spark, "decompose_matches", out)
    written = {name: write_table(df, f"{root}/{name}") for name, df in decomposed_of(t).items()}
    return written["match_facts"]


def recompose_matches(spark: SparkSession, source) -> DataFrame:
    """Join the decomposed match tables back into wide rows."""
    return recomposed_of(decomposed_of(catalog(spark, source)))


def round_trip_check(spark: SparkSession, source) -> DataFrame:
    """Confirm that decomposing and recomposing the matches loses and adds no rows."""
    t = catalog(spark, source)
    return round_trip_of(flat_matches_of(t), recomposed_of(decomposed_of(t)))


def players_split_of(t: Catalog) -> dict[str, DataFrame]:
    """Player, per-edition stats and event projections (deleted flags not carried)."""
    return {
        "players": t.players.select("player_id", "name", "country_id", "position"),
        "player_stats": t.player_stats.select("player_id", "tournament_id", "goals", "assists", "matches_played"),
        "player_events": event_feed_of(t),
    }


def decompose_players(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Write the player, stats and event projections; return the player table."""
    t = catalog(spark, source)
    root = job_root(spark, "decompose_players", out)
    written = {name: write_table(df, f"{root}/{name}") for name, df in players_split_of(t).items()}
    return written["players"]


def normal_forms(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Whole reshaping run: write the flat, decomposed and player-split tables,
    then check the match round trip on the written tables. One row per written
    table with its row count and the round-trip verdict."""
    t = catalog(spark, source)
    root = job_root(spark, "normal_forms", out)
    written = {"flat_matches": write_table(flat_matches_of(t), f"{root}/flat_matches")}
    for name, df in decomposed_of(t).items():
        written[name] = write_table(df, f"{root}/{name}")
    for name, df in players_split_of(t).items():
        written[name] = write_table(df, f"{root}/{name}")
    check = round_trip_of(written["flat_matches"], recomposed_of(written))
    order = ("flat_matches", "editions", "teams", "venues", "match_facts", "players", "player_stats",
             "player_events")
    counts = reduce(DataFrame.unionByName, [
        written[n].groupBy().agg(F.count("*").alias("rows")).select(F.lit(n).alias("table_name"), "rows")
        for n in order])
    verdict = check.select(F.lit(1).alias("_k"), F.col("lossless").alias("round_trip"))
    return (counts.withColumn("_k", F.lit(1)).join(verdict, "_k").drop("_k")
            .select("table_name", "rows", "round_trip"))
