"""Shared building blocks of the jobs: live rows, team sides, small scalars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

def live(df: DataFrame) -> DataFrame:
    """Rows not soft-deleted (a null flag is treated as not live)."""
    return df.filter(F.col("is_deleted") == F.lit(False))


def real_editions(tournaments: DataFrame) -> DataFrame:
    """Editions without the career-entry sentinel (id 0)."""
    return tournaments.filter(F.col("tournament_id") != 0)


def team_sides(matches: DataFrame, *extra: str) -> DataFrame:
    """One row per (match, team playing it): side 'home', 'away', or 'both' when a
    team plays itself. A narrow explode, no shuffle."""
    h, a = F.col("home_team_id"), F.col("away_team_id")
    home = F.struct(h.alias("team_id"), F.lit("home").alias("side"),
                    F.col("home_score").alias("goals_for"), F.col("away_score").alias("goals_against"))
    away = F.struct(a.alias("team_id"), F.lit("away").alias("side"),
                    F.col("away_score").alias("goals_for"), F.col("home_score").alias("goals_against"))
    both = F.struct(h.alias("team_id"), F.lit("both").alias("side"),
                    F.col("home_score").alias("goals_for"), F.col("away_score").alias("goals_against"))
    sides = F.when(h == a, F.array(both)).otherwise(F.array(home, away))
    return matches.select("match_id", *extra, F.explode(sides).alias("s")).select(
        "match_id", *extra, "s.*")


def name_of(countries: DataFrame, country_id: int) -> str | None:
    """The name of one team, fetched as a scalar for use as a default parameter."""
    row = countries.filter(F.col("country_id") == country_id).select("name").first()
    return row[0] if row else None


def sum0(c: Column | str) -> Column:
    """Sum that gives 0 rather than null when there is nothing to add."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")
