"""Integrity checks over the stored tables: rules, keys, references, repeated
meetings, events credited to the wrong team, and drifting stored totals."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from matchframe.functions.events import EVENT_TYPES, MINUTE_MAX, MINUTE_MIN
from matchframe.operators.constraints import broken_references, duplicate_keys, not_null_rules, rule_violations
from matchframe.plans.common import live, real_editions
from matchframe.sources.catalog import catalog


def _nonneg(c: str) -> tuple[str, F.Column]:
    return f"{c}_nonneg", F.col(c) < 0


def check_rules(spark: SparkSession, source) -> DataFrame:
    """Stored rows breaking a not-null, range or allowed-value rule, with the
    names of the broken rules (ascending)."""
    t = catalog(spark, source)
    minute = F.col("minute")
    checks = [
        (t.matches, "matches", "match_id",
         not_null_rules(["tournament_id", "home_team_id", "away_team_id", "home_score", "away_score",
                         "stage", "is_deleted"])
         + [_nonneg("home_score"), _nonneg("away_score"), _nonneg("attendance")]),
        (t.match_events, "match_events", "event_id",
         not_null_rules(["match_id", "event_type"])
         + [("minute_range", ~minute.between(MINUTE_MIN, MINUTE_MAX)),
            ("event_type_allowed", ~F.col("event_type").isin(*EVENT_TYPES))]),
        (t.player_stats, "player_stats", "stat_id",
         not_null_rules(["player_id", "tournament_id"])
         + [_nonneg("goals"), _nonneg("assists"), _nonneg("matches_played")]),
        (t.players, "players", "player_id", not_null_rules(["name", "country_id", "is_deleted"])),
        (t.tournaments, "tournaments", "tournament_id", not_null_rules(["year", "host_country"])),
    ]
    return reduce(DataFrame.unionByName, [rule_violations(df, n, i, r) for df, n, i, r in checks])


# Primary and natural keys of the stored tables.
UNIQUE_KEYS = (
    ("countries", ("country_id",)), ("countries", ("name",)),
    ("tournaments", ("tournament_id",)), ("tournaments", ("year",)),
    ("venues", ("venue_id",)), ("venues", ("name", "city")),
    ("matches", ("match_id",)),
    ("players", ("player_id",)), ("players", ("name", "country_id")),
    ("match_events", ("event_id",)),
    ("player_stats", ("stat_id",)), ("player_stats", ("player_id", "tournament_id")),
)


def check_unique_keys(spark: SparkSession, source) -> DataFrame:
    """Key values held by more than one stored row, soft-deleted rows included."""
    t = catalog(spark, source)
    return reduce(DataFrame.unionByName, [duplicate_keys(t.table(n), n, k) for n, k in UNIQUE_KEYS])


# Foreign keys: (child, its id column, key column, parent, parent key).
REFERENCES = (
    ("matches", "match_id", "tournament_id", "tournaments", "tournament_id"),
    ("matches", "match_id", "venue_id", "venues", "venue_id"),
    ("matches", "match_id", "home_team_id", "countries", "country_id"),
    ("matches", "match_id", "away_team_id", "countries", "country_id"),
    ("players", "player_id", "country_id", "countries", "country_id"),
    ("match_events", "event_id", "match_id", "matches", "match_id"),
    ("match_events", "event_id", "player_id", "players", "player_id"),
    ("match_events", "event_id", "team_id", "countries", "country_id"),
    ("player_stats", "stat_id", "player_id", "players", "player_id"),
    ("player_stats", "stat_id", "tournament_id", "tournaments", "tournament_id"),
)


def check_references(spark: SparkSession, source) -> DataFrame:
    """Non-null foreign keys that point at no parent row (deleted parents count)."""
    t = catalog(spark, source)
    return reduce(DataFrame.unionByName, [
        broken_references(t.table(c), c, cid, fk, t.table(p), pk) for c, cid, fk, p, pk in REFERENCES])


def duplicate_meetings(spark: SparkSession, source) -> DataFrame:
    """Live dated matches stored more than once, identical or mirrored.

    A meeting is keyed on the edition, date, the two team ids in ascending order
    and the scores from each side; one aggregate over that key finds the groups."""
    t = catalog(spark, source)
    m = live(t.matches).filter(F.col("match_date").isNotNull())
    h, a = F.col("home_team_id"), F.col("away_team_id")
    home_first = h <= a
    keyed = m.select(
        "tournament_id", "match_date",
        F.least(h, a).alias("team_a"), F.greatest(h, a).alias("team_b"),
        F.when(home_first, F.col("home_score")).otherwise(F.col("away_score")).alias("team_a_score"),
        F.when(home_first, F.col("away_score")).otherwise(F.col("home_score")).alias("team_b_score"),
        "match_id", home_first.alias("home_first"))
    key = ["tournament_id", "match_date", "team_a", "team_b", "team_a_score", "team_b_score"]
    return (keyed.groupBy(*key)
            .agg(F.count("*").alias("matches"), F.min("match_id").alias("first_match_id"),
                 (F.min("home_first") != F.max("home_first")).alias("mirrored"))
            .filter(F.col("matches") >= 2))


def foreign_team_events(spark: SparkSession, source) -> DataFrame:
    """Match events credited to a team that played neither side of the match."""
    t = catalog(spark, source)
    m = t.matches.select("match_id", "home_team_id", "away_team_id")
    ev = t.match_events.filter(F.col("team_id").isNotNull()).select("event_id", "match_id", "team_id")
    return (ev.join(m, "match_id")
            .filter((F.col("team_id") != F.col("home_team_id")) & (F.col("team_id") != F.col("away_team_id")))
            .select("event_id", "match_id", "team_id", "home_team_id", "away_team_id"))


def live_edition_totals(matches: DataFrame) -> DataFrame:
    """Goals, matches and attendance per edition over live matches."""
    return live(matches).groupBy("tournament_id").agg(
        F.sum(F.col("home_score") + F.col("away_score")).alias("live_goals"),
        F.count("*").alias("live_matches"),
        F.sum("attendance").alias("live_attendance"))


def edition_totals_drift(spark: SparkSession, source) -> DataFrame:
    """Each real edition's stored totals beside totals computed from its live
    matches, and whether all three agree (a null stored value never agrees)."""
    t = catalog(spark, source)
    live_totals = live_edition_totals(t.matches)
    j = real_editions(t.tournaments).join(live_totals, "tournament_id", "left")
    lg = F.coalesce("live_goals", F.lit(0)).cast("long")
    lm = F.coalesce("live_matches", F.lit(0)).cast("long")
    la = F.coalesce("live_attendance", F.lit(0)).cast("long")
    agrees = F.coalesce((F.col("total_goals") == lg) & (F.col("total_matches") == lm)
                        & (F.col("total_attendance") == la), F.lit(False))
    return j.select("tournament_id", "year", F.col("total_goals").alias("stored_goals"), lg.alias("live_goals"),
                    F.col("total_matches").alias("stored_matches"), lm.alias("live_matches"),
                    F.col("total_attendance").alias("stored_attendance"), la.alias("live_attendance"),
                    agrees.alias("agrees"))


def match_score_drift(spark: SparkSession, source) -> DataFrame:
    """Each live match's stored score beside the goals in its events, to find events
    that are missing or credited to the wrong side. An own goal counts for the other
    side; goals of neither side's teams, or of a team playing itself, are unassigned."""
    t = catalog(spark, source)
    own = F.col("event_type") == "own_goal"
    scored = (t.match_events.filter(F.col("event_type").isin("goal", "penalty_goal", "own_goal"))
              .groupBy("match_id", "team_id", own.alias("own")).agg(F.count("*").alias("n"))
              .groupBy("match_id").agg(F.collect_list(F.struct("team_id", "own", "n")).alias("scored")))

    def goals(counts: Callable[[Column], Column]) -> Column:
        total = F.aggregate("scored", F.lit(0).cast("long"), lambda sum_, s: sum_ + F.when(counts(s), s["n"]).otherwise(0))
        return F.coalesce(total, F.lit(0).cast("long"))

    def side(team: str, other: str) -> Column:
        return goals(lambda s: (F.col(team) != F.col(other)) & (s["team_id"] == F.when(s["own"], F.col(other)).otherwise(F.col(team))))

    counted = live(t.matches).join(scored, "match_id", "left").select(
        "match_id", "home_score", "away_score", side("home_team_id", "away_team_id").alias("home_goals"),
        side("away_team_id", "home_team_id").alias("away_goals"), goals(lambda s: F.lit(True)).alias("all_goals"))
    unassigned = F.col("all_goals") - F.col("home_goals") - F.col("away_goals")
    agrees = (F.col("home_goals") == F.col("home_score")) & (F.col("away_goals") == F.col("away_score")) & (unassigned == 0)
    return counted.select("match_id", "home_score", "away_score", "home_goals", "away_goals",
                          unassigned.alias("unassigned_goals"), F.coalesce(agrees, F.lit(False)).alias("agrees"))
