"""Maintenance of stored editions: refreshing totals from the matches, making
sure the career-entry edition exists, and removing editions with their matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from matchframe.plans.integrity import live_edition_totals
from matchframe.schemas import STORED_ORDER, TOURNAMENTS
from matchframe.sources.catalog import catalog
from matchframe.sources.tables import Snapshot, job_root

SENTINEL_ID = 0
SENTINEL_HOST = "Career Entry"
EDITION_COLUMNS = tuple(f.name for f in TOURNAMENTS.fields)


def refreshed_totals(tournaments: DataFrame, matches: DataFrame) -> DataFrame:
    """Editions with goal, match and attendance totals recomputed from their live
    matches (0 when none); the career-entry edition is copied unchanged."""
    totals = live_edition_totals(matches)
    j = tournaments.join(totals, "tournament_id", "left")
    keep = F.col("tournament_id") == SENTINEL_ID

    def pick(stored: str, live_col: str) -> F.Column:
        return F.when(keep, F.col(stored)).otherwise(F.coalesce(live_col, F.lit(0)).cast("long")).alias(stored)

    return j.select("tournament_id", "year", "host_country", "winner", "runner_up", "third_place",
                    pick("total_goals", "live_goals"), pick("total_matches", "live_matches"),
                    pick("total_attendance", "live_attendance"))


def refresh_edition_totals(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Rewrite each edition's stored totals from its live matches and publish the
    new tournaments table. Running it twice gives the same table."""
    t = catalog(spark, source)
    snap = Snapshot(spark, job_root(spark, "refresh_edition_totals", out))
    written = snap.write("tournaments", refreshed_totals(t.tournaments, t.matches))
    for unchanged in STORED_ORDER:
        if unchanged != "tournaments":
            snap.keep(unchanged, t)
    snap.publish()
    return written


def with_sentinel(tournaments: DataFrame) -> DataFrame:
    """All editions, plus the career-entry edition 0 only if it is missing."""
    spark = tournaments.sparkSession
    row = [(SENTINEL_ID, 0, SENTINEL_HOST, None, None, None, 0, 0, 0)]
    sentinel = spark.createDataFrame(row, TOURNAMENTS)
    missing = sentinel.join(tournaments.select("tournament_id"), "tournament_id", "left_anti")
    return tournaments.select(*EDITION_COLUMNS).unionByName(missing)


def ensure_sentinel(spark: SparkSession, source) -> DataFrame:
    """The editions with the career-entry edition guaranteed present; idempotent."""
    return with_sentinel(catalog(spark, source).tournaments)


def cascade_delete_editions(spark: SparkSession, source, years: Sequence[int] = (1942, 2030),
                            out: str | None = None) -> DataFrame:
    """Remove the editions of the given years with all their matches and those
    matches' events, unless a stats row still refers to the edition. Writes and
    publishes new tournaments, matches and match_events tables; returns one row
    per listed edition with what was (or would have been) removed."""
    t = catalog(spark, source)
    targets = t.tournaments.filter(F.col("year").isin(*[int(y) for y in years])).select("tournament_id", "year")
    referenced = t.player_stats.select("tournament_id").distinct().withColumn("blocked", F.lit(True))
    flagged = targets.join(referenced, "tournament_id", "left").withColumn(
        "blocked", F.coalesce("blocked", F.lit(False)))
    removable = flagged.filter(~F.col("blocked")).select("tournament_id")

    doomed_matches = t.matches.join(removable, "tournament_id", "left_semi").select("match_id", "tournament_id")
    doomed_events = t.match_events.select("event_id", "match_id").join(doomed_matches, "match_id")
    match_counts = doomed_matches.groupBy("tournament_id").agg(F.count("*").alias("m"))
    event_counts = doomed_events.groupBy("tournament_id").agg(F.count("*").alias("e"))

    snap = Snapshot(spark, job_root(spark, "cascade_delete_editions", out))
    snap.write("tournaments", t.tournaments.join(removable, "tournament_id", "left_anti")
               .select(*t.tournaments.columns))
    snap.write_stored("matches", t.matches.join(removable, "tournament_id", "left_anti")
                      .select(*t.matches.columns))
    snap.write_stored("match_events", t.match_events.join(doomed_matches.select("match_id"), "match_id",
                                                          "left_anti").select(*t.match_events.columns))
    for unchanged in ("countries", "venues", "players", "player_stats"):
        snap.keep(unchanged, t)
    snap.publish()

    return (flagged.join(match_counts, "tournament_id", "left").join(event_counts, "tournament_id", "left")
            .select("tournament_id", "year", "blocked",
                    F.coalesce("m", F.lit(0)).cast("long").alias("matches_removed"),
                    F.coalesce("e", F.lit(0)).cast("long").alias("events_removed")))
