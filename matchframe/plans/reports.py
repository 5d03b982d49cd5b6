"""Reports over the stored tables: the shared match view, dashboards, trends,
leaderboards, searches, head-to-head and team records.

Every report is one lazy plan. Facts (matches, events, stats) are reduced by
partial aggregation before any join with a dimension; dimensions (teams,
editions, venues) are joined by Spark's size-checked broadcast, falling back to
a shuffle join when they are large.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from matchframe.functions.numbers import ratio_2dp
from matchframe.functions.stages import stage_bucket
from matchframe.functions.text import contains_ascii_ci, equals_ascii_ci
from matchframe.operators.rows import top_ranked, with_positions
from matchframe.operators.scans import large
from matchframe.plans.common import live, name_of, real_editions, sum0, team_sides
from matchframe.sources.catalog import Catalog, catalog

DEFAULT = object()  # marks a parameter left to its data-derived default

MATCH_DETAIL_COLUMNS = ("match_id", "year", "stage", "round_num", "match_date", "home_team",
                        "away_team", "home_score", "away_score", "attendance", "venue", "city")


# ---------------------------------------------------------------------------
# The shared match view


def match_details_of(t: Catalog, include_deleted: bool = False) -> DataFrame:
    """Matches with edition year, team names and venue. Matches whose edition or
    either team is missing drop out; the venue is optional."""
    m = t.matches if include_deleted else live(t.matches)
    editions = t.tournaments.select("tournament_id", "year")
    home = t.countries.select(F.col("country_id").alias("home_team_id"), F.col("name").alias("home_team"))
    away = t.countries.select(F.col("country_id").alias("away_team_id"), F.col("name").alias("away_team"))
    venues = t.venues.select("venue_id", F.col("name").alias("venue"), "city")
    return (m.join(editions, "tournament_id")
            .join(home, "home_team_id")
            .join(away, "away_team_id")
            .join(venues, "venue_id", "left"))


def match_details(spark: SparkSession, source) -> DataFrame:
    """Live matches with edition year, team names and venue."""
    return match_details_of(catalog(spark, source)).select(*MATCH_DETAIL_COLUMNS)


def recent_matches(spark: SparkSession, source, k: int = 8) -> DataFrame:
    """The ``k`` latest live matches by edition year, then round (null rounds last)."""
    md = match_details_of(catalog(spark, source))
    order = [F.col("year").desc(), F.col("round_num").desc_nulls_last(), F.col("match_id").desc()]
    return md.orderBy(*order).limit(k).select(
        "match_id", "year", "home_team", "away_team", "home_score", "away_score", "stage", "match_date")


def search_matches(spark: SparkSession, source, year: int | None = 1994, team=DEFAULT,
                   stage: str | None = None) -> DataFrame:
    """Live matches by exact year, part of a team name on either side (ASCII
    letters without case; % and _ are wildcards) and exact stage. A missing or
    empty parameter applies no filter. The team defaults to the name of team 1."""
    t = catalog(spark, source)
    if team is DEFAULT:
        team = name_of(t.countries, 1)
    md = match_details_of(t)
    if year is not None and year != "":
        md = md.filter(F.col("year") == int(year))
    if team:
        md = md.filter(contains_ascii_ci(F.col("home_team"), team) | contains_ascii_ci(F.col("away_team"), team))
    if stage:
        md = md.filter(F.col("stage") == stage)
    return md.orderBy(F.col("year").desc(), F.col("round_num").desc(), F.col("match_id")).select(
        *MATCH_DETAIL_COLUMNS)


def lookup_matches(spark: SparkSession, source) -> DataFrame:
    """Current live match rows named by match edit posts (to pre-fill forms)."""
    t = catalog(spark, source)
    ids = (t.change_posts.filter((F.col("target") == "matches") & F.col("record_id").isNotNull())
           .select(F.col("record_id").alias("match_id")))
    return match_details_of(t).join(ids, "match_id", "left_semi").select(*MATCH_DETAIL_COLUMNS)


def lookup_players(spark: SparkSession, source) -> DataFrame:
    """Player rows named by player edit posts, with team name, deleted ones included."""
    t = catalog(spark, source)
    ids = (t.change_posts.filter((F.col("target") == "players") & F.col("record_id").isNotNull())
           .select(F.col("record_id").alias("player_id")))
    countries = t.countries.select("country_id", F.col("name").alias("country"))
    return (t.players.join(ids, "player_id", "left_semi").join(countries, "country_id")
            .select("player_id", "name", "country_id", "country", "is_deleted"))


# ---------------------------------------------------------------------------
# Home page and edition reports


def dashboard_totals(spark: SparkSession, source) -> DataFrame:
    """One row: real editions, live matches, teams, live players and stored goals.

    The four tables are tagged and unioned, then counted in one global aggregate
    (partial counts per partition, one tiny final merge)."""
    t = catalog(spark, source)
    none = F.lit(None).cast("long")
    parts = [
        real_editions(t.tournaments).select(F.lit("t").alias("k"), F.col("total_goals").alias("g")),
        live(t.matches).select(F.lit("m").alias("k"), none.alias("g")),
        t.countries.select(F.lit("c").alias("k"), none.alias("g")),
        live(t.players).select(F.lit("p").alias("k"), none.alias("g")),
    ]
    u = reduce(DataFrame.unionByName, parts)
    return u.agg(
        F.count_if(F.col("k") == "t").alias("tournaments"),
        F.count_if(F.col("k") == "m").alias("matches"),
        F.count_if(F.col("k") == "c").alias("countries"),
        F.count_if(F.col("k") == "p").alias("players"),
        sum0("g").alias("total_goals"),
    )


def edition_summary(spark: SparkSession, source) -> DataFrame:
    """Every real edition with host, podium, stored totals and goals per match."""
    t = catalog(spark, source)
    return (real_editions(t.tournaments)
            .withColumn("goals_per_match", ratio_2dp(F.col("total_goals"), F.col("total_matches")))
            .orderBy(F.col("year").desc(), F.col("tournament_id"))
            .select("tournament_id", "year", "host_country", "winner", "runner_up", "third_place",
                    "total_goals", "total_matches", "total_attendance", "goals_per_match"))


def goals_trend_of(t: Catalog) -> DataFrame:
    return t.tournaments.filter(F.col("year") > 0).select(
        "tournament_id", "year", "host_country", "winner", "total_goals", "total_matches",
        ratio_2dp(F.col("total_goals"), F.col("total_matches")).alias("avg_goals_per_match"))


def goals_trend(spark: SparkSession, source) -> DataFrame:
    """Goals, matches and goals per match per real edition, oldest first."""
    return goals_trend_of(catalog(spark, source)).drop("tournament_id").orderBy("year")


def title_counts_of(t: Catalog) -> DataFrame:
    return (t.tournaments.filter((F.col("year") > 0) & F.col("winner").isNotNull())
            .groupBy(F.col("winner").alias("country")).agg(F.count("*").alias("titles")))


def title_counts(spark: SparkSession, source) -> DataFrame:
    """Titles per exact winner text over real editions, most first."""
    return title_counts_of(catalog(spark, source)).orderBy(F.col("titles").desc(), F.col("country"))


def title_leaders(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The top ``k`` title holders with 1-based positions (ties get distinct ones)."""
    ranked = top_ranked(title_counts_of(catalog(spark, source)),
                        [F.col("titles").desc(), F.col("country")], k)
    return ranked.select("rank", "country", "titles")


def attendance_by_edition_of(t: Catalog) -> DataFrame:
    per_edition = (live(t.matches).filter(F.col("attendance").isNotNull())
                   .groupBy("tournament_id").agg(F.sum("attendance").alias("att")))
    return (t.tournaments.filter(F.col("year") > 0)
            .join(per_edition, "tournament_id", "left")
            .select("tournament_id", "year", F.coalesce("att", F.lit(0)).cast("long").alias("total_attendance")))


def attendance_by_edition(spark: SparkSession, source) -> DataFrame:
    """Live-match attendance per real edition, from the matches (0 when none)."""
    return attendance_by_edition_of(catalog(spark, source)).drop("tournament_id").orderBy("year")


def stage_counts(spark: SparkSession, source) -> DataFrame:
    """Live matches per exact stage label, most first."""
    t = catalog(spark, source)
    return (live(t.matches).groupBy("stage").agg(F.count("*").alias("matches"))
            .orderBy(F.col("matches").desc(), F.col("stage")))


def stage_buckets(spark: SparkSession, source) -> DataFrame:
    """Each live match's stage label with its display bucket."""
    t = catalog(spark, source)
    return live(t.matches).select("match_id", "stage", stage_bucket(F.col("stage")).alias("bucket"))


def facet_values(spark: SparkSession, source) -> DataFrame:
    """Search choices: edition years (newest first), then live stage labels."""
    t = catalog(spark, source)
    years = (t.tournaments.filter(F.col("year") > 0).select("year").distinct()
             .select(F.lit("year").alias("facet"), F.col("year").cast("string").alias("value"),
                     F.lit(0).alias("_g"), (-F.col("year")).alias("_y")))
    stages = (live(t.matches).filter(F.col("stage").isNotNull()).select("stage").distinct()
              .select(F.lit("stage").alias("facet"), F.col("stage").alias("value"),
                      F.lit(1).alias("_g"), F.lit(0).alias("_y")))
    return years.unionByName(stages).orderBy("_g", "_y", "value").select("facet", "value")


def pick_lists(spark: SparkSession, source) -> DataFrame:
    """Id and label lists for the edit forms: teams and venues by name, editions
    newest first (the career-entry edition included)."""
    t = catalog(spark, source)
    null_s = F.lit(None).cast("string")
    teams = t.countries.select(F.lit("country").alias("list"), F.col("country_id").alias("id"),
                               F.col("name").alias("label"), null_s.alias("city"),
                               F.lit(0).alias("_g"), F.lit(0).alias("_y"))
    venues = t.venues.select(F.lit("venue").alias("list"), F.col("venue_id").alias("id"),
                             F.col("name").alias("label"), "city", F.lit(1).alias("_g"), F.lit(0).alias("_y"))
    editions = t.tournaments.select(F.lit("edition").alias("list"), F.col("tournament_id").alias("id"),
                                    F.col("year").cast("string").alias("label"), null_s.alias("city"),
                                    F.lit(2).alias("_g"), (-F.col("year")).alias("_y"))
    return (teams.unionByName(venues).unionByName(editions)
            .orderBy("_g", "_y", "label", "id").select("list", "id", "label", "city"))


def table_counts(spark: SparkSession, source) -> DataFrame:
    """Row count of each stored table, deleted rows and the sentinel included."""
    t = catalog(spark, source)
    names = ("countries", "tournaments", "venues", "matches", "players", "match_events", "player_stats")
    parts = [t.table(n).groupBy().agg(F.count("*").alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n in names]
    return reduce(DataFrame.unionByName, parts)


def table_preview(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """The ``n`` matches with the lowest ids, deleted ones included."""
    t = catalog(spark, source)
    return t.matches.orderBy("match_id").limit(n)


# ---------------------------------------------------------------------------
# Players


def _stats_totals(stats: DataFrame) -> DataFrame:
    return stats.groupBy("player_id").agg(F.sum("goals").alias("g"), F.sum("matches_played").alias("m"))


def player_totals_of(t: Catalog, search: str | None = None, country: str | None = None) -> DataFrame:
    """Live players with their totals; with a filter, only the stats of the players
    it leaves are aggregated."""
    players, countries = live(t.players), t.countries.select("country_id", F.col("name").alias("country"))
    if search:
        players = players.filter(contains_ascii_ci(F.col("name"), search))
    if country:
        countries = countries.filter(F.col("country") == country)
    p, stats = players.join(countries, "country_id"), t.player_stats
    if search or country:
        stats = stats.join(p.select("player_id"), "player_id", "left_semi")
    return (p.join(_stats_totals(stats), "player_id", "left")
            .select("player_id", "name", "country",
                    F.coalesce("g", F.lit(0)).cast("long").alias("total_goals"),
                    F.coalesce("m", F.lit(0)).cast("long").alias("total_matches")))


def player_totals(spark: SparkSession, source) -> DataFrame:
    """Every live player's goals and matches over all stats rows, career entries included."""
    pt = player_totals_of(catalog(spark, source))
    return pt.withColumn("goals_per_match", ratio_2dp(F.col("total_goals"), F.col("total_matches")))


def search_players(spark: SparkSession, source, search: str | None = "an", country=DEFAULT) -> DataFrame:
    """Live players whose name contains ``search`` (ASCII letters without case;
    % and _ are wildcards) and whose team is ``country`` exactly, with totals.
    With neither filter, only the 15 leading scorers."""
    t = catalog(spark, source)
    if country is DEFAULT:
        country = name_of(t.countries, 1)
    pt = player_totals_of(t, search, country)
    if not search and not country:
        return pt.orderBy(F.col("total_goals").desc(), F.col("player_id")).limit(15)
    return pt.orderBy(F.col("total_goals").desc(), F.col("player_id"))


def top_scorers_of(t: Catalog) -> DataFrame:
    totals = _stats_totals(t.player_stats.filter(F.col("tournament_id") != 0))
    countries = t.countries.select("country_id", F.col("name").alias("country"))
    return (totals.join(live(t.players).select("player_id", F.col("name").alias("player"), "country_id"),
                        "player_id")
            .join(countries, "country_id")
            .select("player_id", "player", "country", F.col("g").cast("long").alias("total_goals"),
                    F.col("m").cast("long").alias("matches"),
                    ratio_2dp(F.col("g"), F.col("m")).alias("goals_per_match")))


def top_scorers(spark: SparkSession, source) -> DataFrame:
    """Goals, matches and goals per match of every live player with stats in real editions."""
    return top_scorers_of(catalog(spark, source)).orderBy(
        F.col("total_goals").desc_nulls_last(), F.col("player_id"))


def top_scorers_top15(spark: SparkSession, source, k: int = 15) -> DataFrame:
    """The ``k`` leading scorers with leaderboard positions."""
    ranked = top_ranked(top_scorers_of(catalog(spark, source)),
                        [F.col("total_goals").desc_nulls_last(), F.col("player_id")], k)
    return ranked.select("rank", "player_id", "player", "country", "total_goals", "matches")


def event_feed_of(t: Catalog) -> DataFrame:
    players = t.players.select("player_id", F.col("name").alias("player"))
    return (t.match_events.filter(F.col("player_id").isNotNull()).join(players, "player_id")
            .select("event_id", "match_id", "player", "event_type", "minute"))


def event_feed(spark: SparkSession, source) -> DataFrame:
    """Goals and cards with the player's name; events without a known player drop out."""
    return event_feed_of(catalog(spark, source))


def scorers_from_events(spark: SparkSession, source) -> DataFrame:
    """Goals and cards per player and edition, counted from the match events of
    live matches, to set beside the stored per-edition stats."""
    t = catalog(spark, source)
    matches = live(t.matches).select("match_id", "tournament_id")
    ev = t.match_events.filter(F.col("player_id").isNotNull()).join(large(matches), "match_id")
    kind = F.col("event_type")
    counted = ev.groupBy("player_id", "tournament_id").agg(
        F.count_if(kind.isin("goal", "penalty_goal")).alias("goals"),
        F.count_if(kind == "own_goal").alias("own_goals"),
        F.count_if(kind == "yellow_card").alias("yellow_cards"),
        F.count_if(kind == "red_card").alias("red_cards"),
        F.count("*").alias("events"),
    )
    return counted.join(large(t.players.select("player_id")), "player_id", "left_semi")


# ---------------------------------------------------------------------------
# Teams


def _appearances(t: Catalog) -> DataFrame:
    return team_sides(live(t.matches)).select(F.col("team_id").alias("country_id"), "match_id", "side")


def team_appearances(spark: SparkSession, source) -> DataFrame:
    """Every team linked to each live match it plays (side home, away or both);
    a team without matches appears once with nulls.

    Written as an inner join of the exploded sides with the teams plus the teams
    absent from the sides, so the large side never sits on the preserved side of
    an outer join with a hot key (one team may play a fifth of all matches)."""
    t = catalog(spark, source)
    ids = t.countries.select("country_id")
    sides = _appearances(t)
    linked = sides.join(ids, "country_id")
    idle = ids.join(sides.select("country_id").distinct(), "country_id", "left_anti").select(
        "country_id", F.lit(None).cast("long").alias("match_id"), F.lit(None).cast("string").alias("side"))
    return linked.unionByName(idle)


def team_titles_of(t: Catalog) -> DataFrame:
    editions = t.tournaments.filter(F.col("winner").isNotNull()).select("tournament_id", "year", "winner")
    c = t.countries.select("country_id", "name")
    return c.join(editions, equals_ascii_ci(c["name"], editions["winner"]), "left")


def team_titles(spark: SparkSession, source) -> DataFrame:
    """Every team linked to the editions whose winner text names it (ASCII letters
    compared without case); a team without titles appears once with nulls."""
    return team_titles_of(catalog(spark, source)).select("country_id", "name", "tournament_id", "year")


def country_summary(spark: SparkSession, source) -> DataFrame:
    """Every team with confederation, live matches played and titles won.

    Matches and titles are aggregated separately and then joined, so the two
    fan-outs never multiply each other."""
    t = catalog(spark, source)
    # Sides are one row per (team, match) and titles one per (team, edition),
    # so plain counts are distinct counts here, with no second shuffle.
    played = _appearances(t).groupBy("country_id").agg(F.count("*").alias("n_matches"))
    titles = (team_titles_of(t).filter(F.col("tournament_id").isNotNull())
              .groupBy("country_id").agg(F.count("*").alias("n_titles")))
    return (t.countries.join(played, "country_id", "left").join(titles, "country_id", "left")
            .select("country_id", "name", "confederation",
                    F.coalesce("n_matches", F.lit(0)).cast("long").alias("total_matches"),
                    F.coalesce("n_titles", F.lit(0)).cast("long").alias("tournaments_won"))
            .orderBy(F.col("tournaments_won").desc(), F.col("total_matches").desc(), F.col("country_id")))


def team_records(spark: SparkSession, source) -> DataFrame:
    """Played, won, drawn, lost, goals for and against per team over live matches
    between two different teams; teams without matches get zeros."""
    t = catalog(spark, source)
    m = live(t.matches).filter(F.col("home_team_id") != F.col("away_team_id"))
    s = team_sides(m)
    gf, ga = F.col("goals_for"), F.col("goals_against")
    agg = s.groupBy(F.col("team_id").alias("country_id")).agg(
        F.count("*").alias("played"), F.count_if(gf > ga).alias("won"),
        F.count_if(gf == ga).alias("drawn"), F.count_if(gf < ga).alias("lost"),
        F.sum(gf).alias("goals_for"), F.sum(ga).alias("goals_against"))
    cols = ("played", "won", "drawn", "lost", "goals_for", "goals_against")
    return t.countries.select("country_id", "name").join(agg, "country_id", "left").select(
        "country_id", "name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])


# ---------------------------------------------------------------------------
# Head to head

MEETING_COLUMNS = ("year", "stage", "home_team", "away_team", "home_score", "away_score", "match_date")


def head_to_head(spark: SparkSession, source, team1=DEFAULT, team2=DEFAULT) -> DataFrame:
    """All meetings of two named teams. Exact names first; only when no exact
    meeting exists, names containing the given text (ASCII letters without case,
    % and _ as wildcards). Identical meetings give one row."""
    t = catalog(spark, source)
    if team1 is DEFAULT:
        team1 = name_of(t.countries, 1)
    if team2 is DEFAULT:
        team2 = name_of(t.countries, 2)
    team1, team2 = (team1 or "").strip(), (team2 or "").strip()
    md = match_details_of(t).select(*MEETING_COLUMNS)
    h, a = F.col("home_team"), F.col("away_team")
    exact = ((h == team1) & (a == team2)) | ((h == team2) & (a == team1))
    fuzzy = ((contains_ascii_ci(h, team1) & contains_ascii_ci(a, team2))
             | (contains_ascii_ci(h, team2) & contains_ascii_ci(a, team1)))
    # One scan: every exact meeting also matches the substring test, so the
    # candidates carry an exact flag; the substring rows count only when no
    # exact row exists (an anti-join against at most one row, on a constant key).
    cand = md.filter(fuzzy | exact).select(*MEETING_COLUMNS, exact.alias("_exact")).distinct()
    any_exact = cand.filter("_exact").limit(1).select(F.lit(1).alias("_k"))
    fallback = cand.filter(~F.col("_exact")).withColumn("_k", F.lit(1)).join(any_exact, "_k", "left_anti")
    exact_rows = cand.filter("_exact").drop("_exact")
    return (exact_rows.unionByName(fallback.drop("_k", "_exact"))
            .orderBy("year", *MEETING_COLUMNS[1:]))


def head_to_head_records(spark: SparkSession, source) -> DataFrame:
    """Wins, draws and meetings for every pair of teams that have met, over the
    distinct meetings of two different teams; team_a is the smaller name."""
    t = catalog(spark, source)
    md = match_details_of(t).filter(F.col("home_team") != F.col("away_team")).select(*MEETING_COLUMNS).distinct()
    h, a = F.col("home_team"), F.col("away_team")
    home_is_a = h < a
    a_goals = F.when(home_is_a, F.col("home_score")).otherwise(F.col("away_score"))
    b_goals = F.when(home_is_a, F.col("away_score")).otherwise(F.col("home_score"))
    pairs = md.select(F.least(h, a).alias("team_a"), F.greatest(h, a).alias("team_b"),
                      a_goals.alias("ga"), b_goals.alias("gb"))
    return pairs.groupBy("team_a", "team_b").agg(
        F.count("*").alias("meetings"),
        F.count_if(F.col("ga") > F.col("gb")).alias("team_a_wins"),
        F.count_if(F.col("gb") > F.col("ga")).alias("team_b_wins"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"))


def player_careers(spark: SparkSession, source) -> DataFrame:
    """Each live player's career across real editions: editions with stats,
    goals and matches from the stats, first and last edition year, and the
    yellow and red cards recorded against the player in live matches.

    Stats and events are each aggregated per player before the joins, so
    neither fact table is ever multiplied by the other."""
    t = catalog(spark, source)
    years = t.tournaments.filter(F.col("tournament_id") != 0).select("tournament_id", "year")
    stats = (t.player_stats.join(years, "tournament_id")
             .groupBy("player_id").agg(F.count_distinct("tournament_id").alias("editions"),
                                       F.sum("goals").alias("goals"), F.sum("matches_played").alias("matches"),
                                       F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    cards = (t.match_events.filter(F.col("event_type").isin("yellow_card", "red_card"))
             .join(live(t.matches).select("match_id"), "match_id")
             .groupBy("player_id").agg(F.count_if(F.col("event_type") == "yellow_card").alias("yellow_cards"),
                                       F.count_if(F.col("event_type") == "red_card").alias("red_cards")))
    countries = t.countries.select("country_id", F.col("name").alias("country"))
    return (live(t.players).join(countries, "country_id").join(stats, "player_id", "left")
            .join(cards, "player_id", "left")
            .select("player_id", "name", "country",
                    F.coalesce("editions", F.lit(0)).cast("long").alias("editions"),
                    F.coalesce("goals", F.lit(0)).cast("long").alias("goals"),
                    F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
                    "first_year", "last_year",
                    F.coalesce("yellow_cards", F.lit(0)).cast("long").alias("yellow_cards"),
                    F.coalesce("red_cards", F.lit(0)).cast("long").alias("red_cards")))


def edition_standings(spark: SparkSession, source) -> DataFrame:
    """Per real edition and team: played, won, drawn, lost, goals for and
    against and points (3 a win, 1 a draw) over live matches of two different
    teams, ranked within the edition by points, goal difference, goals for,
    then team id.

    The per-team aggregate is partial per partition; the ranking window is
    per edition over one row per team, so it never holds match rows."""
    t = catalog(spark, source)
    m = live(t.matches).filter(F.col("home_team_id") != F.col("away_team_id"))
    s = team_sides(m, "tournament_id")
    gf, ga = F.col("goals_for"), F.col("goals_against")
    agg = s.groupBy("tournament_id", F.col("team_id").alias("country_id")).agg(
        F.count("*").alias("played"), F.count_if(gf > ga).alias("won"), F.count_if(gf == ga).alias("drawn"),
        F.count_if(gf < ga).alias("lost"), F.sum(gf).cast("long").alias("goals_for"),
        F.sum(ga).cast("long").alias("goals_against"))
    points = (F.col("won") * 3 + F.col("drawn")).cast("long")
    editions = real_editions(t.tournaments).select("tournament_id", "year")
    names = t.countries.select("country_id", F.col("name").alias("team"))
    j = agg.join(editions, "tournament_id").join(names, "country_id").withColumn("points", points)
    w = Window.partitionBy("tournament_id").orderBy(
        F.col("points").desc(), (F.col("goals_for") - F.col("goals_against")).desc(), F.col("goals_for").desc(),
        F.col("country_id"))
    return j.withColumn("position", F.row_number().over(w).cast("int")).select(
        "tournament_id", "year", "position", "country_id", "team", "played", "won", "drawn", "lost",
        "goals_for", "goals_against", "points")


def edition_top_scorers(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """The ``k`` leading scorers of each real edition from the stats rows of live
    players whose team exists: position (1..k, ties broken by player id),
    player, team, goals and matches in that edition.

    Goals are summed per (edition, player) first; the ``row_number() <= k``
    filter lets Spark keep a per-partition top-k before the edition shuffle, so
    no task ever holds a whole edition's players."""
    t = catalog(spark, source)
    per = (t.player_stats.filter(F.col("tournament_id") != 0)
           .groupBy("tournament_id", "player_id")
           .agg(F.sum("goals").alias("goals"), F.sum("matches_played").alias("matches")))
    players = live(t.players).select("player_id", F.col("name").alias("player"), "country_id")
    countries = t.countries.select("country_id", F.col("name").alias("country"))
    editions = real_editions(t.tournaments).select("tournament_id", "year")
    j = per.join(players, "player_id").join(countries, "country_id").join(editions, "tournament_id")
    w = Window.partitionBy("tournament_id").orderBy(F.col("goals").desc_nulls_last(), F.col("player_id"))
    ranked = j.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= k)
    return ranked.select("tournament_id", "year", "position", "player_id", "player", "country",
                         F.col("goals").cast("long").alias("goals"), F.col("matches").cast("long").alias("matches"))


def list_positions(spark: SparkSession, source) -> DataFrame:
    """The position of every live player in the list by goals, and of every team in
    the list by titles and matches. Ties go to the smaller id."""
    players = player_totals_of(catalog(spark, source)).select("player_id", "name", "total_goals")
    teams = country_summary(spark, source).select("country_id", "name", "tournaments_won", "total_matches")
    lists = {"players": (players, "player_id", [F.col("total_goals").desc()]),
             "countries": (teams, "country_id", [F.col("tournaments_won").desc(), F.col("total_matches").desc()])}
    return reduce(DataFrame.unionByName, [
        with_positions(rows, [*by, F.col(key)]).select(F.lit(name).alias("list"), "position", F.col(key).alias("id"), "name")
        for name, (rows, key, by) in lists.items()])
