"""Full load: three raw sheets and the team-name lookup become the seven stored
tables, with every rejected line quarantined and a reconciled load report.

Steps (each a DataFrame over the previous ones):

  editions    clean the edition sheet, keep the first line per year, add the
              career-entry edition
  teams       distinct canonical team names from editions and match lines
  match lines drop over-long lines and lines without both teams, keep the first
              line per source match id
  venues      distinct (stadium, city), host country of the first loaded year
  matches     resolve year, teams and venue; parse scores, dates, stage, crowd
  code map    team code to the first team it resolves to
  roster      keep lines with a name, a loaded match and a known code
  players     one per (name, team), first position seen
  events      tokens of the event text, classified; bad tokens quarantined
  stats       appearances and goals per player and edition

"First" always means lowest ``line_no``, the source line number, so results
do not depend on partitioning. Keep-first is a ``min_by`` aggregate (partial
per partition, so a hot key such as the group of blank ids is never gathered
into one task). Surrogate ids are derived from source line numbers, so they
are unique and stable without any global numbering pass.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from matchframe.functions.dates import extract_match_date
from matchframe.functions.events import GOAL_TYPES, parsed_tokens
from matchframe.functions.numbers import parse_grouped_int, parse_strict_int, parse_truncated_int
from matchframe.functions.stages import stage_round
from matchframe.functions.text import clean_text, strip_ws
from matchframe.operators.nearest import nearest_names
from matchframe.operators.rows import keep_first
from matchframe.operators.scans import large
from matchframe.plans.maintenance import SENTINEL_HOST
from matchframe.sources.catalog import Catalog, catalog
from matchframe.session import scratch_root
from matchframe.sources.tables import Snapshot, job_root, write_table

EDITION_NAME_COLUMNS = ("country", "winner", "runners_up", "third", "fourth")

# Steps written once and read back: the ones that read a large sheet and feed
# several later steps. Editions and codes are cheaper to recompute inside each
# consumer than to write.
STAGED = frozenset({"dedup_lines", "teams", "resolved_match_lines", "matches", "roster_lines", "players"})
ALL_STEPS = frozenset({"edition_lines", "dedup_lines", "teams", "resolved_match_lines", "matches",
                       "team_codes", "roster_lines", "players"})

# Surrogate ids: team ids encode the first place a name was seen (edition-sheet
# column, or match-sheet side); event ids encode the roster line and token position.
TEAM_ID_MATCH_OFFSET = 1 << 40
EVENT_ID_LINE_FACTOR = 1 << 20


class Load:
    """The staged DataFrames of one load over a catalog of raw sheets.

    Stages used by several later steps are checkpointed to the shared folder
    once, so each is computed a single time and later plans start from stored
    data (which also bounds the recomputation after a lost executor)."""

    def __init__(self, t: Catalog, materialize: bool | frozenset[str] = True):
        self.t = t
        self.materialize = STAGED if materialize is True else (materialize or frozenset())
        self._stages = None

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once as a Parquet staging table in the shared folder and
        continue from the stored copy, when ``name`` is a staged step."""
        if name not in self.materialize:
            return df
        if self._stages is None:
            self._stages = f"{scratch_root(df.sparkSession)}/load_stages/{uuid.uuid4().hex}"
        return write_table(df, f"{self._stages}/{name}")

    # -- names ---------------------------------------------------------------

    @cached_property
    def aliases(self) -> DataFrame:
        """One canonical name per alias, so a repeated lookup row never repeats a line."""
        return (self.t.team_names.filter(F.col("canonical").isNotNull())
                .groupBy(F.col("name").alias("_alias")).agg(F.min("canonical").alias("_canonical")))

    @cached_property
    def confederations(self) -> DataFrame:
        return (self.t.team_names.filter(F.col("confederation").isNotNull())
                .groupBy(F.col("name").alias("_cname")).agg(F.min("confederation").alias("confederation")))

    def with_confederation(self, df: DataFrame, name: str) -> DataFrame:
        """Add ``confederation``: that of the lookup row with this exact name."""
        return df.join(self.confederations, F.col(name) == F.col("_cname"), "left").drop("_cname")

    def canonical(self, df: DataFrame, raw: str, out: str) -> DataFrame:
        """Add ``out``: the cleaned text of ``raw`` replaced by its canonical name
        when the lookup lists it as an alias (exact, case-sensitive)."""
        cleaned = df.withColumn(out, clean_text(F.col(raw)))
        joined = cleaned.join(self.aliases, F.col(out) == F.col("_alias"), "left")
        return joined.withColumn(out, F.coalesce("_canonical", out)).drop("_alias", "_canonical")

    # -- editions ------------------------------------------------------------

    @cached_property
    def edition_lines(self) -> DataFrame:
        """Every edition-sheet line, cleaned, with its year and host."""
        df = self.t.edition_sheet
        for c in EDITION_NAME_COLUMNS:
            df = self.canonical(df, c, f"{c}_c")
        return self.stage(df.withColumn("year_num", parse_grouped_int(F.col("year"))), "edition_lines")

    @cached_property
    def edition_candidates(self) -> DataFrame:
        """Lines with a usable year (non-zero) and host."""
        y = F.col("year_num")
        return self.edition_lines.filter(y.isNotNull() & (y != 0) & F.col("country_c").isNotNull()
                                         & y.try_cast("int").isNotNull())

    @cached_property
    def kept_edition_lines(self) -> DataFrame:
        return keep_first(self.edition_candidates, ["year_num"], ["line_no"])

    @cached_property
    def editions(self) -> DataFrame:
        """One row per year (first line wins) plus the career-entry edition."""
        kept = self.kept_edition_lines.select(
            F.col("year_num").cast("int").alias("year"), F.col("country_c").alias("host_country"),
            F.col("winner_c").alias("winner"), F.col("runners_up_c").alias("runner_up"),
            F.col("third_c").alias("third_place"),
            parse_grouped_int(F.col("goals_scored")).alias("total_goals"),
            parse_grouped_int(F.col("matches_played")).alias("total_matches"),
            parse_grouped_int(F.col("attendance")).alias("total_attendance"))
        values = {"year": 0, "host_country": SENTINEL_HOST, "total_goals": 0, "total_matches": 0, "total_attendance": 0}
        sentinel = self.t.edition_sheet.sparkSession.range(1).select(
            *[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in kept.schema])
        return kept.unionByName(sentinel)

    @cached_property
    def loaded_years(self) -> DataFrame:
        """Years of real loaded editions, with their host."""
        return self.kept_edition_lines.select(F.col("year_num").cast("int").alias("year"),
                                              F.col("country_c").alias("host_country"))

    # -- match lines ---------------------------------------------------------

    @cached_property
    def match_lines(self) -> DataFrame:
        """Every match-sheet line with cleaned team names and the dedup key."""
        return self.t.match_sheet.select(
            "*", clean_text(F.col("home_team_name")).alias("_home_clean"),
            clean_text(F.col("away_team_name")).alias("_away_clean"),
            strip_ws(F.col("match_id")).alias("_mid"))

    @cached_property
    def match_survivors(self) -> DataFrame:
        return self.match_lines.filter(F.col("overflow").isNull() & F.col("_home_clean").isNotNull()
                                       & F.col("_away_clean").isNotNull())

    @cached_property
    def dedup_lines(self) -> DataFrame:
        """The first usable line per trimmed source match id (null ids one group)."""
        return self.stage(keep_first(self.match_survivors, ["_mid"], ["line_no"]), "dedup_lines")

    @cached_property
    def teams(self) -> DataFrame:
        """Distinct canonical team names with confederation and a stable id (the
        encoded first place the name was seen)."""
        ed = self.kept_edition_lines
        from_editions = [ed.select(F.col(f"{c}_c").alias("name"),
                                   (F.col("line_no") * 8 + i).alias("_first"))
                         for i, c in enumerate(EDITION_NAME_COLUMNS)]
        dl = self.dedup_lines
        home = self.canonical(dl, "home_team_name", "name").select(
            "name", (F.lit(TEAM_ID_MATCH_OFFSET) + F.col("line_no") * 2).alias("_first"))
        away = self.canonical(dl, "away_team_name", "name").select(
            "name", (F.lit(TEAM_ID_MATCH_OFFSET) + F.col("line_no") * 2 + 1).alias("_first"))
        names = reduce(DataFrame.unionByName, [*from_editions, home, away]).filter(F.col("name").isNotNull())
        firsts = names.groupBy("name").agg(F.min("_first").alias("country_id"))
        return self.stage(self.with_confederation(firsts, "name").select("country_id", "name", "confederation"),
                          "teams")

    @cached_property
    def resolved_match_lines(self) -> DataFrame:
        """Dedup lines with year, canonical teams and parsed values, not yet
        filtered on whether they resolve."""
        dl = self.canonical(self.canonical(self.dedup_lines, "home_team_name", "home_team"),
                            "away_team_name", "away_team")
        stadium = clean_text(F.col("stadium"))
        city = F.when(stadium.isNotNull(), F.coalesce(clean_text(F.col("city")), F.lit("Unknown")))
        attendance = parse_grouped_int(F.col("attendance"))
        stage = F.coalesce(strip_ws(F.col("stage")), F.lit("Unknown"))
        return self.stage(dl.select(
            "line_no", "match_id",
            parse_strict_int(strip_ws(F.col("match_id"))).alias("source_match_id"),
            parse_grouped_int(F.col("year")).alias("year_num"),
            "home_team", "away_team",
            parse_truncated_int(F.col("home_team_goals")).alias("home_score"),
            parse_truncated_int(F.col("away_team_goals")).alias("away_score"),
            stage.alias("stage"), stage_round(stage).alias("round_num"),
            extract_match_date(F.col("datetime")).alias("match_date"),
            F.when(attendance != 0, attendance).alias("attendance"),
            stadium.alias("venue"), city.alias("city")), "resolved_match_lines")

    @cached_property
    def matches(self) -> DataFrame:
        """Match lines that resolve to a loaded edition and two known teams."""
        years = self.loaded_years.select(F.col("year").cast("long").alias("year_num"))
        names = self.teams.select("name")
        r = (self.resolved_match_lines.join(years, "year_num", "left_semi")
             .join(names.withColumnRenamed("name", "home_team"), "home_team", "left_semi")
             .join(names.withColumnRenamed("name", "away_team"), "away_team", "left_semi"))
        return self.stage(r.select(
            "line_no", "source_match_id", F.col("year_num").cast("int").alias("year"),
            "home_team", "away_team", "home_score", "away_score", "stage", "round_num",
            "match_date", "attendance", "venue", "city", F.lit(False).alias("is_deleted")), "matches")

    @cached_property
    def match_fates(self) -> DataFrame:
        """Every match-sheet line with the first reason it did not load (null if loaded)."""
        lines = self.match_lines
        kept = self.dedup_lines.select("line_no", F.lit(True).alias("_kept"))
        loaded = self.matches.select("line_no", F.lit(True).alias("_loaded"))
        years = self.loaded_years.select(F.col("year").cast("long").alias("_year_num"), F.lit(True).alias("_yr"))
        j = (lines.withColumn("_year_num", parse_grouped_int(F.col("year")))
             .join(large(kept), "line_no", "left").join(large(loaded), "line_no", "left")
             .join(years, "_year_num", "left"))
        reason = (F.when(F.col("_loaded"), F.lit(None).cast("string"))
                  .when(F.col("overflow").isNotNull(), F.lit("overflow"))
                  .when(F.col("_home_clean").isNull() | F.col("_away_clean").isNull(), F.lit("missing_team"))
                  .when(F.col("_kept").isNull(), F.lit("duplicate"))
                  .when(F.col("_yr").isNull(), F.lit("unknown_year"))
                  .otherwise(F.lit("unknown_team")))
        return j.select("line_no", "match_id", reason.alias("reason"))

    # -- venues --------------------------------------------------------------

    @cached_property
    def venues(self) -> DataFrame:
        """One row per (stadium, city) of the dedup lines; country is the host of
        the venue's first line whose year is a loaded edition, else ''."""
        r = self.resolved_match_lines.filter(F.col("venue").isNotNull())
        hosts = self.loaded_years.select(F.col("year").cast("long").alias("year_num"), "host_country")
        j = r.join(hosts, "year_num", "left")
        first_host = F.min(F.when(F.col("host_country").isNotNull(), F.struct("line_no", "host_country")))
        return (j.groupBy(F.col("venue").alias("name"), "city")
                .agg(F.min("line_no").alias("venue_id"), first_host.alias("_h"))
                .select("venue_id", "name", "city", F.coalesce(F.col("_h.host_country"), F.lit("")).alias("country"),
                        F.lit(None).cast("long").alias("capacity")))

    # -- team codes and roster ---------------------------------------------

    @cached_property
    def team_codes(self) -> DataFrame:
        """Each team code mapped to the team of its first resolvable pair, over all
        lines without overflow, home before away within a line."""
        lines = self.t.match_sheet.filter(F.col("overflow").isNull())
        pairs = lines.select("line_no", F.explode(F.array(
            F.struct(F.lit(0).alias("side"), F.col("home_team_initials").alias("code"),
                     F.col("home_team_name").alias("raw")),
            F.struct(F.lit(1).alias("side"), F.col("away_team_initials").alias("code"),
                     F.col("away_team_name").alias("raw")))).alias("p")).select("line_no", "p.*")
        pairs = pairs.withColumn("team_code", F.upper(strip_ws(F.col("code")))).filter(
            F.col("team_code").isNotNull() & (F.col("team_code") != ""))
        named = self.canonical(pairs, "raw", "team_name").join(
            self.teams.select(F.col("name").alias("team_name")), "team_name", "left_semi")
        return self.stage(named.groupBy("team_code")
                          .agg(F.min_by("team_name", F.struct("line_no", "side")).alias("team_name")), "team_codes")

    @cached_property
    def match_by_source(self) -> DataFrame:
        """Loaded matches keyed by their source id text (first line if repeated)."""
        m = self.matches.filter(F.col("source_match_id").isNotNull()).select(
            F.col("source_match_id").cast("string").alias("_src"), F.col("line_no").alias("_match_line"),
            "source_match_id", "year")
        return keep_first(m, ["_src"], ["_match_line"])

    @cached_property
    def roster_lines(self) -> DataFrame:
        """Every roster line with its cleaned name, code, match and the first reason
        it is not kept (null when kept)."""
        r = self.t.roster_sheet.select(
            "line_no", "position", "event", "overflow",
            clean_text(F.col("player_name")).alias("player_name"),
            strip_ws(F.col("match_id")).alias("_src"),
            F.upper(strip_ws(F.col("team_initials"))).alias("team_code"))
        j = (r.join(large(self.match_by_source), "_src", "left")
             .join(self.team_codes.withColumnRenamed("team_name", "team"), "team_code", "left"))
        reason = (F.when(F.col("overflow").isNotNull(), F.lit("overflow"))
                  .when(F.col("player_name").isNull(), F.lit("missing_name"))
                  .when(F.col("_match_line").isNull(), F.lit("unknown_match"))
                  .when(F.col("team").isNull(), F.lit("unknown_code")))
        parsed = F.when(reason.isNull() & F.col("event").isNotNull(), parsed_tokens(F.col("event")))
        return self.stage(j.withColumn("reason", reason).withColumn("parsed", parsed), "roster_lines")

    @cached_property
    def kept_roster(self) -> DataFrame:
        return self.roster_lines.filter(F.col("reason").isNull())

    @cached_property
    def players(self) -> DataFrame:
        """One player per exact (name, team); position from the pair's first line."""
        pos = strip_ws(F.col("position"))
        k = self.kept_roster.select("line_no", "player_name", "team", F.when(pos != "", pos).alias("pos"))
        return self.stage(k.groupBy(F.col("player_name").alias("name"), "team")
                          .agg(F.min("line_no").alias("player_id"), F.min_by("pos", "line_no").alias("position"))
                          .select("player_id", "name", "team", "position", F.lit(None).cast("int").alias("birth_year"),
                                  F.lit(False).alias("is_deleted")), "players")

    @cached_property
    def tokens(self) -> DataFrame:
        """Every token of a kept line's event text, classified, with a verdict."""
        k = self.kept_roster.filter(F.col("parsed").isNotNull())
        exploded = k.select("line_no", "source_match_id", "_match_line", "player_name", "team", "year",
                            F.posexplode("parsed").alias("_pos", "p"))
        return exploded.select(
            "line_no", (F.col("_pos") + 1).cast("int").alias("token_pos"), "p.token", "source_match_id",
            "_match_line", "player_name", "team", "year", "p.event_type", "p.minute", "p.reason")

    @cached_property
    def events(self) -> DataFrame:
        return self.tokens.filter(F.col("reason").isNull())

    @cached_property
    def player_stats(self) -> DataFrame:
        """Appearances and goals per (player, team, edition year).

        Goals are counted per line from its own token array, so stats need no join
        with the events; the aggregate is partial per partition, so a team code
        holding a large share of the roster does not pile up in one task."""
        def goal(p: Column) -> Column:
            return p["event_type"].isin(*GOAL_TYPES) & p["reason"].isNull()

        goals = F.coalesce(F.size(F.filter("parsed", goal)), F.lit(0))
        k = self.kept_roster.select("line_no", "player_name", "team", "year", goals.alias("_goals"))
        return (k.groupBy("player_name", "team", "year")
                .agg(F.min("line_no").alias("stat_id"), F.sum("_goals").cast("long").alias("goals"),
                     F.count("*").alias("matches_played"))
                .withColumn("assists", F.lit(0).cast("long")))

    # -- quarantine and report ------------------------------------------------

    def match_quarantine(self) -> DataFrame:
        return self.match_fates.filter(F.col("reason").isNotNull())

    def roster_quarantine(self) -> DataFrame:
        lines = self.roster_lines.filter(F.col("reason").isNotNull()).select(
            "line_no", F.lit(None).cast("int").alias("token_pos"), F.lit(None).cast("string").alias("token"),
            "reason")
        tokens = self.tokens.filter(F.col("reason").isNotNull()).select("line_no", "token_pos", "token", "reason")
        return lines.unionByName(tokens)

    def report(self) -> DataFrame:
        """Lines read, duplicate, loaded and rejected per step (all twelve rows)."""
        spark = self.t.edition_sheet.sparkSession
        ed_lines = self.edition_lines.select("line_no")
        cand = self.edition_candidates.select("line_no", F.lit(True).alias("_cand"))
        kept = self.kept_edition_lines.select("line_no", F.lit(True).alias("_kept"))
        ed = ed_lines.join(cand, "line_no", "left").join(kept, "line_no", "left").select(
            F.lit("editions").alias("step"),
            F.when(F.col("_kept"), "loaded").when(F.col("_cand"), "duplicate").otherwise("rejected").alias("outcome"))
        mt = self.match_fates.select(
            F.lit("matches").alias("step"),
            F.when(F.col("reason").isNull(), "loaded").when(F.col("reason") == "duplicate", "duplicate")
            .otherwise("rejected").alias("outcome"))
        ro = self.roster_lines.select(
            F.lit("roster").alias("step"),
            F.when(F.col("reason").isNull(), "loaded").otherwise("rejected").alias("outcome"))
        outcomes = (ed.unionByName(mt).unionByName(ro)
                    .groupBy("step", "outcome").agg(F.count("*").alias("n")))
        grid = spark.createDataFrame(
            [(s, o, i * 4 + j) for i, s in enumerate(("editions", "matches", "roster"))
             for j, o in enumerate(("read", "duplicate", "loaded", "rejected"))],
            "step string, outcome string, _ord int")
        read = outcomes.groupBy("step").agg(F.sum("n").alias("n")).withColumn("outcome", F.lit("read"))
        counts = outcomes.unionByName(read)
        return (grid.join(counts, ["step", "outcome"], "left")
                .select("step", "outcome", F.coalesce("n", F.lit(0)).cast("long").alias("lines"), "_ord")
                .orderBy("_ord").drop("_ord"))

    # -- stored tables -------------------------------------------------------

    def stored_tables(self, loaded_at: datetime | None = None) -> dict[str, DataFrame]:
        """The seven stored tables with surrogate ids and foreign keys resolved.
        ``created_at`` is ``loaded_at`` (null when not given), so a rerun of the
        same sheets gives identical tables."""
        created = F.lit(loaded_at).cast("timestamp")
        tournaments = self.editions.select(F.col("year").cast("long").alias("tournament_id"), "*")
        countries = self.teams.select("country_id", "name", "confederation", created.alias("created_at"))
        team_ids = self.teams.select("country_id", "name")
        venues = self.venues
        m = (self.matches
             .join(team_ids.select(F.col("country_id").alias("home_team_id"), F.col("name").alias("home_team")),
                   "home_team")
             .join(team_ids.select(F.col("country_id").alias("away_team_id"), F.col("name").alias("away_team")),
                   "away_team")
             .join(venues.select("venue_id", F.col("name").alias("venue"), "city"), ["venue", "city"], "left"))
        matches = m.select(
            F.col("line_no").alias("match_id"), F.col("year").cast("long").alias("tournament_id"), "venue_id",
            "home_team_id", "away_team_id", "home_score", "away_score", "stage", "round_num", "match_date",
            "attendance", "is_deleted", created.alias("created_at"))
        players = self.players.join(team_ids.withColumnRenamed("name", "team"), "team").select(
            "player_id", "name", "country_id", "position", "birth_year", "is_deleted")
        pkey = self.players.select("player_id", F.col("name").alias("player_name"), "team")
        events = (self.events.join(large(pkey), ["player_name", "team"], "left")
                  .join(team_ids.select(F.col("country_id").alias("team_id"), F.col("name").alias("team")),
                        "team", "left")
                  .select((F.col("line_no") * EVENT_ID_LINE_FACTOR + F.col("token_pos")).alias("event_id"),
                          F.col("_match_line").alias("match_id"), "player_id", "event_type", "minute", "team_id"))
        stats = self.player_stats.join(large(pkey), ["player_name", "team"]).select(
            "stat_id", "player_id", F.col("year").cast("long").alias("tournament_id"), "goals", "assists",
            "matches_played")
        return {"tournaments": tournaments, "countries": countries, "venues": venues, "matches": matches,
                "players": players, "match_events": events, "player_stats": stats}


# A single report over the load writes only the roster step, its largest and
# most reused one; the full refresh writes every step that several tables use.
SINGLE_JOB_STAGED = frozenset({"roster_lines"})
# The counts of the load report read each roster line once, and no tokens: only
# the match steps, which the roster joins too, are written.
REPORT_STAGED = frozenset({"dedup_lines", "teams", "matches"})


def _load(spark: SparkSession, source) -> Load:
    return Load(catalog(spark, source), materialize=SINGLE_JOB_STAGED)


# ---------------------------------------------------------------------------
# Named jobs


def load_editions(spark: SparkSession, source) -> DataFrame:
    """The editions table from the edition sheet: first line per year, plus the
    career-entry edition."""
    return _load(spark, source).editions


def load_teams(spark: SparkSession, source) -> DataFrame:
    """Every distinct canonical team name in the sheets, with its confederation."""
    return _load(spark, source).teams.select("name", "confederation")


def dedup_match_sheet(spark: SparkSession, source) -> DataFrame:
    """The first usable line per source match id, all sheet columns unchanged."""
    t = catalog(spark, source)
    return Load(t, materialize=SINGLE_JOB_STAGED).dedup_lines.select(*t.match_sheet.columns)


def load_venues(spark: SparkSession, source) -> DataFrame:
    """One venue per stadium and city seen in the deduplicated match lines."""
    return _load(spark, source).venues.select("name", "city", "country", "capacity")


def load_matches(spark: SparkSession, source) -> DataFrame:
    """Deduplicated match lines resolved to editions, teams and venues, cleaned."""
    return _load(spark, source).matches


def team_code_map(spark: SparkSession, source) -> DataFrame:
    """Each team code mapped to the first team it resolves to in the match sheet."""
    return _load(spark, source).team_codes


def load_players(spark: SparkSession, source) -> DataFrame:
    """One player per name and team from the kept roster lines, first position seen."""
    return _load(spark, source).players.select("name", "team", "position", "birth_year", "is_deleted")


def load_match_events(spark: SparkSession, source) -> DataFrame:
    """One event per accepted token of a kept roster line's event text."""
    return _load(spark, source).events.select(
        "line_no", "token_pos", "source_match_id", "player_name", "team", "event_type", "minute")


def load_player_stats(spark: SparkSession, source) -> DataFrame:
    """Appearances and goals per player, team and edition year."""
    return _load(spark, source).player_stats.select(
        "player_name", "team", "year", "goals", "assists", "matches_played")


def load_report(spark: SparkSession, source) -> DataFrame:
    """Lines read, duplicate, loaded and rejected for each step of the load."""
    return Load(catalog(spark, source), materialize=REPORT_STAGED).report()


def quarantine_match_lines(spark: SparkSession, source) -> DataFrame:
    """Every match-sheet line that did not become a match, with the first reason."""
    return _load(spark, source).match_quarantine()


def quarantine_roster_lines(spark: SparkSession, source) -> DataFrame:
    """Rejected roster lines (with the first reason) and rejected event tokens of
    kept lines ('unknown_code' or 'bad_minute')."""
    return _load(spark, source).roster_quarantine()


def clean_team_names(spark: SparkSession, source) -> DataFrame:
    """Every raw team-name spelling in the sheets with its canonical name,
    confederation and number of occurrences."""
    ld = _load(spark, source)
    t = ld.t
    ed = t.edition_sheet.select(F.explode(F.array(*[F.col(c) for c in EDITION_NAME_COLUMNS])).alias("raw_name"))
    ms = t.match_sheet.select(F.explode(F.array("home_team_name", "away_team_name")).alias("raw_name"))
    counts = ed.unionByName(ms).groupBy("raw_name").agg(F.count("*").alias("lines"))
    named = ld.canonical(counts, "raw_name", "canonical_name")
    return ld.with_confederation(named, "canonical_name").select("raw_name", "canonical_name", "confederation",
                                                                 "lines")


def suggest_team_aliases(spark: SparkSession, source) -> DataFrame:
    """For each loaded team that the lookup doesn't know, the known team nearest in
    spelling, its distance, and the match lines at stake. Nothing is changed."""
    ld = _load(spark, source)
    known = ld.t.team_names.filter(F.col("canonical").isNull()).select("name").distinct()
    unknown = ld.teams.select("name").join(known, "name", "left_anti")
    played = ld.resolved_match_lines.select(F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("name"))
    lines = played.groupBy("name").agg(F.count("*").alias("n"))
    return (nearest_names(unknown, known).join(lines, "name", "left")
            .select("name", F.col("nearest").alias("suggestion"), "distance", F.coalesce("n", F.lit(0)).cast("long").alias("match_lines")))


def load_all_tables(spark: SparkSession, source, out: str | None = None,
                    loaded_at: datetime | None = None) -> DataFrame:
    """Full refresh: build the seven stored tables, the quarantine and the load
    report into one new snapshot, publish it only after everything is written,
    and return the row count of each stored table.

    Each table is written and read back before the next step uses it, so a
    lost executor recomputes at most one step; a run that stops part-way never
    publishes, leaving the previous snapshot current, and a rerun starts from
    the sheets again with the same result."""
    ld = Load(catalog(spark, source), materialize=STAGED)
    snap = Snapshot(spark, job_root(spark, "load_all_tables", out))
    tables = ld.stored_tables(loaded_at)
    order = ("tournaments", "countries", "venues", "matches", "players", "match_events", "player_stats")
    written = {name: snap.write_stored(name, tables[name]) for name in order}
    snap.write("quarantine_match_lines", ld.match_quarantine())
    snap.write("quarantine_roster_lines", ld.roster_quarantine())
    snap.write("load_report", ld.report())
    snap.publish()
    return reduce(DataFrame.unionByName, [
        written[n].groupBy().agg(F.count("*").alias("rows")).select(F.lit(n).alias("table_name"), "rows")
        for n in order])
