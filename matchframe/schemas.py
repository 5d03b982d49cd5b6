"""Declared schemas of the raw sheets, the stored tables and the change posts.

Raw sheets are all text (plus the source line number), so no value is lost or
guessed at read time; every parse happens later as an explicit expression.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DateType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Values that stand for a column that a table written earlier lacks; Spark fills
# them in when it reads such a table. Stored nulls stay null.
DEFAULTS = {"is_deleted": "false", **dict.fromkeys(
    ("home_score", "away_score", "goals", "assists", "matches_played", "total_goals", "total_matches", "total_attendance"), "0")}


def _stored(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A stored table's schema, with the declared defaults."""
    return T.StructType([T.StructField(name, dtype, True, {"EXISTS_DEFAULT": DEFAULTS[name]} if name in DEFAULTS else None)
                         for name, dtype in fields])


def _text(*names: str) -> list[tuple[str, T.DataType]]:
    return [(n, S) for n in names]


EDITION_SHEET = _struct(("line_no", L), *_text(
    "year", "country", "winner", "runners_up", "third", "fourth", "goals_scored",
    "qualified_teams", "matches_played", "attendance"))

MATCH_SHEET = _struct(("line_no", L), *_text(
    "year", "datetime", "stage", "stadium", "city", "home_team_name", "home_team_goals",
    "away_team_goals", "away_team_name", "win_conditions", "attendance",
    "half_time_home_goals", "half_time_away_goals", "referee", "assistant_1",
    "assistant_2", "round_id", "match_id", "home_team_initials", "away_team_initials",
    "overflow"))

ROSTER_SHEET = _struct(("line_no", L), *_text(
    "round_id", "match_id", "team_initials", "coach_name", "line_up", "shirt_number",
    "player_name", "position", "event", "overflow"))

TEAM_NAMES = _struct(*_text("name", "canonical", "confederation"))

COUNTRIES = _stored(("country_id", L), ("name", S), ("confederation", S), ("created_at", TS))

TOURNAMENTS = _stored(
    ("tournament_id", L), ("year", I), ("host_country", S), ("winner", S), ("runner_up", S),
    ("third_place", S), ("total_goals", L), ("total_matches", L), ("total_attendance", L))

VENUES = _stored(("venue_id", L), ("name", S), ("city", S), ("country", S), ("capacity", L))

MATCHES = _stored(
    ("match_id", L), ("tournament_id", L), ("venue_id", L), ("home_team_id", L),
    ("away_team_id", L), ("home_score", I), ("away_score", I), ("stage", S),
    ("round_num", I), ("match_date", D), ("attendance", L), ("is_deleted", B),
    ("created_at", TS))

PLAYERS = _stored(
    ("player_id", L), ("name", S), ("country_id", L), ("position", S), ("birth_year", I),
    ("is_deleted", B))

MATCH_EVENTS = _stored(
    ("event_id", L), ("match_id", L), ("player_id", L), ("event_type", S), ("minute", I),
    ("team_id", L))

PLAYER_STATS = _stored(
    ("stat_id", L), ("player_id", L), ("tournament_id", L), ("goals", L), ("assists", L),
    ("matches_played", L))

AUDIT_LOG = _struct(
    ("log_id", L), ("table_name", S), ("record_id", L), ("action", S), ("changed_by", S),
    ("changed_at", TS), ("details", S))

# Form fields of a posted edit, as text; each is null when the form lacks it.
MATCH_FORM_FIELDS = ("tournament_id", "venue_id", "home_team_id", "away_team_id",
                     "home_score", "away_score", "stage", "round_num", "match_date",
                     "attendance")
PLAYER_FORM_FIELDS = ("name", "country_id", "wc_goals", "wc_matches")
EDITION_FORM_FIELDS = ("year", "host_country", "winner")

CHANGE_POSTS = _struct(
    ("seq", L), ("changed_at", TS), ("target", S), ("action", S), ("record_id", L),
    *_text(*MATCH_FORM_FIELDS, *PLAYER_FORM_FIELDS, *EDITION_FORM_FIELDS))

RAW_SHEETS = {
    "edition_sheet": EDITION_SHEET,
    "match_sheet": MATCH_SHEET,
    "roster_sheet": ROSTER_SHEET,
    "team_names": TEAM_NAMES,
}

STORED_TABLES = {
    "countries": COUNTRIES,
    "tournaments": TOURNAMENTS,
    "venues": VENUES,
    "matches": MATCHES,
    "players": PLAYERS,
    "match_events": MATCH_EVENTS,
    "player_stats": PLAYER_STATS,
}

# Columns without which a stored table can't be read: nothing could stand for them.
REQUIRED = {
    "countries": ("country_id", "name"),
    "tournaments": ("tournament_id", "year", "host_country"),
    "venues": ("venue_id", "name", "city", "country"),
    "matches": ("match_id", "tournament_id", "home_team_id", "away_team_id", "stage"),
    "players": ("player_id", "name", "country_id"),
    "match_events": ("event_id", "match_id", "event_type"),
    "player_stats": ("stat_id", "player_id", "tournament_id"),
}

# The sheets as exported again later, beside the ones now loaded.
NEWER_SHEETS = {name: f"{name}_new" for name in ("edition_sheet", "match_sheet", "roster_sheet")}

ALL_TABLES = {**RAW_SHEETS, **STORED_TABLES, **{newer: RAW_SHEETS[name] for name, newer in NEWER_SHEETS.items()},
              "change_posts": CHANGE_POSTS, "change_posts_next": CHANGE_POSTS, "audit_log": AUDIT_LOG}

# The stored tables in dependency order (parents before children).
STORED_ORDER = ("tournaments", "countries", "venues", "matches", "players",
                "match_events", "player_stats")
