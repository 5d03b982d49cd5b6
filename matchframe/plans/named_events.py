"""Store goals and cards from lines that name their match, player and team.

Hand-written lines know no ids. Each name is looked up on its own small table of
natural keys, reduced to the lowest id a key has, so a line never meets two rows
and stays one line. A name that is missing or unknown gives a null id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from matchframe.functions.events import EVENT_TYPES, MINUTE_MAX, MINUTE_MIN
from matchframe.operators.scans import large
from matchframe.schemas import MATCH_EVENTS
from matchframe.sources.catalog import Catalog, catalog
from matchframe.sources.tables import job_root, write_table

#: What a line names. ``team`` is the player's, and the event counts for it.
LINE_COLUMNS = ("event_id", "year", "match_date", "home_team", "away_team", "player", "team", "event_type", "minute")


def _lowest(table: DataFrame, key: dict[str, str], id_col: str, out: str) -> DataFrame:
    """The lowest id for each value of a natural key, whose columns are renamed by ``key``."""
    return table.groupBy(*[F.col(c).alias(name) for c, name in key.items()]).agg(F.min(id_col).alias(out))


def resolve_lines(t: Catalog, lines: DataFrame) -> DataFrame:
    """``lines`` with ``match_id, player_id, team_id`` found from what they name, and
    ``stored``: whether the event can be kept. Names compare exactly; home and away
    must be the right way round; deleted records count too."""
    found = lines.join(_lowest(t.tournaments, {"year": "year"}, "tournament_id", "_edition"), "year", "left")
    for name, out in (("home_team", "_home"), ("away_team", "_away"), ("team", "team_id")):
        found = found.join(_lowest(t.countries, {"name": name}, "country_id", out), name, "left")
    # Players first, so that their names aren't shuffled again for the matches.
    player = {"name": "player", "country_id": "team_id"}
    found = found.join(large(_lowest(t.players, player, "player_id", "player_id")), list(player.values()), "left")
    match = {"tournament_id": "_edition", "match_date": "match_date", "home_team_id": "_home", "away_team_id": "_away"}
    found = found.join(large(_lowest(t.matches, match, "match_id", "match_id")), list(match.values()), "left")
    sound = (F.col("match_id").isNotNull() & F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False))
             & (F.col("minute").isNull() | F.col("minute").between(MINUTE_MIN, MINUTE_MAX)))
    return found.select("event_id", "match_id", "player_id", "team_id", "event_type", "minute", sound.alias("stored"))


def store_named_events(spark: SparkSession, source, lines: DataFrame, out: str | None = None) -> DataFrame:
    """Find the ids of ``lines`` (columns :data:`LINE_COLUMNS`), write those that can be
    kept as an event table, and return every line with its ids."""
    root = job_root(spark, "named_events", out)
    resolved = write_table(resolve_lines(catalog(spark, source), lines), f"{root}/resolved_lines.parquet")
    write_table(resolved.filter("stored").select(*MATCH_EVENTS.fieldNames()), f"{root}/match_events.parquet")
    return resolved
