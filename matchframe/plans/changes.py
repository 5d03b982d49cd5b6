"""Batches of posted edits: inserts, updates and soft deletes of matches and
players, new editions, and career stats, applied as if posted one by one in
``seq`` order, with an audit row per applied post and a reason per rejected one.

Most rules look only at the stored tables, so each post is judged by a join.
Two rules depend on earlier posts of the same batch:

* an edition year may be taken by a lower-seq post: the first valid post per
  year wins (one aggregate);
* a player's (name, team) must be free at that point, where earlier inserts
  and renames claim pairs and renames free them. This is solved exactly by a
  fixpoint: every round judges all player posts against the holdings implied
  by the previous round's verdicts, using bucketed ordered scans per pair and
  per player (no pairwise comparison inside a group, and no group held whole
  by one task). A post's verdict depends only on
  lower seqs, so the rounds converge to the one-by-one result; each round's
  verdicts are written to the shared folder to keep plans short.

While posts are judged, a new record goes by ``max(stored id) + seq``, which no other
has. When a batch is applied, the records it adds are numbered on from the highest stored
id in order of seq, without gaps. Both are the same on every rerun.
"""

from __future__ import annotations

import itertools
import uuid
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from matchframe.functions.dates import iso_date
from matchframe.functions.numbers import STRICT_INT, parse_strict_int
from matchframe.functions.text import strip_ws
from matchframe.operators.rows import with_positions
from matchframe.operators.scans import DEFAULT_BUCKET_BITS, large, last_before, prefix_sum, running
from matchframe.plans.maintenance import with_sentinel
from matchframe.schemas import EDITION_FORM_FIELDS, MATCH_FORM_FIELDS, PLAYER_FORM_FIELDS
from matchframe.session import scratch_root
from matchframe.sources.catalog import Catalog, catalog
from matchframe.sources.tables import Snapshot, job_root, write_table

CHANGED_BY = "app_user"
DEFAULT_HOST = "TBD"
MATCH_EDIT_FIELDS = ("home_score", "away_score", "stage", "attendance", "match_date")
PLAYER_EDIT_FIELDS = ("name", "country_id")
#: What can be posted, by target.
SUPPORTED = {"matches": ("INSERT", "UPDATE", "DELETE"), "players": ("INSERT", "UPDATE", "DELETE"), "tournaments": ("INSERT",)}
INT_MAX = 2147483647
ID_BASE = {"matches": "m", "players": "p", "tournaments": "e"}
STORED_AT = -(1 << 61)  # position of stored holdings: before every post


def field(name: str) -> Column:
    """A posted form field, trimmed; empty text counts as absent (null)."""
    t = strip_ws(F.col(name))
    return F.when(t != "", t)


def _int(name: str) -> Column:
    return parse_strict_int(field(name))


def _no_integer(name: str) -> Column:
    """Present but not an integer of any size: an id too large to store is unknown, not unreadable."""
    return field(name).isNotNull() & ~field(name).rlike(STRICT_INT)


def _unreadable(name: str) -> Column:
    """Present but not an integer that can be stored."""
    return field(name).isNotNull() & _int(name).isNull()


def _bad_date(name: str) -> Column:
    return field(name).isNotNull() & iso_date(field(name)).isNull()


def _first_reason(*rules: tuple[Column, str]) -> Column:
    expr = None
    for cond, reason in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(reason)) if expr is None else expr.when(c, F.lit(reason))
    return expr


def parse_match_edit(posts: DataFrame) -> DataFrame:
    """Match edit posts with parsed scores, attendance and date, and ``_bad``:
    whether a value is missing, unreadable, negative or not a real date."""
    parsed = posts.select("*", _int("home_score").alias("_hs"), _int("away_score").alias("_as"),
                          _int("attendance").alias("_att"), iso_date(field("match_date")).alias("_date"))
    bad = (F.col("_hs").isNull() | F.col("_as").isNull() | (F.col("_hs") < 0) | (F.col("_as") < 0)
           | (F.col("_hs") > INT_MAX) | (F.col("_as") > INT_MAX) | field("stage").isNull()
           | _unreadable("attendance") | (F.col("_att") < 0) | _bad_date("match_date"))
    return parsed.withColumn("_bad", F.coalesce(bad, F.lit(False)))


def match_edit_values() -> Column:
    """The values a valid match edit writes, with its seq, as one struct."""
    return F.struct(F.col("_hs").cast("int").alias("home_score"), F.col("_as").cast("int").alias("away_score"),
                    field("stage").alias("stage"), F.col("_att").alias("attendance"),
                    F.col("_date").alias("match_date"), F.col("seq").alias("last_seq"))


class ChangeBatch:
    """One batch of posts judged against one set of stored tables."""

    def __init__(self, t: Catalog, scan_bits: int = DEFAULT_BUCKET_BITS):
        self.t = t
        self.spark = t.spark
        self.scan_bits = scan_bits

    # -- inputs ----------------------------------------------------------------

    def _optional(self, name: str) -> DataFrame | None:
        """The table if the source has it (an earlier application's log), else None."""
        try:
            return self.t.table(name)
        except (AnalysisException, KeyError):
            return None

    @cached_property
    def posts(self) -> DataFrame:
        """Distinct posts (a replayed seq counts once), without posts an earlier
        application of this batch already processed."""
        posts = self.t.change_posts.dropDuplicates(["seq"])
        for done, key in (("audit_log", "log_id"), ("change_rejects", "seq")):
            table = self._optional(done)
            if table is not None:
                posts = posts.join(large(table.select(F.col(key).alias("seq"))), "seq", "left_anti")
        return posts

    @cached_property
    def id_bases(self) -> dict[str, int]:
        """The largest stored id of each table that receives inserts (0 if empty)."""
        t = self.t
        parts = [t.matches.select(F.lit("m").alias("k"), F.col("match_id").alias("id")),
                 t.players.select(F.lit("p").alias("k"), F.col("player_id").alias("id")),
                 t.tournaments.select(F.lit("e").alias("k"), F.col("tournament_id").alias("id")),
                 t.player_stats.select(F.lit("s").alias("k"), F.col("stat_id").alias("id"))]
        rows = reduce(DataFrame.unionByName, parts).groupBy("k").agg(F.max("id").alias("id")).collect()
        found = {r["k"]: int(r["id"] or 0) for r in rows}
        return {k: found.get(k, 0) for k in ("m", "p", "e", "s")}

    def _of(self, target: str, action: str) -> DataFrame:
        return self.posts.filter((F.col("target") == target) & (F.col("action") == action))

    # -- matches -----------------------------------------------------------------

    @cached_property
    def match_inserts(self) -> DataFrame:
        """Match insert posts with parsed values and the first reason they fail."""
        t = self.t
        p = self._of("matches", "INSERT")
        editions = t.tournaments.select(F.col("tournament_id").alias("_e"), F.lit(True).alias("_e_ok"))
        home = t.countries.select(F.col("country_id").alias("_h"), F.lit(True).alias("_h_ok"))
        away = t.countries.select(F.col("country_id").alias("_a"), F.lit(True).alias("_a_ok"))
        venues = t.venues.select(F.col("venue_id").alias("_v"), F.lit(True).alias("_v_ok"))
        parsed = p.select(
            "*", _int("tournament_id").alias("_tid"), _int("home_team_id").alias("_hid"),
            _int("away_team_id").alias("_aid"), _int("venue_id").alias("_vid"),
            F.coalesce(_int("home_score"), F.when(field("home_score").isNull(), F.lit(0))).alias("_hs"),
            F.coalesce(_int("away_score"), F.when(field("away_score").isNull(), F.lit(0))).alias("_as"),
            _int("round_num").alias("_round"), iso_date(field("match_date")).alias("_date"),
            _int("attendance").alias("_att"))
        j = (parsed.join(editions, F.col("_tid") == F.col("_e"), "left")
             .join(home, F.col("_hid") == F.col("_h"), "left")
             .join(away, F.col("_aid") == F.col("_a"), "left")
             .join(venues, F.col("_vid") == F.col("_v"), "left"))
        bad = (field("tournament_id").isNull() | field("home_team_id").isNull() | field("away_team_id").isNull()
               | field("stage").isNull()
               | _no_integer("tournament_id") | _no_integer("home_team_id") | _no_integer("away_team_id")
               | F.col("_hs").isNull() | F.col("_as").isNull() | (F.col("_hs") < 0) | (F.col("_as") < 0)
               | (F.col("_hs") > INT_MAX) | (F.col("_as") > INT_MAX)
               | _no_integer("venue_id") | _unreadable("round_num") | (F.abs(F.col("_round")) > INT_MAX)
               | _bad_date("match_date") | _unreadable("attendance") | (F.col("_att") < 0))
        unknown = (F.col("_e_ok").isNull() | F.col("_h_ok").isNull() | F.col("_a_ok").isNull()
                   | (field("venue_id").isNotNull() & F.col("_v_ok").isNull()))
        return j.withColumn("reason", _first_reason((bad, "bad_value"), (unknown, "unknown_reference")))

    @cached_property
    def new_matches(self) -> DataFrame:
        ok = self.match_inserts.filter(F.col("reason").isNull())
        return ok.select(
            "seq", (F.lit(self.id_bases["m"]) + F.col("seq")).alias("match_id"),
            F.col("_tid").alias("tournament_id"), F.col("_vid").alias("venue_id"),
            F.col("_hid").alias("home_team_id"), F.col("_aid").alias("away_team_id"),
            F.col("_hs").cast("int").alias("home_score"), F.col("_as").cast("int").alias("away_score"),
            field("stage").alias("stage"), F.col("_round").cast("int").alias("round_num"),
            F.col("_date").alias("match_date"), F.col("_att").alias("attendance"),
            F.lit(False).alias("is_deleted"), F.col("changed_at").alias("_changed_at"))

    def _record_known(self, posts: DataFrame, table: DataFrame, key: str) -> DataFrame:
        ids = table.select(F.col(key).alias("_rid"), F.lit(True).alias("_known"))
        return posts.join(large(ids), F.col("record_id") == F.col("_rid"), "left")

    @cached_property
    def match_updates(self) -> DataFrame:
        """Match edit posts with parsed values and the first reason they fail."""
        p = self._record_known(self._of("matches", "UPDATE"), self.t.matches, "match_id")
        parsed = parse_match_edit(p)
        return parsed.withColumn("reason", _first_reason((F.col("_known").isNull(), "unknown_record"),
                                                         (F.col("_bad"), "bad_value")))

    @cached_property
    def deletes(self) -> DataFrame:
        """Delete posts of matches and players, with the stored flag before the batch."""
        m = self.t.matches.select(F.lit("matches").alias("_t"), F.col("match_id").alias("_rid"),
                                  F.col("is_deleted").alias("was_deleted"))
        pl = self.t.players.select(F.lit("players").alias("_t"), F.col("player_id").alias("_rid"),
                                   F.col("is_deleted").alias("was_deleted"))
        known = m.unionByName(pl).withColumn("_known", F.lit(True))
        d = self.posts.filter((F.col("action") == "DELETE"))
        j = d.join(large(known), (F.col("target") == F.col("_t")) & (F.col("record_id") == F.col("_rid")), "left")
        return j.withColumn("reason", _first_reason((F.col("_known").isNull(), "unknown_record")))

    @cached_property
    def match_edits(self) -> DataFrame:
        """Per edited match: the values of its valid edit with the highest seq."""
        ok = self.match_updates.filter(F.col("reason").isNull())
        latest = ok.groupBy(F.col("record_id").alias("match_id")).agg(
            F.max_by(match_edit_values(), "seq").alias("v"))
        return latest.select("match_id", "v.*")

    # -- players -------------------------------------------------------------------

    @cached_property
    def player_posts(self) -> DataFrame:
        """Player insert and edit posts with the pair they claim, the player they
        concern and the first reason that needs no knowledge of other posts."""
        p = self.posts.filter((F.col("target") == "players") & F.col("action").isin("INSERT", "UPDATE"))
        p = self._record_known(p, self.t.players, "player_id")
        countries = self.t.countries.select(F.col("country_id").alias("_c"), F.lit(True).alias("_c_ok"))
        is_insert = F.col("action") == "INSERT"
        # The sign is read from the text, so it holds beyond 64 bits too.
        wc_neg = reduce(lambda a, b: a | b, [F.coalesce(field(c).rlike("^-0*[1-9][0-9]*$"), F.lit(False))
                                             for c in ("wc_goals", "wc_matches")])
        j = (p.select("*", field("name").alias("_name"), _int("country_id").alias("_cid"))
             .join(countries, F.col("_cid") == F.col("_c"), "left"))
        static = _first_reason(
            (~is_insert & F.col("_known").isNull(), "unknown_record"),
            (F.col("_name").isNull() | field("country_id").isNull() | _no_integer("country_id") | (is_insert & wc_neg), "bad_value"),
            (F.col("_c_ok").isNull(), "unknown_reference"))
        player = F.when(is_insert, F.lit(self.id_bases["p"]) + F.col("seq")).otherwise(F.col("record_id"))
        return j.select("*", player.alias("_player"), static.alias("_static"))

    def _judge(self, probes: DataFrame, held: DataFrame) -> DataFrame:
        """One round: judge every probe (seq, player, name, cid) against the
        holdings ``held`` (player, name, cid, t) implied by the previous round.

        Positions order everything: stored holdings come first, then each post
        at ``2*seq`` (its check) and ``2*seq + 1`` (its claim, when applied), so
        a check sees exactly the claims and releases of lower seqs."""
        bits = self.scan_bits
        pair_type = "struct<name:string,cid:bigint>"
        claim_pos = F.col("t") * 2 + 1
        # Per player: the pair held just before each claim (which the claim
        # releases) and just before each check (the player's own pair).
        per_player = (held.select("player", claim_pos.alias("pos"), F.struct("name", "cid").alias("pair"),
                                  F.lit(None).cast("long").alias("probe"))
                      .unionByName(probes.select("player", (F.col("seq") * 2).alias("pos"),
                                                 F.lit(None).cast(pair_type).alias("pair"),
                                                 F.col("seq").alias("probe"))))
        scanned = last_before(per_player, ["player"], "pos", "pair", "prev", bits)
        own = scanned.filter(F.col("probe").isNotNull()).select(F.col("probe").alias("seq"), F.col("prev").alias("cur"))
        releases = scanned.filter(F.col("probe").isNull() & F.col("prev").isNotNull()).select(
            F.col("prev.name").alias("name"), F.col("prev.cid").alias("cid"), "pos", F.lit(-1).alias("delta"),
            F.lit(None).cast("long").alias("probe"))
        claims = held.select("name", "cid", claim_pos.alias("pos"), F.lit(1).alias("delta"),
                             F.lit(None).cast("long").alias("probe"))
        checks = probes.select("name", "cid", (F.col("seq") * 2).alias("pos"), F.lit(0).alias("delta"),
                               F.col("seq").alias("probe"))
        deltas = claims.unionByName(releases).unionByName(checks)
        # Holders of each pair just before each check: a running sum per pair.
        active = (prefix_sum(deltas, ["name", "cid"], "pos", "delta", "active", bits)
                  .filter(F.col("probe").isNotNull()).select(F.col("probe").alias("seq"), "active"))
        judged = probes.join(large(active), "seq").join(large(own), "seq")
        own_holds = F.coalesce((F.col("cur.name") == F.col("name")) & (F.col("cur.cid") == F.col("cid")),
                               F.lit(False))
        others = F.col("active") - F.when(own_holds, 1).otherwise(0)
        return judged.select("seq", (others <= 0).alias("applied"))

    @cached_property
    def player_verdicts(self) -> DataFrame:
        """(seq, applied) of every statically valid player post, resolved to the
        one-by-one result.

        A post whose pair no other player ever holds or claims is applied
        whatever the order, so the rounds run only over contested pairs and the
        players that hold or claim them (with every event of those players, so
        their releases are known)."""
        work = self._work
        candidates = write_table(
            self.player_posts.filter(F.col("_static").isNull()).select(
                "seq", F.col("_player").alias("player"), F.col("_name").alias("name"),
                F.col("_cid").alias("cid")),
            f"{work}/player_candidates")
        stored = self.t.players.select(F.col("player_id").alias("player"), "name", F.col("country_id").alias("cid"))
        claimants = stored.unionByName(candidates.select("player", "name", "cid")).distinct()
        contested_pairs = write_table(
            claimants.groupBy("name", "cid").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
            .select("name", "cid"), f"{work}/contested_pairs")
        contested = write_table(candidates.join(large(contested_pairs), ["name", "cid"], "left_semi"),
                                f"{work}/contested_posts")
        relevant = write_table(claimants.join(large(contested_pairs), ["name", "cid"], "left_semi").select("player")
                               .distinct(), f"{work}/relevant_players")
        fixed = (stored.join(large(relevant), "player", "left_semi").withColumn("t", F.lit(STORED_AT))
                 .unionByName(candidates.join(large(contested.select("seq")), "seq", "left_anti")
                              .join(large(relevant), "player", "left_semi")
                              .select("player", "name", "cid", F.col("seq").alias("t"))))
        fixed = write_table(fixed, f"{work}/fixed_holdings")
        verdicts = contested.select("seq", F.lit(True).alias("applied"))
        # Terminates: each round settles at least the lowest-seq post still wrong.
        for rnd in itertools.count():
            applied = (contested.join(large(verdicts.filter("applied")), "seq", "left_semi")
                       .select("player", "name", "cid", F.col("seq").alias("t")))
            nxt = write_table(self._judge(contested, fixed.unionByName(applied)), f"{work}/verdicts_{rnd:04d}")
            changed = (nxt.join(large(verdicts.withColumnRenamed("applied", "prev")), "seq")
                       .filter(F.col("applied") != F.col("prev")).limit(1).count())
            verdicts = nxt
            if changed == 0:
                break
        free = candidates.join(large(contested.select("seq")), "seq", "left_anti").select("seq", F.lit(True).alias("applied"))
        return verdicts.unionByName(free)

    @cached_property
    def _work(self) -> str:
        return f"{scratch_root(self.spark)}/change_batches/{uuid.uuid4().hex}"

    @cached_property
    def judged_players(self) -> DataFrame:
        """Player posts with their final reason (null when applied)."""
        j = self.player_posts.join(large(self.player_verdicts), "seq", "left")
        reason = F.coalesce(F.col("_static"), F.when(~F.col("applied"), F.lit("duplicate_key")))
        return j.withColumn("reason", reason)

    @cached_property
    def new_players(self) -> DataFrame:
        ok = self.judged_players.filter((F.col("action") == "INSERT") & F.col("reason").isNull())
        goals = F.coalesce(_int("wc_goals"), F.lit(0))
        played = F.coalesce(_int("wc_matches"), F.lit(0))
        return ok.select("seq", F.col("_player").alias("player_id"), F.col("_name").alias("name"),
                         F.col("_cid").alias("country_id"), F.lit(None).cast("string").alias("position"),
                         F.lit(None).cast("int").alias("birth_year"), F.lit(False).alias("is_deleted"),
                         goals.alias("_wc_goals"), played.alias("_wc_matches"))

    @cached_property
    def player_edits(self) -> DataFrame:
        ok = self.judged_players.filter((F.col("action") == "UPDATE") & F.col("reason").isNull())
        latest = ok.groupBy(F.col("record_id").alias("player_id")).agg(F.max_by(F.struct(
            F.col("_name").alias("name"), F.col("_cid").alias("country_id"), F.col("seq").alias("last_seq")),
            "seq").alias("v"))
        return latest.select("player_id", "v.*")

    @cached_property
    def career_stats(self) -> DataFrame:
        np_ = self.new_players.filter((F.col("_wc_goals") > 0) | (F.col("_wc_matches") > 0))
        return np_.select("seq", "player_id", F.lit(0).cast("long").alias("tournament_id"),
                          F.col("_wc_goals").alias("goals"), F.lit(0).cast("long").alias("assists"),
                          F.col("_wc_matches").alias("matches_played"))

    # -- editions --------------------------------------------------------------------

    @cached_property
    def edition_inserts(self) -> DataFrame:
        p = self._of("tournaments", "INSERT")
        year = _int("year")
        # Two stored editions may share a year; a post must meet it once.
        stored = self.t.tournaments.select(F.col("year").cast("long").alias("_y"), F.lit(True).alias("_held")).distinct()
        j = p.withColumn("_year", year).join(stored, F.col("_year") == F.col("_y"), "left")
        bad = F.col("_year").isNull() | (F.col("_year") <= 0) | (F.col("_year") > INT_MAX)
        pre = j.withColumn("_pre", _first_reason((bad, "bad_value"), (F.col("_held").isNotNull(), "duplicate_key")))
        first = (pre.filter(F.col("_pre").isNull()).groupBy("_year").agg(F.min("seq").alias("_first_seq")))
        k = pre.join(first, "_year", "left")
        late = F.col("_pre").isNull() & (F.col("seq") != F.col("_first_seq"))
        return k.withColumn("reason", F.coalesce(F.col("_pre"), F.when(late, F.lit("duplicate_key"))))

    @cached_property
    def new_editions(self) -> DataFrame:
        ok = self.edition_inserts.filter(F.col("reason").isNull())
        return ok.select(
            "seq", (F.lit(self.id_bases["e"]) + F.col("seq")).alias("tournament_id"),
            F.col("_year").cast("int").alias("year"), F.coalesce(field("host_country"), F.lit(DEFAULT_HOST)).alias(
                "host_country"), field("winner").alias("winner"), F.lit(None).cast("string").alias("runner_up"),
            F.lit(None).cast("string").alias("third_place"), F.lit(0).cast("long").alias("total_goals"),
            F.lit(0).cast("long").alias("total_matches"), F.lit(0).cast("long").alias("total_attendance"))

    # -- verdicts, audit and new tables --------------------------------------------------

    @cached_property
    def verdicts(self) -> DataFrame:
        """Every distinct post: seq, target, action, the id it concerns and the reason
        it was refused (null when applied)."""
        parts = [
            self.match_inserts.select("seq", (F.lit(self.id_bases["m"]) + F.col("seq")).alias("_id"), "reason"),
            self.match_updates.select("seq", F.col("record_id").alias("_id"), "reason"),
            self.deletes.select("seq", F.col("record_id").alias("_id"), "reason"),
            self.judged_players.select("seq", F.col("_player").alias("_id"), "reason"),
            self.edition_inserts.select("seq", (F.lit(self.id_bases["e"]) + F.col("seq")).alias("_id"), "reason"),
        ]
        judged = reduce(DataFrame.unionByName, parts)
        supported = reduce(Column.__or__, [(F.col("target") == target) & F.col("action").isin(*actions) for target, actions in SUPPORTED.items()])
        return (self.posts.join(large(judged), "seq", "left")
                .withColumn("reason", F.when(~supported, F.lit("unsupported")).when(
                    F.col("_id").isNull() & F.col("reason").isNull(), F.lit("unknown_record")).otherwise(F.col("reason"))))

    def number_inserts(self) -> DataFrame:
        """The verdicts with final ids for new records: on from the highest stored id of
        their table, in order of seq and without gaps."""
        verdicts = write_table(self.verdicts, f"{self._work}/verdicts")
        placed = with_positions(verdicts.filter(F.col("reason").isNull() & (F.col("action") == "INSERT")).select("target", "seq"), ["target", "seq"])
        first = placed.groupBy("target").agg(F.min("position").alias("first"))
        highest = F.create_map(*[F.lit(x) for name in SUPPORTED for x in (name, self.id_bases[ID_BASE[name]])])
        ids = placed.join(first, "target").select("seq", (highest[F.col("target")] + F.col("position") - F.col("first") + 1).alias("_new_id"))
        return verdicts.join(large(ids), "seq", "left").withColumn("_id", F.coalesce("_new_id", "_id")).drop("_new_id")

    def pin_verdicts(self, verdicts: DataFrame) -> None:
        """Use an already written copy of :attr:`verdicts` from here on."""
        self.__dict__["verdicts"] = verdicts

    def audit(self) -> DataFrame:
        """One audit row per applied post, details as posted."""
        def fields_json(names: tuple[str, ...]) -> Column:
            return F.to_json(F.struct(*[F.col(n) for n in names]))

        t, a = F.col("target"), F.col("action")
        details = (F.when(a == "DELETE", F.lit("soft delete"))
                   .when((t == "matches") & (a == "INSERT"), fields_json(MATCH_FORM_FIELDS))
                   .when((t == "matches") & (a == "UPDATE"), fields_json(MATCH_EDIT_FIELDS))
                   .when((t == "players") & (a == "INSERT"), fields_json(PLAYER_FORM_FIELDS))
                   .when((t == "players") & (a == "UPDATE"), fields_json(PLAYER_EDIT_FIELDS))
                   .when(t == "tournaments", fields_json(EDITION_FORM_FIELDS)))
        ok = self.verdicts.filter(F.col("reason").isNull())
        return ok.select("seq", F.col("target").alias("table_name"), F.col("_id").alias("record_id"), "action",
                         F.lit(CHANGED_BY).alias("changed_by"), "changed_at", details.alias("details"))

    def rejects(self) -> DataFrame:
        return self.verdicts.filter(F.col("reason").isNotNull()).select("seq", "target", "action", "reason")

    def summary(self) -> DataFrame:
        return self.verdicts.groupBy("target", "action").agg(
            F.count("*").alias("posts"), F.count_if(F.col("reason").isNull()).alias("applied"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"))

    def soft_deletes(self) -> DataFrame:
        ok = self.deletes.filter(F.col("reason").isNull())
        return ok.groupBy(F.col("target"), "record_id").agg(
            F.first("was_deleted").alias("was_deleted"), F.lit(True).alias("is_deleted"),
            F.min("seq").alias("first_seq"))

    def deleted_ids(self, target: str) -> DataFrame:
        return (self.deletes.filter((F.col("reason").isNull()) & (F.col("target") == target))
                .select(F.col("record_id").alias("_del")).distinct())

    def new_tables(self) -> dict[str, DataFrame]:
        """The matches, players, player_stats and tournaments tables after the batch."""
        t = self.t
        final = self.verdicts.select("seq", F.col("_id").alias("_final"))

        def numbered(new: DataFrame, id_col: str) -> DataFrame:
            return new.join(large(final), "seq").withColumn(id_col, F.col("_final")).drop("_final")

        # matches: edits overwrite, deletes flag, inserts append
        e = self.match_edits.select(F.col("match_id").alias("_mid"), *[F.col(c).alias(f"_n_{c}") for c in
                                                                      MATCH_EDIT_FIELDS], F.lit(True).alias("_ed"))
        m = (t.matches.join(large(e), F.col("match_id") == F.col("_mid"), "left")
             .join(large(self.deleted_ids("matches")), F.col("match_id") == F.col("_del"), "left"))
        cols = []
        for c in t.matches.columns:
            if c in MATCH_EDIT_FIELDS:
                cols.append(F.when(F.col("_ed"), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
            elif c == "is_deleted":
                cols.append((F.col("is_deleted") | F.col("_del").isNotNull()).alias(c))
            else:
                cols.append(F.col(c))
        inserted = numbered(self.new_matches, "match_id").drop("seq").withColumnRenamed("_changed_at", "created_at")
        matches = m.select(*cols).unionByName(inserted)
        # players: renames overwrite, deletes flag, inserts append
        pe = self.player_edits.select(F.col("player_id").alias("_pid"), F.col("name").alias("_n_name"),
                                      F.col("country_id").alias("_n_cid"))
        p = (t.players.join(large(pe), F.col("player_id") == F.col("_pid"), "left")
             .join(large(self.deleted_ids("players")), F.col("player_id") == F.col("_del"), "left"))
        players = p.select(
            "player_id", F.coalesce("_n_name", "name").alias("name"),
            F.when(F.col("_pid").isNotNull(), F.col("_n_cid")).otherwise(F.col("country_id")).alias("country_id"),
            "position", "birth_year", (F.col("is_deleted") | F.col("_del").isNotNull()).alias("is_deleted"))
        players = players.unionByName(numbered(self.new_players, "player_id").select(*t.players.columns))
        # player_stats: career rows replace any row with the same player and edition
        cs = numbered(self.career_stats, "player_id").select(
            (F.lit(self.id_bases["s"]) + F.col("seq")).alias("stat_id"), "player_id", "tournament_id", "goals",
            "assists", "matches_played")
        stats = (t.player_stats.join(large(cs.select("player_id", "tournament_id")), ["player_id", "tournament_id"],
                                     "left_anti").select(*t.player_stats.columns).unionByName(cs))
        # Career stats rows refer to edition 0, so it must exist when they are written.
        tournaments = with_sentinel(t.tournaments.unionByName(numbered(self.new_editions, "tournament_id").drop("seq")))
        return {"matches": matches, "players": players, "player_stats": stats, "tournaments": tournaments}


def _batch(spark: SparkSession, source) -> ChangeBatch:
    return ChangeBatch(catalog(spark, source))


# ---------------------------------------------------------------------------
# Named jobs


def append_matches(spark: SparkSession, source) -> DataFrame:
    """New matches from valid match insert posts."""
    return _batch(spark, source).new_matches.drop("_changed_at")


def update_matches(spark: SparkSession, source) -> DataFrame:
    """Edited matches: values of the latest valid edit, with the deleted flag
    after the batch's delete posts."""
    b = _batch(spark, source)
    deleted = b.deleted_ids("matches")
    stored = b.t.matches.select(F.col("match_id").alias("_sid"), F.col("is_deleted").alias("_was"))
    j = (b.match_edits.join(large(stored), F.col("match_id") == F.col("_sid"))
         .join(large(deleted), F.col("match_id") == F.col("_del"), "left"))
    return j.select("match_id", "home_score", "away_score", "stage", "attendance", "match_date",
                    (F.col("_was") | F.col("_del").isNotNull()).alias("is_deleted"), "last_seq")


def match_history(spark: SparkSession, source) -> DataFrame:
    """Every version of every stored match through the batch: version 0 as stored, then
    one for each valid edit or delete in order of seq, with the seq that ends it.

    An edit carries all values it writes, a delete only the flag, so a version takes
    its values from the latest edit up to it. The posts of a match are looked along
    in pieces, so one match may hold a large part of them."""
    b = _batch(spark, source)
    values = F.struct(*MATCH_EDIT_FIELDS)
    edits = b.match_updates.filter(F.col("reason").isNull()).select(
        F.col("record_id").alias("match_id"), "seq", "action", "changed_at", match_edit_values().dropFields("last_seq").alias("edit"), F.lit(0).alias("gone"))
    deletes = b.deletes.filter(F.col("reason").isNull() & (F.col("target") == "matches")).select(
        F.col("record_id").alias("match_id"), "seq", "action", "changed_at", F.lit(None).cast(edits.schema["edit"].dataType).alias("edit"), F.lit(1).alias("gone"))
    steps = write_table(edits.unionByName(deletes).withColumn("one", F.lit(1)), f"{b._work}/match_steps")
    along = running(steps, ["match_id"], "seq", sums={"earlier": "one", "gone_before": "gone"}, lasts={"edit_before": "edit"}, nexts={"to_seq": "seq"})
    stored = b.t.matches.select("match_id", values.alias("stored"), F.col("is_deleted").alias("was_deleted"))
    first = steps.groupBy("match_id").agg(F.min("seq").alias("to_seq"))
    nothing = lambda c: F.lit(None).cast(steps.schema[c].dataType).alias(c)
    versions = along.join(large(stored), "match_id").select(
        "match_id", (F.col("earlier") + 1).cast("int").alias("version"), "action", F.col("seq").alias("from_seq"), "to_seq", "changed_at",
        F.coalesce("edit", "edit_before", "stored").alias("v"), (F.col("was_deleted") | (F.col("gone") + F.col("gone_before") > 0)).alias("is_deleted"))
    untouched = stored.join(large(first), "match_id", "left").select(
        "match_id", F.lit(0).alias("version"), nothing("action"), nothing("seq").alias("from_seq"), "to_seq", nothing("changed_at"),
        F.col("stored").alias("v"), F.col("was_deleted").alias("is_deleted"))
    return untouched.unionByName(versions).select("match_id", "version", "action", "from_seq", "to_seq", "changed_at", "v.*", "is_deleted")


def soft_delete(spark: SparkSession, source) -> DataFrame:
    """Matches and players flagged by delete posts; related rows untouched."""
    return _batch(spark, source).soft_deletes()


def append_players(spark: SparkSession, source) -> DataFrame:
    """New players from valid insert posts, keeping (name, team) unique in seq order."""
    return _batch(spark, source).new_players.drop("_wc_goals", "_wc_matches")


def update_players(spark: SparkSession, source) -> DataFrame:
    """Renamed or moved players: name and team after their latest applied edit."""
    return _batch(spark, source).player_edits


def upsert_career_stats(spark: SparkSession, source) -> DataFrame:
    """Career-entry stats rows carried by applied player insert posts."""
    return _batch(spark, source).career_stats.drop("player_id")


def add_editions(spark: SparkSession, source) -> DataFrame:
    """New editions from edition posts; a year already held is refused."""
    return _batch(spark, source).new_editions


def audit_entries(spark: SparkSession, source) -> DataFrame:
    """One audit row per applied post."""
    return _batch(spark, source).audit()


def audit_tail(spark: SparkSession, source, k: int = 100) -> DataFrame:
    """The ``k`` newest audit rows by change time, then seq."""
    a = _batch(spark, source).audit()
    return (a.orderBy(F.col("changed_at").desc(), F.col("seq").desc()).limit(k)
            .select("seq", "table_name", "record_id", "action", "changed_at", "details"))


def change_rejects(spark: SparkSession, source) -> DataFrame:
    """Every post not applied, with the first reason it failed."""
    return _batch(spark, source).rejects()


def apply_batch(b: ChangeBatch, root: str) -> Catalog:
    """Write the tables after the batch, its audit rows, rejects and verdicts as one
    snapshot under ``root``, published last. Records of earlier batches are carried on."""
    snap = Snapshot(b.spark, root)
    b.pin_verdicts(snap.write("post_verdicts", b.number_inserts()))
    for name, df in b.new_tables().items():
        snap.write_stored(name, df)
    for name, new in (("audit_log", b.audit().withColumnRenamed("seq", "log_id")), ("change_rejects", b.rejects())):
        old = b._optional(name)
        snap.write(name, new if old is None else old.select(*new.columns).unionByName(new))
    for unchanged in ("countries", "venues", "match_events", "change_posts"):
        snap.keep(unchanged, b.t)
    return snap.publish()


def apply_change_posts(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Apply the whole batch: write new matches, players, player_stats and
    tournaments tables with the audit rows and the rejected posts as one
    snapshot, published last; return posts, applied and rejected per
    (target, action). Posts already recorded in the source's audit log or
    reject list are not applied again but counted as recorded, so applying a
    batch twice changes nothing more and returns the same counts."""
    b = _batch(spark, source)
    after = apply_batch(b, job_root(spark, "apply_change_posts", out))
    applied = after.table("audit_log").select(F.col("log_id").alias("seq"), F.lit(True).alias("_applied"))
    return (b.t.change_posts.dropDuplicates(["seq"]).join(large(applied), "seq", "left").groupBy("target", "action").agg(
        F.count("*").alias("posts"), F.count("_applied").alias("applied"), F.count_if(F.col("_applied").isNull()).alias("rejected")))


def apply_next_posts(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Apply the batch ``change_posts`` and then ``change_posts_next`` to the tables it leaves.

    A post sent again with the next batch has no effect, whether it was applied or
    refused before. Each batch is published as a snapshot of its own, and a post can only
    refer to records that stood before its batch. Returns every post of the next batch with its
    outcome, the reason it was refused, and the id it concerns (for an applied insert the new one)."""
    t, root = catalog(spark, source), job_root(spark, "apply_next_posts", out)
    between = apply_batch(ChangeBatch(t), root)
    after = apply_batch(ChangeBatch(between.with_tables(change_posts=t.table("change_posts_next"))), root)
    verdicts = after.table("post_verdicts").select("seq", "reason", "_id", F.lit(True).alias("judged"))
    outcome = F.when(F.col("judged").isNull(), "repeat").when(F.col("reason").isNull(), "applied").otherwise("rejected")
    new_id = F.when((F.col("action") == "INSERT") & (F.col("outcome") == "applied"), F.col("_id")).otherwise(F.col("record_id"))
    return (t.table("change_posts_next").dropDuplicates(["seq"]).join(large(verdicts), "seq", "left").withColumn("outcome", outcome)
            .select("seq", "target", "action", "outcome", "reason", new_id.alias("record_id")))
