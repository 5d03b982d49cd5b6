"""A plain one-post-at-a-time application of a change batch, written directly
from the rules, to check the set-based Spark jobs against."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq

WS = " \t\n\x0b\f\r"
INT = re.compile(r"-?[0-9]+")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
LONG_MAX = (1 << 63) - 1
INT_MAX = (1 << 31) - 1


def read(root, name):
    """The rows of a table in the folder ``root``, or of one given as a list by name."""
    return root[name] if isinstance(root, dict) else pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def field(v):
    if v is None:
        return None
    t = v.strip(WS)
    return t if t != "" else None


def to_int(v):
    t = field(v)
    if t is None or not INT.fullmatch(t):
        return None
    n = int(t)
    return n if -LONG_MAX - 1 <= n <= LONG_MAX else None


def to_date(v):
    t = field(v)
    if t is None or not ISO.fullmatch(t):
        return None
    try:
        return dt.date(int(t[:4]), int(t[5:7]), int(t[8:10]))
    except ValueError:
        return None


def simulate(root):
    posts = {}
    for p in read(root, "change_posts"):
        posts.setdefault(p["seq"], p)
    posts = [posts[s] for s in sorted(posts)]
    matches = {m["match_id"]: m for m in read(root, "matches")}
    players = {p["player_id"]: p for p in read(root, "players")}
    tournaments = read(root, "tournaments")
    countries = {c["country_id"] for c in read(root, "countries")}
    venues = {v["venue_id"] for v in read(root, "venues")}
    editions = {t["tournament_id"] for t in tournaments}
    years = {t["year"] for t in tournaments}
    base_m = max(matches, default=0)
    base_p = max(players, default=0)
    base_e = max(editions, default=0)

    holders = {}
    pair_of = {}
    for pid, p in players.items():
        pair = (p["name"], p["country_id"])
        holders.setdefault(pair, set()).add(pid)
        pair_of[pid] = pair

    out = {k: [] for k in ("new_matches", "match_edits", "deletes", "new_players", "player_edits", "career",
                           "new_editions", "audit", "rejects")}
    edits, pedits, dels = {}, {}, {}

    def reject(p, reason):
        out["rejects"].append((p["seq"], p["target"], p["action"], reason))

    def audit(p, rid, details):
        out["audit"].append((p["seq"], p["target"], rid, p["action"], p["changed_at"], details))

    for p in posts:
        tg, ac, seq = p["target"], p["action"], p["seq"]
        if ac == "DELETE":
            table = matches if tg == "matches" else players if tg == "players" else None
            rid = p["record_id"]
            if table is None or rid is None or rid not in table:
                reject(p, "unknown_record")
                continue
            d = dels.setdefault((tg, rid), {"was": table[rid]["is_deleted"], "first": seq})
            d["first"] = min(d["first"], seq)
            audit(p, rid, "soft delete")
            continue
        if tg == "matches" and ac == "INSERT":
            f = {k: field(p[k]) for k in ("tournament_id", "home_team_id", "away_team_id", "stage", "venue_id",
                                           "round_num", "match_date", "attendance", "home_score", "away_score")}
            ints = {k: to_int(p[k]) for k in f}
            hs = 0 if f["home_score"] is None else ints["home_score"]
            as_ = 0 if f["away_score"] is None else ints["away_score"]
            bad = (any(f[k] is None for k in ("tournament_id", "home_team_id", "away_team_id", "stage"))
                   or any(f[k] is not None and ints[k] is None for k in
                          ("tournament_id", "home_team_id", "away_team_id", "venue_id", "round_num", "attendance"))
                   or hs is None or as_ is None or hs < 0 or as_ < 0 or hs > INT_MAX or as_ > INT_MAX
                   or (ints["round_num"] is not None and abs(ints["round_num"]) > INT_MAX)
                   or (f["match_date"] is not None and to_date(p["match_date"]) is None)
                   or (ints["attendance"] is not None and ints["attendance"] < 0))
            if bad:
                reject(p, "bad_value")
                continue
            if (ints["tournament_id"] not in editions or ints["home_team_id"] not in countries
                    or ints["away_team_id"] not in countries
                    or (ints["venue_id"] is not None and ints["venue_id"] not in venues)):
                reject(p, "unknown_reference")
                continue
            mid = base_m + seq
            out["new_matches"].append((seq, mid, ints["tournament_id"], ints["venue_id"], ints["home_team_id"],
                                       ints["away_team_id"], hs, as_, f["stage"], ints["round_num"],
                                       to_date(p["match_date"]), ints["attendance"], False))
            audit(p, mid, {k: p[k] for k in ("tournament_id", "venue_id", "home_team_id", "away_team_id",
                                              "home_score", "away_score", "stage", "round_num", "match_date",
                                              "attendance") if p[k] is not None})
            continue
        if tg == "matches" and ac == "UPDATE":
            rid = p["record_id"]
            if rid is None or rid not in matches:
                reject(p, "unknown_record")
                continue
            hs, as_, att = to_int(p["home_score"]), to_int(p["away_score"]), to_int(p["attendance"])
            stage = field(p["stage"])
            bad = (hs is None or as_ is None or hs < 0 or as_ < 0 or hs > INT_MAX or as_ > INT_MAX or stage is None
                   or (field(p["attendance"]) is not None and (att is None or att < 0))
                   or (field(p["match_date"]) is not None and to_date(p["match_date"]) is None))
            if bad:
                reject(p, "bad_value")
                continue
            edits[rid] = (hs, as_, stage, att, to_date(p["match_date"]), seq)
            audit(p, rid, {k: p[k] for k in ("home_score", "away_score", "stage", "attendance", "match_date")
                           if p[k] is not None})
            continue
        if tg == "players" and ac in ("INSERT", "UPDATE"):
            ins = ac == "INSERT"
            rid = p["record_id"]
            if not ins and (rid is None or rid not in players):
                reject(p, "unknown_record")
                continue
            name, cid = field(p["name"]), to_int(p["country_id"])
            wg, wm = to_int(p["wc_goals"]), to_int(p["wc_matches"])
            wg, wm = (wg if wg is not None else 0), (wm if wm is not None else 0)
            if name is None or cid is None or (ins and (wg < 0 or wm < 0)):
                reject(p, "bad_value")
                continue
            if cid not in countries:
                reject(p, "unknown_reference")
                continue
            pid = base_p + seq if ins else rid
            pair = (name, cid)
            if holders.get(pair, set()) - {pid}:
                reject(p, "duplicate_key")
                continue
            old = pair_of.get(pid)
            if old is not None:
                holders[old].discard(pid)
            holders.setdefault(pair, set()).add(pid)
            pair_of[pid] = pair
            if ins:
                out["new_players"].append((seq, pid, name, cid, None, None, False))
                if wg > 0 or wm > 0:
                    out["career"].append((seq, 0, wg, 0, wm))
                audit(p, pid, {k: p[k] for k in ("name", "country_id", "wc_goals", "wc_matches") if p[k] is not None})
            else:
                pedits[pid] = (name, cid, seq)
                audit(p, pid, {k: p[k] for k in ("name", "country_id") if p[k] is not None})
            continue
        if tg == "tournaments" and ac == "INSERT":
            y = to_int(p["year"])
            if y is None or y <= 0 or y > INT_MAX:
                reject(p, "bad_value")
                continue
            if y in years:
                reject(p, "duplicate_key")
                continue
            years.add(y)
            tid = base_e + seq
            out["new_editions"].append((seq, tid, y, field(p["host_country"]) or "TBD", field(p["winner"]),
                                        None, None, 0, 0, 0))
            audit(p, tid, {k: p[k] for k in ("year", "host_country", "winner") if p[k] is not None})
            continue
        reject(p, "unknown_record")

    deleted_matches = {rid for (tg, rid) in dels if tg == "matches"}
    out["match_edits"] = [(mid, *v[:5], bool(matches[mid]["is_deleted"]) or mid in deleted_matches, v[5])
                          for mid, v in edits.items()]
    out["player_edits"] = [(pid, *v) for pid, v in pedits.items()]
    out["deletes"] = [(tg, rid, d["was"], True, d["first"]) for (tg, rid), d in dels.items()]
    return out
