"""matchframe: competition records (editions, teams, venues, matches, players and
in-match events) as Spark DataFrame jobs.

The package turns raw exported sheets into a validated star schema, answers
leaderboard, trend, search and head-to-head questions, applies batches of posted
inserts, edits and soft deletes with an audit trail, checks integrity rules and
reshapes the data between flat and decomposed forms.

Layout:
  sources/    reading stored tables and raw sheets, writing snapshots and exports
  functions/  column expressions (cleaning, parsing, classification, ratios)
  operators/  generic DataFrame operators (keep-first, ranking, rule checks)
  plans/      the named jobs, each a function of (spark, source, ...)
  streaming/  the continuous match-edit job
"""

from matchframe.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
