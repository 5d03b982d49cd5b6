"""In-match event text: space-separated tokens such as G23', OG12', Y2R77'."""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

# Event codes, tried in this order against the upper-cased token: the first
# prefix that matches decides the event type.
EVENT_CODES = (
    ("OG", "own_goal"),
    ("PG", "penalty_goal"),
    ("P(", "penalty_goal"),
    ("P", "penalty_goal"),
    ("G", "goal"),
    ("Y2R", "red_card"),
    ("Y", "yellow_card"),
    ("R", "red_card"),
)

EVENT_TYPES = ("goal", "own_goal", "penalty_goal", "yellow_card", "red_card")
GOAL_TYPES = ("goal", "penalty_goal", "own_goal")
MINUTE_MIN, MINUTE_MAX = 1, 120

# Regex alternation tries alternatives left to right, so it picks the same
# first matching prefix; the atomic group stops a failed minute search from
# backtracking into a shorter code (Y2R must never fall back to Y).
_CODES = "|".join(re.escape(code) for code, _ in EVENT_CODES)
CODE_PATTERN = f"^({_CODES})"
MINUTE_PATTERN = f"^(?>{_CODES})[^0-9]*([0-9]+)"


def event_tokens(c: Column) -> Column:
    """Tokens split on runs of white space, apostrophes stripped at both ends,
    empty tokens dropped."""
    parts = F.transform(F.split(c, r"\s+"), lambda t: F.regexp_replace(t, r"^'+|'+$", ""))
    return F.filter(parts, lambda t: t != "")


def _types() -> Column:
    return F.create_map(*[x for code, kind in EVENT_CODES for x in (F.lit(code), F.lit(kind))])


def event_type(token: Column) -> Column:
    """Event type of a token by its first matching code, null when none matches."""
    return F.try_element_at(_types(), F.regexp_extract(F.upper(token), CODE_PATTERN, 1))


def event_minute(token: Column) -> Column:
    """The first run of digits after the code, null when there is none."""
    digits = F.regexp_extract(F.upper(token), MINUTE_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def token_verdict(kind: Column, minute: Column) -> Column:
    """Null for an accepted token, else the reason it is rejected."""
    return (F.when(kind.isNull(), F.lit("unknown_code"))
            .when(minute.isNull() | ~minute.between(MINUTE_MIN, MINUTE_MAX), F.lit("bad_minute")))


def parsed_tokens(c: Column) -> Column:
    """The tokens of an event text, each as (token, event_type, minute, reason)."""
    def parse(t: Column) -> Column:
        kind, minute = event_type(t), event_minute(t)
        return F.struct(t.alias("token"), kind.alias("event_type"), minute.alias("minute"),
                        token_verdict(kind, minute).alias("reason"))
    return F.transform(event_tokens(c), parse)
