"""Stage labels: round numbers for known labels and display buckets."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from matchframe.functions.text import strip_ws

# Known stage labels (trimmed, lower-cased) and their round: 1 group, 2 last
# sixteen, 3 quarter-final, 4 semi-final, 5 third place, 6 final.
STAGE_ROUNDS = {
    "group stage": 1, "first round": 1, "preliminary round": 1,
    **{f"group stage {letter}": 1 for letter in "abcdefgh"},
    "second round": 2, "round of 16": 2,
    "quarter-finals": 3, "quarter finals": 3, "quarterfinals": 3,
    "semi-finals": 4, "semi finals": 4, "semifinals": 4,
    "third place": 5, "third-place play-off": 5, "play-off for third place": 5,
    "place 3": 5, "third place play-off": 5,
    "final": 6,
}

# Display buckets: a label equal to 'final', else the first of these found in it.
STAGE_BUCKETS = (("semi", "semi"), ("quarter", "quarter"), ("round of 16", "round_of_16"),
                 ("third", "third"), ("group", "group"))


def stage_round(c: Column) -> Column:
    """Round number of a stage label, null for labels not in the lookup."""
    lookup = F.create_map(*[x for k, v in STAGE_ROUNDS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(lookup, F.lower(strip_ws(c))).cast("int")


def stage_bucket(c: Column) -> Column:
    """Display bucket of a stage label; labels in no bucket pass through unchanged."""
    s = F.lower(c)
    expr = F.when(s == "final", F.lit("final"))
    for fragment, bucket in STAGE_BUCKETS:
        expr = expr.when(s.contains(fragment), F.lit(bucket))
    return expr.otherwise(c)
