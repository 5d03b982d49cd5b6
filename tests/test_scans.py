"""Bucketed ordered scans agree with a direct computation, with a hot key."""

from __future__ import annotations

import random

import pytest

from matchframe.operators.scans import last_before, prefix_sum


def brute(rows):
    sums, lasts = {}, {}
    for key, pos, delta, val in rows:
        same = [r for r in rows if r[0] == key and r[1] < pos]
        sums[(key, pos)] = sum(r[2] for r in same)
        prior = [r for r in same if r[3] is not None]
        lasts[(key, pos)] = max(prior, key=lambda r: r[1])[3] if prior else None
    return sums, lasts


@pytest.mark.parametrize("bits", [0, 2, 20])
def test_scans_match_brute_force(spark, bits):
    rnd = random.Random(bits)
    # Invented rows: key "hot" holds most of them; positions are unique per key.
    rows = []
    for key, n in (("hot", 300), ("a", 20), (None, 15)):
        for pos in rnd.sample(range(-50, 2000), n):
            rows.append((key, pos, rnd.choice([-1, 0, 1, 2]), rnd.choice([None, f"v{pos}"])))
    df = spark.createDataFrame(rows, "k string, pos long, d long, v string").repartition(6)
    sums, lasts = brute(rows)
    got = prefix_sum(df, ["k"], "pos", "d", "s", bits=bits).collect()
    assert {(r.k, r.pos): r.s for r in got} == sums
    got = last_before(df, ["k"], "pos", "v", "l", bits=bits).collect()
    assert {(r.k, r.pos): r.l for r in got} == lasts
