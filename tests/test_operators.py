"""Generic operators on small invented rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchframe.operators.constraints import duplicate_keys, rule_violations
from matchframe.operators.rows import keep_first, top_ranked, with_positions


def test_keep_first_groups_null_keys_and_is_idempotent(spark):
    df = spark.createDataFrame([(None, 5, "a"), (None, 2, "b"), ("x", 9, "c"), ("x", 3, "d"), ("y", 1, "e")],
                               "k string, line long, v string")
    once = keep_first(df, ["k"], ["line"])
    assert {(r.k, r.v) for r in once.collect()} == {(None, "b"), ("x", "d"), ("y", "e")}
    twice = keep_first(once, ["k"], ["line"])
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_keep_first_with_a_hot_key(spark):
    df = spark.range(0, 30000).select((F.col("id") % 3 == 0).cast("string").alias("k"), F.col("id").alias("line"))
    got = {r.k: r.line for r in keep_first(df.repartition(7), ["k"], ["line"]).collect()}
    assert got == {"true": 0, "false": 1}


def test_top_ranked_breaks_ties(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1), ("d", 5)], "c string, n long")
    got = [(r["rank"], r.c) for r in top_ranked(df, [F.col("n").desc(), F.col("c")], 3).collect()]
    assert got == [(1, "d"), (2, "a"), (3, "b")]


def test_rules_and_keys(spark):
    df = spark.createDataFrame([(1, -1, None), (2, 3, "x"), (3, None, None)], "id long, score int, tag string")
    bad = rule_violations(df, "t", "id", [("score_nonneg", F.col("score") < 0),
                                          ("tag_not_null", F.col("tag").isNull())])
    assert sorted((r.record_id, tuple(r.rules)) for r in bad.collect()) == [
        (1, ("score_nonneg", "tag_not_null")), (3, ("tag_not_null",))]
    dup = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("b", None)], "n string, c long")
    assert [(r.key_value, r.rows) for r in duplicate_keys(dup, "t", ["n", "c"]).collect()] == [("a|1", 2)]


def test_positions_depend_neither_on_order_nor_on_split(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("id"), (F.col("id") % 3).alias("points"))
    ranked = [with_positions(df.repartition(n), [F.col("points").desc(), F.col("id")]) for n in (1, 7)]
    rows = [sorted((r.position, r.points, r.id) for r in x.collect()) for x in ranked]
    assert rows[0] == rows[1] and [r[0] for r in rows[0]] == list(range(1, 5001))
    assert rows[0] == sorted(rows[0], key=lambda r: (-r[1], r[2]))
    assert with_positions(df.limit(0), ["id"]).isEmpty()
