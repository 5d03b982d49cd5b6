"""The nearest of a list of names by edit distance, without comparing all pairs."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from matchframe.session import scratch_root
from matchframe.sources.tables import write_table


def _pieces(name: Column, radius: int) -> Column:
    """``name`` cut into one piece more than ``radius``, as ``(piece, start)``. A name
    shorter than that can turn into anything near its length: it has one empty piece."""
    cut = lambda i: F.floor(F.length(name) * i / (radius + 1)).cast("int")
    parts = F.transform(F.sequence(F.lit(0), F.lit(radius)), lambda i: F.struct(
        F.substr(name, cut(i) + 1, cut(i + 1) - cut(i)).alias("piece"), cut(i).alias("start")))
    return F.when(F.length(name) > radius, parts).otherwise(F.array(F.struct(F.lit("").alias("piece"), F.lit(0).alias("start"))))


def _substrings(name: Column, longest: int) -> Column:
    """Every part of ``name`` of up to ``longest`` characters with its start, and the empty one."""
    each = F.flatten(F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(longest), F.length(name) - i + 1)),
        lambda n: F.struct(F.substr(name, i, n).alias("part"), (i - 1).alias("at")))))
    empty = F.array(F.struct(F.lit("").alias("part"), F.lit(0).alias("at")))
    return F.when(F.length(name) > 0, F.concat(each, empty)).otherwise(empty)


def nearest_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """``name, nearest, distance`` for each distinct name: the known name with the fewest
    insertions, deletions and replacements of characters, case aside; among equals the first in binary order.

    With at most r edits, one of r + 1 pieces of a name stands unchanged in the other,
    at most r places off. So names are joined by pieces, for r = 1, 3, 7 and so on; a
    name whose best match lies within r is done, since nothing nearer can have been missed.
    """
    spark = names.sparkSession
    folder = f"{scratch_root(spark)}/nearest_names/{uuid.uuid4().hex}"
    listed = write_table(known.select(F.col("name").alias("nearest"), F.lower("name").alias("k")).filter("k is not null").distinct(), f"{folder}/known")
    todo = write_table(names.select("name", F.lower("name").alias("x")).distinct(), f"{folder}/names")
    longest = todo.agg(F.max(F.length("x"))).first()[0] or 0
    done, radius = [], 1
    any_known = not listed.isEmpty()
    while any_known and not todo.isEmpty():
        parts = listed.select("nearest", "k", F.explode(_substrings(F.col("k"), longest // (radius + 1) + 1)).alias("p")).select("nearest", "k", "p.*")
        pairs = todo.filter("x is not null").select("name", "x", F.explode(_pieces(F.col("x"), radius)).alias("p")).select("name", "x", "p.*").join(
            parts, (F.col("piece") == F.col("part")) & ((F.col("piece") == "") | (F.abs(F.col("start") - F.col("at")) <= radius)))
        measured = pairs.select("name", "x", "nearest", "k").distinct().withColumn("distance", F.levenshtein("x", "k", radius)).filter("distance >= 0")
        best = measured.groupBy("name").agg(F.min(F.struct("distance", "nearest")).alias("b")).select("name", "b.nearest", "b.distance")
        done.append(write_table(best, f"{folder}/within_{radius}"))
        todo = write_table(todo.filter("x is not null").join(done[-1], "name", "left_anti"), f"{folder}/beyond_{radius}")
        radius = 2 * radius + 1
    found = reduce(DataFrame.unionByName, done) if done else listed.limit(0).select(F.col("k").alias("name"), "nearest", F.lit(0).alias("distance"))
    return names.select("name").distinct().join(found, "name", "left")
