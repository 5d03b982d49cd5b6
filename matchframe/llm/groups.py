"""Group similar rows that share buckets, without listing the pairs of a bucket.

A bucket may hold a large part of all rows. So each row is first compared with
one other: the leader (the least id) of the largest bucket it is in. Rows linked
so far form groups, and what is in one group needs no more comparing. Then rows
meet the leaders of their other buckets, and last all rows of other groups in
buckets that still hold several, where a short summary of each doesn't rule it out.
In the end every two rows that share a bucket are compared, ruled out or in one group.
The pairs of a bucket grow with the square of its rows, so the caller may deal the rows
of crowded buckets into narrower ones first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from matchframe.llm.frames import staged

#: A bucket with more rows than this, of several groups, is crowded.
CROWDED = 20


def connected(links: DataFrame) -> DataFrame:
    """``id, group`` for every id in ``links`` (``a, b``): the least id reachable.

    In each round every node takes the place of its least neighbour or itself, and
    the links follow. A star is done in one round, a chain in some log n. What a
    round leaves is written, so the plan stays short and a lost executor is cheap.
    """
    edges = links.filter("a <> b").select("a", "b").union(links.filter("a <> b").select("b", "a")).distinct()
    edges, label = staged(edges, "links"), None
    while not edges.isEmpty():
        least = edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("to"))
        least = staged(least, "least-neighbours")
        if label is None:
            label = least.select(F.col("node").alias("id"), F.col("to").alias("group"))
        else:
            label = label.join(least, F.col("group") == F.col("node"), "left").select(
                "id", F.coalesce("to", "group").alias("group"))
        label = staged(label, "groups")
        moved = (edges.join(least, F.col("a") == F.col("node")).select(F.col("to").alias("a"), "b")
                 .join(least, F.col("b") == F.col("node")).select("a", F.col("to").alias("b")))
        edges = staged(moved.filter("a <> b").distinct(), "links")
    return label if label is not None else edges.select(F.col("a").alias("id"), F.col("b").alias("group"))


def shared_buckets(members: DataFrame) -> DataFrame:
    """``bucket, id, leader, n`` for the rows of ``members`` (``bucket, id``) whose bucket
    holds several ids. One shuffle of two numbers a row, and a bucket passes through
    its task as a stream that spills, so its size is no matter for memory."""
    whole = Window.partitionBy("bucket")
    return staged(members.select("bucket", "id", F.min("id").over(whole).alias("leader"), F.max("id").over(whole).alias("last"),
                                 F.count("*").over(whole).alias("n")).filter("leader < last").drop("last"), "shared-buckets")


def group_by_buckets(shared: DataFrame, verify: Callable[[DataFrame], DataFrame], traits: DataFrame,
                     possible: Callable[[Column, Column], Column], narrower: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``id, group`` for the ids that are linked to another one.

    ``shared`` comes from :func:`shared_buckets`; ``verify`` takes distinct pairs
    ``a, b`` (a < b) and returns those that are similar. ``traits`` (``id, trait``)
    sums up each row, and ``possible`` says of two traits whether their rows can be
    similar at all. It must hold for every similar pair: the pairs it rules out
    are never made. ``narrower`` takes the rows of crowded buckets (``bucket, id, group, trait``)
    and returns them in other buckets; without it they are compared where they are.
    """
    links = groups = None

    def held() -> DataFrame:
        """The rows with their group so far."""
        return shared.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))

    def add(pairs: DataFrame) -> None:
        nonlocal links, groups
        found = staged(verify(pairs).select("a", "b"), "similar")
        if groups is None or not found.isEmpty():
            links = found if links is None else links.union(found)
            groups = connected(links)

    followers = F.col("id") > F.col("leader")
    add(shared.filter(followers).groupBy("id").agg(F.max_by("leader", F.struct("n", "bucket")).alias("a"))
        .select("a", F.col("id").alias("b")))
    lead = groups.select(F.col("id").alias("leader"), F.col("group").alias("lead"))
    add(held().filter(followers).join(lead, "leader", "left").filter(F.col("group") != F.coalesce("lead", "leader"))
        .select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct())
    several = held().groupBy("bucket").agg(F.min("group").alias("x"), F.max("group").alias("y"), F.count("*").alias("size")).filter("x < y").select("bucket", "size")
    rest = staged(held().filter(followers).join(several, "bucket").join(traits, "id")
                  .select("bucket", "id", "group", "trait", "size"), "several-groups")
    if narrower:
        crowded = F.col("size") > CROWDED
        rest = staged(rest.filter(~crowded).drop("size").union(narrower(rest.filter(crowded).drop("size"))), "narrow-buckets")
    other = rest.select("bucket", F.col("id").alias("b"), F.col("group").alias("other"), F.col("trait").alias("other_trait"))
    add(rest.join(other, "bucket").filter((F.col("id") < F.col("b")) & (F.col("group") != F.col("other"))
                                          & possible(F.col("trait"), F.col("other_trait")))
        .select(F.col("id").alias("a"), "b").distinct())
    return groups
