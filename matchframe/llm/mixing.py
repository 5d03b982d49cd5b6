"""Mix sources to target weights and deal the mix out to shards.

Every source is cut by the hash of the document id into blocks of about equal
words. A source's target says how many passes over its blocks are drawn: whole
passes take every block once more, and the last one takes blocks in a random
order until the target is reached, the last block only in part. The drawn
blocks are then dealt out: a tree halves the range of shards again and again,
and at each node a multivariate hypergeometric draw says how many blocks of
each source go left, so that every shard gets the same number of blocks and
the sources' quotas add up exactly. Each shard shuffles its own rows.

Only totals by source and by block reach the driver: at most ``blocks`` rows
and two for each source.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from matchframe.llm.frames import read, staged, word_count

PLAN = ("source string, block long, source_size long, target double, shards array<int>, "
        "part_words long, part_shard int")


def weighted_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight, no source above ``most`` times its own
    size; what lies above is shared again among the others by weight."""
    targets = [0.0] * len(sizes)
    free, rest = {i for i, s in enumerate(sizes) if s}, float(sum(sizes))
    while free:
        share = rest / sum(weights[i] for i in free)
        full = {i for i in free if share * weights[i] > most * sizes[i]}
        for i in full or free:
            targets[i] = most * sizes[i] if full else share * weights[i]
            rest -= targets[i]
        free -= full or free
    return targets


def deal(draws: Sequence[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """``quota[source, shard]``: how many of each source's drawn blocks a shard gets."""
    quota = np.zeros((len(draws), shards), dtype=np.int64)

    def split(left: int, right: int, counts: np.ndarray) -> None:
        if right - left == 1:
            quota[:, left] = counts
            return
        middle, total = (left + right) // 2, int(counts.sum())
        first = total * (middle - left) // (right - left)
        part = rng.multivariate_hypergeometric(counts, first, method="marginals") if total else counts
        split(left, middle, part)
        split(middle, right, counts - part)

    split(0, shards, np.asarray(draws, dtype=np.int64))
    return quota


def _draw(words: dict[int, int], target: float, size: int, rng: np.random.Generator) -> tuple[list[int], int | None, int]:
    """The blocks that a source gives, in order, with repeats, then the block that
    it gives in part and how many words of it."""
    blocks = sorted(words)
    passes = int(target // size) if size else 0
    drawn = [blocks[i] for _ in range(passes) for i in rng.permutation(len(blocks))]
    rest, left = round(target - passes * size), []
    for i in rng.permutation(len(blocks)):
        if 0 < words[blocks[i]] <= rest:
            drawn.append(blocks[i])
            rest -= words[blocks[i]]
        elif words[blocks[i]]:
            left.append(blocks[i])
    return drawn, (left[0] if left and rest > 0 else None), rest


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, shards: int = 64,
             blocks: int = 16384, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> DataFrame:
    """``docs`` with ``mix_size`` (words), ``mix_source_size``, ``mix_target`` and
    ``mix_shards``: the shard of each copy that the mix takes of the document.

    Sources sorted by code point, null last, take ``weights`` in turn. A null or
    empty text has no words and comes once in each whole pass. Rows that share an
    id share their fate. Columns of ``docs`` stay as they are, save that any whose
    name starts with ``mix_`` go. Equal input gives an equal mix, however it is
    partitioned.
    """
    spark = docs.sparkSession
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    sized = staged(docs.select(F.col(source_col).cast("string").alias("source"), key.alias("key"),
                               word_count(F.col(text_col)).alias("words")), "mix-sizes")
    totals = sorted(sized.groupBy("source").agg(F.sum("words").alias("words")).collect(),
                    key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["words"] for r in totals]
    block_words = max(1.0, sum(sizes) / blocks)
    n_blocks = [max(1, round(s / block_words)) for s in sizes]
    by_source = spark.createDataFrame([(r["source"], n) for r, n in zip(totals, n_blocks)],
                                      "mix_source string, n_blocks long")

    # The key's low bits choose the block; its order decides within a block given in part.
    def in_blocks(df: DataFrame, source, k) -> DataFrame:
        return (df.join(F.broadcast(by_source), source.eqNullSafe(F.col("mix_source")))
                .withColumn("mix_block", F.pmod(k, F.col("n_blocks"))).drop("n_blocks"))

    blocked = in_blocks(sized, F.col("source"), F.col("key"))
    words_of: dict = defaultdict(dict)
    for r in blocked.groupBy("mix_source", "mix_block").agg(F.sum("words").alias("words")).collect():
        words_of[r["mix_source"]][r["mix_block"]] = r["words"]

    rng = np.random.default_rng(seed)
    targets = weighted_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most)
    drawn = [_draw(words_of[r["source"]], t, s, rng) for r, t, s in zip(totals, targets, sizes)]
    quota = deal([len(whole) + (part is not None) for whole, part, _ in drawn], shards, rng)
    plan = []
    for i, (r, (whole, part, rest)) in enumerate(zip(totals, drawn)):
        shard_of = rng.permutation(np.repeat(np.arange(shards), quota[i])).tolist()
        copies = defaultdict(list)
        for block, shard in zip(whole, shard_of):
            copies[block].append(shard)
        for block in words_of[r["source"]]:
            plan.append((r["source"], block, sizes[i], targets[i], copies[block],
                         rest if block == part else None, shard_of[-1] if block == part else None))
    plan_df = spark.createDataFrame(plan, PLAN).select(
        F.col("source").alias("mix_source"), F.col("block").alias("mix_block"), F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"), "shards", "part_words", "part_shard")

    # Of a block given in part, the rows up to the key where its words come closest.
    ordered = Window.partitionBy("mix_source").orderBy("key")
    in_part = (blocked.join(F.broadcast(plan_df.filter("part_words is not null")
                                        .select(F.col("mix_source").alias("s"), F.col("mix_block").alias("b"), "part_words")),
                            F.col("mix_source").eqNullSafe(F.col("s")) & (F.col("mix_block") == F.col("b")))
               .groupBy("mix_source", "key", "part_words").agg(F.sum("words").alias("words")))
    last = (in_part.withColumn("up_to", F.sum("words").over(ordered))
            .filter(F.col("up_to") - F.col("words") / 2 <= F.col("part_words"))
            .groupBy("mix_source").agg(F.max("key").alias("last_key")).collect())
    last_df = spark.createDataFrame([tuple(r) for r in last], "s string, last_key long")
    plan_df = (plan_df.join(F.broadcast(last_df), F.col("mix_source").eqNullSafe(F.col("s")), "left").drop("s")
               .withColumnsRenamed({"mix_source": "s", "mix_block": "b"}))

    # Packed, so that no column of the documents can clash with the plan's.
    packed = docs.select(F.struct(*[c for c in docs.columns if not c.startswith("mix_")]).alias("doc"),
                         F.col(source_col).cast("string").alias("source"), key.alias("key"),
                         word_count(F.col(text_col)).alias("mix_size"))
    extra = F.col("part_words").isNotNull() & (F.col("key") <= F.col("last_key"))
    return in_blocks(packed, F.col("source"), F.col("key")).join(
        F.broadcast(plan_df), F.col("mix_source").eqNullSafe(F.col("s")) & (F.col("mix_block") == F.col("b"))).select(
        "doc.*", "mix_size", "mix_source_size", "mix_target",
        F.when(extra, F.concat("shards", F.array("part_shard"))).otherwise(F.col("shards")).alias("mix_shards"))


def mixed_rows(planned: DataFrame, shards: int = 64, seed: int = 7, id_col: str = "doc_id") -> DataFrame:
    """The mix itself: a row for every copy taken, each shard in one partition and
    in random order. Has the columns of the documents and ``mix_shard``."""
    own = [c for c in planned.columns if not c.startswith("mix_")]
    copies = planned.select(*own, F.posexplode("mix_shards").alias("mix_copy", "mix_shard"))
    return (copies.repartition(shards, "mix_shard")
            .sortWithinPartitions("mix_shard", F.xxhash64(F.lit(seed), F.col(id_col), "mix_copy"))
            .drop("mix_copy"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document."""
    planned = plan_mix(read(spark, root, "documents"))
    return planned.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                          F.col("mix_target").alias("target"),
                          (F.col("mix_size") * F.size("mix_shards")).alias("taken"), F.col("mix_shards").alias("shards"))
