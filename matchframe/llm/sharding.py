"""Pack documents into shards of nearly equal bytes, equal texts together.

Largest differencing (Karmarkar and Karp): every item starts as a partition of
its own with one filled shard; the two partial partitions with the largest
spread between fullest and emptiest shard are combined, the fullest shards of
one with the emptiest of the other, until one partition is left.

The items are few at any corpus size. A group of equal texts that holds more
than ``1 / buckets`` of all bytes is an item of its own (there are fewer than
``buckets`` of those); all other groups fall by the hash of their text into
``buckets`` buckets. A group larger than a whole shard can't both stay together
and leave the shards equal: it alone is divided, by document id.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from matchframe.llm.frames import read, staged

#: Bytes that a document takes in a shard besides its text.
ROW_OVERHEAD = 16
#: So many cells that no two ids share one.
OWN_CELL = 1 << 62


def largest_differencing(sizes: Sequence[int], shards: int) -> list[int]:
    """The shard of each item, with the shards' total sizes close together."""
    if not sizes:
        return []
    order = count()
    heap = []
    for item, size in enumerate(sizes):
        heap.append((-size, next(order), [(size, [item])] + [(0, [])] * (shards - 1)))
    heapq.heapify(heap)
    while len(heap) > 1:
        first, second = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        joined = sorted(((a + b, _merged(x, y)) for (a, x), (b, y) in zip(first, reversed(second))),
                        key=lambda s: -s[0])
        heapq.heappush(heap, (joined[-1][0] - joined[0][0], next(order), joined))
    shard_of = [0] * len(sizes)
    for shard, (_, items) in enumerate(heap[0][2]):
        for item in items:
            shard_of[item] = shard
    return shard_of


def _merged(x: list[int], y: list[int]) -> list[int]:
    """Both lists as one; the longer one is reused, so all merges take n log n steps."""
    if not x or not y:
        return x or y
    long, short = (x, y) if len(x) >= len(y) else (y, x)
    long.extend(short)
    return long


def shard_by_bytes(docs: DataFrame, shards: int = 40, buckets: int = 4096, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 length plus ``ROW_OVERHEAD``; a null text counts
    as no bytes and null texts form one group. Slots number a shard's rows from 0
    without gaps. Repeated rows each get a slot of their own; an empty table gives
    an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.col(text_col)
    rows = staged(docs.select(
        F.col(id_col).alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("copies")), "shard-sizes")
    total = rows.agg(F.sum("size"), F.count("*")).first()
    all_bytes, all_rows = total[0] or 0, total[1]

    large = (rows.groupBy("copies").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
             .filter(F.col("bytes") * buckets > all_bytes).collect())
    # A large group's rows are numbered in several cells, none much longer or larger than a
    # bucket. Where that takes as many cells as there are rows, each id has its own.
    share = lambda part, whole: -(-part * buckets // whole)
    wanted = {g["copies"]: (max(share(g["n"], all_rows), share(g["bytes"], all_bytes)), g["n"]) for g in large}
    cells = {k: n if n < rows_ else OWN_CELL for k, (n, rows_) in wanted.items()}
    divided = {g["copies"] for g in large if g["bytes"] * shards > all_bytes}
    group_cells = spark.createDataFrame([(k, n) for k, n in cells.items()], "copies long, cells long")
    placed = (rows.join(F.broadcast(group_cells), "copies", "left")
              .withColumn("item", F.when(F.col("cells").isNull(), F.pmod("copies", F.lit(buckets)))
                          .otherwise(F.col("copies")))
              .withColumn("cell", F.when(F.col("cells").isNull(), F.lit(-1))
                          .otherwise(F.pmod(F.xxhash64("doc_id"), F.col("cells")))))

    counts = placed.groupBy("item", "cell").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    parts = defaultdict(list)
    for c in sorted(counts, key=lambda c: (c["item"], c["cell"])):
        alone = c["cell"] >= 0 and c["item"] in divided
        parts[(c["item"], c["cell"] >= 0, c["cell"] if alone else None)].append(c)
    items = list(parts.values())
    filled = [0] * shards
    cell_rows = []
    for shard, item in zip(largest_differencing([sum(c["bytes"] for c in i) for i in items], shards), items):
        for c in item:
            cell_rows.append((c["item"], c["cell"], shard, filled[shard]))
            filled[shard] += c["n"]
    # At most 4 * buckets rows, whatever the corpus holds.
    plan = spark.createDataFrame(cell_rows, "item long, cell long, shard int, first_slot long")
    in_cell = Window.partitionBy("item", "cell").orderBy("doc_id")
    return (placed.withColumn("place", F.row_number().over(in_cell) - 1)
            .join(F.broadcast(plan), ["item", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot")))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return shard_by_bytes(read(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
