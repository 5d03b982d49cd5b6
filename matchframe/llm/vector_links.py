"""Link near-equal vectors with an index of pivot permutations.

A vector is described by the reference points (pivots) nearest to it. Vectors
that point almost the same way have almost the same nearest pivots, so inverted
lists under pairs of pivots bring together those that share at least two, and
the exact cosine decides. Equal vectors count as one in the search; long lists
are compared block by block, and a link is counted only in the first list that
both vectors stand in. What a comparison returns is a row for each vector, not
for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from matchframe.llm.frames import read, staged
from matchframe.llm.groups import connected

NEAREST = 8
PAIRS = np.array(list(combinations(range(NEAREST), 2)))
LIST = ["label", "dim", "p", "q"]
#: Each task holds all reference points.
LEAST_PIVOTS, MOST_PIVOTS = 1024, 16_384


def pivots_for(vectors: int) -> int:
    """So many reference points that the lists keep their length as vectors are added: it
    goes with the number of vectors over the square of the number of points."""
    return min(MOST_PIVOTS, max(LEAST_PIVOTS, 10 * isqrt(vectors)))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = np.asarray(vectors, dtype=np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_points(sample: list[list[float]], dim: int, pivots: int, seed: int = 7, apart: float = 0.9) -> np.ndarray:
    """Unit vectors of the sample with ``dim`` parts, filled up with random directions.

    No two of the sample's have a cosine of ``apart`` or more. Otherwise a large group of
    near-equal vectors would have many pivots, and its members few nearest ones in common.
    """
    own = np.empty((pivots, dim))
    n = 0
    for vector in unit(np.array([v for v in sample if len(v) == dim], dtype=np.float64).reshape(-1, dim)):
        if n < pivots and (own[:n] @ vector < apart).all():
            own[n] = vector
            n += 1
    own[n:] = unit(np.random.default_rng([seed, dim]).normal(size=(pivots - n, dim)))
    return own


def nearest_pivots(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest reference points, in rising order."""
    return np.sort(np.argpartition(-(unit(vectors) @ points.T), NEAREST - 1, axis=1)[:, :NEAREST], axis=1).astype(np.int32)


def _describe(sample: list[list[float]], pivots: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.array(batch.column("dim"))
            for dim in np.unique(sizes):
                own = batch.filter(pa.array(sizes == dim))
                if dim not in points:
                    points[dim] = reference_points(sample, int(dim), pivots)
                vectors = own.column("vector").flatten().to_numpy().reshape(-1, dim)
                near = np.concatenate([nearest_pivots(vectors[i:i + 2000], points[dim]) for i in range(0, len(vectors), 2000)])
                lists = pa.FixedSizeListArray.from_arrays(pa.array(near.ravel()), NEAREST).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([own.column("id"), lists], ["id", "near"])
    return describe


def link_block(left: dict, right: dict, same: bool, q: int, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two blocks of one list: ids, the number of vectors that each is
    linked to in this list first, and the least id of those connected here."""
    i, j = np.nonzero(unit(left["vector"]) @ unit(right["vector"]).T >= least)
    if same:
        i, j = i[i < j], j[i < j]
    ids = np.concatenate([left["id"], right["id"]])
    j_node = j if same else j + len(left["id"])
    counts = np.zeros(len(ids), np.int64)
    for part in range(0, len(i), 100_000):
        a, b = i[part:part + 100_000], j[part:part + 100_000]
        near_a, near_b = left["near"][a], right["near"][b]
        shared = ((near_a[:, :, None] == near_b[:, None, :]) & (near_a <= q)[:, :, None]).sum(axis=(1, 2))
        first = shared == 2  # the two least shared pivots are those of this list
        np.add.at(counts, a[first], right["copies"][b[first]])
        np.add.at(counts, j_node[part:part + 100_000][first], left["copies"][a[first]])
    group = ids.copy()
    while len(i):
        before = group.copy()
        np.minimum.at(group, i, before[j_node])
        np.minimum.at(group, j_node, group[i])
        if (group == before).all():
            break
    touched = np.unique(np.concatenate([i, j_node])).astype(np.int64)
    return ids[touched], counts[touched], group[touched]


def _compare(least: float):
    def block(rows: pa.StructArray | list) -> dict:
        return {"id": np.array([r["id"] for r in rows], np.int64), "copies": np.array([r["copies"] for r in rows], np.int64),
                "near": np.array([r["near"] for r in rows], np.int32), "vector": np.array([r["vector"] for r in rows], np.float64)}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q, same, left, right in zip(*[batch.column(c) for c in ("q", "same", "left", "right")]):
                a = block(left.as_py())
                b = a if same.as_py() else block(right.as_py())
                found = link_block(a, b, same.as_py(), q.as_py(), least)
                if len(found[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["id", "links", "near"])
    return compare


def link_vectors(vectors: DataFrame, least: float = 0.98, pivots: int | None = None, block: int = 512, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each vector.

    Only vectors with equal labels and lengths are compared. A null label, a vector
    that is null, empty or zero, or one with a null or non-finite part links with
    nothing. ``pivots`` reference points, by default :func:`pivots_for`, come from the
    vectors, chosen by hash; every vector is indexed. Other columns are ignored.
    """
    v = F.col("vector")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.col("label").isNotNull() & F.coalesce(
        F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0), F.lit(False))
    keyed = rows.withColumn("key", F.when(sound, F.struct("label", F.xxhash64("vector").alias("h"), F.hash("vector").alias("g"))))
    classes = staged(keyed.filter("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("dim", F.size("vector")), "different-vectors")
    pivots = pivots or pivots_for(classes.count())
    sample = [r[0] for r in classes.orderBy(F.xxhash64("id")).select("vector").limit(pivots).collect()]
    near = staged(classes.select("id", "dim", "vector").mapInArrow(_describe(sample, pivots), "id long, near array<int>"), "pivots")
    described = classes.join(near, "id").select("id", "key.label", "dim", "copies", "near", "vector")

    pairs = F.array(*[F.struct(F.get("near", F.lit(int(a))).alias("p"), F.get("near", F.lit(int(b))).alias("q")) for a, b in PAIRS])
    lists = staged(described.select("id", "label", "dim", F.explode(pairs).alias("l")).select("id", "label", "dim", "l.*"), "pivot-lists")
    shared = lists.groupBy(*LIST).agg(F.count("*").alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / block).cast("int")
    held = lists.join(shared, LIST).withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
    blocks = staged(held.join(described.select("id", "copies", "near", "vector"), "id").groupBy(*LIST, "part").agg(
        F.collect_list(F.struct("id", "copies", "near", "vector")).alias("rows")), "blocks")
    left, right = blocks.withColumnsRenamed({"part": "x", "rows": "left"}), blocks.withColumnsRenamed({"part": "y", "rows": "right"})
    found = staged(left.join(right, LIST).filter("x <= y").select(
        "q", (F.col("x") == F.col("y")).alias("same"), "left", F.when(F.col("x") < F.col("y"), F.col("right")).alias("right"))
        .mapInArrow(_compare(least), "id long, links long, near long"), "vector-links")

    groups = connected(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    by_class = classes.select("key", "id", "copies").join(links, "id", "left").join(groups, "id", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("group", "id").alias("group"))
    return keyed.select("vec_id", "key").join(by_class, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("group", "vec_id").alias("component_id"), F.coalesce(F.col("group") == F.col("vec_id"), F.lit(True)).alias("kept"))


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The links and the component of every embedding."""
    return link_vectors(read(spark, root, "embeddings"))
