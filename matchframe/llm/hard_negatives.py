"""Mine hard negatives: rows of other labels that score almost as high as a positive.

Scores are exact inner products of vectors scaled to whole numbers. The rows are
laid out along a Hilbert curve and written as blocks, one Parquet row each, with a
zone map: the least and greatest value of every dimension. Interval arithmetic on a
zone map bounds the score that any row of the block can reach with an anchor. Only
blocks whose bounds meet one of the anchor's windows are read for it.

Two searches run this way. The first has one open window for each anchor and takes
the best rows of its own label. These set the windows for the second, which takes
the best rows of other labels in each. The better the vectors cluster, the fewer blocks are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from matchframe.llm.frames import staged
from matchframe.operators.rows import with_positions

#: Rows in a block, anchors searched for at once, and zone maps looked at together.
BLOCK, ANCHORS, PAGE = 2048, 512, 1024
#: Each dimension is cut in four on the curve.
BITS = 2

ZONE = ("block", "dim", "n", "low", "high", "first_label", "last_label")
BLOCK_SCHEMA = pa.schema([("block", pa.int64()), ("dim", pa.int32()), ("n", pa.int32()), *[(c, pa.binary()) for c in ("ids", "labels", "vectors", "low", "high")],
                          ("first_label", pa.int64()), ("last_label", pa.int64())])
BLOCK_TYPE = "block long, dim int, n int, ids binary, labels binary, vectors binary, low binary, high binary, first_label long, last_label long"
FOUND_TYPE = "batch long, place int, anchor_id long, window int, found array<struct<below:double,id:long>>"


def hilbert_keys(cells: np.ndarray) -> np.ndarray:
    """The place on the Hilbert curve of each row of ``cells`` (numbers of BITS bits), as
    bytes in order of the curve: rotations are undone from the coarsest bit down, the
    rest is a Gray code whose bits are read across the dimensions."""
    x = cells.T.astype(np.uint8).copy()
    for level in range(BITS - 1, 0, -1):
        bit, lower = 1 << level, (1 << level) - 1
        for own in x:
            turned = own & bit != 0
            swap = np.where(turned, 0, (x[0] ^ own) & lower)
            x[0] ^= np.where(turned, lower, swap).astype(np.uint8)
            own ^= swap.astype(np.uint8)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.uint8)
    for level in range(BITS - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0).astype(np.uint8)
    x ^= flip
    planes = np.concatenate([(x >> level) & 1 for level in range(BITS - 1, -1, -1)])
    return np.packbits(planes.T, axis=1)


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _laid_out(cuts: dict[int, np.ndarray]):
    """Add the key on the curve. ``cuts`` has three values for each dimension, by length of the vectors."""
    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = np.array(batch.column("dim"))
            for dim in np.unique(dims):
                own = batch.filter(pa.array(dims == dim))
                vectors = _matrix(own.column("vector"), dim)
                borders = cuts.get(int(dim), np.zeros((2 ** BITS - 1, dim)))
                keys = hilbert_keys(sum((vectors > b).astype(np.uint8) for b in borders))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array([k.tobytes() for k in keys], pa.binary())], [*own.schema.names, "key"])
    return lay_out


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn rows that are sorted by block into blocks, one for each length of vectors in it."""
    held: list[pa.RecordBatch] = []

    def blocks(everything: bool) -> Iterator[pa.RecordBatch]:
        nonlocal held
        rows = pa.Table.from_batches(held).combine_chunks()
        keys = rows.column("block").to_numpy() * (1 << 20) + rows.column("dim").to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
        for start, end in zip(starts, starts[1:] if everything else starts[1:-1]):
            own, dim = rows.slice(start, end - start).combine_chunks(), rows.column("dim")[start].as_py()
            vectors, labels = _matrix(own.column("vector").combine_chunks(), dim), own.column("label").to_numpy()
            small = vectors.astype(np.int16) if np.abs(vectors).max() < 1 << 15 else vectors
            yield pa.RecordBatch.from_pylist([{
                "block": int(keys[start]), "dim": dim, "n": end - start, "ids": own.column("id").to_numpy().tobytes(), "labels": labels.tobytes(),
                "vectors": small.tobytes(), "low": vectors.min(0).tobytes(), "high": vectors.max(0).tobytes(),
                "first_label": int(labels.min()), "last_label": int(labels.max())}], BLOCK_SCHEMA)
        held = [] if everything else rows.slice(starts[-2]).to_batches()

    for batch in batches:
        held.append(batch)
        yield from blocks(False)
    if held:
        yield from blocks(True)


def _vectors(data: bytes, n: int, dim: int) -> np.ndarray:
    return np.frombuffer(data, np.int16 if len(data) == 2 * n * dim else np.float64).reshape(n, dim).astype(np.float64)


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product that a vector between ``low`` and ``high`` can have with each anchor."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _zones(row: dict) -> tuple[dict, np.ndarray, np.ndarray]:
    own = [z for z in row["zones"] if z["dim"] == row["dim"]]
    edge = lambda c: np.array([np.frombuffer(z[c], np.float64) for z in own]).reshape(-1, row["dim"])
    return {c: np.array([z[c] for z in own], np.int64) for c in ("block", "n", "first_label", "last_label")}, edge("low"), edge("high")


def _floors(take: int):
    """For each anchor a score that ``take`` rows of its label surely reach, by the zone maps alone."""
    def floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                zone, low, high = _zones(row)
                labels, found = np.frombuffer(row["labels"], np.int64), np.full(row["n"], -np.inf)
                least, _ = score_bounds(_vectors(row["vectors"], row["n"], row["dim"]), low, high)
                for i, label in enumerate(labels):
                    own = np.flatnonzero((zone["first_label"] == label) & (zone["last_label"] == label))
                    own = own[np.argsort(-least[i, own])]
                    enough = np.flatnonzero(np.cumsum(zone["n"][own]) > take)  # one more: the anchor may be among them
                    if len(enough):
                        found[i] = least[i, own[enough[0]]]
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]]), pa.array([found.tobytes()], pa.binary())], ["batch", "floor"])
    return floors


def _chosen(same: bool):
    """The blocks that some anchor of the batch must read."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                zone, low, high = _zones(row)
                labels = np.frombuffer(row["labels"], np.int64)[:, None]
                least, most = score_bounds(_vectors(row["vectors"], row["n"], row["dim"]), low, high)
                windows = np.frombuffer(row["windows"], np.float64).reshape(row["n"], -1, 2)
                met = np.zeros(least.shape, bool)
                for w in range(windows.shape[1]):
                    met |= (most >= windows[:, w, :1]) & (least <= windows[:, w, 1:])
                held = (zone["first_label"] <= labels) & (labels <= zone["last_label"])
                met &= held if same else ~((zone["first_label"] == labels) & (labels == zone["last_label"]))
                blocks = zone["block"][met.any(0)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(blocks), row["block"])), pa.array(blocks)], ["batch", "block"])
    return choose


def _read(same: bool, take: int):
    """The best rows of the blocks in each window of each anchor, as ``(minus score, id)``."""
    schema = pa.schema([("batch", pa.int64()), ("place", pa.int32()), ("anchor_id", pa.int64()), ("window", pa.int32()),
                        ("found", pa.list_(pa.struct([("below", pa.float64()), ("id", pa.int64())])))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch, found = None, {}

        def flush() -> Iterator[pa.RecordBatch]:
            if found:
                yield pa.RecordBatch.from_pylist([
                    {"batch": batch, "place": a, "anchor_id": int(own_ids[a, 0]), "window": w, "found": [{"below": -s, "id": i} for s, i in zip(*best)]}
                    for (a, w), best in found.items()], schema)

        for row in (r for part in batches for at in range(part.num_rows) for r in part.slice(at, 1).to_pylist()):
            if row["batch"] != batch:
                yield from flush()
                batch, found, anchors = row["batch"], {}, _vectors(row["a_vectors"], row["a_n"], row["dim"])
                own_ids, own_labels = [np.frombuffer(row[c], np.int64)[:, None] for c in ("a_ids", "a_labels")]
                windows = np.frombuffer(row["windows"], np.float64).reshape(row["a_n"], -1, 2)
            ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
            scores = anchors @ _vectors(row["vectors"], row["n"], row["dim"]).T
            other = (labels != own_labels) | (ids == own_ids) if same else labels == own_labels
            for w in range(windows.shape[1]):
                held = ~other & (scores >= windows[:, w, :1]) & (scores <= windows[:, w, 1:])
                for a in np.flatnonzero(held.any(1)):
                    s, i = scores[a, held[a]], ids[held[a]]
                    if (a, w) in found:
                        s, i = np.concatenate([found[a, w][0], s]), np.concatenate([found[a, w][1], i])
                    if len(s) > take:
                        good = s >= np.partition(s, -take)[-take]
                        s, i = s[good], i[good]
                    order = np.lexsort((i, -s))[:take]
                    found[a, w] = s[order], i[order]
        yield from flush()
    return read


def _open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One window for each anchor, from the highest score that is sure to be reached upwards."""
    for batch in batches:
        for number, floors in zip(*[c.to_pylist() for c in batch.columns]):
            low = np.max([np.frombuffer(f, np.float64) for f in floors], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([np.stack([low, np.full(len(low), np.inf)], 1).tobytes()], pa.binary())], ["block", "windows"])


def _windows_below(positives: int, low: int, high: int):
    """For each positive a window of scores between ``low`` and ``high`` hundredths of its own."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                edges = np.tile([np.inf, -np.inf], (row["n"], positives, 1))
                for anchor in row["anchors"]:
                    for w, positive in enumerate(anchor["best"]):
                        score = -int(positive["below"])
                        edges[anchor["place"], w] = -(-low * score // 100), high * score // 100
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]]), pa.array([edges.tobytes()], pa.binary())], ["block", "windows"])
    return windows


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Blocks of ``size`` neighbours on the curve."""
    order = ["dim", "label", "key", "id"]
    numbered = with_positions(rows, order).withColumn("block", F.floor((F.col("position") - 1) / size))
    return staged(numbered.select("block", "dim", "id", "label", "vector").repartition("block").sortWithinPartitions("block", "dim").mapInArrow(_pack, BLOCK_TYPE), "blocks")


def _search(anchors: DataFrame, pages: DataFrame, blocks: DataFrame, same: bool, take: int) -> DataFrame:
    """``batch, place, anchor_id, window, best``: the first rows in each window of ``anchors`` (with ``page``)."""
    chosen = staged(anchors.join(pages, "page").select("block", "dim", "n", "labels", "vectors", "windows", "zones").mapInArrow(
        _chosen(same), "batch long, block long"), "blocks-to-read")
    own = anchors.filter("page = 0").select(F.col("block").alias("batch"), "windows", *[F.col(c).alias(f"a_{c}") for c in ("n", "ids", "labels", "vectors")])
    read = chosen.join(own, "batch").join(blocks.select("block", "dim", "n", "ids", "labels", "vectors"), "block").sortWithinPartitions("batch")
    return staged(read.mapInArrow(_read(same, take), FOUND_TYPE).groupBy("batch", "place", "anchor_id", "window").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, take).alias("best")), "best-rows")


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256,
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each row where ``anchor`` holds and each of its ``positives`` best rows of the same
    label, the ``negatives`` best rows of other labels that score ``low`` to ``high`` hundredths
    of the positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Vectors become whole numbers, ``floor(scale * x)``; scores are exact below 2^53. Ties go to
    the smaller id. Only vectors of equal length are compared. Rows with a null label or
    vector, an empty one, or a null or non-finite part take no part. Rows that repeat an id
    count one by one, but none is a positive of an anchor with its id. Up to 2,000 vectors, chosen
    by hash, set where the curve cuts each dimension, which affects the reading and no result. Other columns are ignored.
    """
    v = F.col("vector")
    label = F.col(label_col).cast("long") if isinstance(vectors.schema[label_col].dataType, T.IntegralType) else F.xxhash64(label_col)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(F.col(label_col).isNotNull(), label).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    sound = rows.filter(F.col("label").isNotNull() & (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = staged(sound.select("id", "label", "anchor", F.size(v).alias("dim"), F.transform(v, lambda x: F.floor(x * scale).cast("double")).alias("vector")), "whole-vectors")
    sample: dict[int, list] = {}
    for r in whole.orderBy(F.xxhash64("id"), "id").select("vector").limit(2000).collect():
        sample.setdefault(len(r[0]), []).append(r[0])
    cuts = {dim: np.quantile(np.array(own), np.arange(1, 2 ** BITS) / 2 ** BITS, axis=0) for dim, own in sample.items()}
    laid = staged(whole.mapInArrow(_laid_out(cuts), T.StructType([*whole.schema, T.StructField("key", T.BinaryType())])), "curve")

    blocks, anchors = _blocks(laid, BLOCK), _blocks(laid.filter("anchor"), ANCHORS)
    count = max(1, -(-blocks.count() // PAGE))
    page = F.pmod(F.xxhash64("block"), F.lit(count)).cast("int")
    pages = staged(blocks.groupBy(page.alias("page")).agg(F.collect_list(F.struct(*ZONE)).alias("zones")), "zone-maps")
    on_pages = anchors.drop("low", "high").withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))

    floors = on_pages.join(pages, "page").select("block", "dim", "n", "labels", "vectors", "zones").mapInArrow(_floors(positives), "batch long, floor binary")
    start = floors.groupBy("batch").agg(F.collect_list("floor")).mapInArrow(_open_windows, "block long, windows binary")
    near = _search(on_pages.join(staged(start, "windows"), "block"), pages, blocks, True, positives)
    by_batch = near.groupBy(F.col("batch").alias("block")).agg(F.collect_list(F.struct("place", "best")).alias("anchors"))
    below = by_batch.join(anchors.select("block", "n"), "block").mapInArrow(_windows_below(positives, low, high), "block long, windows binary")
    hard = _search(on_pages.join(staged(below, "windows"), "block"), pages, blocks, False, negatives)

    score = lambda x: (-F.col(f"{x}.below")).cast("long").alias(f"{x}_score")
    positive = near.select("batch", "place", F.posexplode("best").alias("window", "positive"))
    return (hard.select("batch", "place", "anchor_id", "window", F.posexplode("best").alias("before", "negative")).join(positive, ["batch", "place", "window"])
            .select("anchor_id", F.col("positive.id").alias("positive_id"), (F.col("before") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
                    score("positive"), score("negative")))
